"""Compare a Spark result with reference SQL run by DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from decimal import Decimal

import duckdb

from marketspark.schema import TABLES


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, Decimal):
        return v.normalize() if v == v else v
    if isinstance(v, dict):
        return tuple(norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, (dt.datetime, dt.date, str, int, bool)) or v is None:
        return v
    return v


def rows_of(values) -> Counter:
    return Counter(tuple(norm(x) for x in r) for r in values)


def compare(df, sql: str, con) -> tuple[bool, str]:
    """(same, message): same columns and the same multiset of rows."""
    rel = con.sql(sql)
    duck_cols = [c for c in rel.columns]
    if list(df.columns) != duck_cols:
        return False, f"columns differ: spark {df.columns} duckdb {duck_cols}"
    want = rows_of(rel.fetchall())
    got = rows_of(df.collect())
    if want == got:
        return True, f"{sum(got.values())} rows"
    missing = list((want - got).elements())[:3]
    extra = list((got - want).elements())[:3]
    return False, (
        f"spark {sum(got.values())} rows, duckdb {sum(want.values())} rows; "
        f"only in duckdb: {missing}; only in spark: {extra}"
    )
