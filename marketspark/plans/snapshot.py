"""Consistent snapshots: rebuild from raw tables, and write any job's new tables.

A snapshot folder holds one Parquet dataset per table plus a manifest written
last.  Jobs never write into the folder they read.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.quality import key_text, rule_findings
from marketspark.schema import REFERENCES, STATE_TABLES, Table
from marketspark.session import new_output_dir
from marketspark.sources.scratch import Scratch
from marketspark.sources.sinks import publish, table_path, write_table
from marketspark.sources.tables import read_table

REJECTS = "rejects"


def write_snapshot(
    spark: SparkSession, job: str, tables: dict[str, DataFrame], folder: str | None = None,
    unchanged: dict[str, list[str]] | None = None, added: dict[str, DataFrame] | None = None,
) -> tuple[str, dict[str, DataFrame]]:
    """Write ``tables`` to a fresh folder, publish it, and return the tables read back.

    ``unchanged`` maps tables that keep all their rows to their existing files;
    the manifest points at those files instead of copying them.  ``added`` has
    the new rows of those that gained some; only these are written.
    """
    folder = folder or new_output_dir(spark, job)
    written = {name: write_table(df, folder, name) for name, df in tables.items()}
    kept = dict(unchanged or {})
    for name, rows in (added or {}).items():
        write_table(rows, folder, f"{name}-added")
        kept[name] = [*kept[name], table_path(folder, f"{name}-added")]
    publish(spark, folder, list(tables), kept)
    for name, paths in kept.items():
        written[name] = read_table(spark, folder, name, paths)
    return folder, written


def _mark_losers(judged: DataFrame, table: Table, cols: tuple[str, ...], reason: str, scratch: Scratch) -> DataFrame:
    """Among rows not yet rejected that share non-NULL ``cols``, all but the
    lowest primary key (then the smallest remaining row) get ``reason``.

    Only the values themselves are shuffled to find the shared ones.  Winners
    are found among their rows by aggregation, which combines map-side, so a
    value shared by a huge number of rows does not land in one task.
    """
    pk = [c for c in table.primary_key if c not in cols]
    rest = [c for c in table.columns if c not in cols and c not in pk]
    rank_key = F.struct(*[F.col(c) for c in pk + rest])
    present = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    open_row = F.col("reason").isNull() & present
    open_rows = judged.where(open_row)
    shared = open_rows.groupBy(*cols).agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select(*cols)
    # Stored, so that Spark knows how few they are before it plans the joins with whole rows.
    shared = scratch.keep(shared, f"{table.name}-shared")
    winners = open_rows.join(shared, list(cols), "left_semi").groupBy(*cols).agg(F.min(rank_key).alias("_win"))
    winners = scratch.keep(winners, f"{table.name}-winners")
    lost = open_row & F.col("_win").isNotNull() & ~rank_key.eqNullSafe(F.col("_win"))
    return (
        judged.join(winners, list(cols), "left")
        .withColumn("reason", F.when(lost, F.lit(reason)).otherwise(F.col("reason")))
        .drop("_win")
    )


def rebuild_snapshot(spark: SparkSession, source: str | None, folder: str | None = None,
                     tables: dict[str, DataFrame] | None = None) -> tuple[str, DataFrame]:
    """Load each state table with its declared types, drop rows that break the
    schema rules, and write one consistent snapshot; returns (folder, summary).

    Identical repeated rows collapse to one and are not rejects.  A row is
    rejected for a broken column rule, for losing a primary-key or unique-value
    conflict to a lower key, or, parents first, for a reference to a parent
    row that did not survive.  Each table gets one verdict per distinct row,
    written once; the kept rows, the rejects and the counts all come from it.
    """
    folder = folder or new_output_dir(spark, "snapshot")
    scratch = Scratch(spark, "snapshot")
    survivors: dict[str, DataFrame] = {}
    rejects: list[DataFrame] = []
    summary: list[DataFrame] = []
    for t in STATE_TABLES:
        raw = tables[t.name] if tables is not None else read_table(spark, source, t.name)
        findings = F.array_compact(F.array(*rule_findings(t)))
        judged = raw.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_copies")).withColumn(
            "reason", F.try_element_at(findings, F.lit(1)).getField("rule")
        )
        judged = scratch.keep(judged, f"{t.name}-distinct")
        for cols in [t.primary_key, *t.unique]:
            name = "duplicate_key" if cols == t.primary_key else "duplicate_" + "_".join(cols)
            judged = _mark_losers(judged, t, cols, name, scratch)
        for child, column, parent in REFERENCES:
            if child != t.name:
                continue
            ids = survivors[parent].select(F.col("id").alias(column))
            lost = judged.select(column).dropna().distinct().join(ids, column, "left_anti")
            lost = scratch.keep(lost.withColumn("_lost", F.lit(True)), f"{t.name}-{column}")
            missing = F.col("reason").isNull() & F.col("_lost").isNotNull()
            judged = (
                judged.join(lost, column, "left")
                .withColumn("reason", F.when(missing, F.lit(f"dangling_{column}")).otherwise(F.col("reason")))
                .drop("_lost")
            )
        judged = scratch.keep(judged.select(*t.columns, "_copies", "reason"), t.name)
        survivors[t.name] = write_table(judged.where(F.col("reason").isNull()).select(*t.columns), folder, t.name)
        rejects.append(_rejects(judged.where(F.col("reason").isNotNull()), t, F.col("reason")))
        summary.append(
            judged.agg(
                F.lit(t.name).alias("table_name"),
                F.coalesce(F.sum("_copies"), F.lit(0)).cast("long").alias("rows_in"),
                F.count_if(F.col("reason").isNull()).cast("long").alias("rows_written"),
                F.count_if(F.col("reason").isNotNull()).cast("long").alias("rows_rejected"),
            )
        )
    write_table(reduce(DataFrame.unionByName, rejects), folder, REJECTS)
    counts = write_table(reduce(DataFrame.unionByName, summary), folder, "summary")
    publish(spark, folder, [t.name for t in STATE_TABLES] + [REJECTS, "summary"])
    scratch.remove()
    return folder, counts


def _rejects(df: DataFrame, t: Table, reason) -> DataFrame:
    return df.select(F.lit(t.name).alias("table_name"), key_text(t.primary_key).alias("row_key"),
                     reason.alias("reason"))
