"""Seed CSV loading: quoting rules, defaults, rejects, and an exact round trip."""

from __future__ import annotations

import os
import tempfile
from datetime import datetime
from decimal import Decimal

from marketspark import Marketplace
from marketspark.plans import seed
from marketspark.plans.seed import csv_round_trip
from marketspark.sources import csv
from marketspark.sources.csv import apply_defaults, load_csv

AS_OF = datetime(2026, 1, 1)


def test_round_trip_is_exact(spark, data_dir):
    summary = {r["table_name"]: r for r in csv_round_trip(spark, Marketplace.load(spark, f"{data_dir}/odd"),
                                                          AS_OF).collect()}
    assert len(summary) == 10
    for name, r in summary.items():
        assert r["rows_rejected"] == 0, name
        assert r["rows_written"] == r["rows_loaded"], name
        assert r["rows_differing"] == 0, name


def test_quoting_defaults_and_rejects(spark):
    folder = tempfile.mkdtemp(prefix="seed-", dir="/tmp")
    path = os.path.join(folder, "orders.csv")
    # Made-up seed rows: a space before an opening quote, doubled quotes,
    # quoted and unquoted empties, timestamps with and without microseconds,
    # and one unparsable amount.
    with open(path, "w") as f:
        f.write('"1","7","30.00","2025-01-02 03:04:05.123456","active"\n')
        f.write('2,8,12.5, "2025-01-02 03:04:05",""\n')
        f.write('"3","9","","2025-01-03 00:00:00",\n')
        f.write('"4","9","ten","2025-01-03 00:00:00","a ""quoted"" status"\n')
    rows, rejects = load_csv(spark, "order_headers", path)
    got = {r["id"]: r for r in apply_defaults("order_headers", rows, AS_OF).collect()}
    assert got[1]["order_date"] == datetime(2025, 1, 2, 3, 4, 5, 123456)
    assert got[1]["total_amount"] == Decimal("30.00")
    assert got[2]["order_date"] == datetime(2025, 1, 2, 3, 4, 5)
    assert got[2]["status"] == ""
    assert got[3]["total_amount"] is None and got[3]["status"] is None
    assert 4 not in got
    assert [(r["reason"]) for r in rejects.collect()] == ["bad_total_amount"]


def test_omitted_columns_get_defaults(spark):
    folder = tempfile.mkdtemp(prefix="seed-", dir="/tmp")
    path = os.path.join(folder, "cart.csv")
    with open(path, "w") as f:
        f.write('"1","2","3","4","2",""\n')
    rows, _ = load_csv(spark, "cart_items", path)
    r = apply_defaults("cart_items", rows, AS_OF).collect()[0]
    assert (r["quantity"], r["saved"], r["time_added"]) == (2, False, None)


def test_large_tables_are_written_as_several_files(spark, monkeypatch):
    monkeypatch.setattr(csv, "FILE_ROWS", 10)
    path = os.path.join(tempfile.mkdtemp(prefix="seed-", dir="/tmp"), "categories")
    csv.write_seed_csv(spark.range(100).selectExpr("id", "concat('c', id) AS name").coalesce(1), "categories", path)
    assert len([f for f in os.listdir(path) if f.endswith(".csv")]) == 10
    rows, _ = load_csv(spark, "categories", path)
    assert sorted(r["id"] for r in rows.collect()) == list(range(100))


def test_round_trip_reads_each_file_twice_at_most(spark, data_dir):
    told = csv_round_trip(spark, Marketplace.load(spark, f"{data_dir}/odd"), AS_OF)
    # Once for the rows and once for the rejects.
    assert told._jdf.queryExecution().sparkPlan().toString().count("FileScan csv") == 2 * 10


def test_surplus_rows_differ(spark):
    written = spark.createDataFrame([(1, "a"), (1, "a"), (2, None), (3, "c")], "id long, name string")
    loaded = spark.createDataFrame([(1, "a"), (2, None), (3, ""), (3, "")], "id long, name string")
    assert tuple(seed._compared(written, loaded).first()) == (4, 4, 4)
    assert tuple(seed._compared(written.limit(0), loaded.limit(0)).first()) == (0, 0, 0)
