"""What one task or the driver holds must not grow with the tables."""

from __future__ import annotations

import re
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from marketspark.functions import tasks
from marketspark.llm.source_mix import mix_sources
from marketspark.operators import baskets, buyers, reports
from marketspark.operators.changes.replay import _known
from marketspark.plans.snapshot import rebuild_snapshot
from marketspark.schema import STATE_TABLES, TABLES
from marketspark.sources.scratch import Scratch
from marketspark.sources.tables import Marketplace


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_mix_sends_no_blocks_to_the_driver(spark):
    docs = spark.createDataFrame([(i, "web", "some words " * 50) for i in range(20)], "doc_id long, source string, text string")
    mixture = mix_sources(docs)
    for df in (mixture.taken(), mixture.blocks()):
        joins = [line for line in _plan(df).splitlines() if "Join [" in line and "block" in line]
        assert joins and all("SortMergeJoin" in line for line in joins)


def test_lines_with_orders_lose_only_repeats(spark):
    # A line without id is one line too, however often it comes; one without order has no order to meet.
    lines = [(1, 10), (1, 10), (2, 10), (None, 10), (None, 10), (1, 11), (3, None), (None, 11), (4, 12)]
    orders = spark.createDataFrame([(10, 7), (11, 8)], "order_id long, user_id long")
    m = Marketplace.of(spark, order_lines=spark.createDataFrame([(*line, 5) for line in lines], "id long, order_id long, quantity int"))
    found = m.lines_with(orders, "quantity")
    assert found.columns == m.lines_of(orders, "quantity").columns == ["order_id", "id", "quantity", "user_id"]
    assert Counter(map(tuple, found.collect())) == Counter(map(tuple, m.lines_of(orders, "quantity").collect()))
    assert found.count() == 5
    assert "HashAggregate" not in _plan(found)


def test_requests_without_an_id_spread_over_tasks(spark):
    usual = {k: spark.conf.get(k) for k in ("spark.sql.autoBroadcastJoinThreshold", "spark.sql.adaptive.enabled")}
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        asks = spark.range(4000).select(F.col("id").alias("seq"), F.expr("IF(id % 100 = 0, id, NULL)").alias("actor_id"))
        told = _known(asks, "actor_id", spark.range(0, 4000, 200).toDF("id"), {"actor": F.lit(True)})
        told = told.withColumn("task", F.spark_partition_id()).collect()
    finally:
        for key, value in usual.items():
            spark.conf.set(key, value)
    assert len(told) == 4000 and sum(r["actor"] is True for r in told) == 20
    assert max(Counter(r["task"] for r in told).values()) < 1000


def test_whole_rows_are_shuffled_once_to_judge_them(spark, tmp_path, monkeypatch):
    # Made-up rows: two categories share a name, and one product names the category that loses.
    rows = {t.name: [] for t in STATE_TABLES}
    rows["categories"] = [(1, "Toys"), (2, "Toys"), (3, "Books"), (3, "Books")]
    blank = dict.fromkeys(TABLES["products"].columns)
    for i, category in enumerate((1, 2, 3, None)):
        product = blank | {"id": i, "name": f"p{i}", "price": Decimal(1), "available": True, "category_id": category}
        rows["products"].append(tuple(product.values()))
    tables = {t.name: spark.createDataFrame(rows[t.name], t.schema) for t in STATE_TABLES}
    plans, keep = {}, Scratch.keep
    monkeypatch.setattr(Scratch, "keep", lambda self, df, name: (plans.update({name: _plan(df)}), keep(self, df, name))[1])
    _, summary = rebuild_snapshot(spark, None, str(tmp_path / "out"), tables)
    counts = {r["table_name"]: (r["rows_in"], r["rows_written"], r["rows_rejected"]) for r in summary.collect()}
    assert counts["categories"] == (4, 2, 1) and counts["products"] == (4, 3, 1)
    assert "Exchange hashpartitioning" not in plans["products"]


@pytest.fixture
def shop(spark):
    """Made-up orders: 400 lines in 200 orders of 10 buyers."""
    when = datetime(2025, 3, 1)
    rows = {
        "categories": [(1, "Toys")],
        "accounts": [(i, f"a{i}@example.com", "x", "A", "B", None, Decimal(0)) for i in range(10)],
        "products": [(i, f"p{i}", None, None, Decimal(2), True, 1, 0) for i in range(20)],
        "order_headers": [(i, i % 10, when, "paid", Decimal(4)) for i in range(200)],
        "order_lines": [(i, i // 2, i % 20, i % 3, 1, Decimal(2), "pending", None) for i in range(400)],
    }
    return Marketplace.of(spark, **{name: spark.createDataFrame(r, TABLES[name].schema) for name, r in rows.items()})


def _dealt(df) -> list[tuple[str, int]]:
    """Columns and number of tasks of each shuffle that has a set number of them."""
    found = re.findall(r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM", _plan(df))
    return [(re.sub(r"#\d+L?", "", columns), int(n)) for columns, n in found]


def test_history_sorts_get_more_tasks_for_more_lines(shop, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 10)
    sorts = buyers.purchase_history_sorts(shop)
    assert _dealt(sorts) == [("user_id", 40)]
    assert sorts.count() == 400


def test_recommendations_get_more_tasks_for_more_purchases(shop, monkeypatch):
    monkeypatch.setattr(tasks, "TASK_ROWS", 10)
    found = _dealt(baskets.recommended_products(shop))
    assert [columns for columns, _ in found] == ["user_id, id"] and found[0][1] > 8


def test_a_sales_report_shuffles_lines_by_buyer_once(shop):
    report = reports.sales_report(shop)
    assert len(re.findall(r"Exchange hashpartitioning\([^)]*user_id", _plan(report))) == 1
    total = report.where("month IS NULL AND category IS NULL AND seller_id IS NULL").collect()
    assert [(r["orders"], r["buyers"], r["units"], r["revenue"]) for r in total] == [(200, 10, 400, Decimal(800))]
