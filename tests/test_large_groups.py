"""Large baskets and large buyers give the same answers when they are split."""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import functions as F

from marketspark import Marketplace
from marketspark.functions import tasks
from marketspark.operators import baskets, buyers
from marketspark.plans.versions import _differing


def test_large_orders_are_paired_in_blocks(spark, data_dir):
    m = Marketplace.load(spark, f"{data_dir}/sf0.001")
    whole = Counter(baskets.bought_together(m).collect())
    assert whole and Counter(baskets.bought_together(m, block=2).collect()) == whole


def test_large_buyers_are_numbered_alike(spark, data_dir):
    m = Marketplace.load(spark, f"{data_dir}/sf0.001")
    whole = Counter(buyers.purchase_history_sorts(m).collect())
    assert whole and Counter(buyers.purchase_history_sorts(m, large=20).collect()) == whole


def test_history_follows_each_sort(spark, data_dir):
    m = Marketplace.load(spark, f"{data_dir}/sf0.001")
    places = {r.line_id: r for r in buyers.purchase_history_sorts(m).collect()}
    for sort in ("amount", "seller"):
        for descending in (False, True):
            name = f"{sort}_{'desc' if descending else 'asc'}"
            rows = buyers.purchase_history(m, sort=sort, descending=descending).select("line_id", "position").collect()
            assert rows and all(places[r.line_id][name] == r.position for r in rows)


def test_large_histories_get_more_tasks(spark, monkeypatch):
    m = Marketplace.of(
        spark,
        accounts=spark.range(600).selectExpr("id", "'Ann' AS firstname", "concat('B', id) AS lastname"),
        products=spark.range(50).selectExpr("id", "concat('p', id) AS name"),
        order_headers=spark.range(600).selectExpr(
            "id", "id AS user_id", "TIMESTAMP_NTZ'2025-01-01' AS order_date", "'active' AS status", "10.00BD AS total_amount"
        ),
        order_lines=spark.range(1200).selectExpr(
            "id", "id % 600 AS order_id", "id % 50 AS product_id", "if(id % 7 = 0, NULL, id % 9) AS seller_id",
            "1 AS quantity", "2.00BD AS price", "'pending' AS fulfillment_status", "TIMESTAMP_NTZ'2025-01-02' AS fulfilled_date",
        ),
    )
    whole = Counter(buyers.purchase_history(m).collect())
    monkeypatch.setattr(tasks, "TASK_ROWS", 100)
    history = buyers.purchase_history(m)
    assert len(whole) == 1200 and Counter(history.collect()) == whole
    used = history.select(F.spark_partition_id().alias("task"), "position").select("task").distinct().count()
    assert used > int(spark.conf.get("spark.sql.shuffle.partitions"))


def test_versions_of_large_tables_are_compared_in_more_tasks(spark, monkeypatch):
    folder = tempfile.mkdtemp(prefix="versions-", dir="/tmp")
    time = "TIMESTAMP_NTZ'2025-01-01' AS time_added"
    # 100 to 109 go, 1000 to 1019 come, and every hundredth of the others moves to another product.
    spark.range(100, 1000).selectExpr("id", "id AS uid", "1L AS pid", time).write.parquet(f"{folder}/old")
    new = spark.range(110, 1020).selectExpr("id", "id AS uid", "if(id % 100 = 0 AND id < 1000, 2L, 1L) AS pid", time)
    new.write.parquet(f"{folder}/new")
    monkeypatch.setattr(tasks, "TASK_ROWS", 100)
    told = _differing(spark, "wishes", [f"{folder}/old"], [f"{folder}/new"])
    assert tuple(told.first()) == (20, 10, 8)
    # 1,810 rows in both versions.
    shuffles = told._jdf.queryExecution().executedPlan().toString()
    assert shuffles.count(", 19), REPARTITION_BY_NUM") >= 2
