"""Streams: resuming after a stop neither loses nor double-counts input."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F

from marketspark import Marketplace
from marketspark.operators import catalog
from marketspark.streaming.aggregates import run_rating_stats, run_seller_sales, run_units_sold
from marketspark.streaming.changes import ChangeStream
from marketspark.streaming.reconciliation import run_order_reconciliation


def _arrivals(spark, data_dir, table, key):
    """Split a table into two arrival files; the second repeats part of the first."""
    src = tempfile.mkdtemp(prefix="arrivals-", dir="/tmp")
    rows = spark.read.parquet(f"{data_dir}/sf0.001/{table}.parquet")
    first = rows.where(F.col(key) % 2 == 0)
    second = rows.where(F.col(key) % 2 == 1).unionByName(first.where(F.col(key) % 3 == 0))
    target = os.path.join(src, f"{table}.parquet")
    return src, target, first, second


def test_units_sold_resumes_without_double_counting(spark, data_dir):
    src, target, first, second = _arrivals(spark, data_dir, "order_lines", "id")
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    first.coalesce(1).write.mode("append").parquet(target)
    run_units_sold(spark, src, state)
    second.coalesce(1).write.mode("append").parquet(target)
    got = {r["product_id"]: r["total_sold"] for r in run_units_sold(spark, src, state).collect()}
    lines = spark.read.parquet(f"{data_dir}/sf0.001/order_lines.parquet").dropDuplicates(["id"])
    want = {r["product_id"]: r["s"] for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("s")).collect()}
    assert got == want


def test_seller_sales_count_orders_once_across_stops(spark, data_dir):
    src, target, first, second = _arrivals(spark, data_dir, "order_lines", "id")
    heads = spark.read.parquet(f"{data_dir}/sf0.001/order_headers.parquet")
    heads.write.parquet(os.path.join(src, "order_headers.parquet"))
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    first.coalesce(1).write.mode("append").parquet(target)
    run_seller_sales(spark, src, state)
    second.coalesce(1).write.mode("append").parquet(target)
    got = {tuple(r) for r in run_seller_sales(spark, src, state).collect()}
    whole = {tuple(r) for r in run_seller_sales(spark, f"{data_dir}/sf0.001").collect()}
    assert got and got == whole


def test_orders_and_lines_match_whichever_side_comes_first(spark, data_dir):
    src, target, first, second = _arrivals(spark, data_dir, "order_lines", "id")
    _, _, early, late = _arrivals(spark, data_dir, "order_headers", "id")
    heads = os.path.join(src, "order_headers.parquet")
    state = tempfile.mkdtemp(prefix="state-", dir="/tmp")
    # Lines of late orders come before them, and some lines after their orders.
    first.coalesce(1).write.mode("append").parquet(target)
    early.coalesce(1).write.mode("append").parquet(heads)
    run_order_reconciliation(spark, src, state)
    late.coalesce(1).write.mode("append").parquet(heads)
    second.coalesce(1).write.mode("append").parquet(target)
    got = {tuple(r) for r in run_order_reconciliation(spark, src, state).collect()}
    whole = {tuple(r) for r in run_order_reconciliation(spark, f"{data_dir}/sf0.001").collect()}
    assert got == whole and len({r[0] for r in got}) == len(got)


def test_seller_sales_and_ratings_streams_match_batch(spark, data_dir):
    folder = f"{data_dir}/odd"
    m = Marketplace.load(spark, folder)
    sales = {(r["seller_id"], r["date"]): (r["order_count"], r["items_sold"], r["revenue"])
             for r in run_seller_sales(spark, folder).collect()}
    heads = m.order_headers.select(F.col("id").alias("order_id"), F.to_date("order_date").alias("date"))
    batch = m.lines.join(heads, "order_id").groupBy("seller_id", "date").agg(
        F.countDistinct("order_id").alias("o"), F.sum("quantity").alias("q"),
        F.sum(F.col("quantity") * F.col("price")).alias("v"))
    assert sales == {(r["seller_id"], r["date"]): (r["o"], r["q"], r["v"]) for r in batch.collect()}
    ratings = {r["product_id"]: (round(r["avg_rating"], 9), r["review_count"])
               for r in run_rating_stats(spark, folder).collect()}
    stats = catalog.product_rating_stats(m).where("review_count > 0")
    known = {r["product_id"]: (round(r["avg_rating"], 9), r["review_count"]) for r in stats.collect()}
    assert {k: v for k, v in ratings.items() if k in known} == known


def test_change_stream_applies_each_request_once(spark, data_dir):
    src, target, first, second = _arrivals(spark, data_dir, "change_requests", "seq")
    for t in ["accounts", "categories", "products", "inventory", "wishes", "cart_items", "order_headers",
              "order_lines", "product_reviews", "seller_reviews"]:
        spark.read.parquet(f"{data_dir}/sf0.001/{t}.parquet").write.parquet(os.path.join(src, f"{t}.parquet"))
    work = tempfile.mkdtemp(prefix="changes-", dir="/tmp")
    first.coalesce(1).write.mode("append").parquet(target)
    stream = ChangeStream(spark, src, work)
    stream.run()
    second.coalesce(1).write.mode("append").parquet(target)
    again = ChangeStream(spark, src, work)
    again.run()
    outcomes = again.outcomes().collect()
    seqs = [r["seq"] for r in outcomes]
    assert len(seqs) == len(set(seqs))
    everything = spark.read.parquet(f"{data_dir}/sf0.001/change_requests.parquet").select("seq").distinct()
    assert set(seqs) == {r["seq"] for r in everything.collect()}
    assert {r["batch_id"] for r in outcomes} == {0, 1}
