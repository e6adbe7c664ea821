"""A change batch copies only the tables it changes; the rest are referenced."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from marketspark import Marketplace
from marketspark.plans.changes import write_change_batch
from marketspark.plans.orders import write_checkouts
from marketspark.sources.sinks import manifest_paths


def test_untouched_tables_are_referenced(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    m = Marketplace.load(spark, source)
    carts_only = m.change_requests.where(F.col("op").isin("cart_add", "cart_update"))
    folder, written = write_change_batch(spark, m, carts_only)
    paths = manifest_paths(spark, folder)
    assert paths["order_lines"] == [f"{source}/order_lines.parquet"]
    assert paths["accounts"] == [f"{source}/accounts.parquet"]
    assert paths["cart_items"] == [f"{folder}/cart_items.parquet"]
    nxt = Marketplace.load(spark, folder)
    for name in ["order_lines", "accounts", "products"]:
        assert Counter(nxt.table(name).collect()) == Counter(m.table(name).collect()), name
    assert nxt.cart_items.count() >= m.cart_items.count()
    outcomes = written["outcomes"]
    assert outcomes.count() == carts_only.select("seq").distinct().count()


def test_checkout_adds_orders_without_writing_old_ones_again(spark, data_dir):
    source = f"{data_dir}/sf0.001"
    m = Marketplace.load(spark, source)
    folder, written = write_checkouts(spark, m)
    paths = manifest_paths(spark, folder)
    for name in ("order_headers", "order_lines"):
        assert paths[name] == [f"{source}/{name}.parquet", f"{folder}/{name}-added.parquet"]
    accepted = written["outcomes"].where("status = 'accepted'")
    after = Marketplace.load(spark, folder)
    assert after.order_headers.count() == m.order_headers.count() + accepted.count()
    assert after.order_headers.join(accepted, F.col("id") == F.col("order_id")).count() == accepted.count()
    assert after.order_lines.count() == m.order_lines.count() + accepted.selectExpr("explode(lines)").count()
