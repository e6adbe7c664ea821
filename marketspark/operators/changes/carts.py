"""Bulk cart changes: additive adds and per-field updates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import parse_int
from marketspark.operators.catalog import default_seller
from marketspark.operators.changes.common import exists_in, first_failure, new_ids, refuse_overflow, requests, split
from marketspark.schema import TABLES
from marketspark.sources.tables import Marketplace

CART_COLUMNS = TABLES["cart_items"].columns


def _at_least_one(value) -> F.Column:
    """max(1, n) for a parsable integer n, else 1."""
    n = parse_int(value)
    return F.when(n.isNull(), F.lit(1)).otherwise(F.greatest(n, F.lit(1))).cast("int")


def judge_cart_adds(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """'cart_add' requests with their seller, quantity and reason to reject them."""
    defaults = default_seller(m).select(F.col("product_id").alias("_pid"), F.col("seller_id").alias("_default"))
    r = reqs.join(defaults, reqs.product_id == defaults._pid, "left").drop("_pid")
    r = r.withColumn("_seller", F.coalesce("seller_id", "_default")).withColumn("_qty", _at_least_one("value"))
    r = exists_in(r, "actor_id", m.accounts, flag="_user_ok")
    r = exists_in(r, "product_id", m.products, flag="_product_ok")
    r = exists_in(r, "_seller", m.accounts, flag="_seller_ok")
    return r.withColumn(
        "reason",
        first_failure(
            (~F.col("_user_ok"), "unknown_user"),
            (~F.col("_product_ok"), "unknown_product"),
            (F.col("_seller").isNull(), "no_seller_with_stock"),
            (~F.col("_seller_ok"), "unknown_seller"),
        ),
    )


def add_to_cart(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'cart_add' requests: (new cart_items, rejects).

    Quantities add up per (buyer, product, seller).  A request without a
    seller takes the product's default seller (lowest seller id with stock).
    Existing lines keep their saved flag and time; new lines start unsaved at
    the time of their first request.
    """
    reqs = requests(m, "cart_add") if reqs is None else reqs
    accepted, rejects = split(judge_cart_adds(m, reqs))
    key = ["uid", "pid", "seller_id"]
    accepted = accepted.select("seq", "op", "ts", "_qty", *[F.col(c).alias(k) for c, k in zip(("actor_id", "product_id", "_seller"), key)])
    accepted, overflows = refuse_overflow(accepted, key, m.cart_items)
    rejects = rejects.unionByName(overflows)
    adds = accepted.groupBy(*key).agg(F.sum("_qty").alias("_add"), F.min_by("ts", "seq").alias("_first_ts"), F.min("seq").alias("seq"))
    merged = m.cart_items.join(adds, key, "full_outer")
    existing = merged.where(F.col("id").isNotNull()).select(
        "id", *key,
        (F.col("quantity") + F.coalesce("_add", F.lit(0))).cast("int").alias("quantity"),
        "saved", "time_added",
    )
    created = merged.where(F.col("id").isNull()).select(
        *key, "seq", F.col("_add").cast("int").alias("quantity"), F.lit(False).alias("saved"),
        F.col("_first_ts").alias("time_added"),
    )
    created = new_ids(m.cart_items, "id", created).select(*CART_COLUMNS)
    return existing.select(*CART_COLUMNS).unionByName(created), rejects


def judge_cart_updates(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """'cart_update' requests with the reason to reject them."""
    r = reqs.select(
        "seq", "op", "mode", "value",
        F.col("actor_id").alias("uid"), F.col("product_id").alias("pid"), "seller_id",
    )
    return r.withColumn(
        "reason",
        first_failure(
            (~F.col("mode").isin("quantity", "saved") | F.col("mode").isNull(), "unknown_mode"),
            (F.col("uid").isNull() | F.col("pid").isNull() | F.col("seller_id").isNull(), "missing_key"),
        ),
    ).withColumns({"_qty": _at_least_one("value"), "_saved": ~F.coalesce(F.col("value").isin("false", ""), F.lit(False))})


def update_cart(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'cart_update' requests: (new cart_items, rejects).

    Mode 'quantity' sets max(1, n); mode 'saved' sets false for 'false' or '',
    true otherwise.  Per line and field the highest seq wins; requests for
    missing lines or with other modes change nothing.
    """
    reqs = requests(m, "cart_update") if reqs is None else reqs
    accepted, rejects = split(judge_cart_updates(m, reqs))
    key = ["uid", "pid", "seller_id"]
    is_qty = F.col("mode") == "quantity"
    latest = accepted.groupBy(*key).agg(
        F.max_by(F.when(is_qty, F.col("_qty")), F.when(is_qty, F.col("seq"))).alias("_qty"),
        F.max_by(F.when(~is_qty, F.col("_saved")), F.when(~is_qty, F.col("seq"))).alias("_saved"),
    )
    out = m.cart_items.join(latest, key, "left").select(
        "id", *key,
        F.coalesce("_qty", "quantity").cast("int").alias("quantity"),
        F.coalesce("_saved", "saved").alias("saved"),
        "time_added",
    )
    return out.select(*CART_COLUMNS), rejects
