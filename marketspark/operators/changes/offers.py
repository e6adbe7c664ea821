"""Bulk offer changes: restocks, new listings and listing overwrites."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import parse_int, parse_money
from marketspark.operators.changes.common import exists_in, first_failure, refuse_overflow, requests, split
from marketspark.schema import TABLES
from marketspark.sources.tables import Marketplace

OFFER_COLUMNS = TABLES["inventory"].columns
KEY = ["seller_id", "product_id"]


def _offer_key(reqs: DataFrame) -> DataFrame:
    """The offer a request names is (actor, product)."""
    return reqs.drop("seller_id").withColumnRenamed("actor_id", "seller_id")


def judge_restocks(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """'restock' requests with quantity, price and the reason to reject them."""
    r = _offer_key(reqs).withColumn("_qty", parse_int("value")).withColumn("_price", parse_money("amount"))
    r = exists_in(r, "product_id", m.products, flag="_product_ok")
    r = exists_in(r, "seller_id", m.accounts, flag="_seller_ok")
    return r.withColumn(
        "reason",
        first_failure(
            (F.col("_qty").isNull() | (F.col("_qty") <= 0), "bad_quantity"),
            (F.col("amount").isNotNull() & (F.col("_price").isNull() | (F.col("_price") < 0)), "bad_price"),
            (~F.col("_product_ok"), "unknown_product"),
            (~F.col("_seller_ok"), "unknown_seller"),
        ),
    )


def restock(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'restock' requests: (new inventory, rejects).

    Quantities add up per offer, creating it at 0 with no price if missing; the
    latest given price (>= 0) replaces the offer's, no price keeps it.
    Unavailable products may be restocked.
    """
    reqs = requests(m, "restock") if reqs is None else reqs
    accepted, rejects = split(judge_restocks(m, reqs))
    accepted, overflows = refuse_overflow(accepted, KEY, m.inventory)
    rejects = rejects.unionByName(overflows)
    adds = accepted.groupBy(*KEY).agg(
        F.sum("_qty").alias("_add"),
        F.max_by("_price", F.when(F.col("_price").isNotNull(), F.col("seq"))).alias("_new_price"),
    )
    merged = m.inventory.join(adds, KEY, "full_outer").select(
        *KEY,
        (F.coalesce("quantity", F.lit(0)) + F.coalesce("_add", F.lit(0))).cast("int").alias("quantity"),
        F.coalesce("_new_price", "seller_price").alias("seller_price"),
    )
    return merged.select(*OFFER_COLUMNS), rejects


def judge_new_listings(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """'listing_add' requests with quantity, price and the reason to reject them."""
    qty = F.when(F.col("value").isNull(), F.lit(0)).otherwise(parse_int("value"))
    r = _offer_key(reqs).withColumn("_qty", qty).withColumn("_price", parse_money("amount"))
    products = m.products.select(F.col("id").alias("product_id"), F.col("available").alias("_available"),
                                 F.lit(True).alias("_product_ok"))
    r = r.join(products, "product_id", "left")
    held = m.inventory.select(*KEY, F.lit(True).alias("_held"))
    r = r.join(held, KEY, "left")
    bad_price = F.col("amount").isNotNull() & (F.col("_price").isNull() | (F.col("_price") < 0))
    return r.withColumn(
        "reason",
        first_failure(
            (F.col("_qty").isNull() | (F.col("_qty") < 0) | bad_price, "bad_value"),
            (F.col("_product_ok").isNull(), "unknown_product"),
            (~F.coalesce(F.col("_available"), F.lit(False)), "product_unavailable"),
            (F.col("_held").isNotNull(), "offer_exists"),
            # An offer needs a seller; the inventory key is never NULL.
            (F.col("seller_id").isNull(), "missing_seller"),
        ),
    )


def add_listings(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'listing_add' requests: (new inventory, rejects).

    Insert only.  Reasons, first that applies: bad quantity or price, unknown
    product, unavailable product, offer exists (also when created by an
    earlier request of the batch).
    """
    reqs = requests(m, "listing_add") if reqs is None else reqs
    passed, rejects = split(judge_new_listings(m, reqs))
    # Among requests for one new offer, the earliest creates it; the rest find it taken.
    first = passed.groupBy(*KEY).agg(F.min("seq").alias("_first"))
    passed = passed.join(first, KEY)
    winners = passed.where(F.col("seq") == F.col("_first"))
    rejects = rejects.unionByName(
        passed.where(F.col("seq") != F.col("_first")).select("seq", "op", F.lit("offer_exists").alias("reason"))
    )
    created = winners.select(*KEY, F.col("_qty").cast("int").alias("quantity"), F.col("_price").alias("seller_price"))
    return m.inventory.select(*OFFER_COLUMNS).unionByName(created), rejects


def judge_listing_updates(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """'listing_update' requests with quantity, price and the reason to reject them."""
    r = _offer_key(reqs).withColumn("_qty", parse_int("value")).withColumn("_price", parse_money("amount"))
    return r.withColumn(
        "reason",
        first_failure(
            (F.col("_qty").isNull() | (F.col("_qty") < 0), "bad_quantity"),
            (F.col("amount").isNotNull() & (F.col("_price").isNull() | (F.col("_price") < 0)), "bad_price"),
        ),
    )


def update_listings(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'listing_update' requests: (new inventory, rejects).

    Overwrites both quantity and price of existing offers (no price clears
    it); the latest request per offer wins; missing offers stay missing.
    """
    reqs = requests(m, "listing_update") if reqs is None else reqs
    accepted, rejects = split(judge_listing_updates(m, reqs))
    latest = accepted.groupBy(*KEY).agg(F.max_by(F.struct("_qty", "_price"), "seq").alias("_new"))
    out = m.inventory.join(latest, KEY, "left").select(
        *KEY,
        F.when(F.col("_new").isNotNull(), F.col("_new._qty")).otherwise(F.col("quantity")).cast("int")
        .alias("quantity"),
        F.when(F.col("_new").isNotNull(), F.col("_new._price")).otherwise(F.col("seller_price"))
        .alias("seller_price"),
    )
    return out.select(*OFFER_COLUMNS), rejects
