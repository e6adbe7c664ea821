"""Judge checkout requests alone, each against one snapshot: balance, stock and price.

Requests that compete for stock are settled in ``operators/settlement.py``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.functions.money import coupon_discount, floored_total, wide
from marketspark.operators.carts import cart_value
from marketspark.schema import MONEY
from marketspark.sources.tables import Marketplace


def _balances(m: Marketplace) -> DataFrame:
    return m.accounts.select(F.col("id").alias("uid"), F.coalesce("balance", F.lit(0)).cast(MONEY).alias("balance"))


def checkout_precheck(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """seq, uid, estimate (whole cart, saved lines too), balance, reason."""
    value = cart_value(m, include_saved=True)
    rows = reqs.select("seq", "uid").join(value, "uid", "left").join(_balances(m), "uid", "left")
    estimate = wide(F.coalesce("value", F.lit(0)))
    balance = F.coalesce("balance", F.lit(0)).cast(MONEY)
    reason = (
        F.when(F.coalesce("n_lines", F.lit(0)) == 0, F.lit("empty_cart"))
        .when(balance < estimate, F.lit("insufficient_balance"))
    )
    return rows.select("seq", "uid", estimate.alias("estimate"), balance.alias("balance"), reason.alias("reason"))


def _request_lines(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """(seq, line_id, product_id, own seller, quantity, list price) for every
    cart line of known products of each request's buyer."""
    products = m.products.select(F.col("id").alias("product_id"), F.col("price").alias("_list"))
    items = m.cart_items.select(
        "uid", F.col("id").alias("line_id"), F.col("pid").alias("product_id"), F.col("seller_id").alias("_own"),
        "quantity",
    )
    return reqs.select("seq", "uid").join(items, "uid").join(products, "product_id")


def _pick_single(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """(seq, line_id, seller, price) of lines that share their product with no other line of the request.

    Most take their own seller's offer, by one join; only the others look at all offers of the product.
    """
    own = stock.withColumnRenamed("_seller", "_own")
    tried = lines.join(own, ["product_id", "_own"], "left")
    covered = F.coalesce(F.col("_stock") >= F.col("quantity"), F.lit(False))
    first = F.min(F.struct("_seller", "_offer_price"))
    others = tried.where(~covered).select("seq", "line_id", "product_id", "quantity").join(stock, "product_id")
    others = others.where("_stock >= quantity").groupBy("seq", "line_id").agg(first.alias("_first"))
    return tried.where(covered).select("seq", "line_id", F.col("_own").alias("_chosen"), "_offer_price").unionByName(
        others.select("seq", "line_id", F.col("_first._seller").alias("_chosen"), "_first._offer_price")
    )


def _pick_repeated(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """As `_pick_single`, for lines of one product in one request: each sees what the ones before it left."""
    offers = stock.join(lines.select("product_id").distinct(), "product_id", "left_semi").groupBy("product_id").agg(
        F.map_from_entries(F.collect_list(F.struct("_seller", "_stock"))).alias("_stock"),
        F.map_from_entries(F.collect_list(F.struct("_seller", "_offer_price"))).alias("_prices"),
    )
    groups = lines.groupBy("seq", "product_id").agg(
        F.sort_array(F.collect_list(F.struct("line_id", "_own", "quantity"))).alias("_lines")
    )
    groups = groups.join(offers, "product_id")

    def take(acc, line):
        stock, want = acc["stock"], line["quantity"]
        own_covers = F.coalesce(F.element_at(stock, line["_own"]) >= want, F.lit(False))
        others = F.filter(F.map_entries(stock), lambda e: e["value"] >= want)
        chosen = F.when(own_covers, line["_own"]).otherwise(F.array_min(others)["key"])
        left = F.transform_values(stock, lambda k, v: F.when(k == chosen, v - want).otherwise(v))
        pick = F.struct(line["line_id"].alias("line_id"), chosen.alias("seller_id"))
        return F.struct(left.alias("stock"), F.array_append(acc["picks"], pick).alias("picks"))

    nothing = F.array().cast("array<struct<line_id:bigint,seller_id:bigint>>")
    start = F.struct(F.col("_stock").alias("stock"), nothing.alias("picks"))
    picks = groups.select("seq", "_prices", F.explode(F.aggregate("_lines", start, take)["picks"]).alias("p"))
    return picks.where("p.seller_id IS NOT NULL").select(
        "seq", F.col("p.line_id").alias("line_id"), F.col("p.seller_id").alias("_chosen"),
        F.element_at("_prices", F.col("p.seller_id")).alias("_offer_price"),
    )


def allocate_stock(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """One row per (request, cart line): the seller and price each line takes.

    Lines are taken by line id; a line takes its own seller's offer if the
    remaining stock covers it, else the lowest seller id whose remaining stock
    does.  Lines are never split.  Only lines of the same product can compete.
    If any line finds no seller the whole request is 'insufficient_stock'.
    """
    lines = _request_lines(m, reqs)
    stock = m.inventory.select(
        "product_id", F.col("seller_id").alias("_seller"), F.col("quantity").alias("_stock"), F.col("seller_price").alias("_offer_price")
    )
    of_product = Window.partitionBy("seq", "product_id")
    counted = lines.withColumn("_n", F.count(F.lit(1)).over(of_product))
    picks = _pick_single(counted.where("_n = 1"), stock).unionByName(_pick_repeated(counted.where("_n > 1"), stock))
    rows = lines.join(picks, ["seq", "line_id"], "left")
    failed = rows.groupBy("seq").agg(F.max(F.col("_chosen").isNull()).alias("_failed"))
    rows = rows.join(failed, "seq")
    ok = ~F.col("_failed")
    return rows.select(
        "seq",
        "line_id",
        "product_id",
        F.when(ok, F.col("_chosen")).alias("seller_id"),
        "quantity",
        F.when(ok, F.coalesce("_offer_price", "_list")).cast(MONEY).alias("price"),
        F.when(~ok, F.lit("insufficient_stock")).alias("reason"),
    )


def price_orders(m: Marketplace, reqs: DataFrame, allocations: DataFrame) -> DataFrame:
    """Per fully allocated request: subtotal, discount, total, new balance, reason."""
    good = allocations.where(F.col("reason").isNull())
    sums = good.groupBy("seq").agg(wide(F.sum(F.col("price") * F.col("quantity"))).alias("subtotal"))
    rows = sums.join(reqs.select("seq", "uid", "coupon"), "seq").join(_balances(m), "uid", "left")
    rows = rows.withColumn("discount", coupon_discount("subtotal", "coupon")).withColumn(
        "total", floored_total("subtotal", "discount")
    )
    balance = F.coalesce("balance", F.lit(0))
    return rows.select(
        "seq", "subtotal", "discount", "total",
        wide(balance - F.col("total")).alias("new_balance"),
        F.when(balance < F.col("total"), F.lit("insufficient_balance_after_select")).alias("reason"),
    )
