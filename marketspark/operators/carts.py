"""Carts and wishlists: cart pricing, totals with the coupon, candidate sellers, stock cover.

A cart line is priced at its chosen seller's offer price, else the list
price; stock is ignored until checkout.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.money import coupon_discount, floored_total, wide
from marketspark.functions.ranking import number_rows
from marketspark.schema import MONEY
from marketspark.sources.tables import Marketplace


def cart_lines(m: Marketplace, saved: bool | None = None, kept: tuple[str, ...] = ()) -> DataFrame:
    """Cart lines of known products at the chosen seller's price, else list price.

    ``saved`` True/False keeps saved-for-later or active lines only; ``kept``
    names further columns of the cart to pass on.
    """
    items = m.cart_items if saved is None else m.cart_items.where(F.col("saved") == F.lit(saved))
    products = m.products.select(F.col("id").alias("pid"), "name", F.col("price").alias("_list"), "image_url")
    offers = m.inventory.select(F.col("product_id").alias("pid"), "seller_id", "seller_price")
    return (
        items.join(products, "pid")
        .join(offers, ["pid", "seller_id"], "left")
        .select(
            "id", "uid", "pid", "seller_id", "name",
            F.coalesce("seller_price", "_list").cast(MONEY).alias("price"),
            "quantity", "saved", "image_url", *kept,
        )
    )


def cart_value(m: Marketplace, include_saved: bool) -> DataFrame:
    """uid, value: sum of price x quantity over the buyer's priced cart lines."""
    lines = cart_lines(m, saved=None if include_saved else False)
    return lines.groupBy("uid").agg(
        wide(F.sum(F.col("price") * F.col("quantity"))).alias("value"), F.count(F.lit(1)).alias("n_lines")
    )


def cart_totals(m: Marketplace, requests: DataFrame) -> DataFrame:
    """For each request (seq, uid, coupon): active-cart subtotal, discount, total."""
    value = cart_value(m, include_saved=False)
    rows = requests.select("seq", "uid", "coupon").join(value, "uid", "left")
    subtotal = wide(F.coalesce("value", F.lit(0)))
    return rows.select("seq", "uid", subtotal.alias("subtotal"), "coupon").select(
        "seq",
        "uid",
        "subtotal",
        coupon_discount("subtotal", "coupon").alias("discount"),
    ).withColumn("total", floored_total("subtotal", "discount"))


def candidate_sellers(m: Marketplace) -> DataFrame:
    """Every (cart line, offer) where the offer covers the line's whole quantity, by seller id."""
    demand = m.cart_items.where(F.col("quantity") > 0).select(
        F.col("id").alias("line_id"), F.col("pid").alias("product_id"), F.col("quantity").alias("_want")
    )
    lists = m.products.select(F.col("id").alias("product_id"), F.col("price").alias("_list"))
    offers = m.inventory.select("product_id", "seller_id", F.col("quantity").alias("_stock"), "seller_price")
    pairs = demand.join(offers, (demand.product_id == offers.product_id) & (offers._stock >= demand._want)).drop(
        offers.product_id
    )
    priced = pairs.join(lists, "product_id", "left").withColumn(
        "price", F.coalesce("seller_price", "_list").cast(MONEY)
    )
    return number_rows(priced, ["line_id"], [F.col("seller_id").asc()], name="rank").select(
        "line_id", "seller_id", "price", F.col("rank").cast("int")
    )


def wishlist(m: Marketplace, ids: DataFrame | None = None) -> DataFrame:
    """Wishes of known products with list price, newest first per buyer; ``ids`` looks up wishes by id."""
    wishes = m.wishes if ids is None else m.wishes.join(ids.select("id"), "id", "left_semi")
    products = m.products.select(F.col("id").alias("pid"), "name", "price", "image_url")
    rows = wishes.join(products, "pid").select("id", "uid", "pid", "time_added", "name", "price", "image_url")
    return number_rows(rows, ["uid"], [F.col("time_added").desc(), F.col("id").asc()], bounded_by=m.wishes).withColumn(
        "position", F.col("position").cast("int")
    )


def cart_stock_shortfall(m: Marketplace) -> DataFrame:
    """Per cart line: own offer stock, whether it covers the line, whether any offer does, total stock."""
    per_product = m.inventory.groupBy(F.col("product_id").alias("pid")).agg(
        F.max("quantity").alias("_max"), F.sum("quantity").alias("_sum")
    )
    own = m.inventory.select(F.col("product_id").alias("pid"), "seller_id", F.col("quantity").alias("own_stock"))
    rows = m.cart_items.join(own, ["pid", "seller_id"], "left").join(per_product, "pid", "left")
    return rows.select(
        "id", "uid", "pid", "seller_id", "quantity", "own_stock",
        F.coalesce(F.col("own_stock") >= F.col("quantity"), F.lit(False)).alias("own_covers"),
        F.coalesce(F.col("_max") >= F.col("quantity"), F.lit(False)).alias("any_covers"),
        F.coalesce("_sum", F.lit(0)).cast("long").alias("total_stock"),
    )


def abandoned_carts(m: Marketplace, as_of: datetime, age: timedelta = timedelta(days=7)) -> DataFrame:
    """Accounts with active cart lines older than ``age`` and no order since they were added.

    Whether an order came after a line depends on the buyer's latest one alone.
    """
    active = cart_lines(m, saved=False, kept=("time_added",))
    latest = m.order_headers.groupBy(F.col("user_id").alias("uid")).agg(F.max("order_date").alias("_latest"))
    since = F.coalesce(F.col("_latest") >= F.col("time_added"), F.lit(False))
    left = F.coalesce(F.col("time_added") < F.lit(as_of - age), F.lit(False)) & ~since
    carts = active.join(latest, "uid", "left").groupBy("uid").agg(
        F.count_if(left).alias("abandoned_lines"),
        F.min(F.when(left, F.col("time_added"))).alias("abandoned_since"),
        wide(F.sum(F.col("price") * F.col("quantity"))).alias("cart_value"),
    )
    buyers = m.accounts.select(F.col("id").alias("uid"), "email", "firstname")
    return carts.where("abandoned_lines > 0").join(buyers, "uid").select(
        "uid", "email", "firstname", "abandoned_lines", "abandoned_since", "cart_value"
    )
