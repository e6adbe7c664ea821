"""Seller analytics: inventory, order queue, dashboards and creator statistics.

Sales figures credit the seller named on the line; creator statistics credit
the account that created the product.  Both exist on purpose.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.money import line_value, wide
from marketspark.functions.ranking import number_rows, top_k
from marketspark.functions.text import full_name
from marketspark.schema import MONEY
from marketspark.sources.tables import Marketplace

NO_ADDRESS = "No address provided"


def seller_inventory(m: Marketplace) -> DataFrame:
    """Each seller's offers of known products, by product id."""
    products = m.products.select(
        F.col("id").alias("product_id"), "name", F.col("price").alias("base_price"), "available"
    )
    rows = m.inventory.join(products, "product_id").select(
        "seller_id",
        "product_id",
        "name",
        "base_price",
        "seller_price",
        F.coalesce("seller_price", "base_price").cast(MONEY).alias("display_price"),
        "quantity",
        F.coalesce("available", F.lit(False)).alias("available"),
    )
    return number_rows(rows, ["seller_id"], [F.col("product_id").asc()], bounded_by=m.inventory).withColumn(
        "position", F.col("position").cast("int")
    )


def seller_order_queue(m: Marketplace, status: str = "all") -> DataFrame:
    """Per seller and live order: buyer contact and the seller's fulfilment state.

    Cancelled orders and orders without a status are left out.  Filter
    'pending' also returns partly fulfilled orders; 'fulfilled' only complete
    ones.
    """
    per_order = m.lines.groupBy("seller_id", "order_id").agg(
        F.count(F.lit(1)).alias("item_count"),
        F.count_if(F.col("fulfillment_status") == "fulfilled").alias("_done"),
    )
    state = (
        F.when(F.col("_done") == F.col("item_count"), F.lit("fulfilled"))
        .when(F.col("_done") == 0, F.lit("pending"))
        .otherwise(F.lit("partial"))
    )
    orders = m.order_headers.where(F.col("status").isNotNull() & (F.col("status") != "cancelled")).select(
        F.col("id").alias("order_id"), "user_id", "order_date", "total_amount"
    )
    buyers = m.accounts.select(
        F.col("id").alias("user_id"),
        full_name().alias("buyer_name"),
        F.col("email").alias("buyer_email"),
        F.coalesce("address", F.lit(NO_ADDRESS)).alias("buyer_address"),
    )
    rows = per_order.join(orders, "order_id").join(buyers, "user_id").withColumn("status", state)
    if status == "pending":
        rows = rows.where(F.col("status") != "fulfilled")
    elif status == "fulfilled":
        rows = rows.where(F.col("status") == "fulfilled")
    ranked = number_rows(rows, ["seller_id"], [F.col("order_date").desc(), F.col("order_id").asc()],
                         bounded_by=m.table("order_lines"))
    return ranked.select(
        "seller_id",
        "order_id",
        "order_date",
        "total_amount",
        "buyer_name",
        "buyer_email",
        "buyer_address",
        F.col("item_count").cast("long"),
        "status",
        F.col("position").cast("int"),
    )


def seller_order_lines(m: Marketplace) -> DataFrame:
    """Each seller's own lines of known products per order, by line id."""
    products = m.products.select(F.col("id").alias("product_id"), "name")
    rows = m.lines.join(products, "product_id").select(
        "seller_id",
        "order_id",
        "id",
        "product_id",
        "name",
        "quantity",
        "price",
        line_value().alias("line_total"),
        "fulfillment_status",
        "fulfilled_date",
    )
    return number_rows(rows, ["seller_id", "order_id"], [F.col("id").asc()], hot_rows=0).withColumn(
        "position", F.col("position").cast("int")
    )


def seller_top_products(m: Marketplace, k: int = 10) -> DataFrame:
    """Each seller's k best products by units, with distinct orders and revenue."""
    per_product = m.lines.groupBy("seller_id", "product_id").agg(
        F.sum("quantity").cast("long").alias("total_sold"),
        F.countDistinct("order_id").alias("order_count"),
        wide(F.sum(F.col("quantity") * F.col("price"))).alias("revenue"),
    )
    named = per_product.join(m.products.select(F.col("id").alias("product_id"), "name"), "product_id")
    best = top_k(named, ["seller_id"], [F.col("total_sold").desc(), F.col("product_id").asc()], k, name="rank")
    return best.select(
        "seller_id", F.col("rank").cast("int"), "product_id", "name", "total_sold", "order_count", "revenue"
    )


def seller_sales_timeline(m: Marketplace, as_of: datetime, days: int = 30) -> DataFrame:
    """Daily distinct orders, units and revenue per seller from midnight of
    ``as_of - days`` on, with no upper bound."""
    start = datetime.combine((as_of - timedelta(days=days)).date(), datetime.min.time())
    orders = m.order_headers.where(F.col("order_date") >= F.lit(start)).select(
        F.col("id").alias("order_id"), F.to_date("order_date").alias("date")
    )
    return daily_sales(order_sales(m.lines_of(orders, "seller_id", "quantity", "price")))


def order_sales(lines: DataFrame) -> DataFrame:
    """What each seller sold in each order: seller_id, date, order_id, items_sold, revenue."""
    return lines.groupBy("seller_id", "date", "order_id").agg(
        F.sum("quantity").cast("long").alias("items_sold"),
        wide(F.sum(F.col("quantity") * F.col("price"))).alias("revenue"),
    )


def daily_sales(sales: DataFrame) -> DataFrame:
    """(seller_id, date): order_count, items_sold, revenue over ``order_sales``, which has each order once."""
    return sales.groupBy("seller_id", "date").agg(
        F.count(F.lit(1)).alias("order_count"),
        F.sum("items_sold").cast("long").alias("items_sold"),
        wide(F.sum("revenue")).alias("revenue"),
    )


def seller_fulfillment_breakdown(m: Marketplace) -> DataFrame:
    """Per seller and line status as stored: line count and value."""
    return m.lines.groupBy("seller_id", F.col("fulfillment_status").alias("status")).agg(
        F.count(F.lit(1)).alias("count"),
        wide(F.sum(F.col("quantity") * F.col("price"))).alias("value"),
    )


def seller_inventory_stats(m: Marketplace) -> DataFrame:
    """Per account: offers, total and mean stock, sold-out offers; zeros when none."""
    stats = m.inventory.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_products"),
        F.sum("quantity").alias("total_inventory"),
        F.avg("quantity").alias("avg_quantity"),
        F.count_if(F.col("quantity") == 0).alias("out_of_stock"),
    )
    zero = F.lit(0)
    return (
        m.accounts.select(F.col("id").alias("seller_id"))
        .join(stats, "seller_id", "left")
        .select(
            "seller_id",
            F.coalesce("total_products", zero).cast("long").alias("total_products"),
            F.coalesce("total_inventory", zero).cast("long").alias("total_inventory"),
            F.coalesce("avg_quantity", F.lit(0.0)).cast("double").alias("avg_quantity"),
            F.coalesce("out_of_stock", zero).cast("long").alias("out_of_stock"),
        )
    )


def creator_stats(m: Marketplace) -> DataFrame:
    """Per account: sales and ratings of the products it created.

    Orders, units and revenue count fulfilled lines of existing orders; the
    fulfilment rate is over all lines of those products; the mean rating is
    0.0 without reviews.
    """
    made = m.products.where(F.col("creator_id").isNotNull()).select(
        F.col("id").alias("product_id"), F.col("creator_id").alias("user_id")
    )
    product_count = made.groupBy("user_id").agg(F.count(F.lit(1)).alias("product_count"))
    lines = m.lines.select("order_id", "product_id", "quantity", "price", "fulfillment_status")
    fulfilled = F.col("fulfillment_status") == "fulfilled"
    # Per product first, then per creator: the line table is shuffled on product only.
    rate_per_product = lines.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("_all"), F.count_if(fulfilled).alias("_done")
    )
    rates = (
        rate_per_product.join(made, "product_id")
        .groupBy("user_id")
        .agg(F.sum("_all").alias("_all"), F.sum("_done").alias("_done"))
    )
    order_ids = m.order_headers.select(F.col("id").alias("order_id"))
    sales = (
        lines.where(fulfilled)
        .join(order_ids, "order_id", "left_semi")
        .join(made, "product_id")
        .groupBy("user_id")
        .agg(
            F.countDistinct("order_id").alias("order_count"),
            F.sum("quantity").alias("items_sold"),
            F.sum(F.col("price") * F.col("quantity")).alias("total_revenue"),
        )
    )
    reviews_per_product = m.product_reviews.groupBy("product_id").agg(
        F.sum("rating").alias("_sum"), F.count(F.lit(1)).alias("_n")
    )
    ratings = (
        reviews_per_product.join(made, "product_id")
        .groupBy("user_id")
        .agg(F.sum("_sum").alias("_sum"), F.sum("_n").alias("review_count"))
    )
    zero = F.lit(0)
    return (
        m.accounts.select(F.col("id").alias("user_id"))
        .join(product_count, "user_id", "left")
        .join(sales, "user_id", "left")
        .join(ratings, "user_id", "left")
        .join(rates, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("product_count", zero).cast("long").alias("product_count"),
            F.coalesce("order_count", zero).cast("long").alias("order_count"),
            F.coalesce("items_sold", zero).cast("long").alias("items_sold"),
            wide(F.coalesce("total_revenue", zero)).alias("total_revenue"),
            F.coalesce(F.try_divide(F.col("_sum").cast("double"), F.col("review_count")), F.lit(0.0)).alias(
                "avg_rating"
            ),
            F.coalesce("review_count", zero).cast("long").alias("review_count"),
            F.coalesce(
                F.try_divide(F.col("_done").cast("double"), F.col("_all")) * F.lit(100.0), F.lit(0.0)
            ).alias("fulfillment_rate"),
        )
    )
