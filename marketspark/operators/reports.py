"""Management reports with every subtotal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.functions.money import wide
from marketspark.functions.tasks import deal
from marketspark.operators.buyers import UNCATEGORIZED
from marketspark.sources.tables import Marketplace

# Order lines that one task adds up.
TASK_LINES = 100_000


def _each_or_all(*columns: str) -> Column:
    """One struct for every choice of ``columns`` that are kept; the others are NULL, which means all."""
    choices = []
    for kept in range(2 ** len(columns)):
        fields = [F.when(F.lit(bool(kept >> i & 1)), F.col(c)).alias(c) for i, c in enumerate(columns)]
        choices.append(F.struct(*fields))
    return F.explode(F.array(*choices))


def sales_report(m: Marketplace) -> DataFrame:
    """Orders, buyers, units and revenue by month, category and seller, with every subtotal.

    Orders and buyers are counted without repeats, yet never as sets: an order
    has one month and one buyer, so rows shrink to one per order, then to one
    per buyer, and are counted there.  One task has all lines of a buyer.
    """
    categories = m.categories.select(F.col("id").alias("category_id"), F.col("name").alias("_name"))
    products = m.products.select(F.col("id").alias("product_id"), "category_id").join(categories, "category_id", "left")
    products = products.select("product_id", F.coalesce("_name", F.lit(UNCATEGORIZED)).alias("category"))
    orders = m.order_headers.select(
        F.col("id").alias("order_id"), "user_id", F.trunc("order_date", "month").alias("month")
    )
    lines = m.lines_with(orders, "product_id", "seller_id", "quantity", "price").join(products, "product_id")
    # Dealt by buyer once, lines need no further shuffle until buyers are counted.  Every line becomes up to
    # eight rows on the way, so a task gets few.
    lines = deal(lines, m.table("order_lines").count(), "user_id", per_task=TASK_LINES)
    units, revenue = F.sum("units").alias("units"), F.sum("revenue").alias("revenue")
    order = ["order_id", "user_id", "month"]
    per_order = lines.groupBy(*order, "category", "seller_id").agg(
        F.sum("quantity").alias("units"), wide(F.sum(F.col("price") * F.col("quantity"))).alias("revenue")
    )
    per_order = per_order.select(*order, "units", "revenue", _each_or_all("category", "seller_id").alias("_of"))
    per_order = per_order.select(*order, "_of.*", "units", "revenue")
    per_order = per_order.groupBy(*order, "category", "seller_id").agg(units, revenue)
    group = ["month", "category", "seller_id"]
    per_buyer = per_order.groupBy("user_id", *group).agg(F.count(F.lit(1)).alias("orders"), units, revenue)
    per_buyer = per_buyer.withColumn("_of", _each_or_all("month")).withColumn("month", F.col("_of.month"))
    per_buyer = per_buyer.groupBy("user_id", *group).agg(F.sum("orders").alias("orders"), units, revenue)
    return per_buyer.groupBy(*group).agg(
        F.sum("orders").alias("orders"),
        F.count(F.lit(1)).alias("buyers"),
        units,
        wide(F.sum("revenue")).alias("revenue"),
    )
