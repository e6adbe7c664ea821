"""Restock alerts: offers whose stock is below their recent sales."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.sources.tables import Marketplace


def low_stock_offers(m: Marketplace, as_of: datetime, days: int = 30) -> DataFrame:
    """Offers holding less stock than the units they sold since midnight of
    ``as_of - days`` and before ``as_of`` (distinct lines of existing orders, any status).

    days_of_cover is stock divided by the average units sold per day over
    those ``days``.
    """
    start = datetime.combine((as_of - timedelta(days=days)).date(), datetime.min.time())
    orders = m.order_headers.where((F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(as_of)))
    orders = orders.select(F.col("id").alias("order_id"))
    sold = (
        m.lines_of(orders, "seller_id", "product_id", "quantity")
        .groupBy("seller_id", "product_id")
        .agg(F.sum("quantity").cast("long").alias("sold_recent"))
    )
    return (
        m.inventory.select("seller_id", "product_id", "quantity")
        .join(sold, ["seller_id", "product_id"])
        .where(F.col("quantity") < F.col("sold_recent"))
        .withColumn(
            "days_of_cover", F.try_divide(F.col("quantity").cast("double") * days, F.col("sold_recent"))
        )
    )
