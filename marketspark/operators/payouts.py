"""Settlement: what sellers were credited at checkout against what they have fulfilled."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketspark.sources.tables import Marketplace

MONEY = "decimal(38,2)"


def seller_payouts(m: Marketplace) -> DataFrame:
    """Per seller and day: value credited, value fulfilled, and what is outstanding since the start.

    A line credits its seller on the day of its order, whatever the order's status, and counts as
    fulfilled on its fulfilment date.  Lines without an order are left out.  ``outstanding`` is below
    zero while lines are fulfilled before their order date.
    """
    orders = m.order_headers.select(F.col("id").alias("order_id"), "order_date")
    lines = m.lines_with(orders, "seller_id", "price", "quantity", "fulfillment_status", "fulfilled_date")
    lines = lines.withColumn("value", F.col("price") * F.col("quantity"))
    done = F.when(F.col("fulfillment_status") == "fulfilled", F.col("fulfilled_date"))
    nothing = F.lit(0).cast(MONEY)
    entries = F.array(
        F.struct(F.to_date("order_date").alias("day"), F.col("value").cast(MONEY).alias("credited"),
                 nothing.alias("fulfilled")),
        F.struct(F.to_date(done).alias("day"), nothing.alias("credited"), F.col("value").cast(MONEY).alias("fulfilled")),
    )
    daily = (
        lines.select("seller_id", F.inline(entries))
        .where("day IS NOT NULL")
        .groupBy("seller_id", "day")
        .agg(F.sum("credited").cast(MONEY).alias("credited"), F.sum("fulfilled").cast(MONEY).alias("fulfilled"))
    )
    # One row per seller and day is left here, so even the largest seller's window is short.
    so_far = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    balance = F.sum(F.col("credited") - F.col("fulfilled")).over(so_far).cast(MONEY)
    return daily.withColumn("outstanding", balance)
