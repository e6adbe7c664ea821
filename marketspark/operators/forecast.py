"""How many units of each product the coming weeks will sell."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.sources.scratch import Scratch
from marketspark.sources.tables import Marketplace

PERIOD_DAYS = 28
# Periods that a forecast looks back on: two years, so that every season counts twice.
HISTORY = 26
# What a period counts for, against the one after it.
FADE = 0.97
# The level of the whole shop's sales is the mean of so many periods.
LEVEL = 3


def demand_forecast(m: Marketplace, as_of: date, past: int = 13) -> DataFrame:
    """Expected units of every product in the ``PERIOD_DAYS`` from ``as_of`` on, and in the ``past`` periods before.

    A product is expected to keep its share of all units sold, while the shop
    sells as much as lately.  Shares rest on ``HISTORY`` periods, recent ones
    counting more.  Each forecast uses only the periods before its own, so the
    past ones show how well the method does.  ``sold`` is NULL for the coming period.
    """
    periods = HISTORY + past
    start = as_of - timedelta(days=PERIOD_DAYS * periods)
    day = F.to_date("order_date")
    orders = m.order_headers.where((day >= F.lit(start)) & (day < F.lit(as_of))).select(
        F.col("id").alias("order_id"), F.floor(F.datediff(day, F.lit(start)) / PERIOD_DAYS).alias("_period")
    )
    units = [F.coalesce(F.sum(F.when(F.col("_period") == i, F.col("quantity"))), F.lit(0)) for i in range(periods)]
    lines = m.lines_with(orders, "product_id", "quantity")
    sales = Scratch(m.spark, "forecast").keep(lines.groupBy("product_id").agg(F.array(*units).alias("_sold")), "sales")
    shop = sales.agg(F.array(*[F.coalesce(F.sum(F.col("_sold")[i]), F.lit(0)) for i in range(periods)]).alias("_shop"))

    weights = F.array(*[F.lit(FADE ** (HISTORY - 1 - i)) for i in range(HISTORY)])

    def faded(history: str):
        seen = F.slice(history, F.col("_t") + 1, HISTORY)
        return F.aggregate(F.zip_with(seen, weights, lambda n, w: n * w), F.lit(0.0), lambda a, b: a + b)

    latest = F.slice("_shop", F.col("_t") + 1 + HISTORY - LEVEL, LEVEL)
    level = F.aggregate(latest, F.lit(0.0), lambda a, b: a + b) / LEVEL
    # The shop's totals are one row.
    rows = m.products.select(F.col("id").alias("product_id")).join(sales, "product_id", "left").crossJoin(F.broadcast(shop))
    rows = rows.withColumn("_sold", F.coalesce("_sold", F.array_repeat(F.lit(0).cast("long"), periods)))
    rows = rows.withColumn("_t", F.explode(F.sequence(F.lit(0), F.lit(past))))
    return rows.select(
        "product_id",
        F.date_add(F.lit(start), (F.col("_t") + HISTORY) * PERIOD_DAYS).alias("period_start"),
        F.get("_sold", F.col("_t") + HISTORY).alias("sold"),
        F.greatest(F.coalesce(F.try_divide(faded("_sold"), faded("_shop")) * level, F.lit(0.0)), F.lit(0.0)).alias("forecast"),
    )
