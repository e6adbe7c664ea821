"""Scores that compare each buyer with all others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.money import wide
from marketspark.functions.ranking import values_at
from marketspark.sources.scratch import Scratch
from marketspark.sources.tables import Marketplace

SCORES = {"recency": "last_order", "frequency": "orders", "monetary": "spent"}


def buyer_segments(m: Marketplace, groups: int = 5) -> DataFrame:
    """Score every buyer from 1 to ``groups`` by latest order, number of orders and amount spent.

    A score is one more than the number of whole n-ths of all buyers who lie
    strictly below, so equal buyers score alike.  That many lie below exactly if
    the value exceeds the last one of those n-ths, so a few exact limits per
    score decide it, and no buyer has to be numbered.
    """
    buyers = m.order_headers.groupBy("user_id").agg(
        F.max("order_date").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        wide(F.coalesce(F.sum("total_amount"), F.lit(0))).alias("spent"),
    )
    buyers = Scratch(m.spark, "segments").keep(buyers, "buyers")
    n = buyers.count()
    ends = [-(-n * s // groups) for s in range(1, groups)]
    scores = []
    for name, column in SCORES.items():
        limits = values_at(buyers, column, ends)
        above = sum((F.when(F.col(column) > F.lit(v), 1).otherwise(0) for v in limits), F.lit(1))
        scores.append(above.cast("int").alias(name))
    return buyers.select("*", *scores)
