"""Running totals of large groups.

A window puts each group in one task.  Here the rows of a group are cut into
parts along their order; each part is summed on its own and shifted by the
total of the parts before it, so a hot key spreads over many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Rows that one part of a group holds on average, at most.
PART_ROWS = 1_000_000


@dataclass(frozen=True)
class Parts:
    """Equal ranges of a whole-number order column."""

    low: int
    high: int
    count: int

    @classmethod
    def of(cls, df: DataFrame, order: str, rows: int) -> "Parts":
        """Ranges of ``order`` in ``df``, enough of them for tables of so many rows."""
        low, high = df.agg(F.min(order), F.max(order)).first()
        return cls(low or 0, high or 0, 1 + rows // PART_ROWS)

    def number(self, order: str) -> Column:
        width = (self.high - self.low) // self.count + 1
        return F.floor((F.col(order) - self.low) / width)


def running_sum(df: DataFrame, keys: list[str], order: str, value: str, name: str, parts: Parts) -> DataFrame:
    """Add ``name``: the sum of ``value`` in each group of ``keys`` up to and including the row's ``order``."""
    cut = df.withColumn("_part", parts.number(order))
    totals = cut.groupBy(*keys, "_part").agg(F.sum(value).alias("_total"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = totals.withColumn("_shift", F.sum("_total").over(earlier)).drop("_total")
    inside = Window.partitionBy(*keys, "_part").orderBy(order)
    summed = cut.withColumn(name, F.sum(value).over(inside)).join(shifts, [*keys, "_part"])
    return summed.withColumn(name, F.col(name) + F.coalesce("_shift", F.lit(0))).drop("_part", "_shift")
