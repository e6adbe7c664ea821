"""Approximate per-seller statistics with bounded memory per group.

Distinct buyers use a theta sketch: it keeps the smallest hashes of the buyers, up to a fixed number, so
memory per seller is bounded however many buyers it has.  Sellers with fewer buyers than that get an exact
count, all others an estimate with a relative standard deviation of less than 1%.
Quantiles use Spark's percentile sketch, which returns values
that occur in the data with a rank error of at most n / accuracy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.money import line_value
from marketspark.schema import WIDE_MONEY
from marketspark.sources.tables import Marketplace

SKETCH_ENTRIES_LOG2 = 14
QUANTILE_ACCURACY = 10000


def approx_distinct_buyers(m: Marketplace) -> DataFrame:
    """seller_id, buyers_estimate over lines of existing orders."""
    pairs = m.table("order_lines").select("order_id", "seller_id").join(
        m.order_headers.select(F.col("id").alias("order_id"), "user_id"), "order_id"
    )
    sketch = F.theta_sketch_agg("user_id", SKETCH_ENTRIES_LOG2)
    return pairs.groupBy("seller_id").agg(F.theta_sketch_estimate(sketch).cast("double").alias("buyers_estimate"))


def approx_line_value_quantiles(m: Marketplace) -> DataFrame:
    """seller_id, p50, p90 of line value over distinct lines."""
    values = m.lines.select("seller_id", line_value("price", "quantity").alias("v"))
    q = values.groupBy("seller_id").agg(
        F.percentile_approx("v", [0.5, 0.9], QUANTILE_ACCURACY).alias("q")
    )
    return q.select(
        "seller_id", F.col("q")[0].cast(WIDE_MONEY).alias("p50"), F.col("q")[1].cast(WIDE_MONEY).alias("p90")
    )
