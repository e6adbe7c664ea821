"""Check what orders recorded against what their lines add up to, while both arrive.

Headers and lines are one stream of facts about orders.  Each fact counts once, by
its id, and the running sums of an order hold whichever side has come, so neither
side waits for the other and none is ever too late.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.functions.money import COUPON_CODE, coupon_discount, line_value, wide
from marketspark.schema import MONEY
from marketspark.streaming.running import RunningAggregate, read_stream


def order_sums(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """order_id, headers, lines, line_value, total_amount over the distinct rows of both streams."""
    recorded = headers.select(
        F.lit(True).alias("_header"), "id", F.col("id").alias("order_id"), "total_amount",
        F.lit(0).cast("decimal(38,2)").alias("_value"),
    )
    sold = lines.select(
        F.lit(False).alias("_header"), "id", "order_id", F.lit(None).cast(MONEY).alias("total_amount"),
        line_value().alias("_value"),
    )
    facts = recorded.unionByName(sold).dropDuplicates(["_header", "id"])
    return facts.groupBy("order_id").agg(
        F.count_if("_header").alias("headers"),
        F.count_if(~F.col("_header")).alias("lines"),
        wide(F.sum("_value")).alias("line_value"),
        F.max("total_amount").alias("total_amount"),
    )


def judged(sums: DataFrame) -> DataFrame:
    """Whether each order's recorded total is the value of its lines, with or without the coupon."""
    reduced = F.col("line_value") - coupon_discount("line_value", F.lit(COUPON_CODE))
    result = (
        F.when(F.col("headers") == 0, "no_header")
        .when(F.col("lines") == 0, "no_lines")
        .when(F.col("total_amount") == F.col("line_value"), "equal")
        .when(F.col("total_amount") == reduced, "coupon")
        .otherwise("differs")
    )
    return sums.select("order_id", "lines", "line_value", "total_amount", result.alias("result"))


def run_order_reconciliation(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Take in all that has arrived since the last run of ``state``, and judge every order so far."""
    agg = RunningAggregate(spark, "order-reconciliation-stream", ["order_id"], state)
    agg.run(order_sums(read_stream(spark, folder, "order_headers"), read_stream(spark, folder, "order_lines")))
    return judged(agg.result())
