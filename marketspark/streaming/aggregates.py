"""The shop's running aggregates: units sold, daily seller sales, product ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators.sellers import daily_sales, order_sales
from marketspark.sources.tables import read_table
from marketspark.streaming.running import RunningAggregate, read_stream


def units_sold_stream(lines: DataFrame) -> DataFrame:
    """product_id, total_sold over distinct streamed lines."""
    return (
        lines.dropDuplicates(["id"])
        .groupBy("product_id")
        .agg(F.sum("quantity").cast("long").alias("total_sold"))
    )


def seller_sales_stream(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """What each seller sold in each order, over distinct streamed lines of existing
    orders; ``orders`` is a static table.

    State holds one small row per seller and order, so that orders are counted
    without repeats and without a set that grows with a seller's day.
    """
    heads = orders.select(F.col("id").alias("order_id"), F.to_date("order_date").alias("date"))
    return order_sales(lines.dropDuplicates(["id"]).join(heads, "order_id"))


def rating_stats_stream(reviews: DataFrame) -> DataFrame:
    """product_id, avg_rating, review_count over distinct streamed reviews."""
    return (
        reviews.dropDuplicates(["review_id"])
        .groupBy("product_id")
        .agg(F.avg("rating").cast("double").alias("avg_rating"), F.count(F.lit(1)).alias("review_count"))
    )


def run_units_sold(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    agg = RunningAggregate(spark, "units-sold-stream", ["product_id"], state)
    agg.run(units_sold_stream(read_stream(spark, folder, "order_lines")))
    return agg.result().select("product_id", "total_sold")


def run_seller_sales(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    agg = RunningAggregate(spark, "seller-sales-stream", ["seller_id", "order_id"], state)
    lines = read_stream(spark, folder, "order_lines")
    agg.run(seller_sales_stream(lines, read_table(spark, folder, "order_headers")))
    return daily_sales(agg.result())


def run_rating_stats(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    agg = RunningAggregate(spark, "rating-stats-stream", ["product_id"], state)
    agg.run(rating_stats_stream(read_stream(spark, folder, "product_reviews")))
    return agg.result().select("product_id", "avg_rating", "review_count")
