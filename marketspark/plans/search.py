"""Rated product search: the storefront's "good products matching a word" list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.ranking import number_rows
from marketspark.operators.catalog import effective_price, product_rating_stats, units_sold
from marketspark.sources.tables import Marketplace
from marketspark.functions.text import contains


def rated_search(m: Marketplace, word: str = "widget", min_rating: float = 3.0) -> DataFrame:
    """Available products whose name or description contains ``word`` (any
    case), with a mean rating of at least ``min_rating``, best sellers first,
    each at its catalog price."""
    hits = m.products.where(
        F.col("available")
        & (
            contains("name", word)
            | contains("description", word)
        )
    ).select("id", "name")
    rated = product_rating_stats(m).where(F.col("avg_rating") >= min_rating)
    rows = (
        hits.join(rated.withColumnRenamed("product_id", "id"), "id")
        .join(effective_price(m).withColumnRenamed("product_id", "id"), "id")
        .join(units_sold(m).withColumnRenamed("product_id", "id"), "id")
    )
    ranked = number_rows(rows, [], [F.col("total_sold").desc(), F.col("id").asc()])
    return ranked.select(
        "id", "name", "price", "total_sold", "avg_rating", F.col("position").cast("int")
    )
