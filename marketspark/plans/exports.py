"""Nested JSON exports: the catalog, product detail pages, seller dashboards and
public profiles.

A product's offers and reviews, and the reviews that a seller received, come in
parts of ``PART`` entries: each part is a record of its own with all other
fields, numbered from 1 out of ``parts``.  So no record outgrows a task,
however popular its subject, and every entry is exported once.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.operators import buyers, catalog, directory, reviews, sellers
from marketspark.session import new_output_dir
from marketspark.sources.sinks import write_json
from marketspark.sources.tables import Marketplace

PART = 100


def catalog_records(m: Marketplace) -> DataFrame:
    """product_catalog columns plus avg_rating and review_count."""
    stats = catalog.product_rating_stats(m).withColumnRenamed("product_id", "id")
    return catalog.product_catalog(m).join(stats, "id", "left").select(
        *catalog.CATALOG_COLUMNS, "avg_rating", F.coalesce("review_count", F.lit(0)).cast("long").alias("review_count")
    )


def export(spark: SparkSession, records: DataFrame, name: str) -> DataFrame:
    """Write records as JSON (NULL fields kept as null) and read them back."""
    folder = new_output_dir(spark, name)
    write_json(records, folder)
    return spark.read.schema(records.schema).json(folder)


def _in_parts(df: DataFrame, key: str, fields: list[Column | str], name: str) -> DataFrame:
    """(key, part, name): the entries of each key by ``position``, ``PART`` to a part."""
    parted = df.withColumn("part", (F.floor((F.col("position") - 1) / PART) + 1).cast("int"))
    entries = F.sort_array(F.collect_list(F.struct("position", F.struct(*fields).alias("entry"))))
    return parted.groupBy(key, "part").agg(entries.getField("entry").alias(name))


def _join_parts(head: DataFrame, key: str, lists: list[DataFrame]) -> DataFrame:
    """Each row of ``head`` once for every part that some list has, with [] where a list has ended."""
    numbers = head.select(key, F.lit(1).alias("part"))
    for entries in lists:
        numbers = numbers.unionByName(entries.select(key, "part"))
    last = numbers.groupBy(key).agg(F.max("part").alias("parts"))
    rows = head.join(last, key).withColumn("part", F.explode(F.sequence(F.lit(1), "parts")))
    for entries in lists:
        name = entries.columns[-1]
        empty = F.array().cast(entries.schema[name].dataType)
        rows = rows.join(entries, [key, "part"], "left").withColumn(name, F.coalesce(name, empty))
    return rows


def product_detail_records(m: Marketplace) -> DataFrame:
    """Per product and part: catalog fields, ratings, creator, offers by seller id and reviews newest first."""
    people = F.struct("id", "firstname", "lastname")
    creators = m.accounts.select(F.col("id").alias("creator_id"), people.alias("creator"))
    head = catalog_records(m).join(creators, "creator_id", "left")
    offers = catalog.product_offers(m).withColumnRenamed("product_id", "id")
    shown = F.col("display_price").alias("seller_price")
    offers = _in_parts(offers, "id", ["seller_id", "quantity", shown, "firstname", "lastname"], "offers")
    feed = reviews.product_reviews_feed(m).withColumnRenamed("product_id", "id")
    feed = _in_parts(feed, "id", ["user_id", "rating", "comment", "date_reviewed", "firstname", "lastname"], "reviews")
    return _join_parts(head, "id", [offers, feed]).select(
        "id", "part", "parts", *catalog.CATALOG_COLUMNS[1:], "avg_rating", "review_count", "creator", "offers", "reviews"
    )


def seller_dashboard_records(m: Marketplace, as_of: datetime, days: int = 30, k: int = 10) -> DataFrame:
    """Per seller (an account with offers or sold lines): top products,
    daily sales since ``as_of - days``, fulfilment breakdown and stock figures."""
    ids = m.inventory.select("seller_id").union(m.order_lines.select("seller_id")).distinct()
    ids = ids.join(m.accounts.select(F.col("id").alias("seller_id")), "seller_id", "left_semi")

    def listed(rows: DataFrame, order: Column, fields: list[Column | str], name: str) -> DataFrame:
        # At most k products, a row a day, and a few statuses per seller.
        entries = F.sort_array(F.collect_list(F.struct(order.alias("order"), F.struct(*fields).alias("entry"))))
        return rows.groupBy("seller_id").agg(entries.getField("entry").alias(name))

    sales = ["order_count", "revenue"]
    lists = [
        listed(sellers.seller_top_products(m, k), F.col("rank"),
               [F.col("product_id").alias("id"), "name", "total_sold", *sales], "top_products"),
        listed(sellers.seller_sales_timeline(m, as_of, days), F.col("date"),
               ["date", "order_count", "items_sold", "revenue"], "sales_timeline"),
        listed(sellers.seller_fulfillment_breakdown(m), F.struct(F.col("status").isNull(), "status"),
               ["status", "count", "value"], "fulfillment_stats"),
    ]
    stock = sellers.seller_inventory_stats(m).select(
        "seller_id", F.struct("total_products", "total_inventory", "avg_quantity", "out_of_stock").alias("inventory_stats")
    )
    rows = ids.join(stock, "seller_id", "left")
    for entries in lists:
        name = entries.columns[-1]
        rows = rows.join(entries, "seller_id", "left").withColumn(name, F.coalesce(name, F.array().cast(entries.schema[name].dataType)))
    return rows.select("seller_id", "top_products", "sales_timeline", "fulfillment_stats", "inventory_stats")


def public_profile_records(m: Marketplace) -> DataFrame:
    """Per account and part: buyer summary for everyone; creator statistics and
    the reviews received, newest first, for sellers only."""
    people = m.accounts.select(F.col("id").alias("user_id"), "firstname", "lastname")
    summary = buyers.purchase_summary(m)
    summary = summary.select("user_id", F.struct(*[c for c in summary.columns if c != "user_id"]).alias("buyer_summary"))
    stats = sellers.creator_stats(m)
    stats = stats.select("user_id", F.struct(*[c for c in stats.columns if c != "user_id"]).alias("seller_stats"))
    flags = directory.seller_flags(m)
    of_sellers = flags.where("is_seller").select("user_id")
    head = people.join(summary, "user_id", "left").join(flags, "user_id", "left")
    head = head.join(stats.join(of_sellers, "user_id", "left_semi"), "user_id", "left")
    feed = reviews.seller_review_feed(m).withColumnRenamed("seller_id", "user_id").join(of_sellers, "user_id", "left_semi")
    got = _in_parts(feed, "user_id", ["id", "rating", "comment", "date_reviewed", "reviewer_id", "reviewer_name"], "reviews")
    return _join_parts(head, "user_id", [got]).select(
        "user_id", "part", "parts", "firstname", "lastname", "is_seller", "buyer_summary", "seller_stats", "reviews"
    )
