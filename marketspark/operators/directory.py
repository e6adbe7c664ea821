"""User directory: listing counts, seller directory and flags, user search and lookup.

Passwords never leave this module's outputs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.ranking import number_rows, top_k
from marketspark.functions.text import contains, full_name
from marketspark.schema import MONEY
from marketspark.sources.tables import Marketplace
from marketspark.operators.sellers import creator_stats


def user_listing_counts(m: Marketplace) -> DataFrame:
    """Every account with its number of offers (0 when none), numbered by id."""
    counts = m.inventory.groupBy(F.col("seller_id").alias("id")).agg(F.count(F.lit(1)).alias("_n"))
    rows = m.accounts.select("id", "email", "firstname", "lastname").join(counts, "id", "left")
    rows = rows.withColumn("item_count", F.coalesce("_n", F.lit(0)).cast("long")).drop("_n")
    return number_rows(rows, [], [F.col("id").asc()])


def _matches(q: str | None):
    if not q:
        return F.lit(True)
    return (
        contains("firstname", q)
        | contains("lastname", q)
        | contains("email", q)
    )


def seller_directory(m: Marketplace, q: str | None = None, limit: int | None = None) -> DataFrame:
    """Accounts holding offers that match ``q`` in a name or the email, with
    distinct products listed and the overall seller count on every row;
    ``limit`` keeps the first rows by id."""
    listed = m.inventory.groupBy(F.col("seller_id").alias("id")).agg(
        F.countDistinct("product_id").alias("items_listed")
    )
    sellers = m.accounts.join(listed, "id")
    total = sellers.agg(F.count(F.lit(1)).alias("total_sellers"))
    rows = (
        sellers.where(_matches(q))
        .crossJoin(F.broadcast(total))  # one row
        .select("id", full_name().alias("name"), "email", "items_listed", "total_sellers")
    )
    if limit is not None:
        return top_k(rows, [], [F.col("id").asc()], limit).withColumn("position", F.col("position").cast("long"))
    return number_rows(rows, [], [F.col("id").asc()])


def seller_flags(m: Marketplace) -> DataFrame:
    """is_seller: the account created a product or holds any offer."""
    creators = m.products.select(F.col("creator_id").alias("user_id"))
    holders = m.inventory.select(F.col("seller_id").alias("user_id"))
    sellers = creators.union(holders).where(F.col("user_id").isNotNull()).distinct().withColumn("_s", F.lit(True))
    return (
        m.accounts.select(F.col("id").alias("user_id"))
        .join(sellers, "user_id", "left")
        .select("user_id", F.coalesce("_s", F.lit(False)).alias("is_seller"))
    )


def search_users(m: Marketplace, q: str | None = None, limit: int = 20) -> DataFrame:
    """The first ``limit`` accounts by id matching ``q`` in a name or the email."""
    rows = m.accounts.where(_matches(q)).select("id", full_name().alias("name"), "email")
    return top_k(rows, [], [F.col("id").asc()], limit).withColumn("position", F.col("position").cast("int"))


def lookup_users(m: Marketplace, requests: DataFrame, by: str = "email") -> DataFrame:
    """Bulk match of request keys to accounts; never returns passwords.

    ``requests`` has seq, key and exclude_id (an account id that must not
    count as a match, or NULL).  ``by`` 'email' matches the email exactly
    (case and spaces count); 'id' matches the account id, the key read as a
    number.  One row per (request, match); a request without a match gives
    one row with found false.  A NULL balance reads as 0.00.
    """
    accounts = m.accounts.select(
        F.col("id"), F.col("email"), "firstname", "lastname", "address",
        F.coalesce("balance", F.lit(0)).cast(MONEY).alias("balance"),
    )
    target = F.col("id").cast("string") if by == "id" else F.col("email")
    cond = (F.col("key") == target) & (
        F.col("exclude_id").isNull() | (F.col("id") != F.col("exclude_id"))
    )
    joined = requests.join(accounts, cond, "left")
    return joined.select(
        "seq", "key", F.col("id").isNotNull().alias("found"), "id", "email", "firstname", "lastname", "address",
        "balance",
    )


def email_requests(m: Marketplace) -> DataFrame:
    """Registration and profile requests with an email, one per seq; a
    profile update must not match its own account."""
    reqs = m.change_requests.where(F.col("op").isin("register", "profile_update") & F.col("email").isNotNull())
    return reqs.dropDuplicates(["seq"]).select(
        "seq",
        F.col("email").alias("key"),
        F.when(F.col("op") == "profile_update", F.col("actor_id")).alias("exclude_id"),
    )


def seller_review_stats(m: Marketplace) -> DataFrame:
    """seller_id: mean of non-NULL ratings and count of reviews by known accounts."""
    authors = m.accounts.select(F.col("id").alias("user_id"))
    return (
        m.seller_reviews.where(F.col("seller_id").isNotNull())
        .join(authors, "user_id", "left_semi")
        .groupBy("seller_id")
        .agg(F.avg("rating").alias("seller_avg_rating"), F.count(F.lit(1)).alias("seller_review_count"))
    )


def seller_profiles(m: Marketplace) -> DataFrame:
    """Creator statistics for every account plus seller-review mean and count."""
    stats = seller_review_stats(m).withColumnRenamed("seller_id", "user_id")
    return creator_stats(m).join(stats, "user_id", "left").select(
        "user_id", "product_count", "order_count", "items_sold", "total_revenue", "avg_rating", "review_count",
        "fulfillment_rate", F.col("seller_avg_rating").cast("double").alias("seller_avg_rating"),
        F.coalesce("seller_review_count", F.lit(0)).cast("long").alias("seller_review_count"),
    )
