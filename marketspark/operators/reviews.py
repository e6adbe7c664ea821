"""Reviews: feeds, leaderboards, eligibility and existing-review lookups.

Product reviews carry no rating check; seller ratings may be NULL and are
skipped by averages, never dropping the review itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.ranking import number_rows, top_k
from marketspark.functions.text import full_name, short_name
from marketspark.sources.tables import Marketplace


def _int_position(df: DataFrame, name: str = "position") -> DataFrame:
    return df.withColumn(name, F.col(name).cast("int"))


def product_reviews_feed(m: Marketplace) -> DataFrame:
    """Every product review with its author's names (NULL when unknown), newest first per product."""
    authors = m.accounts.select(F.col("id").alias("user_id"), "firstname", "lastname")
    rows = m.product_reviews.join(authors, "user_id", "left").select(
        "product_id", "review_id", "user_id", "rating", "comment", "date_reviewed", "firstname", "lastname"
    )
    return _int_position(
        number_rows(rows, ["product_id"], [F.col("date_reviewed").desc(), F.col("review_id").asc()],
                    bounded_by=m.product_reviews)
    )


def recent_reviews(m: Marketplace, k: int = 5) -> DataFrame:
    """Each author's k latest product reviews."""
    kept = top_k(m.product_reviews, ["user_id"], [F.col("date_reviewed").desc(), F.col("review_id").asc()], k)
    return kept.select(
        "user_id", F.col("position").cast("int"), "review_id", "product_id", "rating", "comment", "date_reviewed"
    )


def authored_reviews(m: Marketplace, kind: str | None = None) -> DataFrame:
    """Product and seller reviews in one feed per author, newest first.

    ``kind`` 'product' or 'seller' keeps one kind only.
    """
    products = m.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name"))
    sellers = m.accounts.select(F.col("id").alias("seller_id"), full_name().alias("seller_name"))
    prod = m.product_reviews.join(products, "product_id").select(
        "user_id",
        F.lit("product").alias("kind"),
        "review_id",
        "rating",
        "comment",
        "date_reviewed",
        "product_id",
        "product_name",
    )
    sell = (
        m.seller_reviews.where(F.col("user_id").isNotNull())
        .join(sellers, "seller_id")
        .select(
            "user_id",
            F.lit("seller").alias("kind"),
            F.col("id").alias("review_id"),
            "rating",
            "comment",
            "date_reviewed",
            "seller_id",
            "seller_name",
        )
    )
    if kind == "product":
        rows = prod.withColumn("seller_id", F.lit(None).cast("long")).withColumn(
            "seller_name", F.lit(None).cast("string")
        )
    elif kind == "seller":
        rows = sell.withColumn("product_id", F.lit(None).cast("long")).withColumn(
            "product_name", F.lit(None).cast("string")
        )
    else:
        rows = prod.unionByName(sell, allowMissingColumns=True)
    ranked = number_rows(
        rows,
        ["user_id"],
        [F.col("date_reviewed").desc_nulls_first(), F.col("kind").asc(), F.col("review_id").asc()],
        bounded_by=m.product_reviews.select("user_id").unionByName(m.seller_reviews.select("user_id")),
    )
    return _int_position(ranked).select(
        "user_id", "kind", "review_id", "rating", "comment", "date_reviewed", "product_id", "product_name",
        "seller_id", "seller_name", "position",
    )


def product_review_summary(m: Marketplace, sort: str = "rating") -> DataFrame:
    """Reviewed, existing products: mean, count and latest review.

    'rating' orders by mean then count, descending; 'date' by latest review.
    """
    stats = m.product_reviews.groupBy("product_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("num_reviews"),
        F.max("date_reviewed").alias("last_reviewed"),
    )
    rows = stats.join(m.products.select(F.col("id").alias("product_id"), F.col("name").alias("product_name")),
                      "product_id")
    if sort == "date":
        order = [F.col("last_reviewed").desc(), F.col("product_id").asc()]
    else:
        order = [F.col("avg_rating").desc(), F.col("num_reviews").desc(), F.col("product_id").asc()]
    return _int_position(number_rows(rows, [], order)).select(
        "product_id", "product_name", "avg_rating", "num_reviews", "last_reviewed", "position"
    )


def seller_review_summary(m: Marketplace, sort: str = "rating") -> DataFrame:
    """Reviewed, existing sellers: mean of non-NULL ratings, count, latest review."""
    stats = m.seller_reviews.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(
        F.avg("rating").alias("avg_rating"),
        F.count(F.lit(1)).alias("num_reviews"),
        F.max("date_reviewed").alias("last_reviewed"),
    )
    rows = stats.join(m.accounts.select(F.col("id").alias("seller_id"), full_name().alias("seller_name")),
                      "seller_id")
    if sort == "date":
        order = [F.col("last_reviewed").desc_nulls_first(), F.col("seller_id").asc()]
    else:
        order = [F.col("avg_rating").desc_nulls_first(), F.col("num_reviews").desc(), F.col("seller_id").asc()]
    return _int_position(number_rows(rows, [], order)).select(
        "seller_id", "seller_name", F.col("avg_rating").cast("double"), "num_reviews", "last_reviewed", "position"
    )


def seller_review_feed(m: Marketplace) -> DataFrame:
    """Reviews each seller received from known accounts, with 'First L.' names, newest first."""
    authors = m.accounts.select(F.col("id").alias("user_id"), short_name().alias("reviewer_name"))
    rows = (
        m.seller_reviews.where(F.col("seller_id").isNotNull())
        .join(authors, "user_id")
        .select(
            "seller_id", "id", "rating", "comment", "date_reviewed", F.col("user_id").alias("reviewer_id"),
            "reviewer_name",
        )
    )
    return _int_position(
        number_rows(rows, ["seller_id"], [F.col("date_reviewed").desc_nulls_first(), F.col("id").asc()],
                    bounded_by=m.seller_reviews)
    )


def review_eligibility(m: Marketplace, pairs: DataFrame | None = None) -> DataFrame:
    """Distinct (buyer, seller) pairs with an order line between them, never oneself.

    With ``pairs`` (user_id, seller_id), every given pair is answered:
    has_purchased tells whether the buyer ordered from the seller in any
    status, can_review adds that a buyer never reviews themself.
    """
    orders = m.order_headers.select(F.col("id").alias("order_id"), "user_id")
    lines = m.table("order_lines").select("order_id", "seller_id")
    if pairs is not None:
        # Only the asked-about buyers' orders and sellers' lines can matter.
        orders = orders.join(pairs.select("user_id").distinct(), "user_id", "left_semi")
        lines = lines.join(pairs.select("seller_id").distinct(), "seller_id", "left_semi")
    bought = lines.join(orders, "order_id").select("user_id", "seller_id").distinct()
    if pairs is None:
        eligible = bought.where(F.col("user_id") != F.col("seller_id"))
        return eligible.withColumn("has_purchased", F.lit(True)).withColumn("can_review", F.lit(True))
    answered = pairs.select("user_id", "seller_id").join(
        bought.withColumn("_bought", F.lit(True)), ["user_id", "seller_id"], "left"
    )
    has = F.coalesce(F.col("_bought"), F.lit(False))
    return answered.select(
        "user_id", "seller_id", has.alias("has_purchased"),
        (has & F.coalesce(F.col("user_id") != F.col("seller_id"), F.lit(False))).alias("can_review"),
    )


def lowest_reviews(m: Marketplace) -> DataFrame:
    """Per (kind, target_id, user_id): the pair's lowest-id review."""
    prod = m.product_reviews.groupBy(F.col("product_id").alias("target_id"), "user_id").agg(
        F.min_by(F.struct("review_id", "rating", "comment"), "review_id").alias("r")
    ).withColumn("kind", F.lit("product"))
    sell = (
        m.seller_reviews.where(F.col("seller_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(F.col("seller_id").alias("target_id"), "user_id")
        .agg(F.min_by(F.struct(F.col("id").alias("review_id"), "rating", "comment"), "id").alias("r"))
        .withColumn("kind", F.lit("seller"))
    )
    return prod.unionByName(sell)


def review_submissions(m: Marketplace) -> DataFrame:
    """Review requests, one per seq, with kind and target."""
    reqs = m.change_requests.where(
        F.col("op").isin("review_product", "review_product_new", "review_seller")
    ).dropDuplicates(["seq"])
    kind = F.when(F.col("op") == "review_seller", F.lit("seller")).otherwise(F.lit("product"))
    target = F.when(F.col("op") == "review_seller", F.col("seller_id")).otherwise(F.col("product_id"))
    return reqs.select(
        "seq", F.col("actor_id").alias("user_id"), target.alias("target_id"), kind.alias("kind")
    ).where(F.col("user_id").isNotNull() & F.col("target_id").isNotNull())


def existing_reviews(m: Marketplace, submissions: DataFrame) -> DataFrame:
    """Each submission's reviewer's existing review of the target, at most one."""
    found = submissions.join(lowest_reviews(m), ["kind", "target_id", "user_id"], "left")
    return found.select(
        "seq", "user_id", "target_id", "kind", F.col("r").isNotNull().alias("has_review"),
        F.col("r.review_id").alias("review_id"), F.col("r.rating").alias("rating"),
        F.col("r.comment").alias("comment"),
    )
