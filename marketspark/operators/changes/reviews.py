"""Bulk review changes: product review upserts and inserts, seller reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import blank_to_null, is_blank
from marketspark.operators.changes.common import exists_in, first_failure, new_ids, requests, split
from marketspark.operators.reviews import review_eligibility
from marketspark.schema import TABLES
from marketspark.sources.tables import Marketplace

PRODUCT_REVIEW_COLUMNS = TABLES["product_reviews"].columns
SELLER_REVIEW_COLUMNS = TABLES["seller_reviews"].columns
PAIR = ["product_id", "user_id"]


def _rating_bad():
    return F.col("rating").isNull() | ~F.col("rating").between(1, 5)


def _product_review_requests(m: Marketplace, reqs: DataFrame) -> DataFrame:
    r = reqs.withColumnRenamed("actor_id", "user_id")
    r = exists_in(r, "product_id", m.products, flag="_product_ok")
    return exists_in(r, "user_id", m.accounts, flag="_user_ok")


def judge_review_upserts(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """'review_product' requests with the reason to reject them."""
    return _product_review_requests(m, reqs).withColumn(
        "reason",
        first_failure(
            (_rating_bad(), "bad_rating"),
            (is_blank("comment"), "missing_comment"),
            (~F.col("_product_ok"), "unknown_product"),
            (~F.col("_user_ok"), "unknown_user"),
        ),
    )


def upsert_product_reviews(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'review_product' requests: (new product_reviews, rejects).

    An accepted request replaces all reviews of its (product, user) pair by
    one new review with a new id and the request's time; the latest accepted
    request of a pair is the one left.  A rejected request keeps the old review.
    """
    reqs = requests(m, "review_product") if reqs is None else reqs
    accepted, rejects = split(judge_review_upserts(m, reqs))
    latest = accepted.groupBy(*PAIR).agg(F.max_by(F.struct("seq", "rating", "comment", "ts"), "seq").alias("_w"))
    created = latest.select(
        *PAIR, F.col("_w.seq").alias("seq"), F.col("_w.rating").alias("rating"),
        F.col("_w.comment").alias("comment"), F.col("_w.ts").alias("date_reviewed"),
    )
    created = new_ids(m.product_reviews, "review_id", created).select(*PRODUCT_REVIEW_COLUMNS)
    kept = m.product_reviews.join(latest.select(*PAIR), PAIR, "left_anti")
    return kept.select(*PRODUCT_REVIEW_COLUMNS).unionByName(created), rejects


def judge_review_inserts(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """'review_product_new' requests with the reason to reject them."""
    reviewed = m.product_reviews.select(*PAIR).distinct().withColumn("_reviewed", F.lit(True))
    r = _product_review_requests(m, reqs).join(reviewed, PAIR, "left")
    return r.withColumn(
        "reason",
        first_failure(
            (F.col("product_id").isNull() | F.col("user_id").isNull(), "missing_key"),
            (_rating_bad(), "bad_rating"),
            (is_blank("comment"), "missing_comment"),
            (~F.col("_product_ok"), "unknown_product"),
            (~F.col("_user_ok"), "unknown_user"),
            (F.col("_reviewed").isNotNull(), "already_reviewed"),
        ),
    )


def insert_product_reviews(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'review_product_new' requests: (new product_reviews, rejects).

    Insert only: a pair that already has a review, in the table or from an
    earlier accepted request, is rejected.
    """
    reqs = requests(m, "review_product_new") if reqs is None else reqs
    passed, rejects = split(judge_review_inserts(m, reqs))
    first = passed.groupBy(*PAIR).agg(F.min("seq").alias("_first"))
    passed = passed.join(first, PAIR)
    rejects = rejects.unionByName(
        passed.where(F.col("seq") != F.col("_first")).select("seq", "op", F.lit("already_reviewed").alias("reason"))
    )
    created = passed.where(F.col("seq") == F.col("_first")).select(
        *PAIR, "seq", "rating", "comment", F.col("ts").alias("date_reviewed")
    )
    created = new_ids(m.product_reviews, "review_id", created).select(*PRODUCT_REVIEW_COLUMNS)
    return m.product_reviews.select(*PRODUCT_REVIEW_COLUMNS).unionByName(created), rejects


SELLER_PAIR = ["seller_id", "user_id"]
MODES = ("upsert", "insert", "update")


def judge_seller_reviews(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """'review_seller' requests with what makes them invalid whether or not the pair has a review."""
    r = reqs.withColumnRenamed("actor_id", "user_id").withColumn("_comment", blank_to_null("comment"))
    asked = r.select(*SELLER_PAIR).where(F.col("seller_id").isNotNull() & F.col("user_id").isNotNull()).distinct()
    eligible = (
        review_eligibility(m, asked).where("can_review").select(*SELLER_PAIR, F.lit(True).alias("_eligible"))
    )
    creates = F.col("mode").isin("upsert", "insert")
    return r.join(eligible, SELLER_PAIR, "left").withColumn(
        "_invalid",
        first_failure(
            (_rating_bad(), "bad_rating"),
            (~F.coalesce(F.col("mode").isin(*MODES), F.lit(False)), "unknown_mode"),
            (creates & F.col("_eligible").isNull(), "not_eligible"),
        ),
    )


def upsert_seller_reviews(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'review_seller' requests: (new seller_reviews, rejects).

    One review per (seller, buyer) pair.  'upsert' and 'insert' need an order
    line between them (never oneself); 'insert' refuses a pair with a review,
    'update' a pair without one.  Updating keeps the pair's lowest review id
    and refreshes its time; creating takes a new id.

    In seq order a pair only ever goes from "no review" to "has review", at
    its first valid creating request, so each request's outcome follows from
    its seq compared with that first creation.
    """
    reqs = requests(m, "review_seller") if reqs is None else reqs
    existing = (
        m.seller_reviews.where(F.col("seller_id").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(*SELLER_PAIR)
        .agg(F.min("id").alias("_review_id"))
    )
    judged = judge_seller_reviews(m, reqs).join(existing, SELLER_PAIR, "left")
    creates = F.col("mode").isin("upsert", "insert")
    # First valid creating request of each pair that has no review yet.
    creation = (
        judged.where(F.col("_invalid").isNull() & creates & F.col("_review_id").isNull())
        .groupBy(*SELLER_PAIR)
        .agg(F.min("seq").alias("_created_at"))
    )
    judged = judged.join(creation, SELLER_PAIR, "left")
    has_before = F.col("_review_id").isNotNull() | (
        F.col("_created_at").isNotNull() & (F.col("seq") > F.col("_created_at"))
    )
    judged = judged.withColumn(
        "reason",
        F.coalesce(
            F.col("_invalid"),
            F.when((F.col("mode") == "insert") & has_before, F.lit("already_reviewed")),
            F.when((F.col("mode") == "update") & ~has_before, F.lit("no_review")),
        ),
    )
    accepted, rejects = split(judged)
    latest = accepted.groupBy(*SELLER_PAIR).agg(
        F.max_by(F.struct("rating", F.col("_comment").alias("comment"), F.col("ts").alias("date_reviewed")), "seq")
        .alias("_w"),
        F.first("_review_id", ignorenulls=True).alias("_review_id"),
        F.min("_created_at").alias("seq"),
    )
    updated_ids = latest.where(F.col("_review_id").isNotNull()).select(
        F.col("_review_id").alias("id"), F.col("_w").alias("_w")
    )
    table = m.seller_reviews.join(updated_ids, "id", "left").select(
        "id", "seller_id", "user_id",
        *[F.when(F.col("_w").isNotNull(), F.col(f"_w.{c}")).otherwise(F.col(c)).alias(c)
          for c in ("rating", "comment", "date_reviewed")],
    )
    created = latest.where(F.col("_review_id").isNull()).select(
        *SELLER_PAIR, "seq", F.col("_w.rating").alias("rating"), F.col("_w.comment").alias("comment"),
        F.col("_w.date_reviewed").alias("date_reviewed"),
    )
    created = new_ids(m.seller_reviews, "id", created).select(*SELLER_REVIEW_COLUMNS)
    return table.select(*SELLER_REVIEW_COLUMNS).unionByName(created), rejects
