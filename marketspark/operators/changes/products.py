"""Bulk product changes: creation by sellers and edits by creators.

Names are unique.  A name held in the batch-start table stays taken for the
whole batch; among requests of the batch, the lowest seq wins a name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.text import blank_to_null, parse_money, strip
from marketspark.operators.changes.common import first_failure, new_ids, requests, split
from marketspark.schema import TABLES
from marketspark.sources.tables import Marketplace

PRODUCT_COLUMNS = TABLES["products"].columns
EDITED = ["name", "description", "image_url", "price", "category_id"]


def _cleaned(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """Trimmed text, blank optional text as NULL, the price, and the category id."""
    cats = m.categories.groupBy(F.col("name").alias("_cat")).agg(F.min("id").alias("category_id"))
    r = reqs.select(
        "seq", "op", "ts", "actor_id", "product_id", "amount",
        strip("name").alias("_name"),
        blank_to_null("description").alias("_description"),
        blank_to_null("image_url").alias("_image_url"),
        parse_money("amount").alias("_price"),
        blank_to_null("category").alias("_cat"),
    )
    # Blank category text means no category, even though one category is named ''.
    return r.join(cats, "_cat", "left").drop("_cat")


def _content_checks():
    return [
        (F.col("_name").isNull() | (F.col("_name") == ""), "missing_name"),
        (F.col("_price").isNull() | (F.col("_price") < 0), "bad_price"),
    ]


def create_products(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'product_create' requests: (new products, rejects)."""
    reqs = requests(m, "product_create") if reqs is None else reqs
    r = _cleaned(m, reqs)
    held = m.products.select(F.col("name").alias("_name")).distinct().withColumn("_held", F.lit(True))
    r = r.join(held, "_name", "left")
    judged = r.withColumn("reason", first_failure(*_content_checks(), (F.col("_held").isNotNull(), "name_taken")))
    passed, rejects = split(judged)
    first = passed.groupBy("_name").agg(F.min("seq").alias("_first"))
    passed = passed.join(first, "_name")
    rejects = rejects.unionByName(
        passed.where(F.col("seq") != F.col("_first")).select("seq", "op", F.lit("name_taken").alias("reason"))
    )
    created = passed.where(F.col("seq") == F.col("_first")).select(
        "seq",
        F.col("_name").alias("name"),
        F.col("_description").alias("description"),
        F.col("_image_url").alias("image_url"),
        F.col("_price").alias("price"),
        F.lit(True).alias("available"),
        "category_id",
        F.col("actor_id").alias("creator_id"),
    )
    created = new_ids(m.products, "id", created).select(*PRODUCT_COLUMNS)
    return m.products.select(*PRODUCT_COLUMNS).unionByName(created), rejects


def edit_products(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'product_edit' requests: (new products, rejects).

    Only the creator may edit, or anyone when the creator is unknown.  An
    accepted edit overwrites name, description, image_url, price and category;
    the latest accepted edit of a product wins.
    """
    reqs = requests(m, "product_edit") if reqs is None else reqs
    r = _cleaned(m, reqs)
    owners = m.products.select(F.col("id").alias("product_id"), F.col("creator_id").alias("_creator"),
                               F.lit(True).alias("_exists"))
    r = r.join(owners, "product_id", "left")
    holders = m.products.select(F.col("name").alias("_name"), F.col("id").alias("_holder"))
    # Held by another product in the batch-start table.
    taken = (
        r.select("seq", "_name", "product_id").join(holders, "_name")
        .where(F.col("_holder") != F.col("product_id"))
        .select("seq").distinct().withColumn("_taken", F.lit(True))
    )
    r = r.join(taken, "seq", "left")
    judged = r.withColumn(
        "reason",
        first_failure(
            (F.col("_exists").isNull(), "unknown_product"),
            (F.col("_creator").isNotNull() & ~F.col("_creator").eqNullSafe(F.col("actor_id")), "not_creator"),
            *_content_checks(),
            (F.col("_taken").isNotNull(), "name_taken"),
        ),
    )
    passed, rejects = split(judged)
    claims = passed.groupBy("_name").agg(F.min_by("product_id", "seq").alias("_claimant"))
    passed = passed.join(claims, "_name")
    lost = F.col("product_id") != F.col("_claimant")
    rejects = rejects.unionByName(passed.where(lost).select("seq", "op", F.lit("name_taken").alias("reason")))
    latest = passed.where(~lost).groupBy(F.col("product_id").alias("id")).agg(
        F.max_by(
            F.struct(
                F.col("_name").alias("name"), F.col("_description").alias("description"),
                F.col("_image_url").alias("image_url"), F.col("_price").alias("price"), "category_id",
            ),
            "seq",
        ).alias("_new")
    )
    out = m.products.join(latest, "id", "left").select(
        "id",
        *[F.when(F.col("_new").isNotNull(), F.col(f"_new.{c}")).otherwise(F.col(c)).alias(c) for c in EDITED],
        "available",
        "creator_id",
    )
    return out.select(*PRODUCT_COLUMNS), rejects
