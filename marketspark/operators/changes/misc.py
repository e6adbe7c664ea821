"""Bulk wish adds, owner-scoped deletes and line fulfilments."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.operators.changes.common import exists_in, first_failure, new_ids, requests, split
from marketspark.schema import TABLES
from marketspark.sources.tables import Marketplace


def judge_wish_adds(m: Marketplace, reqs: DataFrame) -> DataFrame:
    """'wish_add' requests with the reason to reject them."""
    r = reqs.withColumnRenamed("actor_id", "uid").withColumnRenamed("product_id", "pid")
    r = exists_in(r, "uid", m.accounts, flag="_user_ok")
    r = exists_in(r, "pid", m.products, flag="_product_ok")
    return r.withColumn(
        "reason",
        first_failure((~F.col("_user_ok"), "unknown_user"), (~F.col("_product_ok"), "unknown_product")),
    )


def add_wishes(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'wish_add' requests: (new wishes, rejects).

    An existing (buyer, product) wish keeps its id and takes the time of the
    latest accepted request; a new pair gets a new id.
    """
    reqs = requests(m, "wish_add") if reqs is None else reqs
    accepted, rejects = split(judge_wish_adds(m, reqs))
    latest = accepted.groupBy("uid", "pid").agg(F.max_by("ts", "seq").alias("_ts"), F.min("seq").alias("seq"))
    merged = m.wishes.join(latest, ["uid", "pid"], "full_outer")
    kept = merged.where(F.col("id").isNotNull()).select(
        "id", "uid", "pid", F.coalesce("_ts", "time_added").alias("time_added")
    )
    created = merged.where(F.col("id").isNull()).select("uid", "pid", "seq", F.col("_ts").alias("time_added"))
    created = new_ids(m.wishes, "id", created).select(*TABLES["wishes"].columns)
    return kept.select(*TABLES["wishes"].columns).unionByName(created), rejects


# What each delete op removes: (table, request columns, table columns).
DELETE_TARGETS = {
    "cart_remove": ("cart_items", ["actor_id", "product_id", "seller_id"], ["uid", "pid", "seller_id"]),
    "listing_remove": ("inventory", ["actor_id", "product_id"], ["seller_id", "product_id"]),
    "wish_remove": ("wishes", ["target_id", "actor_id"], ["id", "uid"]),
    "review_product_delete": ("product_reviews", ["product_id", "actor_id"], ["product_id", "user_id"]),
    "review_seller_delete": ("seller_reviews", ["seller_id", "actor_id"], ["seller_id", "user_id"]),
}


def delete_by_key(m: Marketplace, reqs: DataFrame | None = None) -> tuple[dict[str, DataFrame], DataFrame]:
    """Apply owner-scoped deletes: ({table: new table}, per-request counts).

    Each request removes the rows of its key; when several requests name one
    key, the lowest seq removes them and the others find nothing.  Nothing
    cascades.
    """
    reqs = requests(m, *DELETE_TARGETS) if reqs is None else reqs
    tables: dict[str, DataFrame] = {}
    counts: list[DataFrame] = []
    for op, (table, req_cols, key_cols) in DELETE_TARGETS.items():
        mine = reqs.where(F.col("op") == op).select(
            "seq", "op", *[F.col(a).alias(b) for a, b in zip(req_cols, key_cols)]
        )
        valid = mine.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in key_cols]))
        first = valid.groupBy(*key_cols).agg(F.min("seq").alias("seq"))
        rows = m.table(table)
        matched = rows.join(first, key_cols).groupBy("seq").agg(F.count(F.lit(1)).alias("deleted"))
        counts.append(
            mine.select("seq", "op").join(matched, "seq", "left").select(
                "seq", "op", F.coalesce("deleted", F.lit(0)).cast("long").alias("deleted")
            )
        )
        tables[table] = rows.join(first.select(*key_cols), key_cols, "left_anti").select(*TABLES[table].columns)
    return tables, reduce(DataFrame.unionByName, counts)


def fulfill_lines(m: Marketplace, reqs: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Apply 'fulfill' requests: (new distinct order_lines, rejects).

    The owning seller marks a line fulfilled at the request time; repeating
    moves the date to the latest accepted request.  Headers are untouched.
    """
    reqs = requests(m, "fulfill") if reqs is None else reqs
    lines = m.lines
    owners = lines.select(F.col("id").alias("target_id"), F.col("seller_id").alias("_owner"), F.lit(True).alias("_ok"))
    judged = reqs.join(owners, "target_id", "left").withColumn(
        "reason",
        first_failure(
            (F.col("_ok").isNull(), "unknown_line"),
            (~F.col("_owner").eqNullSafe(F.col("actor_id")), "not_owner"),
        ),
    )
    accepted, rejects = split(judged)
    latest = accepted.groupBy(F.col("target_id").alias("id")).agg(F.max_by("ts", "seq").alias("_ts"))
    out = lines.join(latest, "id", "left").select(
        *[c for c in TABLES["order_lines"].columns if c not in ("fulfillment_status", "fulfilled_date")],
        F.when(F.col("_ts").isNotNull(), F.lit("fulfilled")).otherwise(F.col("fulfillment_status"))
        .alias("fulfillment_status"),
        F.coalesce("_ts", "fulfilled_date").alias("fulfilled_date"),
    )
    return out.select(*TABLES["order_lines"].columns), rejects
