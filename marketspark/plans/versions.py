"""What change batches and checkouts alter: offers over time, catalog records and whole snapshots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.functions.tasks import deal_crowded
from marketspark.operators.changes.replay import OPS, replay
from marketspark.plans.changes import apply_change_batch, write_change_batch
from marketspark.plans.exports import catalog_records
from marketspark.plans.orders import write_checkouts
from marketspark.schema import STATE_TABLES, TABLES
from marketspark.sources.scratch import Scratch
from marketspark.sources.tables import Marketplace, read_table


def offer_history(m: Marketplace) -> DataFrame:
    """Every state (stock and price) that an offer had during the change batch, numbered from 1.

    A state holds from request ``from_seq`` (NULL: since before the batch) to ``to_seq`` (NULL: still).
    """
    scratch = Scratch(m.spark, "offer-history")
    batch = m.change_requests.where(F.col("op").isin(*OPS["inventory"])).dropDuplicates(["seq"])
    _, _, history = replay(m, scratch.keep(batch, "batch"), scratch)
    given = m.inventory.select("seller_id", "product_id", F.lit(None).cast("long").alias("seq"), "quantity", "seller_price")
    offer = Window.partitionBy("seller_id", "product_id").orderBy(F.col("seq").asc_nulls_first())
    same = [F.col(c).eqNullSafe(F.lag(c).over(offer)) for c in ("quantity", "seller_price")]
    # Before its first state, and while it is removed, an offer has no quantity.
    states = given.unionByName(history).withColumn("_same", same[0] & same[1]).where("NOT _same")
    states = states.withColumn("to_seq", F.lead("seq").over(offer)).where("quantity IS NOT NULL")
    return states.select(
        "seller_id", "product_id", F.row_number().over(offer).cast("int").alias("version"),
        F.col("seq").alias("from_seq"), "to_seq", "quantity", "seller_price",
    )


def _of_products(m: Marketplace, ids: DataFrame) -> Marketplace:
    """The tables that catalog records come from, with only what concerns some products (id)."""
    named = ids.select(F.col("id").alias("product_id"))
    tables = {t: m.table(t).join(named, "product_id", "left_semi") for t in ("inventory", "order_lines", "product_reviews")}
    return m.with_tables(products=m.products.join(ids, "id", "left_semi"), **tables)


def catalog_changes(m: Marketplace) -> DataFrame:
    """Catalog records that the change batch creates or alters, as they are after it.

    Only the products that applied requests name can differ, so only their records are computed.
    """
    scratch = Scratch(m.spark, "catalog-changes")
    after, outcomes = apply_change_batch(m, scratch=scratch)
    ops = [op for table in ("inventory", "products", "product_reviews") for op in OPS[table]]
    applied = outcomes.where((F.col("status") == "applied") & F.col("op").isin(*ops)).select("seq")
    named = after.change_requests.join(applied, "seq").select(F.col("product_id").alias("id")).dropna()
    created = after.products.select("id").join(m.products.select("id"), "id", "left_anti")
    ids = scratch.keep(named.union(created).distinct(), "products")
    old, new = catalog_records(_of_products(m, ids)), catalog_records(_of_products(after, ids))
    columns = [c for c in new.columns if c != "id"]
    old = old.select("id", F.struct(*columns).alias("_old"))
    both = new.join(old, "id", "left").where(~F.struct(*columns).eqNullSafe(F.col("_old")))
    change = F.when(F.col("_old").isNull(), "created").otherwise("altered")
    return both.select(change.alias("change"), "id", *columns)


def _differing(spark: SparkSession, table: str, before: list[str], after: list[str]) -> DataFrame:
    """(inserted, deleted, updated) keys of a table between the files of two versions.

    Files that both versions share hold the same rows, so only the others are read.
    """
    declared = TABLES[table]
    key = list(declared.primary_key)
    values = [F.coalesce("balance", F.lit(0)) if c == "balance" else F.col(c) for c in declared.columns]

    changed = sorted({*before} ^ {*after})
    most = read_table(spark, "", table, changed).count() if changed else 0

    def rows(paths: list[str], others: list[str], name: str) -> DataFrame:
        own = [p for p in paths if p not in others]
        df = read_table(spark, "", table, own or paths)
        df = df if own else df.where(F.lit(False))
        # One shuffle serves the grouping and the join; a task holds both versions of its keys.
        return deal_crowded(df, most, *key).groupBy(*key).agg(F.min(F.struct(*values)).alias(name))

    both = rows(before, after, "old").join(rows(after, before, "new"), key, "full_outer")
    return both.agg(
        F.count_if(F.expr("old IS NULL")).alias("inserted"),
        F.count_if(F.expr("new IS NULL")).alias("deleted"),
        F.count_if(F.expr("old IS NOT NULL AND new IS NOT NULL AND NOT old <=> new")).alias("updated"),
    )


def snapshot_versions(spark: SparkSession, m: Marketplace) -> DataFrame:
    """Settle all checkouts, then apply all change requests; per version and table what became of its rows.

    Each version is a snapshot of its own, which appears once all its tables are written; it refers to
    earlier files for what it did not change.
    """
    first, _ = write_checkouts(spark, m)
    settled = Marketplace.load(spark, first)
    second, _ = write_change_batch(spark, settled, m.change_requests)
    versions = [m, settled, Marketplace.load(spark, second)]
    counts = []
    for table in STATE_TABLES:
        if table.name == "categories":
            continue
        files = [v.stored_paths(table.name) for v in versions]
        start = m.table(table.name).select(*table.primary_key).distinct().agg(F.count(F.lit(1)).alias("start"))
        none = F.lit(0).cast("long")
        steps = [start.select(*[none.alias(c) for c in ("inserted", "deleted", "updated")])]
        steps += [_differing(spark, table.name, a, b) for a, b in zip(files, files[1:])]
        for version, step in enumerate(steps):
            counts.append(step.crossJoin(start).select(F.lit(version).alias("version"), F.lit(table.name).alias("table_name"), "*"))
    # Three rows per table.
    so_far = Window.partitionBy("table_name").orderBy("version")
    told = Scratch(spark, "versions").keep(reduce(DataFrame.unionByName, counts), "counts")
    rows = F.col("start") + F.sum(F.col("inserted") - F.col("deleted")).over(so_far)
    return told.select("version", "table_name", rows.alias("rows"), "inserted", "deleted", "updated")
