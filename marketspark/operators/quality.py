"""Data quality: declared column rules, key conflicts, dangling references,
per-table summary, and the house-seller offer backfill.

Each rule check reads its table once: all rules of a row are evaluated as an
array of optional findings that is compacted and exploded, so the cost does
not grow with the number of rules.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.schema import MONEY, REFERENCES, SELLER_RATING_RANGE, STATE_TABLES, TABLES, Table
from marketspark.sources.tables import Marketplace


def key_text(cols: tuple[str, ...] | list[str]):
    return F.concat_ws(",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def _finding(cond, column: str, rule: str):
    return F.when(cond, F.struct(F.lit(column).alias("column_name"), F.lit(rule).alias("rule")))


def rule_findings(table: Table):
    """Column expressions, one per rule, each a struct (column, rule) or NULL."""
    finding = _finding
    checks = [finding(F.col(c).isNull(), c, "not_null") for c in table.required]
    checks += [finding(F.length(c) > n, c, "too_long") for c, n in table.text_limits.items()]
    if table.name == "seller_reviews":
        lo, hi = SELLER_RATING_RANGE
        checks.append(finding(F.col("rating").isNotNull() & ~F.col("rating").between(lo, hi), "rating", "out_of_range"))
    return checks


def row_rule_violations(m: Marketplace, tables: tuple[Table, ...] = STATE_TABLES) -> DataFrame:
    """table_name, row_key, column_name, rule for every broken declared rule."""
    parts = []
    for t in tables:
        found = m.table(t.name).select(
            key_text(t.primary_key).alias("row_key"),
            F.explode(F.array_compact(F.array(*rule_findings(t)))).alias("f"),
        )
        parts.append(
            found.select(F.lit(t.name).alias("table_name"), "row_key", "f.column_name", "f.rule")
        )
    return reduce(DataFrame.unionByName, parts).distinct()


def constraints(table: Table) -> list[tuple[str, ...]]:
    return [table.primary_key, *table.unique]


def constraint_name(table: Table, cols: tuple[str, ...]) -> str:
    return f"{table.name}.{','.join(cols)}"


def key_violations(m: Marketplace, tables: tuple[Table, ...] = STATE_TABLES) -> DataFrame:
    """constraint_name, key_value, n for every key value held by more than one stored row."""
    parts = []
    for t in tables:
        df = m.table(t.name)
        for cols in constraints(t):
            nonnull = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
            dup = df.where(nonnull).groupBy(*cols).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
            parts.append(
                dup.select(F.lit(constraint_name(t, cols)).alias("constraint_name"),
                           key_text(cols).alias("key_value"), "n")
            )
    return reduce(DataFrame.unionByName, parts)


def dangling_rows(m: Marketplace, child: str, column: str, parent: str) -> DataFrame:
    """Distinct child rows whose non-NULL ``column`` names no parent id."""
    parents = m.table(parent).select(F.col("id").alias(column))
    # Anti join first: only the few dangling rows reach the distinct.
    rows = m.table(child)
    missing = rows.where(F.col(column).isNotNull()).join(parents, column, "left_anti")
    return missing.select(*rows.columns).distinct()


def dangling_references(m: Marketplace) -> DataFrame:
    """table_name, column_name, missing_id, n distinct child rows holding it."""
    parts = [
        dangling_rows(m, child, column, parent)
        .groupBy(F.col(column).alias("missing_id"))
        .agg(F.count(F.lit(1)).alias("n"))
        .select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"), "missing_id", "n")
        for child, column, parent in REFERENCES
    ]
    return reduce(DataFrame.unionByName, parts)


def integrity_report(m: Marketplace, tables: tuple[Table, ...] = STATE_TABLES) -> DataFrame:
    """One row per table: rows, repeated rows, rule breaks, key conflicts, dangling rows."""
    rules = row_rule_violations(m, tables).groupBy("table_name").agg(F.count(F.lit(1)).alias("rule_violations"))
    keys = (
        key_violations(m, tables)
        .withColumn("table_name", F.substring_index("constraint_name", ".", 1))
        .groupBy("table_name")
        .agg(F.sum("n").alias("key_conflicts"))
    )
    sizes = []
    for t in tables:
        df = m.table(t.name)
        # One pass: copies per distinct row give both the row and distinct counts.
        copies = df.groupBy(*t.columns).agg(F.count(F.lit(1)).alias("_copies"))
        size = copies.agg(F.sum("_copies").alias("rows"), F.count(F.lit(1)).alias("_distinct"))
        refs = [dangling_rows(m, c, col, p) for c, col, p in REFERENCES if c == t.name]
        if refs:
            dangling = reduce(DataFrame.unionByName, refs).distinct().agg(F.count(F.lit(1)).alias("dangling_rows"))
        else:
            dangling = m.spark.range(1).select(F.lit(0).cast("long").alias("dangling_rows"))
        # Two one-row aggregates.
        sizes.append(
            size.crossJoin(dangling).select(
                F.lit(t.name).alias("table_name"),
                "rows",
                (F.col("rows") - F.col("_distinct")).alias("repeated_rows"),
                "dangling_rows",
            )
        )
    zero = F.lit(0)
    return (
        reduce(DataFrame.unionByName, sizes)
        .join(rules, "table_name", "left")
        .join(keys, "table_name", "left")
        .select(
            "table_name",
            F.coalesce("rows", zero).cast("long").alias("rows"),
            F.coalesce("repeated_rows", zero).cast("long").alias("repeated_rows"),
            F.coalesce("rule_violations", zero).cast("long").alias("rule_violations"),
            F.coalesce("key_conflicts", zero).cast("long").alias("key_conflicts"),
            F.col("dangling_rows").cast("long"),
        )
    )


# The house seller and its default offer for products nobody stocks.
HOUSE_SELLER = 0
HOUSE_QUANTITY = 10
HOUSE_PRICE = "9.99"


def backfill_offers(
    m: Marketplace, seller: int = HOUSE_SELLER, quantity: int = HOUSE_QUANTITY, price: str = HOUSE_PRICE
) -> DataFrame:
    """The whole inventory with a default offer for every product lacking an in-stock one.

    The default seller's own sold-out offer for such a product is replaced.
    """
    stocked = m.inventory.where(F.col("quantity") > 0).select(F.col("product_id").alias("id"))
    needy = m.products.select("id").join(stocked, "id", "left_anti")
    new = needy.select(
        F.lit(seller).cast("long").alias("seller_id"),
        F.col("id").alias("product_id"),
        F.lit(quantity).cast("int").alias("quantity"),
        F.lit(price).cast(MONEY).alias("seller_price"),
    )
    kept = m.inventory.join(new.select("seller_id", "product_id"), ["seller_id", "product_id"], "left_anti")
    return kept.select(*TABLES["inventory"].columns).unionByName(new)
