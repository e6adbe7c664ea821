"""Headerless CSV seed files: typed loading with rejects, and column defaults.

Files are comma-separated, usually fully quoted, with doubled quotes inside
values.  An unquoted empty field is NULL; a quoted empty field is the empty
string, except in timestamps and numbers, where it is NULL too.  Every field
is read as text first and then cast to its declared type, so a bad value
rejects its row (with the column named) instead of failing the whole load.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketspark.schema import TABLES

# Column order of each seed file, where it differs from the declared schema:
# the orders file puts total_amount before order_date and status, and the cart
# file has no saved column.
FILE_COLUMNS = {
    "order_headers": ["id", "user_id", "total_amount", "order_date", "status"],
    "cart_items": ["id", "uid", "pid", "seller_id", "quantity", "time_added"],
}

# The seed file of each table, as the shop's setup script names them.
SEED_FILES = {
    "accounts": "Users.csv",
    "categories": "Categories.csv",
    "products": "Products.csv",
    "inventory": "Inventory.csv",
    "cart_items": "CartItems.csv",
    "order_headers": "Orders.csv",
    "order_lines": "OrderItems.csv",
    "wishes": "Wishes.csv",
    "product_reviews": "Reviews.csv",
    "seller_reviews": "SellerReviews.csv",
}

# One task reads a whole file, as values may hold line breaks.
FILE_ROWS = 250_000

_UNUSED_NULL = "\u0001"  # never occurs in the files, so only unquoted empties read as NULL


def file_columns(table: str) -> list[str]:
    return FILE_COLUMNS.get(table, TABLES[table].columns)


def read_csv_text(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    schema = T.StructType([T.StructField(c, T.StringType(), True) for c in columns])
    return (
        spark.read.schema(schema)
        .option("escape", '"')
        .option("multiLine", "true")
        .option("nullValue", _UNUSED_NULL)
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def unquote_spaced(c: str):
    """A field written as spaces then a quoted value (`` "x"``) is the value
    x; the parser only honours quotes at the very start of a field."""
    # Most fields have no quote, which is found out much faster than by the pattern.
    spaced = F.col(c).contains('"') & F.col(c).rlike(r'(?s)^\s+".*"$')
    inner = F.regexp_extract(F.col(c), r'(?s)^\s+"(.*)"$', 1)
    return F.when(spaced, F.regexp_replace(inner, '""', '"')).otherwise(F.col(c))


def load_csv(spark: SparkSession, table: str, path: str, strict: bool = False) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects) of one seed file.

    rejects: table_name, line (the raw fields joined by ','), reason
    ('bad_<column>').  With ``strict`` a single reject fails the load, as a
    bulk copy into the database would.
    """
    declared = {f.name: f.dataType for f in TABLES[table].schema.fields}
    cols = file_columns(table)
    text = read_csv_text(spark, path, cols)
    text = text.select(*[unquote_spaced(c).alias(c) for c in cols])
    typed = []
    bad = []
    for c in cols:
        dtype = declared[c]
        if isinstance(dtype, T.StringType):
            typed.append(F.col(c).alias(c))
            continue
        # A quoted empty value of a non-text column is NULL.
        raw = F.when(F.col(c) != "", F.col(c))
        value = raw.try_cast(dtype)
        typed.append(value.alias(c))
        bad.append(F.when(raw.isNotNull() & value.isNull(), F.lit(f"bad_{c}")))
    reason = F.coalesce(*bad) if bad else F.lit(None).cast("string")
    judged = text.select(*typed, reason.alias("_reason"), F.concat_ws(",", *cols).alias("_line"))
    rows = judged.where(F.col("_reason").isNull()).drop("_reason", "_line")
    rejects = judged.where(F.col("_reason").isNotNull()).select(
        F.lit(table).alias("table_name"), F.col("_line").alias("line"), F.col("_reason").alias("reason")
    )
    if strict and not rejects.isEmpty():
        first = rejects.first()
        raise ValueError(f"{table}: {first['reason']} in line {first['line']!r}")
    return rows, rejects


def defaults(as_of: datetime) -> dict[str, dict[str, object]]:
    """Values for columns a load leaves out, per table; an explicit NULL stays NULL."""
    return {
        "accounts": {"balance": F.lit(0).cast("decimal(12,2)")},
        "products": {"available": F.lit(True)},
        "inventory": {"quantity": F.lit(0)},
        "wishes": {"time_added": F.lit(as_of)},
        "cart_items": {"quantity": F.lit(1), "saved": F.lit(False), "time_added": F.lit(as_of)},
        "order_headers": {"order_date": F.lit(as_of), "status": F.lit("pending")},
        "order_lines": {"fulfillment_status": F.lit("pending")},
        "product_reviews": {"date_reviewed": F.lit(as_of)},
        "seller_reviews": {"date_reviewed": F.lit(as_of)},
    }


def apply_defaults(table: str, rows: DataFrame, as_of: datetime) -> DataFrame:
    """Add the table's omitted columns with their defaults, in schema order."""
    declared = TABLES[table].schema
    fill = defaults(as_of).get(table, {})
    out = rows
    for f in declared.fields:
        if f.name not in rows.columns:
            value = fill.get(f.name, F.lit(None))
            out = out.withColumn(f.name, value.cast(f.dataType))
    return out.select(*[F.col(f.name).cast(f.dataType) for f in declared.fields])


def write_seed_csv(df: DataFrame, table: str, path: str) -> None:
    """Write a table as headerless seed files in its file layout, of ``FILE_ROWS`` rows at most.

    Values are quoted when they hold a comma, quote or line break; the empty
    string is written quoted and NULL as nothing, so both read back as they were.
    """
    (
        df.select(*file_columns(table)).write.mode("errorifexists")
        .option("maxRecordsPerFile", FILE_ROWS)
        .option("escape", '"')
        # Padding in names is data; the writer must not trim it.
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        # Microseconds, as the seed files write them; the default keeps milliseconds only.
        .option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss.SSSSSS")
        .csv(path)
    )


def load_seed_folder(spark: SparkSession, folder: str, as_of: datetime, files: dict[str, str] | None = None
                     ) -> tuple[dict[str, DataFrame], DataFrame]:
    """Load every table present in a seed folder: ({table: rows}, all rejects)."""
    files = files or SEED_FILES
    tables, rejects = {}, []
    for table, name in files.items():
        rows, bad = load_csv(spark, table, f"{folder.rstrip('/')}/{name}")
        tables[table] = apply_defaults(table, rows, as_of)
        rejects.append(bad)
    return tables, reduce(DataFrame.unionByName, rejects)
