"""Positions and top-k.

Orderings are always made total by the caller (a unique key last), so every
position is deterministic and independent of partitioning.

* ``number_rows`` with partition keys is a ``row_number`` window: one shuffle
  on the keys, then a sort inside each group.
* ``top_k`` filters that window with ``<= k``; Spark then plans a partial
  ``WindowGroupLimit`` before the shuffle, so each task ships at most k rows
  per key and a hot key costs no more than a cold one.
* ``number_rows`` without partition keys (a global position) never moves all
  rows into one partition: rows are range-partitioned on the ordering,
  numbered inside each partition, and shifted by the row counts of the earlier
  partitions.  That offset table has one row per partition, so broadcasting it
  is safe at any data size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketspark.session import ensure_checkpoint_dir, new_output_dir

_LOCAL_BITS = 33  # monotonically_increasing_id = partition index << 33 | row index


def _cols(cols: Sequence[Column | str]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in cols]


def number_rows(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    name: str = "position",
    hot_rows: int | None = None,
    bounded_by: DataFrame | None = None,
) -> DataFrame:
    """Add ``name`` = 1, 2, ... within each ``by`` group in ``order``.

    A window puts each group in one task.  Unless the caller knows groups are
    small (``hot_rows=0`` skips the check), rows are first counted per key;
    keys with more than ``hot_rows`` rows are numbered by ``_number_split``
    across many tasks, all others by the window.  ``bounded_by`` is a stored
    table with at least as many rows as ``df``: when it is no larger than the
    threshold, no key can be hot and the counting pass is skipped.
    """
    if not by:
        return _number_globally(df, order, name)
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    threshold = HOT_KEY_ROWS if hot_rows is None else hot_rows
    if threshold <= 0 or (bounded_by is not None and bounded_by.count() <= threshold):
        return df.withColumn(name, F.row_number().over(w))
    keys = list(by)
    hot = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > threshold)
    # At most rows / threshold keys can pass, so this list is small.
    found = hot.select(*keys).limit(MAX_HOT_KEYS + 1).collect()
    if not found:
        return df.withColumn(name, F.row_number().over(w))
    hot_keys = df.sparkSession.createDataFrame(found, hot.select(*keys).schema)
    join_hot = F.broadcast(hot_keys) if len(found) <= MAX_HOT_KEYS else hot.select(*keys)
    cold = df.join(join_hot, keys, "left_anti").withColumn(name, F.row_number().over(w))
    warm = df.join(join_hot, keys, "left_semi")
    return cold.unionByName(_number_split(warm, keys, order, name))


# A key with more rows than this is numbered across many tasks.
HOT_KEY_ROWS = 5_000_000
# Up to this many hot keys are broadcast; beyond it they are joined by shuffle.
MAX_HOT_KEYS = 100_000


def _number_split(df: DataFrame, keys: list[str], order: Sequence[Column | str], name: str) -> DataFrame:
    """Number rows of a few huge groups without putting a group in one task.

    Rows are range-partitioned on (key, order), so a huge group spreads over
    many partitions in order.  Each (partition, key) run is numbered locally;
    a run is then shifted by the row count of the same key in earlier
    partitions.  Only a key that crosses a partition boundary needs a shift,
    so the shift table has fewer rows than there are partitions.
    """
    ensure_checkpoint_dir(df.sparkSession)
    order_cols = _cols(order)
    spread = df.repartitionByRange(*_cols(keys), *order_cols).withColumn("_part", F.spark_partition_id())
    # Fix the partition numbers once, whatever AQE does on a re-run.
    spread = spread.checkpoint(eager=True)
    local = Window.partitionBy("_part", *keys).orderBy(*order_cols)
    runs = spread.withColumn("_local", F.row_number().over(local))
    sizes = spread.groupBy("_part", *keys).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = sizes.withColumn("_shift", F.sum("_n").over(earlier)).where(F.col("_shift") > 0).drop("_n")
    return (
        runs.join(F.broadcast(shifts), ["_part", *keys], "left")
        .withColumn(name, F.col("_local") + F.coalesce(F.col("_shift"), F.lit(0)))
        .drop("_part", "_local", "_shift")
    )


def top_k(
    df: DataFrame,
    by: Sequence[Column | str],
    order: Sequence[Column | str],
    k: int,
    name: str = "position",
) -> DataFrame:
    """The first ``k`` rows of each ``by`` group, numbered from 1."""
    if not by:
        first = df.orderBy(*_cols(order)).limit(k)
        # At most k rows reach this window.
        return first.withColumn(name, F.row_number().over(Window.orderBy(*_cols(order))))
    w = Window.partitionBy(*_cols(by)).orderBy(*_cols(order))
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= k)


def _number_globally(df: DataFrame, order: Sequence[Column | str], name: str) -> DataFrame:
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    order_cols = _cols(order)
    sorted_rows = (
        df.repartitionByRange(*order_cols)
        .sortWithinPartitions(*order_cols)
        .withColumn("_row_id", F.monotonically_increasing_id())
    )
    # Materialise once so the partition numbers seen by the counts below and by
    # the rows themselves are the same, whatever AQE does with the shuffle.
    sorted_rows = sorted_rows.checkpoint(eager=True)
    part = F.shiftright("_row_id", _LOCAL_BITS)
    local = F.col("_row_id").bitwiseAND((1 << _LOCAL_BITS) - 1)
    counts = sorted_rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    # One row per partition: a bounded table, so an unpartitioned window is fine.
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = sorted_rows.withColumn("_part", part).join(F.broadcast(offsets), "_part")
    return numbered.withColumn(name, (local + F.col("_offset") + 1).cast("long")).drop(
        "_part", "_offset", "_row_id"
    )


def values_at(df: DataFrame, column: str, positions: Sequence[int]) -> list:
    """The values at some positions (from 1) of the sorted, non-NULL ``column``, exactly.

    Equal values are counted before they move.  Sorted ranges of values are
    summed apart, and only the values asked for reach the driver.
    """
    spark = df.sparkSession
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("_value")).agg(F.count(F.lit(1)).alias("_n"))
    ranges = counts.repartitionByRange("_value").withColumn("_part", F.spark_partition_id())
    # Stored, so that every later step sees the same ranges.
    path = new_output_dir(spark, "values")
    ranges.write.parquet(path)
    stored = spark.read.schema(ranges.schema).parquet(path)
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per range reaches this window.
    before = stored.groupBy("_part").agg(F.sum("_n").alias("_sum")).select(
        "_part", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before")
    )
    upto = F.sum("_n").over(Window.partitionBy("_part").orderBy("_value")) + F.col("_before")
    wanted = F.array(*[F.lit(p).cast("long") for p in sorted(set(positions))])
    last = stored.join(F.broadcast(before), "_part").withColumn("_last", upto)
    hit = F.filter(wanted, lambda p: (p <= F.col("_last")) & (p > F.col("_last") - F.col("_n")))
    found = last.select("_value", F.explode(hit).alias("_position")).collect()
    by_position = {r["_position"]: r["_value"] for r in found}
    return [by_position[p] for p in positions if p in by_position]
