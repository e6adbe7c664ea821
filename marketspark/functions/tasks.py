"""How many rows one task gets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Fits one memory page of a sort for rows of a dozen short columns.
TASK_ROWS = 500_000


def deal(df: DataFrame, rows: int, *keys: str, per_task: int | None = None) -> DataFrame:
    """Shuffle ``df``, of at most ``rows`` rows, by ``keys`` to tasks of about ``per_task`` rows (``TASK_ROWS``) or fewer.

    Spark sizes tasks by the compressed bytes they read.  Several sorts or hash
    tables in a row need many times that, so for such steps a larger table gets
    more tasks here, not larger ones.
    """
    tasks = max(df.sparkSession.sparkContext.defaultParallelism, -(-rows // (per_task or TASK_ROWS)))
    return df.repartition(tasks, *keys)


def crowded(spark: SparkSession, rows: int) -> bool:
    """Whether the session's shuffles would give a task more than ``TASK_ROWS`` of so many rows."""
    return rows > TASK_ROWS * int(spark.conf.get("spark.sql.shuffle.partitions"))


def deal_crowded(df: DataFrame, rows: int, *keys: str) -> DataFrame:
    """``deal`` where tasks would get too many rows otherwise; else Spark plans the shuffle as usual."""
    return deal(df, rows, *keys) if crowded(df.sparkSession, rows) else df
