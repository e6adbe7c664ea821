"""Running aggregates maintained by Structured Streaming.

Sources are read as file streams in file order.  Redelivered rows are
dropped by a stateful de-duplication on their id, so a row delivered twice
counts once.  No watermark is set: late rows must still count, so state is
kept for every key (use the RocksDB state store provider on a cluster).

Each micro-batch's changed aggregate rows are written to their own folder
named by batch id; the streaming checkpoint records which batches are done.
After a stop, the query resumes from its checkpoint: a batch that was
already written is skipped, so nothing is lost or counted twice.  The
current result is the latest row per key over all written batches.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.schema import TABLES
from marketspark.session import new_output_dir

SUCCESS = "_SUCCESS"


#: New files of up to this size together make one micro-batch; a larger file makes its own.
BATCH_BYTES = 16 << 30


def read_stream(spark: SparkSession, folder: str, table: str, bytes_per_batch: int = BATCH_BYTES) -> DataFrame:
    """A table as a file stream, with its declared schema."""
    reader = spark.readStream.schema(TABLES[table].schema).option("maxBytesPerTrigger", bytes_per_batch)
    path = os.path.join(folder, f"{table}.parquet")
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{table}.parquet").parquet(folder)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def _is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def _children(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(s.getPath().toString() for s in fs.listStatus(p) if s.isDirectory())


def batch_writer(out: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function writing each batch once to ``out/batch_id=N/attempt=...``."""

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        base = f"{out}/batch_id={batch_id}"
        if any(_exists(spark, f"{a}/{SUCCESS}") for a in _children(spark, base)):
            return
        batch.write.parquet(f"{base}/attempt={uuid.uuid4().hex}")

    return write


def written_batches(spark: SparkSession, out: str, schema) -> DataFrame:
    """All complete batch outputs, with their batch_id."""
    paths = []
    for b in _children(spark, out):
        done = [a for a in _children(spark, b) if _exists(spark, f"{a}/{SUCCESS}")]
        if done:
            paths.append(done[0])
    if not paths:
        return spark.createDataFrame([], schema).withColumn("batch_id", F.lit(None).cast("long"))
    return spark.read.option("basePath", out).schema(schema).parquet(*paths).withColumn(
        "batch_id", F.regexp_extract(F.input_file_name(), r"batch_id=(\d+)", 1).cast("long")
    )


def latest_per_key(rows: DataFrame, keys: list[str]) -> DataFrame:
    """The row of the highest batch per key: the current running value."""
    w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return rows.withColumn("_r", F.row_number().over(w)).where("_r = 1").drop("_r", "batch_id")


def run_to_end(aggregated: DataFrame, out: str, checkpoint: str) -> None:
    """Process everything available now, then stop; restartable from ``checkpoint``."""
    query = (
        aggregated.writeStream.outputMode("update")
        .foreachBatch(batch_writer(out))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


class RunningAggregate:
    """A named running aggregate with its own output and checkpoint folders."""

    def __init__(self, spark: SparkSession, name: str, keys: list[str], folder: str | None = None):
        self.spark = spark
        self.keys = keys
        self.folder = folder or new_output_dir(spark, name)
        self.out = f"{self.folder}/updates"
        self.checkpoint = f"{self.folder}/checkpoint"

    def run(self, aggregated: DataFrame) -> None:
        self._schema = aggregated.schema
        run_to_end(aggregated, self.out, self.checkpoint)

    def result(self, schema=None) -> DataFrame:
        rows = written_batches(self.spark, self.out, schema or self._schema)
        return latest_per_key(rows, self.keys)
