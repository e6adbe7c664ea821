"""Spark session and storage locations.

Every job that writes a table (a new snapshot, a reject list, an export) writes
it below the folder the cluster names in ``spark.checkpoint.dir``.  That folder
is shared by all executors, so a written table survives the loss of any
executor and doubles as a lineage cut for later stages.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_KEY = "spark.checkpoint.dir"


def build_session(master: str = "local[*]", partitions: int = 8) -> SparkSession:
    """A session for local runs and tests; cluster jobs get theirs from spark-submit."""
    spark = (
        SparkSession.builder.master(master)
        .appName("marketspark")
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


# Settings for large clusters (set at submit time).  AQE sizes shuffle
# partitions from the data: start with many and let it coalesce towards the
# advisory size, split skewed join partitions, and keep streaming state in
# RocksDB on local disk rather than on the JVM heap.
CLUSTER_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1g",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
}


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a local one only when unset.

    A cluster must name the folder itself; only a local-mode session without a
    setting gets a fresh folder of its own.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir() or spark.conf.get(CHECKPOINT_KEY, None)
    if current:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(current)
        return current
    if not sc.master.startswith("local"):
        raise RuntimeError(f"set {CHECKPOINT_KEY} to a folder shared by all executors")
    folder = tempfile.mkdtemp(prefix="marketspark-ckpt-")
    sc.setCheckpointDir(folder)
    spark.conf.set(CHECKPOINT_KEY, folder)
    return folder


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job``; never an existing path."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base.rstrip("/"), "marketspark", f"{job}-{uuid.uuid4().hex}")
