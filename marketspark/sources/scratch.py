"""Intermediate tables of one multi-step job.

A job that iterates (change families, checkout rounds) writes each step's
result once as Parquet under its own run folder and reads it back.  Later
steps start from stored data: the plan stays short, nothing is computed
twice, and a lost executor costs one step, not the whole lineage.
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession

from marketspark.session import new_output_dir


class Scratch:
    def __init__(self, spark: SparkSession, job: str, folder: str | None = None):
        self.spark = spark
        self._owned = folder is None
        self.folder = folder or new_output_dir(spark, f"{job}-work")
        self._n = 0
        self._lock = threading.Lock()

    def keep(self, df: DataFrame, name: str) -> DataFrame:
        """Write ``df`` once and return it read back from storage."""
        with self._lock:
            self._n += 1
            path = f"{self.folder}/{self._n:04d}-{name}"
        df.write.mode("errorifexists").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def remove(self) -> None:
        """Delete this run's folder, only when this object created it."""
        if not self._owned:
            return
        jvm = self.spark.sparkContext._jvm
        path = jvm.org.apache.hadoop.fs.Path(self.folder)
        path.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
