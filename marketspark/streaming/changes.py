"""Continuous change application.

Change requests are read as a file stream.  Each micro-batch is applied to
the latest published snapshot and published as the next one, in a folder
named by the batch id.  The streaming checkpoint records finished batches;
after a stop, a batch whose snapshot was already published is not applied
again, and a batch that was cut short is redone from the snapshot before it.
So every request is applied exactly once, across stops and restarts.

Within a micro-batch requests apply in seq order; batches apply in arrival
order.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.plans.changes import write_change_batch
from marketspark.session import new_output_dir
from marketspark.sources.sinks import MANIFEST
from marketspark.sources.tables import Marketplace
from marketspark.streaming.running import _children, _exists, read_stream

_BATCH = re.compile(r"batch_id=(\d+)$")


def published(spark: SparkSession, snapshots: str) -> list[tuple[int, str]]:
    """(batch id, folder) of published snapshots, oldest first.

    A batch may have several attempt folders; only one with a manifest counts.
    """
    found = []
    for path in _children(spark, snapshots):
        m = _BATCH.search(path.rstrip("/"))
        if not m:
            continue
        done = [a for a in _children(spark, path) if _exists(spark, f"{a}/{MANIFEST}")]
        if done:
            found.append((int(m.group(1)), done[0]))
    return sorted(found)


class ChangeStream:
    """Applies a stream of change requests to an evolving snapshot."""

    def __init__(self, spark: SparkSession, source: str, folder: str | None = None):
        self.spark = spark
        self.source = source
        self.folder = folder or new_output_dir(spark, "change-stream")
        self.snapshots = f"{self.folder}/snapshots"
        self.checkpoint = f"{self.folder}/checkpoint"

    def current(self, before: int | None = None) -> Marketplace:
        """The latest published snapshot (before batch ``before``), else the source."""
        done = [(b, p) for b, p in published(self.spark, self.snapshots) if before is None or b < before]
        return Marketplace.load(self.spark, done[-1][1] if done else self.source)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        if any(b == batch_id for b, _ in published(self.spark, self.snapshots)):
            return
        state = self.current(before=batch_id)
        folder = f"{self.snapshots}/batch_id={batch_id}/attempt={uuid.uuid4().hex}"
        write_change_batch(self.spark, state, batch, folder=folder)

    def run(self) -> None:
        # A request redelivered in a later micro-batch is dropped here.
        requests = read_stream(self.spark, self.source, "change_requests").dropDuplicates(["seq"])
        query = (
            requests.writeStream.foreachBatch(self.apply)
            .option("checkpointLocation", self.checkpoint)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()

    def outcomes(self) -> DataFrame:
        """Outcome of every applied request, each seq once, with the batch that applied it."""
        parts = [
            self.spark.read.parquet(f"{p}/outcomes.parquet").withColumn("batch_id", F.lit(b).cast("long"))
            for b, p in published(self.spark, self.snapshots)
        ]
        if not parts:
            schema = "seq bigint, op string, status string, reason string, deleted bigint, batch_id bigint"
            return self.spark.createDataFrame([], schema)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
