"""Apply a whole batch of change requests to a snapshot.

All requests apply in seq order, whatever their kinds; see ``operators/changes/replay.py``.  Every new
table is written once to the run's scratch folder, so a lost executor recomputes at most one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators.changes.replay import replay
from marketspark.plans.snapshot import write_snapshot
from marketspark.schema import STATE_TABLES
from marketspark.sources.scratch import Scratch
from marketspark.sources.tables import Marketplace


def apply_change_batch(
    m: Marketplace, batch: DataFrame | None = None, scratch: Scratch | None = None
) -> tuple[Marketplace, DataFrame]:
    """(new state, outcomes) after applying every request of ``batch``.

    outcomes: seq, op, status ('applied', 'ignored' or 'rejected'), reason, deleted.
    """
    scratch = scratch or Scratch(m.spark, "changes")
    batch = scratch.keep((m.change_requests if batch is None else batch).dropDuplicates(["seq"]), "batch")
    tables, outcomes, _ = replay(m, batch, scratch)
    return m.with_tables(change_requests=batch, **tables), outcomes


def write_change_batch(spark: SparkSession, m: Marketplace, batch: DataFrame | None = None,
                       folder: str | None = None) -> tuple[str, dict[str, DataFrame]]:
    """Apply a batch and publish the next snapshot with its outcomes and rejects.

    Tables no request of the batch changed are referenced from the snapshot
    they came from rather than copied.
    """
    scratch = Scratch(spark, "changes")
    state, outcomes = apply_change_batch(m, batch, scratch)
    names = [t.name for t in STATE_TABLES]
    unchanged = {n: state.stored_paths(n) for n in names if state.stored_paths(n) is not None}
    tables = {n: state.table(n) for n in names if n not in unchanged}
    outcomes = scratch.keep(outcomes, "outcomes")
    rejects = outcomes.where("status = 'rejected'").select("seq", "op", "reason")
    result = write_snapshot(spark, "changes", {**tables, "outcomes": outcomes, "rejects": rejects}, folder, unchanged)
    scratch.remove()
    return result
