"""Shared pieces of the bulk change operators.

Every change operator takes a request table with a unique ``seq`` and a
``ts`` and returns ``(new table, rejects)``.  The result equals applying the
requests one at a time in ``seq`` order.  Instead of a loop, each operator
finds, per key, which requests win ("last wins" is ``max_by(..., seq)``,
"first wins" is ``min_by``), then merges the winners into the table with one
join.  Nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketspark.sources.tables import Marketplace

REJECT_COLUMNS = ["seq", "op", "reason"]


def requests(m: Marketplace, *ops: str) -> DataFrame:
    """Change requests of the given ops, one per seq (redeliveries collapse)."""
    return m.change_requests.where(F.col("op").isin(*ops)).dropDuplicates(["seq"])


def first_failure(*checks: tuple[Column, str]) -> Column:
    """The reason of the first failing check, NULL when all pass.

    Each check is (failed condition, reason); a NULL condition counts as passed.
    """
    out = F.lit(None).cast("string")
    for failed, reason in reversed(checks):
        out = F.when(F.coalesce(failed, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def split(judged: DataFrame, reason: str = "reason") -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects) of requests carrying a reason column."""
    accepted = judged.where(F.col(reason).isNull()).drop(reason)
    rejects = judged.where(F.col(reason).isNotNull()).select("seq", "op", F.col(reason).alias("reason"))
    return accepted, rejects


def exists_in(df: DataFrame, col: str, parent: DataFrame, parent_col: str = "id", flag: str | None = None) -> DataFrame:
    """Add a boolean ``flag`` telling whether ``col`` names a row of ``parent``."""
    flag = flag or f"_{col}_known"
    keys = parent.select(F.col(parent_col).alias("_k")).distinct().withColumn(flag, F.lit(True))
    joined = df.join(keys, df[col] == keys["_k"], "left").drop("_k")
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def new_ids(existing: DataFrame, id_col: str, new_rows: DataFrame, seq_col: str = "seq") -> DataFrame:
    """Give each new row an id never used before: above the table's highest
    id, offset by the row's request seq within the batch.

    Seqs are unique, so ids are unique; no global sort is needed.  Ids are
    not dense, as elsewhere in the data.
    """
    top = existing.agg(F.coalesce(F.max(id_col), F.lit(-1)).alias("_top"))
    low = new_rows.agg(F.min(seq_col).alias("_low"))
    # Two one-row aggregates.
    bounds = top.crossJoin(low)
    return new_rows.crossJoin(F.broadcast(bounds)).withColumn(
        id_col, (F.col("_top") + 1 + F.col(seq_col) - F.col("_low")).cast("long")
    ).drop("_top", "_low")


MOST = 2**31 - 1  # of an int column


def refuse_overflow(accepted: DataFrame, key: list[str], table: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted, rejects): additions of ``_qty`` to ``quantity``, without those that would overflow it.

    Only rows whose additions overflow in sum are gone through in seq order.
    """
    sums = accepted.groupBy(*key).agg(F.sum("_qty").alias("_sum")).join(table.select(*key, "quantity"), key, "left")
    start = F.coalesce("quantity", F.lit(0)).cast("long")
    over = sums.select(*key, start.alias("_start")).where(start + F.col("_sum") > MOST)
    steps = accepted.join(over, key).groupBy(*key).agg(
        F.first("_start").alias("_start"),
        F.sort_array(F.collect_list(F.struct("seq", "op", F.col("_qty").cast("long").alias("n")))).alias("_steps"),
    )
    none = F.array().cast("array<struct<seq:bigint,op:string>>")

    def step(state, ask):
        fits = state["n"] + ask["n"] <= MOST
        refused = F.array_append(state["refused"], F.struct(ask["seq"].alias("seq"), ask["op"].alias("op")))
        return F.struct(
            F.when(fits, state["n"] + ask["n"]).otherwise(state["n"]).alias("n"),
            F.when(fits, state["refused"]).otherwise(refused).alias("refused"),
        )

    folded = F.aggregate("_steps", F.struct(F.col("_start").alias("n"), none.alias("refused")), step)
    refused = steps.select(F.explode(folded.getField("refused")).alias("r")).select("r.seq", "r.op", F.lit("overflow").alias("reason"))
    return accepted.join(refused.select("seq"), "seq", "left_anti"), refused
