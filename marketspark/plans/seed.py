"""Seed folders: rebuild a snapshot from headerless CSV files, and check that
a snapshot survives a CSV round trip unchanged."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketspark.plans.parallel import run_all
from marketspark.plans.snapshot import rebuild_snapshot
from marketspark.schema import STATE_TABLES
from marketspark.session import new_output_dir
from marketspark.sources.csv import file_columns, load_seed_folder, write_seed_csv
from marketspark.sources.tables import Marketplace


def rebuild_from_seed(spark: SparkSession, seed_folder: str, as_of: datetime,
                      files: dict[str, str] | None = None) -> tuple[str, DataFrame, DataFrame]:
    """Load a seed folder, then rebuild a consistent snapshot from it:
    (snapshot folder, per-table summary, load rejects)."""
    tables, load_rejects = load_seed_folder(spark, seed_folder, as_of, files)
    folder, summary = rebuild_snapshot(spark, None, tables=tables)
    return folder, summary, load_rejects


def _compared(original: DataFrame, back: DataFrame) -> DataFrame:
    """One row (rows_written, rows_loaded, rows_differing), from one shuffle and one pass over each side.

    Rows are compared as multisets: of a row that one side has more often, the surplus differs.
    """
    written, loaded = F.count_if("_written").alias("written"), F.count_if(~F.col("_written")).alias("loaded")
    both = original.withColumn("_written", F.lit(True)).unionByName(back.withColumn("_written", F.lit(False)))
    counts = both.groupBy(*original.columns).agg(written, loaded)
    told = {"rows_written": F.col("written"), "rows_loaded": F.col("loaded"), "rows_differing": F.abs(F.col("written") - F.col("loaded"))}
    return counts.agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(name) for name, n in told.items()])


def csv_round_trip(spark: SparkSession, m: Marketplace, as_of: datetime) -> DataFrame:
    """Write every state table as a seed file, load it back, and count per
    table the rows written, loaded, rejected and differing (over the columns
    the file carries)."""
    folder = new_output_dir(spark, "seed-csv")
    run_all([lambda t=t: write_seed_csv(m.table(t.name), t.name, f"{folder}/{t.name}") for t in STATE_TABLES])
    loaded, rejects = load_seed_folder(spark, folder, as_of, {t.name: t.name for t in STATE_TABLES})
    parts = []
    for t in STATE_TABLES:
        cols = file_columns(t.name)
        rejected = rejects.where(F.col("table_name") == t.name).agg(F.count(F.lit(1)).alias("rows_rejected"))
        # One row each.
        parts.append(
            _compared(m.table(t.name).select(*cols), loaded[t.name].select(*cols)).crossJoin(rejected)
            .select(F.lit(t.name).alias("table_name"), "rows_written", "rows_loaded", "rows_rejected", "rows_differing")
        )
    return reduce(DataFrame.unionByName, parts)
