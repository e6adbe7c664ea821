"""Sinks: snapshot tables, reject lists and JSON exports.

Writes always go to a fresh folder.  A snapshot becomes visible to readers
only when its manifest is written, after every table has been written, so a
reader never sees half a snapshot and a failed job leaves nothing published.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

MANIFEST = "_manifest"


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def write_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Write one table of a new snapshot and return it read back from storage.

    Reading back cuts the lineage: later stages start from the written files,
    not from the plan that produced them.
    """
    path = table_path(folder, name)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, folder: str, tables: list[str], paths: dict[str, list[str]] | None = None) -> None:
    """Mark a snapshot complete by writing its manifest last.

    ``paths`` names the places of tables that share files with an earlier
    snapshot: unchanged tables, and those that only gained rows.  The files are
    referenced, not copied, so the earlier snapshot must be kept while a later
    one points into it.
    """
    paths = {**{t: [table_path(folder, t)] for t in tables}, **(paths or {})}
    rows = [(t, path) for t, places in paths.items() for path in places]
    spark.createDataFrame(rows, "table_name string, path string").coalesce(1).write.mode("errorifexists").json(
        os.path.join(folder, MANIFEST)
    )


def manifest_paths(spark: SparkSession, folder: str) -> dict[str, list[str]]:
    """Where each table of a published snapshot lies (empty for a plain folder of tables)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(os.path.join(folder, MANIFEST))
    if not path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path):
        return {}
    # A row per table and for each time it gained rows.
    places: dict[str, list[str]] = {}
    for row in spark.read.schema("table_name string, path string").json(os.path.join(folder, MANIFEST)).collect():
        places.setdefault(row["table_name"], []).append(row["path"])
    return places


def write_json(df: DataFrame, folder: str) -> str:
    """JSON records, one per row, with NULL fields written as explicit nulls."""
    writer = df.write.mode("errorifexists").option("ignoreNullFields", "false")
    writer.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(folder)
    return folder

