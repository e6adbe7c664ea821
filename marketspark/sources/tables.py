"""Reading marketplace tables.

A :class:`Marketplace` names one snapshot: a folder with one Parquet dataset
per table.  Tables are read lazily with their declared schema, so Catalyst sees
the whole plan and prunes columns and pushes filters into every scan.
"""

from __future__ import annotations

import os
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketspark.functions.tasks import deal_crowded
from marketspark.schema import TABLES


def table_location(folder: str, name: str) -> str:
    """Where a table of a plain snapshot folder lives."""
    path = os.path.join(folder, f"{name}.parquet")
    # A local folder may hold the table without the suffix; remote stores always use it.
    local = folder.removeprefix("file:")
    if "://" not in local and not os.path.exists(os.path.join(local, f"{name}.parquet")):
        if os.path.exists(os.path.join(local, name)):
            path = os.path.join(folder, name)
    return path


def read_table(spark: SparkSession, folder: str, name: str, paths: list[str] | None = None) -> DataFrame:
    """Read one table of a snapshot with its declared column types."""
    paths = paths or [table_location(folder, name)]
    declared = TABLES.get(name)
    reader = spark.read
    if declared is not None:
        reader = reader.schema(declared.schema)
    return reader.parquet(*paths)


@dataclass
class Marketplace:
    """The tables of one snapshot, overridable one by one.

    ``with_tables`` returns a copy with some tables replaced, which is how the
    change and checkout operators hand a new state to the next step.
    """

    spark: SparkSession
    folder: str | None = None
    overrides: dict[str, DataFrame] = field(default_factory=dict)
    paths: dict[str, list[str]] = field(default_factory=dict)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Marketplace":
        """A snapshot folder; a published snapshot's manifest says where each table lives."""
        from marketspark.sources.sinks import manifest_paths

        return cls(spark, folder, {}, manifest_paths(spark, folder))

    @classmethod
    def of(cls, spark: SparkSession, **tables: DataFrame) -> "Marketplace":
        return cls(spark, None, dict(tables))

    def table(self, name: str) -> DataFrame:
        if name in self.overrides:
            return self.overrides[name]
        if self.folder is None:
            raise KeyError(f"table {name} is not part of this marketplace")
        return read_table(self.spark, self.folder, name, self.paths.get(name))

    def stored_paths(self, name: str) -> list[str] | None:
        """The files of a table that no operator has replaced, else None."""
        if name in self.overrides or self.folder is None:
            return None
        return self.paths.get(name) or [table_location(self.folder, name)]

    def with_tables(self, **tables: DataFrame) -> "Marketplace":
        return Marketplace(self.spark, self.folder, {**self.overrides, **tables}, self.paths)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in TABLES:
            raise AttributeError(name)
        return self.table(name)

    @property
    def lines(self) -> DataFrame:
        """Distinct order lines: repeated deliveries of a line share its id and are identical."""
        return self.table("order_lines").dropDuplicates(["id"])

    def lines_with(self, orders: DataFrame, *columns: str) -> DataFrame:
        """Distinct lines with their orders: id, order_id, ``columns``, then the columns of ``orders``.

        For all or most orders; see ``lines_of`` for a few.  One sort by order
        and line serves both the join and the removal of repeats, which are
        neighbours then.  A task holds its lines once, in a sort that can spill,
        and no hash table of them.  Large tables get more tasks, not larger ones.
        """
        stored = self.table("order_lines")
        lines = stored.where("order_id IS NOT NULL").select("id", "order_id", *columns)
        lines = deal_crowded(lines, stored.count(), "order_id")
        line = F.struct("id")  # tells a line without id from no line before
        before = F.lag(line).over(Window.partitionBy("order_id").orderBy("id"))
        lines = lines.withColumn("_repeat", before.eqNullSafe(line)).where("NOT _repeat").drop("_repeat")
        return lines.join(orders, "order_id")

    def lines_of(self, orders: DataFrame, *columns: str) -> DataFrame:
        """Distinct lines of a few orders: id, order_id, ``columns``, then the columns of ``orders``.

        Lines meet their orders before repeats go, so lines of other orders are
        dropped first and one shuffle on order_id serves both steps.
        """
        lines = self.table("order_lines").select("id", "order_id", *columns)
        return lines.join(orders, "order_id").dropDuplicates(["order_id", "id"])
