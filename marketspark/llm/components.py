"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.sources.scratch import Scratch


def connected_components(edges: DataFrame, scratch: Scratch) -> DataFrame:
    """(node, root): the smallest node that each node of `edges` (a, b) is connected with.

    Every round renames each node to its smallest neighbour and drops the edges within a name, so
    the graph shrinks until no edge is left. Rounds read stored tables, which lets Spark split the
    joins on a node with very many edges.
    """
    edges = scratch.keep(edges.where("a <> b").distinct(), "edges")
    labels = None
    while True:
        both = edges.union(edges.select("b", "a"))
        names = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        names = scratch.keep(names.select("node", F.least("node", "least").alias("name")), "names")
        if labels is None:
            labels = names.withColumnRenamed("name", "root")
        else:
            renamed = labels.join(names, labels["root"] == names["node"], "left")
            labels = renamed.select(labels["node"], F.coalesce("name", "root").alias("root"))
        labels = scratch.keep(labels, "labels")
        left = names.toDF("a", "new_a")
        right = names.toDF("b", "new_b")
        edges = edges.join(left, "a").join(right, "b").where("new_a <> new_b")
        edges = edges.select(F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b"))
        edges = scratch.keep(edges.distinct(), "edges")
        if edges.isEmpty():
            return labels
