"""What buyers order together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketspark.functions.ranking import top_k
from marketspark.functions.tasks import deal
from marketspark.sources.scratch import Scratch
from marketspark.sources.tables import Marketplace

# Products of one order that a task pairs at once with as many others.
BLOCK = 200
# Other products that a product page names.
COMPANIONS = 5


def bought_together(m: Marketplace, block: int = BLOCK) -> DataFrame:
    """a, b, orders: in how many orders two existing products (a < b) are bought together.

    The products of an order larger than ``block`` are dealt to blocks, and
    each two blocks meet on their own, so no task pairs a huge order alone.
    """
    scratch = Scratch(m.spark, "baskets")
    known = m.products.select(F.col("id").alias("product_id"))
    items = m.order_lines.select("order_id", "product_id").distinct().join(known, "product_id", "left_semi")
    items = scratch.keep(items, "items")
    sizes = items.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("_blocks"), F.count(F.lit(1)).alias("_n"))
    dealt = items.join(sizes.where("_n > 1"), "order_id")
    own = F.pmod(F.xxhash64("product_id"), F.col("_blocks"))
    dealt = dealt.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_blocks") - 1)))
    dealt = dealt.select(
        "order_id", F.least("_own", "_other").alias("_i"), F.greatest("_own", "_other").alias("_j"), "_own", "product_id"
    )
    left = dealt.withColumnsRenamed({"product_id": "a", "_own": "_of_a"})
    right = dealt.withColumnsRenamed({"product_id": "b", "_own": "_of_b"})
    met = left.join(right, ["order_id", "_i", "_j"]).where("a < b AND (_i = _j OR _of_a <> _of_b)")
    return met.groupBy("a", "b").agg(F.count(F.lit(1)).alias("orders"))


def companions(m: Marketplace, k: int = COMPANIONS) -> DataFrame:
    """product_id, rank, other_id, orders: the k products most often bought in the same order, ties by id."""
    pairs = Scratch(m.spark, "together").keep(bought_together(m), "pairs")
    both = pairs.toDF("product_id", "other_id", "orders").unionByName(pairs.toDF("other_id", "product_id", "orders"))
    return top_k(both, ["product_id"], [F.col("orders").desc(), F.col("other_id").asc()], k, "rank")


def frequently_bought_together(m: Marketplace, k: int = COMPANIONS) -> DataFrame:
    """Per product the k others most often bought in the same order, with their names."""
    names = m.products.select(F.col("id").alias("other_id"), F.col("name").alias("other_name"))
    return companions(m, k).join(names, "other_id").select(
        "product_id", F.col("rank").cast("int"), "other_id", "other_name", "orders"
    )


def recommended_products(m: Marketplace, k: int = 10) -> DataFrame:
    """For every buyer the k available products that go best with what they have bought, and aren't among it.

    A product scores the orders that it shares with each product the buyer has,
    where it is one of that product's ``companions``; ``because_id`` is the one with
    which it shares most.
    """
    orders = m.order_headers.select(F.col("id").alias("order_id"), "user_id")
    bought = m.table("order_lines").select("order_id", "product_id").join(orders, "order_id")
    bought = Scratch(m.spark, "recommended").keep(bought.select("user_id", "product_id").distinct(), "bought")
    names = m.products.where("available").select("id", "name")
    known = companions(m).join(names, F.col("other_id") == F.col("id"), "left_semi").drop("rank")
    offered = bought.join(known, "product_id").select(
        "user_id", F.col("other_id").alias("id"), "orders", F.col("product_id").alias("_because")
    )
    # What a buyer has already is marked by a row without orders, so one grouping both scores and excludes.
    owned = bought.select("user_id", F.col("product_id").alias("id"))
    rows = offered.unionByName(owned, allowMissingColumns=True)
    # Few buyers are offered a product twice, so adding up before the shuffle would only sort all rows once more.
    rows = deal(rows, bought.count() * (1 + COMPANIONS), "user_id", "id")
    scored = rows.groupBy("user_id", "id").agg(
        F.sum("orders").alias("score"),
        F.max(F.struct("orders", (-F.col("_because")).alias("_because"))).alias("_best"),
        F.max(F.col("orders").isNull()).alias("_owned"),
    )
    best = top_k(scored.where("NOT _owned"), ["user_id"], [F.col("score").desc(), F.col("id").asc()], k, "rank")
    return best.join(names, "id").select(
        "user_id", F.col("rank").cast("int"), F.col("id").alias("product_id"), "name", "score",
        (-F.col("_best._because")).alias("because_id"),
    )
