"""Positions: the split numbering of huge groups equals a plain window."""

from __future__ import annotations

from pyspark.sql import Window
from pyspark.sql import functions as F

from marketspark.functions.ranking import number_rows, top_k


def rows(spark):
    # Made-up groups: key 1 holds most rows (a hot key), with ties in v.
    data = [(1, i % 37, i) for i in range(3000)] + [(k, i % 5, 10_000 + k * 100 + i) for k in range(2, 40)
                                                     for i in range(7)]
    return spark.createDataFrame(data, "k long, v long, id long").repartition(7)


def expected(df):
    w = Window.partitionBy("k").orderBy(F.col("v").desc(), "id")
    return {(r["id"], r["p"]) for r in df.withColumn("p", F.row_number().over(w)).collect()}


def test_split_numbering_matches_window(spark):
    df = rows(spark)
    got = number_rows(df, ["k"], [F.col("v").desc(), F.col("id")], name="p", hot_rows=100)
    assert {(r["id"], r["p"]) for r in got.collect()} == expected(df)


def test_plain_numbering_matches_window(spark):
    df = rows(spark)
    got = number_rows(df, ["k"], [F.col("v").desc(), F.col("id")], name="p", hot_rows=0)
    assert {(r["id"], r["p"]) for r in got.collect()} == expected(df)


def test_global_numbering_is_dense_and_ordered(spark):
    df = rows(spark)
    got = number_rows(df, [], [F.col("id")], name="p").collect()
    ordered = sorted(got, key=lambda r: r["id"])
    assert [r["p"] for r in ordered] == list(range(1, len(ordered) + 1))


def test_top_k_keeps_k_per_key(spark):
    df = rows(spark)
    got = top_k(df, ["k"], [F.col("v").desc(), F.col("id")], 3, name="p").collect()
    assert {(r["id"], r["p"]) for r in got} == {x for x in expected(df) if x[1] <= 3}
