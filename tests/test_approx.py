"""Approximate statistics stay within their stated error bounds."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketspark import Marketplace, jobs


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_distinct_buyers_within_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    m = Marketplace.load(spark, folder)
    exact = {
        r["seller_id"]: r["n"]
        for r in m.order_lines.join(m.order_headers.select(F.col("id").alias("order_id"), "user_id"), "order_id")
        .groupBy("seller_id").agg(F.countDistinct("user_id").alias("n")).collect()
    }
    got = {r["seller_id"]: r["buyers_estimate"] for r in jobs.approx_distinct_buyers(spark, folder).collect()}
    assert set(got) == set(exact)
    for seller, n in exact.items():
        if n <= 100:
            assert got[seller] == n
        else:
            assert abs(got[seller] - n) <= 0.05 * n


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_line_value_quantiles_within_rank_bounds(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    m = Marketplace.load(spark, folder)
    values = {}
    for r in m.lines.select("seller_id", (F.col("price") * F.col("quantity")).alias("v")).collect():
        values.setdefault(r["seller_id"], []).append(r["v"])
    got = {r["seller_id"]: (r["p50"], r["p90"]) for r in jobs.approx_line_value_quantiles(spark, folder).collect()}
    assert set(got) == set(values)
    for seller, vs in values.items():
        vs.sort()
        n = len(vs)
        for q, target in zip(got[seller], (0.5, 0.9)):
            assert q in vs
            ranks = [i + 1 for i, v in enumerate(vs) if v == q]
            assert min(abs(rank - target * n) for rank in ranks) <= 0.01 * n
