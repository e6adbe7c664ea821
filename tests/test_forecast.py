"""The demand forecast: right sums, no look ahead, and better than repeating the last period."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from marketspark import Marketplace, jobs
from marketspark.operators.forecast import demand_forecast
from oracle import duck

SOLD = """
SELECT l.product_id, o.order_date::DATE AS day, SUM(l.quantity)::BIGINT AS units
FROM (SELECT DISTINCT * FROM order_lines) l JOIN order_headers o ON o.id = l.order_id GROUP BY ALL
"""


def test_past_periods_hold_the_units_sold_and_beat_the_last_period(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    rows = jobs.demand_forecast(spark, folder).collect()
    want = {}
    for product, day, units in duck(folder).sql(SOLD).fetchall():
        key = (product, (day - date(2026, 1, 1)).days // 28)
        want[key] = want.get(key, 0) + units
    error = repeated = 0
    for r in rows:
        period = (r["period_start"] - date(2026, 1, 1)).days // 28
        assert r["forecast"] >= 0
        if period == 0:
            assert r["sold"] is None
            continue
        sold = want.get((r["product_id"], period), 0)
        assert r["sold"] == sold
        error += (r["forecast"] - sold) ** 2
        repeated += (want.get((r["product_id"], period - 1), 0) - sold) ** 2
    products = spark.read.parquet(f"{folder}/products.parquet").count()
    assert len(rows) == 14 * products
    assert error <= 0.65 * repeated


def test_later_orders_do_not_change_a_forecast(spark, data_dir):
    m = Marketplace.load(spark, f"{data_dir}/sf0.001")
    cut = date(2025, 7, 17)  # the start of a period
    early = m.with_tables(order_headers=m.order_headers.where(F.col("order_date") < F.lit(cut)))

    def forecasts(market):
        rows = demand_forecast(market, date(2026, 1, 1)).where(F.col("period_start") <= F.lit(cut)).collect()
        return {(r["product_id"], r["period_start"]): r["forecast"] for r in rows}

    before = forecasts(m)
    assert cut in {day for _, day in before}
    assert before == forecasts(early)
