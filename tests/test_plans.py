"""Physical plans stay JVM-side and free of cartesian products."""

from __future__ import annotations

import pytest

from marketspark import jobs

READ_JOBS = [
    "effective_price", "units_sold", "product_rating_stats", "product_catalog", "search_products",
    "browse_catalog", "browse_match_count", "top_priced_products", "price_ceiling", "category_names",
    "featured_products", "product_offers", "default_seller", "entry_rated_search", "purchase_history",
    "recent_purchases", "purchase_summary", "spending_by_category", "spending_timeline", "order_details",
    "order_status_counts", "buyer_sellers", "seller_inventory", "seller_order_queue", "seller_order_lines",
    "seller_top_products", "seller_sales_timeline", "seller_fulfillment_breakdown", "seller_inventory_stats",
    "creator_stats", "user_listing_counts", "seller_directory", "seller_flags", "search_users", "lookup_users",
    "seller_profiles", "product_reviews_feed", "recent_reviews", "authored_reviews", "product_review_summary",
    "seller_review_summary", "seller_review_feed", "review_eligibility", "existing_reviews", "cart_lines",
    "cart_totals", "candidate_sellers", "wishlist", "cart_stock_shortfall", "checkout_precheck", "allocate_stock",
    "price_orders", "row_rule_violations", "key_violations", "dangling_references", "integrity_report",
    "approx_distinct_buyers", "approx_line_value_quantiles", "low_stock_offers",
]

FORBIDDEN = ["CartesianProduct", "BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas"]


@pytest.mark.parametrize("name", READ_JOBS)
def test_plan_is_jvm_only(spark, data_dir, name):
    df = getattr(jobs, name)(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    for word in FORBIDDEN:
        assert word not in plan, f"{name} plans {word}"


def test_scans_read_only_needed_columns(spark, data_dir):
    df = jobs.units_sold(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<id:bigint,product_id:bigint,quantity:int>" in plan
    assert "fulfillment_status" not in plan


def test_recent_lines_are_found_before_repeats_go_in_one_shuffle(spark, data_dir):
    key = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(key)
    spark.conf.set(key, "-1")
    try:
        df = jobs.seller_sales_timeline(spark, f"{data_dir}/sf0.001")
        plan = df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set(key, before)
    # Lines and orders move once each, to meet; the third shuffle brings the days of sellers together.
    assert plan.count("Exchange hashpartitioning") == 3
    assert plan.count("Exchange hashpartitioning(order_id") == 2


def test_date_filter_reaches_the_scan(spark, data_dir):
    df = jobs.seller_sales_timeline(spark, f"{data_dir}/sf0.001")
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(order_date,2025-12-02T00:00)" in plan
