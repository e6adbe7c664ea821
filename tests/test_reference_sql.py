"""Each query with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from marketspark import jobs
from marketspark.operators import (
    baskets_sql,
    buyers_sql,
    carts_sql,
    catalog_sql,
    directory_sql,
    integrity_sql,
    quality_sql,
    reports_sql,
    reviews_sql,
    sellers_sql,
)
from marketspark.operators.changes import catalog_changes_sql, changes_sql, more_changes_sql
from marketspark.operators import checkout_sql, payouts_sql, restock_sql
from marketspark.plans import snapshot_sql
from marketspark.streaming import reconciliation_sql
from oracle import compare, duck

CASES = [
    ("units_sold", jobs.units_sold, catalog_sql.UNITS_SOLD),
    ("product_rating_stats", jobs.product_rating_stats, catalog_sql.PRODUCT_RATING_STATS),
    ("category_names", jobs.category_names, catalog_sql.CATEGORY_NAMES),
    ("product_offers", jobs.product_offers, catalog_sql.PRODUCT_OFFERS),
    ("default_seller", jobs.default_seller, catalog_sql.DEFAULT_SELLER),
    ("purchase_history", jobs.purchase_history, buyers_sql.PURCHASE_HISTORY),
    ("recent_purchases", jobs.recent_purchases, buyers_sql.RECENT_PURCHASES),
    ("purchase_summary", jobs.purchase_summary, buyers_sql.PURCHASE_SUMMARY),
    ("spending_by_category", jobs.spending_by_category, buyers_sql.SPENDING_BY_CATEGORY),
    ("spending_timeline", jobs.spending_timeline, buyers_sql.SPENDING_TIMELINE),
    ("order_details", jobs.order_details, buyers_sql.ORDER_DETAILS),
    ("order_status_counts", jobs.order_status_counts, buyers_sql.ORDER_STATUS_COUNTS),
    ("buyer_sellers", jobs.buyer_sellers, buyers_sql.BUYER_SELLERS),
    ("seller_inventory", jobs.seller_inventory, sellers_sql.SELLER_INVENTORY),
    ("seller_order_queue", jobs.seller_order_queue, sellers_sql.SELLER_ORDER_QUEUE),
    ("seller_order_lines", jobs.seller_order_lines, sellers_sql.SELLER_ORDER_LINES),
    ("seller_top_products", jobs.seller_top_products, sellers_sql.SELLER_TOP_PRODUCTS),
    ("seller_sales_timeline", jobs.seller_sales_timeline, sellers_sql.SELLER_SALES_TIMELINE),
    ("seller_fulfillment_breakdown", jobs.seller_fulfillment_breakdown, sellers_sql.SELLER_FULFILLMENT_BREAKDOWN),
    ("seller_inventory_stats", jobs.seller_inventory_stats, sellers_sql.SELLER_INVENTORY_STATS),
    ("creator_stats", jobs.creator_stats, sellers_sql.CREATOR_STATS),
    ("user_listing_counts", jobs.user_listing_counts, directory_sql.USER_LISTING_COUNTS),
    ("seller_directory", jobs.seller_directory, directory_sql.SELLER_DIRECTORY),
    ("seller_flags", jobs.seller_flags, directory_sql.SELLER_FLAGS),
    ("search_users", jobs.search_users, directory_sql.SEARCH_USERS),
    ("lookup_users", jobs.lookup_users, directory_sql.LOOKUP_USERS),
    ("seller_profiles", jobs.seller_profiles, directory_sql.SELLER_PROFILES),
    ("product_reviews_feed", jobs.product_reviews_feed, reviews_sql.PRODUCT_REVIEWS_FEED),
    ("recent_reviews", jobs.recent_reviews, reviews_sql.RECENT_REVIEWS),
    ("authored_reviews", jobs.authored_reviews, reviews_sql.AUTHORED_REVIEWS),
    ("product_review_summary", jobs.product_review_summary, reviews_sql.PRODUCT_REVIEW_SUMMARY),
    ("seller_review_summary", jobs.seller_review_summary, reviews_sql.SELLER_REVIEW_SUMMARY),
    ("seller_review_feed", jobs.seller_review_feed, reviews_sql.SELLER_REVIEW_FEED),
    ("review_eligibility", jobs.review_eligibility, reviews_sql.REVIEW_ELIGIBILITY),
    ("existing_reviews", jobs.existing_reviews, reviews_sql.EXISTING_REVIEWS),
    ("cart_lines", jobs.cart_lines, carts_sql.CART_LINES),
    ("cart_totals", jobs.cart_totals, carts_sql.CART_TOTALS),
    ("candidate_sellers", jobs.candidate_sellers, carts_sql.CANDIDATE_SELLERS),
    ("wishlist", jobs.wishlist, carts_sql.WISHLIST),
    ("cart_stock_shortfall", jobs.cart_stock_shortfall, carts_sql.CART_STOCK_SHORTFALL),
    ("checkout_precheck", jobs.checkout_precheck, carts_sql.CHECKOUT_PRECHECK),
    ("row_rule_violations", jobs.row_rule_violations, quality_sql.ROW_RULE_VIOLATIONS),
    ("key_violations", jobs.key_violations, quality_sql.KEY_VIOLATIONS),
    ("dangling_references", jobs.dangling_references, quality_sql.DANGLING_REFERENCES),
    ("integrity_report", jobs.integrity_report, integrity_sql.INTEGRITY_REPORT),
    ("rebuild_snapshot", jobs.rebuild_snapshot, snapshot_sql.REBUILD_SNAPSHOT),
    ("backfill_offers", jobs.backfill_offers, changes_sql.BACKFILL_OFFERS),
    ("apply_fulfilments", jobs.apply_fulfilments, changes_sql.APPLY_FULFILMENTS),
    ("apply_cart_updates", jobs.apply_cart_updates, changes_sql.APPLY_CART_UPDATES),
    ("apply_restocks", jobs.apply_restocks, changes_sql.APPLY_RESTOCKS),
    ("apply_listing_updates", jobs.apply_listing_updates, changes_sql.APPLY_LISTING_UPDATES),
    ("apply_wish_adds", jobs.apply_wish_adds, changes_sql.APPLY_WISH_ADDS),
    ("apply_deletes", jobs.apply_deletes, changes_sql.APPLY_DELETES),
    ("apply_new_listings", jobs.apply_new_listings, more_changes_sql.APPLY_NEW_LISTINGS),
    ("apply_cart_adds", jobs.apply_cart_adds, more_changes_sql.APPLY_CART_ADDS),
    ("apply_registrations", jobs.apply_registrations, more_changes_sql.APPLY_REGISTRATIONS),
    ("apply_profile_updates", jobs.apply_profile_updates, more_changes_sql.APPLY_PROFILE_UPDATES),
    ("apply_product_review_inserts", jobs.apply_product_review_inserts, more_changes_sql.APPLY_PRODUCT_REVIEW_INSERTS),
    ("apply_product_review_upserts", jobs.apply_product_review_upserts, more_changes_sql.APPLY_PRODUCT_REVIEW_UPSERTS),
    ("apply_balance_changes", jobs.apply_balance_changes, more_changes_sql.APPLY_BALANCE_CHANGES),
    ("units_sold_stream", jobs.units_sold_stream, more_changes_sql.UNITS_SOLD_STREAM),
    ("rating_stats_stream", jobs.rating_stats_stream, more_changes_sql.RATING_STATS_STREAM),
    ("seller_sales_stream", jobs.seller_sales_stream, more_changes_sql.SELLER_SALES_STREAM),
    ("apply_new_products", jobs.apply_new_products, catalog_changes_sql.APPLY_NEW_PRODUCTS),
    ("apply_product_edits", jobs.apply_product_edits, catalog_changes_sql.APPLY_PRODUCT_EDITS),
    ("apply_seller_reviews", jobs.apply_seller_reviews, catalog_changes_sql.APPLY_SELLER_REVIEWS),
    ("csv_round_trip", jobs.csv_round_trip, catalog_changes_sql.CSV_ROUND_TRIP),
    ("allocate_stock", jobs.allocate_stock, checkout_sql.ALLOCATE_STOCK),
    ("price_orders", jobs.price_orders, checkout_sql.PRICE_ORDERS),
    ("low_stock_offers", jobs.low_stock_offers, restock_sql.LOW_STOCK_OFFERS),
    ("seller_payouts", jobs.seller_payouts, payouts_sql.SELLER_PAYOUTS),
    ("frequently_bought_together", jobs.frequently_bought_together, baskets_sql.FREQUENTLY_BOUGHT_TOGETHER),
    ("purchase_history_sorts", jobs.purchase_history_sorts, buyers_sql.PURCHASE_HISTORY_SORTS),
    ("buyer_retention", jobs.buyer_retention, buyers_sql.BUYER_RETENTION),
    ("abandoned_carts", jobs.abandoned_carts, carts_sql.ABANDONED_CARTS),
    ("recommended_products", jobs.recommended_products, baskets_sql.RECOMMENDED_PRODUCTS),
    ("sales_report", jobs.sales_report, reports_sql.SALES_REPORT),
    ("buyer_segments", jobs.buyer_segments, reports_sql.BUYER_SEGMENTS),
    ("order_reconciliation_stream", jobs.order_reconciliation_stream, reconciliation_sql.ORDER_RECONCILIATION),
]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck(folder)


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, con, name, job, sql):
    same, message = compare(job(spark, folder), sql, con)
    assert same, f"{name}: {message}"
