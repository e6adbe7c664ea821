"""Runnable jobs: each takes ``(spark, folder)`` where ``folder`` holds one
Parquet dataset per marketplace table, and returns the result DataFrame.

The parameters are the shop's defaults (page sizes, top-k, the as-of time);
callers wanting others use the operator functions directly.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators import (
    approx,
    baskets,
    buyers,
    carts,
    catalog,
    checkout,
    directory,
    forecast,
    payouts,
    quality,
    reports,
    restock,
    reviews,
    segments,
    sellers,
)
from marketspark.operators.changes import accounts as change_accounts
from marketspark.operators.changes import carts as change_carts
from marketspark.operators.changes import misc as change_misc
from marketspark.operators.changes import offers as change_offers
from marketspark.operators.changes import products as change_products
from marketspark.operators.changes import reviews as change_reviews
from marketspark.plans import changes, exports, orders, search, seed, snapshot, versions
from marketspark.sources.tables import Marketplace
from marketspark.streaming import aggregates as stream_aggregates
from marketspark.streaming import changes as stream_changes
from marketspark.streaming import reconciliation

# The time "now" for as-of queries over the snapshot.
AS_OF = datetime(2026, 1, 1, 0, 0, 0)


def _m(spark: SparkSession, folder: str) -> Marketplace:
    return Marketplace.load(spark, folder)


# Catalog


def effective_price(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.effective_price(_m(spark, folder))


def units_sold(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.units_sold(_m(spark, folder))


def product_rating_stats(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_rating_stats(_m(spark, folder))


def product_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_catalog(_m(spark, folder))


def search_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.search_products(_m(spark, folder), q=" lamp ", min_price="20.00", max_price="200.00")


BROWSE = dict(q="lamp", min_price="10.00", max_price="300.00", ratings=("4", "5", "no_reviews"))


def browse_catalog(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.browse_products(
        _m(spark, folder), **BROWSE, sort="sales", direction="desc", page=1, per_page=50
    )


def browse_match_count(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.browse_count(_m(spark, folder), per_page=50, **BROWSE)


def top_priced_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.top_priced_products(_m(spark, folder), k=10)


def price_ceiling(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.price_ceiling(_m(spark, folder))


def category_names(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.category_names(_m(spark, folder))


def featured_products(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.featured_products(_m(spark, folder), n=5)


def product_offers(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.product_offers(_m(spark, folder))


def default_seller(spark: SparkSession, folder: str) -> DataFrame:
    return catalog.default_seller(_m(spark, folder))


def entry_rated_search(spark: SparkSession, folder: str) -> DataFrame:
    return search.rated_search(_m(spark, folder), word="widget", min_rating=3.0)


# Buyers


def purchase_history(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.purchase_history(_m(spark, folder))


def recent_purchases(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.recent_purchases(_m(spark, folder), k=10)


def purchase_summary(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.purchase_summary(_m(spark, folder))


def spending_by_category(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.spending_by_category(_m(spark, folder))


def spending_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.spending_timeline(_m(spark, folder), n=10)


def order_details(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.order_details(_m(spark, folder))


def order_status_counts(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.order_status_counts(_m(spark, folder))


def buyer_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return buyers.buyer_sellers(_m(spark, folder))


# Sellers


def seller_inventory(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_inventory(_m(spark, folder))


def seller_order_queue(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_order_queue(_m(spark, folder), status="all")


def seller_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_order_lines(_m(spark, folder))


def seller_top_products(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_top_products(_m(spark, folder), k=10)


def seller_sales_timeline(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_sales_timeline(_m(spark, folder), as_of=AS_OF, days=30)


def seller_fulfillment_breakdown(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_fulfillment_breakdown(_m(spark, folder))


def seller_inventory_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.seller_inventory_stats(_m(spark, folder))


def creator_stats(spark: SparkSession, folder: str) -> DataFrame:
    return sellers.creator_stats(_m(spark, folder))


# Directory


def user_listing_counts(spark: SparkSession, folder: str) -> DataFrame:
    return directory.user_listing_counts(_m(spark, folder))


def seller_directory(spark: SparkSession, folder: str) -> DataFrame:
    return directory.seller_directory(_m(spark, folder), q="mar")


def seller_flags(spark: SparkSession, folder: str) -> DataFrame:
    return directory.seller_flags(_m(spark, folder))


def search_users(spark: SparkSession, folder: str) -> DataFrame:
    return directory.search_users(_m(spark, folder), q="ros", limit=20)


def lookup_users(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return directory.lookup_users(m, directory.email_requests(m))


def seller_profiles(spark: SparkSession, folder: str) -> DataFrame:
    return directory.seller_profiles(_m(spark, folder))


# Reviews


def product_reviews_feed(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.product_reviews_feed(_m(spark, folder))


def recent_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.recent_reviews(_m(spark, folder), k=5)


def authored_reviews(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.authored_reviews(_m(spark, folder))


def product_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.product_review_summary(_m(spark, folder), sort="rating")


def seller_review_summary(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.seller_review_summary(_m(spark, folder), sort="rating")


def seller_review_feed(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.seller_review_feed(_m(spark, folder))


def review_eligibility(spark: SparkSession, folder: str) -> DataFrame:
    return reviews.review_eligibility(_m(spark, folder))


def existing_reviews(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return reviews.existing_reviews(m, reviews.review_submissions(m))


# Carts and wishlists


def cart_lines(spark: SparkSession, folder: str) -> DataFrame:
    return carts.cart_lines(_m(spark, folder))


def cart_totals(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return carts.cart_totals(m, m.checkout_requests)


def candidate_sellers(spark: SparkSession, folder: str) -> DataFrame:
    return carts.candidate_sellers(_m(spark, folder))


def wishlist(spark: SparkSession, folder: str) -> DataFrame:
    return carts.wishlist(_m(spark, folder))


def cart_stock_shortfall(spark: SparkSession, folder: str) -> DataFrame:
    return carts.cart_stock_shortfall(_m(spark, folder))


# Data quality and snapshots


def row_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.row_rule_violations(_m(spark, folder))


def key_violations(spark: SparkSession, folder: str) -> DataFrame:
    return quality.key_violations(_m(spark, folder))


def dangling_references(spark: SparkSession, folder: str) -> DataFrame:
    return quality.dangling_references(_m(spark, folder))


def integrity_report(spark: SparkSession, folder: str) -> DataFrame:
    return quality.integrity_report(_m(spark, folder))


def backfill_offers(spark: SparkSession, folder: str) -> DataFrame:
    inventory = quality.backfill_offers(_m(spark, folder))
    _, written = snapshot.write_snapshot(spark, "backfill", {"inventory": inventory})
    return written["inventory"]


def rebuild_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    _, summary = snapshot.rebuild_snapshot(spark, folder)
    return summary


# Bulk changes: each job writes the new table(s) and the rejects to a fresh
# folder under the session's checkpoint folder and returns the new table read back.


def _changed(spark: SparkSession, job: str, table: str, result) -> DataFrame:
    new_table, rejects = result
    _, written = snapshot.write_snapshot(spark, job, {table: new_table, "rejects": rejects})
    return written[table]


def apply_cart_adds(spark: SparkSession, folder: str) -> DataFrame:
    return _changed(spark, "cart-adds", "cart_items", change_carts.add_to_cart(_m(spark, folder)))


def apply_cart_updates(spark: SparkSession, folder: str) -> DataFrame:
    return _changed(spark, "cart-updates", "cart_items", change_carts.update_cart(_m(spark, folder)))


def apply_restocks(spark: SparkSession, folder: str) -> DataFrame:
    return _changed(spark, "restocks", "inventory", change_offers.restock(_m(spark, folder)))


def apply_new_listings(spark: SparkSession, folder: str) -> DataFrame:
    return _changed(spark, "new-listings", "inventory", change_offers.add_listings(_m(spark, folder)))


def apply_listing_updates(spark: SparkSession, folder: str) -> DataFrame:
    return _changed(spark, "listing-updates", "inventory", change_offers.update_listings(_m(spark, folder)))


def apply_new_products(spark: SparkSession, folder: str) -> DataFrame:
    return _changed(spark, "new-products", "products", change_products.create_products(_m(spark, folder)))


def apply_product_edits(spark: SparkSession, folder: str) -> DataFrame:
    return _changed(spark, "product-edits", "products", change_products.edit_products(_m(spark, folder)))


def apply_product_review_upserts(spark: SparkSession, folder: str) -> DataFrame:
    result = change_reviews.upsert_product_reviews(_m(spark, folder))
    return _changed(spark, "product-review-upserts", "product_reviews", result)


def apply_product_review_inserts(spark: SparkSession, folder: str) -> DataFrame:
    result = change_reviews.insert_product_reviews(_m(spark, folder))
    return _changed(spark, "product-review-inserts", "product_reviews", result)


def apply_seller_reviews(spark: SparkSession, folder: str) -> DataFrame:
    result = change_reviews.upsert_seller_reviews(_m(spark, folder))
    return _changed(spark, "seller-reviews", "seller_reviews", result)


def apply_wish_adds(spark: SparkSession, folder: str) -> DataFrame:
    return _changed(spark, "wish-adds", "wishes", change_misc.add_wishes(_m(spark, folder)))


def apply_deletes(spark: SparkSession, folder: str) -> DataFrame:
    tables, counts = change_misc.delete_by_key(_m(spark, folder))
    _, written = snapshot.write_snapshot(spark, "deletes", {**tables, "deleted": counts})
    return written["deleted"]


def apply_fulfilments(spark: SparkSession, folder: str) -> DataFrame:
    return _changed(spark, "fulfilments", "order_lines", change_misc.fulfill_lines(_m(spark, folder)))


def apply_registrations(spark: SparkSession, folder: str) -> DataFrame:
    return _changed(spark, "registrations", "accounts", change_accounts.register_users(_m(spark, folder)))


def apply_profile_updates(spark: SparkSession, folder: str) -> DataFrame:
    return _changed(spark, "profile-updates", "accounts", change_accounts.update_profiles(_m(spark, folder)))


def apply_balance_changes(spark: SparkSession, folder: str) -> DataFrame:
    accounts = _changed(spark, "balances", "accounts", change_accounts.apply_balance_changes(_m(spark, folder)))
    return accounts.select("id", "balance")


# Checkout


def checkout_precheck(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return checkout.checkout_precheck(m, m.checkout_requests)


def allocate_stock(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    return checkout.allocate_stock(m, m.checkout_requests)


def price_orders(spark: SparkSession, folder: str) -> DataFrame:
    m = _m(spark, folder)
    reqs = m.checkout_requests
    return checkout.price_orders(m, reqs, checkout.allocate_stock(m, reqs))


def checkout_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Which requests became orders, and what they cost."""
    return checkout_batch_outcomes(spark, folder).drop("balance", "lines")


def checkout_batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Every checkout request in seq order, with the stock and balances that it left."""
    return orders.write_checkouts(spark, _m(spark, folder))[1]["outcomes"]


# Approximate statistics


def approx_distinct_buyers(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_distinct_buyers(_m(spark, folder))


def approx_line_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    return approx.approx_line_value_quantiles(_m(spark, folder))


# Streams


def units_sold_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_aggregates.run_units_sold(spark, folder)


def seller_sales_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_aggregates.run_seller_sales(spark, folder)


def rating_stats_stream(spark: SparkSession, folder: str) -> DataFrame:
    return stream_aggregates.run_rating_stats(spark, folder)


def change_stream_apply(spark: SparkSession, folder: str) -> DataFrame:
    stream = stream_changes.ChangeStream(spark, folder)
    stream.run()
    return stream.outcomes()


def apply_change_batch(spark: SparkSession, folder: str) -> DataFrame:
    """What became of each change request, with the number of rows that removals deleted."""
    _, written = changes.write_change_batch(spark, _m(spark, folder))
    return written["outcomes"]


def apply_change_batch_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each change request of the batch was applied, ignored or rejected, and why."""
    return apply_change_batch(spark, folder).drop("deleted")


def offer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every price and stock level that offers had during the change batch."""
    return versions.offer_history(_m(spark, folder))


def catalog_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Only the catalog records to export again after the change batch."""
    return versions.catalog_changes(_m(spark, folder))


def snapshot_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Rows that checkouts and then changes insert, delete and update in each table."""
    return versions.snapshot_versions(spark, _m(spark, folder))


# Exports


def catalog_export(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export(spark, exports.catalog_records(_m(spark, folder)), "catalog-export")


def product_detail_export(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export(spark, exports.product_detail_records(_m(spark, folder)), "product-detail-export")


def seller_dashboard_export(spark: SparkSession, folder: str) -> DataFrame:
    records = exports.seller_dashboard_records(_m(spark, folder), as_of=AS_OF, days=30, k=10)
    return exports.export(spark, records, "seller-dashboard-export")


def public_profile_export(spark: SparkSession, folder: str) -> DataFrame:
    return exports.export(spark, exports.public_profile_records(_m(spark, folder)), "public-profile-export")


def csv_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    return seed.csv_round_trip(spark, _m(spark, folder), AS_OF)


def low_stock_offers(spark: SparkSession, folder: str) -> DataFrame:
    return restock.low_stock_offers(_m(spark, folder), as_of=AS_OF, days=30)


def seller_payouts(spark: SparkSession, folder: str) -> DataFrame:
    return payouts.seller_payouts(_m(spark, folder))


def frequently_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """For each product page, the five products most often bought in the same order."""
    return baskets.frequently_bought_together(_m(spark, folder))


def purchase_history_sorts(spark: SparkSession, folder: str) -> DataFrame:
    """Where each order line stands under every sort of its buyer's history page."""
    return buyers.purchase_history_sorts(_m(spark, folder))


def buyer_retention(spark: SparkSession, folder: str) -> DataFrame:
    """How many buyers of each first month order again later."""
    return buyers.buyer_retention(_m(spark, folder))


def abandoned_carts(spark: SparkSession, folder: str) -> DataFrame:
    """Buyers to remind of what they left in the cart a week ago or earlier."""
    return carts.abandoned_carts(_m(spark, folder), as_of=AS_OF)


def recommended_products(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for each buyer that others buy with what the buyer has, for home page and mailings."""
    return baskets.recommended_products(_m(spark, folder))


def demand_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product to expect in the next four weeks, with the same forecast for the past year."""
    return forecast.demand_forecast(_m(spark, folder), as_of=AS_OF.date())


def sales_report(spark: SparkSession, folder: str) -> DataFrame:
    """Sales by month, category and seller with every subtotal."""
    return reports.sales_report(_m(spark, folder))


def buyer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Every buyer scored from 1 to 5 by how recently, how often and for how much they order."""
    return segments.buyer_segments(_m(spark, folder))


def order_reconciliation_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Each order's recorded total against its lines, with both read as streams."""
    return reconciliation.run_order_reconciliation(spark, folder)
