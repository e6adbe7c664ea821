"""Optional parameters of catalog, directory and review operators (made-up rows)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

from test_cases import market, product, user

from marketspark.operators import catalog, directory, reviews


def test_catalog_lookup_by_ids_and_availability(spark):
    m = market(spark, products=[product(1), product(2, available=False), product(3, available=None)])
    ids = spark.createDataFrame([(2,), (3,), (9,)], "id long")
    assert sorted(r["id"] for r in catalog.product_catalog(m, ids=ids).collect()) == [2, 3]
    assert [r["id"] for r in catalog.product_catalog(m, available=False).collect()] == [2]


def test_seller_directory_limit(spark):
    m = market(
        spark,
        accounts=[user(i) for i in range(1, 6)],
        inventory=[{"seller_id": i, "product_id": 1, "quantity": 1, "seller_price": D("1.00")} for i in (2, 3, 5)],
    )
    rows = sorted(directory.seller_directory(m, limit=2).collect(), key=lambda r: r["position"])
    assert [(r["id"], r["position"], r["total_sellers"]) for r in rows] == [(2, 1, 3), (3, 2, 3)]


def test_eligibility_for_given_pairs(spark):
    t = datetime(2025, 1, 1)
    m = market(
        spark,
        order_headers=[{"id": 1, "user_id": 7, "order_date": t, "total_amount": D("1")},
                       {"id": 2, "user_id": 8, "order_date": t, "total_amount": D("1")}],
        order_lines=[{"id": 1, "order_id": 1, "product_id": 1, "seller_id": 3, "quantity": 1, "price": D("1")},
                     {"id": 2, "order_id": 2, "product_id": 1, "seller_id": 8, "quantity": 1, "price": D("1")}],
    )
    pairs = spark.createDataFrame([(7, 3), (7, 4), (8, 8)], "user_id long, seller_id long")
    got = {(r["user_id"], r["seller_id"]): (r["has_purchased"], r["can_review"])
           for r in reviews.review_eligibility(m, pairs).collect()}
    assert got == {(7, 3): (True, True), (7, 4): (False, False), (8, 8): (True, False)}
    assert {(r["user_id"], r["seller_id"]) for r in reviews.review_eligibility(m).collect()} == {(7, 3)}
