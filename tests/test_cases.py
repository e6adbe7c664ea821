"""Hand-computed cases on tiny tables built here (all rows are made up for the test)."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal as D

import pytest

from marketspark import Marketplace
from marketspark.operators import buyers, carts, catalog, checkout, reviews, sellers
from marketspark.operators.changes import accounts, carts as cart_changes, offers, reviews as review_changes
from marketspark.schema import TABLES
from marketspark.operators.settlement import settle_checkouts

T0 = datetime(2026, 1, 2, 10, 0, 0)


def frame(spark, name, rows):
    cols = TABLES[name].columns
    return spark.createDataFrame([tuple(r.get(c) for c in cols) for r in rows], TABLES[name].schema)


def market(spark, **tables):
    names = [t for t in TABLES]
    return Marketplace.of(spark, **{n: frame(spark, n, tables.get(n, [])) for n in names})


def user(i, balance=None, first="Ann", last="Lee"):
    return {"id": i, "email": f"u{i}@example.test", "password": "x", "firstname": first, "lastname": last,
            "balance": balance}


def product(i, price="10.00", available=True, **kw):
    return {"id": i, "name": f"p{i}", "price": D(price), "available": available, **kw}


def req(seq, op, **kw):
    return {"seq": seq, "ts": T0.replace(minute=seq % 60), "op": op, **kw}


def test_three_prices(spark):
    m = market(
        spark,
        accounts=[user(1), user(2), user(3), user(9)],
        products=[product(1, "10.00")],
        inventory=[
            {"seller_id": 1, "product_id": 1, "quantity": 0, "seller_price": D("5.00")},
            {"seller_id": 2, "product_id": 1, "quantity": 3, "seller_price": D("12.00")},
            {"seller_id": 3, "product_id": 1, "quantity": 2, "seller_price": None},
        ],
        cart_items=[
            {"id": i, "uid": 9, "pid": 1, "seller_id": s, "quantity": 1, "saved": False} for i, s in [(1, 1), (2, 2), (3, 3)]
        ],
    )
    assert catalog.effective_price(m).collect()[0]["price"] == D("12.00")
    assert sorted(r["price"] for r in carts.cart_lines(m).collect()) == [D("5.00"), D("10.00"), D("12.00")]
    assert catalog.price_ceiling(m).collect()[0]["max_price"] == D("12.00")


def test_rating_buckets(spark):
    m = market(
        spark,
        products=[product(1), product(2), product(3)],
        product_reviews=[
            {"review_id": 1, "product_id": 1, "user_id": 5, "rating": 4, "comment": "ok", "date_reviewed": T0},
            {"review_id": 2, "product_id": 1, "user_id": 6, "rating": 5, "comment": "ok", "date_reviewed": T0},
            {"review_id": 3, "product_id": 2, "user_id": 5, "rating": 5, "comment": "ok", "date_reviewed": T0},
        ],
    )
    stats = catalog.product_rating_stats(m)
    rows = m.products.select("id")

    def ids(buckets):
        return sorted(r["id"] for r in catalog.filter_by_rating(rows, stats, buckets).collect())

    assert ids(["4"]) == [1]
    assert ids(["5"]) == [2]
    assert ids(["no_reviews"]) == [3]
    assert ids(["9"]) == [1, 2, 3]


def test_purchase_summary_counts_lines(spark):
    m = market(
        spark,
        accounts=[user(1)],
        order_headers=[{"id": 10, "user_id": 1, "order_date": T0, "status": "active", "total_amount": D("30.00")}],
        order_lines=[
            {"id": i, "order_id": 10, "product_id": 1, "seller_id": 2, "quantity": 1, "price": D("10.00"),
             "fulfillment_status": s}
            for i, s in [(1, "fulfilled"), (2, "fulfilled"), (3, "pending")]
        ],
    )
    r = buyers.purchase_summary(m).collect()[0]
    assert (r["total_orders"], r["total_items"], r["total_spent"], r["total_spent_dedup"], r["fulfilled_pct"]) == (
        1, 3, D("90.00"), D("30.00"), 200)


def test_order_queue_partial_and_timeline_window(spark):
    orders = [
        {"id": 1, "user_id": 1, "order_date": datetime(2026, 2, 28, 23), "status": "active", "total_amount": D("1")},
        {"id": 2, "user_id": 1, "order_date": datetime(2026, 3, 1, 0), "status": "cancelled", "total_amount": D("1")},
        {"id": 3, "user_id": 1, "order_date": datetime(2026, 4, 2), "status": None, "total_amount": D("1")},
    ]
    lines = [
        {"id": 1, "order_id": 1, "product_id": 1, "seller_id": 2, "quantity": 1, "price": D("1"),
         "fulfillment_status": "fulfilled"},
        {"id": 2, "order_id": 1, "product_id": 1, "seller_id": 2, "quantity": 1, "price": D("1"),
         "fulfillment_status": "pending"},
        {"id": 3, "order_id": 2, "product_id": 1, "seller_id": 2, "quantity": 1, "price": D("1")},
        {"id": 4, "order_id": 3, "product_id": 1, "seller_id": 2, "quantity": 1, "price": D("1")},
    ]
    m = market(spark, accounts=[user(1), user(2)], order_headers=orders, order_lines=lines)
    queue = sellers.seller_order_queue(m, status="pending").collect()
    assert [(r["order_id"], r["status"]) for r in queue] == [(1, "partial")]
    days = sellers.seller_sales_timeline(m, datetime(2026, 3, 31, 12), days=30).collect()
    assert sorted(str(r["date"]) for r in days) == ["2026-03-01", "2026-04-02"]


def test_short_reviewer_names(spark):
    m = market(
        spark,
        accounts=[user(1, first="Kim", last="Lee"), user(2, first="Sam", last=""), user(3)],
        seller_reviews=[{"id": 1, "seller_id": 3, "user_id": 1, "rating": 5}, {"id": 2, "seller_id": 3, "user_id": 2}],
    )
    assert sorted(r["reviewer_name"] for r in reviews.seller_review_feed(m).collect()) == ["Kim L.", "Sam"]


def test_coupon_rounds_half_up(spark):
    m = market(
        spark,
        accounts=[user(1)],
        products=[product(1, "1.15")],
        cart_items=[{"id": 1, "uid": 1, "pid": 1, "seller_id": 2, "quantity": 1, "saved": False}],
        checkout_requests=[{"seq": 1, "uid": 1, "coupon": " save10 ", "ts": T0}],
    )
    r = carts.cart_totals(m, m.checkout_requests).collect()[0]
    assert (r["subtotal"], r["discount"], r["total"]) == (D("1.15"), D("0.12"), D("1.03"))


def test_cart_add_keeps_saved_flag(spark):
    m = market(
        spark,
        accounts=[user(1), user(2)],
        products=[product(1)],
        cart_items=[{"id": 1, "uid": 1, "pid": 1, "seller_id": 2, "quantity": 2, "saved": True}],
        change_requests=[req(1, "cart_add", actor_id=1, product_id=1, seller_id=2, value="0"),
                         req(2, "cart_add", actor_id=1, product_id=1, seller_id=2, value=" 3 ")],
    )
    r = cart_changes.add_to_cart(m)[0].collect()[0]
    assert (r["quantity"], r["saved"]) == (6, True)


def test_restock_versus_listing_update(spark):
    base = dict(
        accounts=[user(5)],
        products=[product(1)],
        inventory=[{"seller_id": 5, "product_id": 1, "quantity": 5, "seller_price": D("8.00")}],
    )
    m = market(spark, **base, change_requests=[req(1, "restock", actor_id=5, product_id=1, value="2")])
    r = offers.restock(m)[0].collect()[0]
    assert (r["quantity"], r["seller_price"]) == (7, D("8.00"))
    m = market(spark, **base, change_requests=[req(1, "listing_update", actor_id=5, product_id=1, value="2")])
    r = offers.update_listings(m)[0].collect()[0]
    assert (r["quantity"], r["seller_price"]) == (2, None)


def test_blank_replacement_keeps_old_review(spark):
    old = {"review_id": 7, "product_id": 1, "user_id": 1, "rating": 4, "comment": "fine", "date_reviewed": T0}
    m = market(
        spark, accounts=[user(1)], products=[product(1)], product_reviews=[old],
        change_requests=[req(1, "review_product", actor_id=1, product_id=1, rating=5, comment="  ")],
    )
    table, rejects = review_changes.upsert_product_reviews(m)
    assert [r.asDict() for r in table.collect()] == [old]
    assert [r["reason"] for r in rejects.collect()] == ["missing_comment"]


def test_withdrawals_see_the_balance_at_that_moment(spark):
    m = market(
        spark,
        accounts=[user(1, balance=D("10.00"))],
        change_requests=[req(1, "balance", actor_id=1, mode="withdraw", amount="15"),
                         req(2, "balance", actor_id=1, mode="withdraw", amount="8"),
                         req(3, "balance", actor_id=1, mode="deposit", amount="5"),
                         req(4, "balance", actor_id=1, mode="withdraw", amount="7")],
    )
    table, rejects = accounts.apply_balance_changes(m)
    assert table.collect()[0]["balance"] == D("0.00")
    assert [r["seq"] for r in rejects.collect()] == [1]


def checkout_market(spark, balance, coupon="SAVE10", stock=5, price="100.00", buyers_=(1,)):
    return market(
        spark,
        accounts=[user(b, balance=D(balance)) for b in buyers_] + [user(5, balance=D("0.00"))],
        products=[product(1, price)],
        inventory=[{"seller_id": 5, "product_id": 1, "quantity": stock, "seller_price": None}],
        cart_items=[{"id": 10 + b, "uid": b, "pid": 1, "seller_id": 5, "quantity": 1, "saved": False} for b in buyers_],
        checkout_requests=[{"seq": i + 1, "uid": b, "coupon": coupon, "ts": T0} for i, b in enumerate(buyers_)],
    )


def test_first_balance_check_ignores_coupon(spark):
    m = checkout_market(spark, "95.00")
    r = checkout.checkout_precheck(m, m.checkout_requests).collect()[0]
    assert r["reason"] == "insufficient_balance"


def test_allocation_prefers_own_seller_then_lowest_id(spark):
    m = market(
        spark,
        accounts=[user(1)],
        products=[product(1)],
        inventory=[
            {"seller_id": 5, "product_id": 1, "quantity": 2, "seller_price": D("15.00")},
            {"seller_id": 2, "product_id": 1, "quantity": 3, "seller_price": D("20.00")},
            {"seller_id": 7, "product_id": 1, "quantity": 9, "seller_price": D("10.00")},
        ],
        cart_items=[{"id": 1, "uid": 1, "pid": 1, "seller_id": 5, "quantity": 3, "saved": False}],
        checkout_requests=[{"seq": 1, "uid": 1, "ts": T0}],
    )
    r = checkout.allocate_stock(m, m.checkout_requests).collect()[0]
    assert (r["seller_id"], r["price"], r["reason"]) == (2, D("20.00"), None)


def test_sellers_get_undiscounted_amounts(spark):
    m = checkout_market(spark, "100.00")
    result = settle_checkouts(m, m.checkout_requests)
    balances = {r["id"]: r["balance"] for r in result.state(m).accounts.collect()}
    assert balances == {1: D("10.00"), 5: D("100.00")}
    assert result.state(m).cart_items.count() == 0
    assert result.state(m).inventory.collect()[0]["quantity"] == 4


def test_failed_line_changes_nothing(spark):
    m = market(
        spark,
        accounts=[user(1, balance=D("500.00")), user(5)],
        products=[product(1), product(2)],
        inventory=[{"seller_id": 5, "product_id": 1, "quantity": 9, "seller_price": None},
                   {"seller_id": 5, "product_id": 2, "quantity": 0, "seller_price": None}],
        cart_items=[{"id": 1, "uid": 1, "pid": 1, "seller_id": 5, "quantity": 1, "saved": False},
                    {"id": 2, "uid": 1, "pid": 2, "seller_id": 5, "quantity": 1, "saved": False}],
        checkout_requests=[{"seq": 1, "uid": 1, "ts": T0}],
    )
    result = settle_checkouts(m, m.checkout_requests)
    assert [r["reason"] for r in result.outcomes.collect()] == ["insufficient_stock"]
    assert sorted(r["quantity"] for r in result.state(m).inventory.collect()) == [0, 9]
    assert result.state(m).order_headers.count() == 0
    assert result.state(m).cart_items.count() == 2


@pytest.mark.parametrize("stock", [1])
def test_last_unit_goes_to_lower_seq(spark, stock):
    m = checkout_market(spark, "500.00", coupon=None, stock=stock, buyers_=(1, 2))
    result = settle_checkouts(m, m.checkout_requests)
    out = {r["seq"]: (r["status"], r["reason"]) for r in result.outcomes.collect()}
    assert out == {1: ("accepted", None), 2: ("rejected", "insufficient_stock")}
    assert result.state(m).inventory.collect()[0]["quantity"] == 0


def test_offers_by_price_put_unpriced_last(spark):
    m = market(
        spark,
        accounts=[user(1), user(2), user(3)],
        products=[product(1)],
        inventory=[
            {"seller_id": 1, "product_id": 1, "quantity": 1, "seller_price": None},
            {"seller_id": 2, "product_id": 1, "quantity": 0, "seller_price": D("9.00")},
            {"seller_id": 3, "product_id": 1, "quantity": 5, "seller_price": D("4.00")},
        ],
    )
    by_price = sorted(catalog.product_offers(m, order="price").collect(), key=lambda r: r["position"])
    assert [r["seller_id"] for r in by_price] == [3, 2, 1]
    by_seller = sorted(catalog.product_offers(m).collect(), key=lambda r: r["position"])
    assert [r["seller_id"] for r in by_seller] == [1, 2, 3]


def test_lookup_by_id_and_email(spark):
    from marketspark.operators import directory

    m = market(spark, accounts=[user(1, balance=None), user(2, balance=D("3.50"))])
    reqs = spark.createDataFrame([(1, "2", None), (2, "9", None), (3, "u1@example.test", 1)],
                                 "seq long, key string, exclude_id long")
    by_id = {r["seq"]: (r["found"], r["id"], r["balance"]) for r in directory.lookup_users(m, reqs, by="id").collect()}
    assert by_id[1] == (True, 2, D("3.50")) and by_id[2] == (False, None, None)
    by_email = {r["seq"]: r["found"] for r in directory.lookup_users(m, reqs).collect()}
    assert by_email[3] is False, "an account never takes its own email"
