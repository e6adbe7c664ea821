"""Bulk change operators equal one-at-a-time application in seq order.

Both the small scale and the copy with repeated rows, repeated keys and NULLs
are checked against the brute-force serial reference in ``serial.py``.
"""

from __future__ import annotations

from collections import Counter
from decimal import Decimal

import pytest
import serial

from marketspark import Marketplace
from marketspark.operators import checkout
from marketspark.operators.changes import accounts, carts, misc, offers, products, reviews

TABLES = [
    "accounts", "categories", "products", "inventory", "wishes", "cart_items", "order_headers", "order_lines",
    "product_reviews", "seller_reviews", "change_requests", "checkout_requests",
]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


@pytest.fixture(scope="module")
def tables(folder):
    return {t: serial.load(folder, t) for t in TABLES}


@pytest.fixture(scope="module")
def m(spark, folder):
    return Marketplace.load(spark, folder)


def norm(v):
    return v.normalize() if isinstance(v, Decimal) else v


def bag(rows, cols):
    return Counter(tuple(norm(r[c]) for c in cols) for r in rows)


def spark_rows(df):
    return [r.asDict() for r in df.collect()]


def assert_same(got, want, cols):
    g, w = bag(got, cols), bag(want, cols)
    assert g == w, f"only spark: {list((g - w).elements())[:5]} only serial: {list((w - g).elements())[:5]}"


def assert_new_ids(got, old, id_col):
    ids = [r[id_col] for r in got]
    assert len(ids) == len(set(ids)), "ids repeat"
    old_ids = {r[id_col] for r in old}
    assert all(i is not None for i in ids)
    assert sum(1 for i in ids if i not in old_ids) == len(got) - len(old) or len(got) < len(old)


def rejected(df):
    return sorted(r["seq"] for r in df.collect())


def test_cart_adds(m, tables):
    new, rej = carts.add_to_cart(m)
    want, want_rej = serial.cart_adds(tables, tables["change_requests"])
    got = spark_rows(new)
    assert_same(got, want, ["uid", "pid", "seller_id", "quantity", "saved", "time_added"])
    assert_new_ids(got, tables["cart_items"], "id")
    assert rejected(rej) == sorted(want_rej)


def test_cart_updates(m, tables):
    new, _ = carts.update_cart(m)
    want = serial.cart_updates(tables, tables["change_requests"])
    assert_same(spark_rows(new), want, ["id", "uid", "pid", "seller_id", "quantity", "saved", "time_added"])


def test_restocks(m, tables):
    new, rej = offers.restock(m)
    want, want_rej = serial.restocks(tables, tables["change_requests"])
    assert_same(spark_rows(new), want, ["seller_id", "product_id", "quantity", "seller_price"])
    assert rejected(rej) == sorted(want_rej)


def test_new_listings(m, tables):
    new, rej = offers.add_listings(m)
    want, want_rej = serial.new_listings(tables, tables["change_requests"])
    assert_same(spark_rows(new), want, ["seller_id", "product_id", "quantity", "seller_price"])
    assert {r["seq"]: r["reason"] for r in rej.collect()} == want_rej


def test_listing_updates(m, tables):
    new, rej = offers.update_listings(m)
    want, want_rej = serial.listing_updates(tables, tables["change_requests"])
    assert_same(spark_rows(new), want, ["seller_id", "product_id", "quantity", "seller_price"])
    assert rejected(rej) == sorted(want_rej)


PRODUCT_COLS = ["name", "description", "image_url", "price", "available", "category_id", "creator_id"]


def test_new_products(m, tables):
    new, rej = products.create_products(m)
    want, want_rej = serial.new_products(tables, tables["change_requests"])
    got = spark_rows(new)
    assert_same(got, want, PRODUCT_COLS)
    assert_new_ids(got, tables["products"], "id")
    assert rejected(rej) == sorted(want_rej)


def test_product_edits(m, tables):
    new, rej = products.edit_products(m)
    want, want_rej = serial.product_edits(tables, tables["change_requests"])
    assert_same(spark_rows(new), want, ["id", *PRODUCT_COLS])
    assert rejected(rej) == sorted(want_rej)


REVIEW_COLS = ["product_id", "user_id", "rating", "comment", "date_reviewed"]


def test_review_upserts(m, tables):
    new, rej = reviews.upsert_product_reviews(m)
    want, want_rej = serial.review_upserts(tables, tables["change_requests"])
    got = spark_rows(new)
    assert_same(got, want, REVIEW_COLS)
    assert len({r["review_id"] for r in got}) == len(got)
    assert rejected(rej) == sorted(want_rej)


def test_review_inserts(m, tables):
    new, rej = reviews.insert_product_reviews(m)
    want, want_rej = serial.review_inserts(tables, tables["change_requests"])
    got = spark_rows(new)
    assert_same(got, want, REVIEW_COLS)
    assert rejected(rej) == sorted(want_rej)


def test_seller_reviews(m, tables):
    new, rej = reviews.upsert_seller_reviews(m)
    want, want_rej = serial.seller_reviews(tables, tables["change_requests"])
    got = spark_rows(new)
    assert_same(got, want, ["seller_id", "user_id", "rating", "comment", "date_reviewed"])
    kept = {r["id"] for r in tables["seller_reviews"]}
    assert kept <= {r["id"] for r in got}, "updates keep their ids"
    assert rejected(rej) == sorted(want_rej)


def test_wish_adds(m, tables):
    new, rej = misc.add_wishes(m)
    want, want_rej = serial.wish_adds(tables, tables["change_requests"])
    got = spark_rows(new)
    assert_same(got, want, ["uid", "pid", "time_added"])
    old = {(w["uid"], w["pid"]): w["id"] for w in tables["wishes"]}
    assert all(old.get((r["uid"], r["pid"]), r["id"]) == r["id"] for r in got), "existing wishes keep ids"
    assert rejected(rej) == sorted(want_rej)


def test_deletes(m, tables):
    new_tables, counts = misc.delete_by_key(m)
    want_tables, want_counts = serial.deletes(tables, tables["change_requests"])
    assert {r["seq"]: r["deleted"] for r in counts.collect()} == want_counts
    for name, rows in want_tables.items():
        cols = list(rows[0]) if rows else list(tables[name][0])
        assert_same(spark_rows(new_tables[name]), rows, cols)


def test_fulfilments(m, tables):
    new, rej = misc.fulfill_lines(m)
    want, want_rej = serial.fulfilments(tables, tables["change_requests"])
    got = spark_rows(new)
    assert_same(got, want, list(tables["order_lines"][0]))
    assert rejected(rej) == sorted(want_rej)


ACCOUNT_COLS = ["email", "password", "firstname", "lastname", "address", "balance"]


def test_registrations(m, tables):
    new, rej = accounts.register_users(m)
    want, want_rej = serial.registrations(tables, tables["change_requests"])
    got = spark_rows(new)
    assert_same(got, want, ACCOUNT_COLS)
    assert_new_ids(got, tables["accounts"], "id")
    assert rejected(rej) == sorted(want_rej)


def test_profile_updates(m, tables):
    new, rej = accounts.update_profiles(m)
    want, want_rej = serial.profile_updates(tables, tables["change_requests"])
    assert_same(spark_rows(new), want, ["id", *ACCOUNT_COLS])
    assert rejected(rej) == sorted(want_rej)


def test_balance_changes(m, tables):
    new, rej = accounts.apply_balance_changes(m)
    want, want_rej = serial.balance_changes(tables, tables["change_requests"])
    got = {r["id"]: r["balance"] for r in new.collect()}
    assert got == want
    assert rejected(rej) == sorted(want_rej)


def test_allocate_stock(m, tables):
    got = {
        (r["seq"], r["line_id"]): (r["seller_id"], r["price"], r["reason"])
        for r in checkout.allocate_stock(m, m.checkout_requests).collect()
    }
    assert got == serial.allocate(tables, tables["checkout_requests"])
