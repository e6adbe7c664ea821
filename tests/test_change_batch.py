"""A whole change batch equals its requests applied one at a time, all kinds mixed, in seq order."""

from __future__ import annotations

from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest
import serial

from marketspark import Marketplace
from marketspark.operators.changes.replay import OPS
from marketspark.plans.changes import apply_change_batch
from marketspark.schema import TABLES

IDS = ("id", "review_id")


def plain(rows, table):
    columns = [c for c in TABLES[table].columns if c not in IDS]
    return Counter(tuple(v.normalize() if isinstance(v := r[c], Decimal) else v for c in columns) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_batch_equals_serial_replay(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    state, outcomes = apply_change_batch(Marketplace.load(spark, folder))
    given = {t: serial.load(folder, t) for t in [*OPS, "order_headers", "categories"]}
    want, told = serial.replay_batch(given, serial.load(folder, "change_requests"))
    got = {r["seq"]: (r["status"], r["reason"]) for r in outcomes.collect()}
    differing = {seq: (got.get(seq), expected) for seq, expected in told.items() if got.get(seq) != expected}
    assert len(got) == len(told) and not differing
    for table, rows in want.items():
        found = state.table(table)
        found = found.dropDuplicates(["id"]) if table == "order_lines" else found
        got, expected = plain(found.collect(), table), plain(rows, table)
        assert got == expected, (table, list((got - expected).items())[:3], list((expected - got).items())[:3])


def test_claims_follow_seq_across_kinds(spark, data_dir):
    """Made-up requests for names and emails that others hold, held or were refused."""
    m = Marketplace.load(spark, f"{data_dir}/sf0.001")
    one, two = m.accounts.where("email LIKE '%@%'").orderBy("id").limit(2).collect()
    base = dict.fromkeys(m.change_requests.columns) | {"ts": datetime(2026, 1, 2), "firstname": "A", "lastname": "B"}
    profile = base | {"op": "profile_update", "email": "new@shop.example"}
    register = base | {"op": "register", "password_hash": "x", "email": "new@shop.example"}
    steps = [
        register | {"firstname": " "}, profile | {"actor_id": one["id"]}, register,
        profile | {"actor_id": one["id"], "email": "other@shop.example"}, profile | {"actor_id": two["id"]},
        profile | {"actor_id": one["id"]}, register | {"email": one["email"]}, base | {"op": "unknown"},
    ]
    rows = [tuple((step | {"seq": i})[c] for c in m.change_requests.columns) for i, step in enumerate(steps)]
    _, outcomes = apply_change_batch(m, spark.createDataFrame(rows, m.change_requests.schema))
    reasons = [r["reason"] for r in outcomes.orderBy("seq").collect()]
    assert reasons == ["invalid", None, "taken", None, "taken", None, "taken", "invalid"]


def test_what_is_added_after_a_removal_stays(spark, data_dir):
    m = Marketplace.load(spark, f"{data_dir}/sf0.001")
    offer = m.inventory.where("seller_id = 3 AND quantity > 0").join(
        m.products.where("available").selectExpr("id AS product_id"), "product_id").first()
    user = m.accounts.where("id <> 3").first()["id"]
    base = dict.fromkeys(m.change_requests.columns) | {"ts": datetime(2026, 1, 2), "product_id": offer["product_id"]}
    cart = base | {"actor_id": user, "seller_id": 3}
    shop = base | {"actor_id": 3}
    steps = [
        cart | {"op": "cart_add", "value": "4"}, cart | {"op": "cart_remove"}, cart | {"op": "cart_add", "value": "2"},
        cart | {"op": "cart_update", "mode": "quantity", "value": "5"}, cart | {"op": "cart_add", "value": "1"},
        shop | {"op": "listing_remove"}, shop | {"op": "listing_add", "value": "7", "amount": "1.5"},
        shop | {"op": "restock", "value": "2147483647"}, shop | {"op": "restock", "value": "1"},
    ]
    rows = [tuple((step | {"seq": i})[c] for c in m.change_requests.columns) for i, step in enumerate(steps)]
    state, outcomes = apply_change_batch(m, spark.createDataFrame(rows, m.change_requests.schema))
    line = state.cart_items.where(f"uid = {user} AND seller_id = 3 AND pid = {offer['product_id']}").collect()
    assert [r["quantity"] for r in line] == [6]
    offers = state.inventory.where(f"seller_id = 3 AND product_id = {offer['product_id']}").collect()
    assert [(r["quantity"], r["seller_price"]) for r in offers] == [(8, Decimal("1.50"))]
    assert [(r["seq"], r["reason"]) for r in outcomes.where("status = 'rejected'").collect()] == [(7, "refused")]
