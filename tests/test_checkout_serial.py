"""Batch checkout equals its requests taken one at a time in seq order."""

from __future__ import annotations

import random
from datetime import datetime
from decimal import Decimal

import pytest
import serial

from marketspark import Marketplace
from marketspark.functions import running
from marketspark.operators.settlement import settle_checkouts
from marketspark.schema import TABLES as DECLARED

TABLES = ["accounts", "products", "inventory", "cart_items", "checkout_requests"]


def compare(m, t):
    done = settle_checkouts(m, m.checkout_requests)
    outcomes, stock, balances, left = serial.replay_checkout(t, t["checkout_requests"])
    rows = done.outcomes.collect()
    got = {r.seq: (r.status, r.reason, r.total, r.balance, r.lines and [tuple(x) for x in r.lines]) for r in rows}
    assert len(rows) == len(got) and got == outcomes
    orders = [r.order_id for r in rows if r.status == "accepted"]
    assert None not in orders and len(set(orders)) == len(orders)
    assert {(r.seller_id, r.product_id): r.quantity for r in done.inventory.collect()} == stock
    assert {r.id: r.balance for r in done.accounts.collect()} == balances
    assert sorted(r.id for r in done.cart_items.collect()) == sorted(left)
    return outcomes


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_given_tables(spark, data_dir, scale):
    folder = f"{data_dir}/{scale}"
    compare(Marketplace.load(spark, folder), {name: serial.load(folder, name) for name in TABLES})


def made_up(seed, buyers=100, products=6):
    """Many buyers, some of them sellers, who ask for little stock, with odd quantities and short balances."""
    pick, day = random.Random(seed), datetime(2026, 1, 1)

    def money(top):
        return Decimal(pick.randrange(top * 100)) / 100

    t = {
        "accounts": [
            {"id": i, "email": f"u{i}", "password": "x", "firstname": "a", "lastname": "b", "address": None,
             "balance": pick.choice([None, money(50), money(300), money(3000)])}
            for i in range(buyers)
        ],
        "products": [
            {"id": i, "name": f"p{i}", "description": None, "image_url": None, "price": money(40) + 1, "available": True,
             "category_id": None, "creator_id": None}
            for i in range(products)
        ],
        "inventory": [
            {"seller_id": s, "product_id": p, "quantity": pick.randrange(12), "seller_price": pick.choice([None, money(40)])}
            for p in range(products) for s in pick.sample(range(buyers), 5)
        ],
        "cart_items": [], "checkout_requests": [],
    }
    offers = [(i["seller_id"], i["product_id"]) for i in t["inventory"]]
    for uid in range(buyers + 2):
        for seller, product in set(pick.choices([*offers, (1, 1), (2, 99)], k=pick.randrange(5))):
            t["cart_items"].append({
                "id": len(t["cart_items"]), "uid": uid, "pid": product, "seller_id": seller,
                "quantity": pick.choice([1, 1, 2, 3, 8, 0, -3]), "saved": False, "time_added": None,
            })
        for _ in range(pick.randrange(1, 4)):
            t["checkout_requests"].append({"uid": uid, "coupon": pick.choice([None, " save10", "x"]), "ts": day})
    pick.shuffle(t["checkout_requests"])
    for i, r in enumerate(t["checkout_requests"]):
        r["seq"] = 5 + 3 * i
    return t


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_scarce_stock_and_money(spark, monkeypatch, seed):
    monkeypatch.setattr(running, "PART_ROWS", 20)
    t = made_up(seed)
    tables = {}
    for name, rows in {**t, "order_headers": [], "order_lines": []}.items():
        schema = DECLARED[name].schema
        tables[name] = spark.createDataFrame([tuple(r[c] for c in schema.names) for r in rows], schema)
    outcomes = compare(Marketplace.of(spark, **tables), t)
    assert {o[1] for o in outcomes.values()} >= {None, "empty_cart", "insufficient_balance", "insufficient_stock"}


def test_refused_lines_of_negative_quantity_make_no_room(spark):
    rows = {
        "accounts": [(1, "a", "x", "a", "a", None, Decimal(0)), (2, "b", "x", "b", "b", None, Decimal(99)), (3, "c", "x", "c", "c", None, None)],
        "products": [(1, "p", None, None, Decimal(1), True, None, None), (2, "q", None, None, Decimal(9), True, None, None)],
        "inventory": [(3, 1, 5, None), (3, 2, 5, None)],
        "cart_items": [(1, 1, 1, 3, -4, False, None), (2, 1, 2, 3, 5, False, None), (3, 2, 1, 3, 8, False, None)],
        "checkout_requests": [(1, 1, None, datetime(2026, 1, 1)), (2, 2, None, datetime(2026, 1, 1))],
        "order_headers": [],
        "order_lines": [],
    }
    m = Marketplace.of(spark, **{n: spark.createDataFrame(r, DECLARED[n].schema) for n, r in rows.items()})
    done = settle_checkouts(m, m.checkout_requests)
    assert [r.reason for r in done.outcomes.orderBy("seq").collect()] == ["insufficient_balance", "insufficient_stock"]
