"""Offer histories, catalog changes and snapshot versions against plain versions of the same tables."""

from __future__ import annotations

import copy
from collections import Counter

import pytest
import serial

from marketspark import Marketplace, jobs
from marketspark.operators.changes.replay import OPS
from marketspark.plans.exports import catalog_records
from marketspark.plans.changes import apply_change_batch


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_offer_history_equals_a_replay_step_by_step(spark, folder):
    names = [*OPS, "order_headers", "categories"]
    t = {name: serial.load(folder, name) for name in names}
    asks = serial.requests(serial.load(folder, "change_requests"), *OPS["inventory"])
    offers = {}
    for row in t["inventory"]:
        offers[row["seller_id"], row["product_id"]] = [[None, None, row["quantity"], row["seller_price"]]]
    named = {name: [] for name in names} | {"accounts": t["accounts"], "products": t["products"]}
    held = {key: [dict(zip(("seller_id", "product_id", "quantity", "seller_price"), (*key, *states[0][2:])))] for key, states in offers.items()}
    for ask in asks:
        key = (ask["actor_id"], ask["product_id"])
        before = held.get(key, [])
        held[key] = serial.replay_batch(named | {"inventory": before}, [ask])[0]["inventory"]
        old, new = ([(r["quantity"], r["seller_price"]) for r in rows] for rows in (before, held[key]))
        if old != new:
            if old:
                offers[key][-1][1] = ask["seq"]
            if new:
                offers.setdefault(key, []).append([ask["seq"], None, *new[0]])
    want = Counter((*key, i, *state) for key, states in offers.items() for i, state in enumerate(states, 1))
    assert Counter(tuple(r) for r in jobs.offer_history(spark, folder).collect()) == want


def test_catalog_changes_lead_from_the_old_catalog_to_the_new(spark, folder):
    m = Marketplace.load(spark, folder)
    changes = jobs.catalog_changes(spark, folder).collect()
    after, _ = apply_change_batch(m)
    old = {r["id"]: r for r in catalog_records(m).collect()}
    new = {r["id"]: r for r in catalog_records(after).collect()}
    want = {i: ("altered" if i in old else "created", *r) for i, r in new.items() if old.get(i) != r}
    assert want and {r["id"]: tuple(r) for r in changes} == want and len(changes) == len(want)


def test_versions_count_what_changed(spark, folder):
    t = {name: serial.load(folder, name) for name in [*OPS, "order_headers", "categories"]}
    outcomes, stock, balances, left = serial.replay_checkout(t, serial.load(folder, "checkout_requests"))
    settled = copy.deepcopy(t)
    for row in settled["inventory"]:
        row["quantity"] = stock[row["seller_id"], row["product_id"]]
    for row in settled["accounts"]:
        row["balance"] = balances[row["id"]]
    settled["cart_items"] = [c for c in settled["cart_items"] if c["id"] in set(left)]
    accepted = {r["seq"]: r["uid"] for r in serial.load(folder, "checkout_requests") if outcomes[r["seq"]][0] == "accepted"}
    for seq, uid in accepted.items():
        order = ("new", seq)
        settled["order_headers"].append({"id": order, "user_id": uid})
        for line in outcomes[seq][4]:
            settled["order_lines"].append({"id": ("new", line[0]), "order_id": order, "seller_id": line[2]})
    changed = {"order_headers": settled["order_headers"], **serial.replay_batch(settled, serial.load(folder, "change_requests"))[0]}

    def keyed(rows, table):
        key = {"inventory": ("seller_id", "product_id"), "product_reviews": ("review_id",)}.get(table, ("id",))
        return {tuple(r[k] if r[k] is not None else id(r) for k in key): {**r, "balance": r.get("balance") or 0} for r in rows}

    want = set()
    for table in [*OPS, "order_headers"]:
        versions = [keyed(state[table], table) for state in (t, settled, changed)]
        want.add((0, table, len(versions[0]), 0, 0, 0))
        for i, (a, b) in enumerate(zip(versions, versions[1:]), 1):
            want.add((i, table, len(b), len(b.keys() - a.keys()), len(a.keys() - b.keys()), sum(a[k] != b[k] for k in a.keys() & b.keys())))
    got = {tuple(r) for r in jobs.snapshot_versions(spark, folder).collect()}
    assert got == want, sorted(got ^ want, key=str)
