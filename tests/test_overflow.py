"""A request whose result does not fit its column is refused alone; the others of the job apply."""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from marketspark import Marketplace
from marketspark.operators.changes import accounts, carts, offers


def test_overflowing_requests_are_refused_alone(spark, data_dir):
    m = Marketplace.load(spark, f"{data_dir}/sf0.001")
    offer = m.inventory.where("quantity > 0 AND quantity < 1000").join(
        m.products.selectExpr("id AS product_id"), "product_id").join(m.accounts.selectExpr("id AS seller_id"), "seller_id").first()
    base = dict.fromkeys(m.change_requests.columns) | {
        "ts": datetime(2026, 1, 2), "product_id": offer["product_id"], "actor_id": offer["seller_id"], "seller_id": offer["seller_id"],
    }

    def ask(op, field, values, **more):
        rows = [base | {"seq": i, "op": op, field: v} | more for i, v in enumerate(values)]
        return spark.createDataFrame([tuple(r[c] for c in m.change_requests.columns) for r in rows], m.change_requests.schema)

    new, rejects = offers.restock(m, ask("restock", "value", ["2147483647", "5"]))
    row = new.where(f"seller_id = {offer['seller_id']} AND product_id = {offer['product_id']}").first()
    assert row["quantity"] == offer["quantity"] + 5
    assert [(r["seq"], r["reason"]) for r in rejects.collect()] == [(0, "overflow")]

    new, rejects = carts.add_to_cart(m, ask("cart_add", "value", ["2147483000", "2147483000", "7"]))
    line = new.where(f"uid = {offer['seller_id']} AND pid = {offer['product_id']} AND seller_id = {offer['seller_id']}").first()
    assert line["quantity"] >= 2147483007 and [r["seq"] for r in rejects.collect()] == [1]

    before = m.accounts.where(f"id = {offer['seller_id']}").first()["balance"] or Decimal(0)
    new, rejects = accounts.apply_balance_changes(m, ask("balance", "amount", ["9999999999.99", "9999999999.99", "1"], mode="deposit"))
    after = new.where(f"id = {offer['seller_id']}").first()["balance"]
    refused = [r["seq"] for r in rejects.collect()]
    assert 1 in refused and after == before + sum(v for i, v in enumerate((Decimal("9999999999.99"), 0, Decimal(1))) if i not in refused)
