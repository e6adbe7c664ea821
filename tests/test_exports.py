"""JSON exports keep every row and write NULL fields as explicit nulls."""

from __future__ import annotations

import glob
import json
from collections import Counter

from pyspark.sql import functions as F

from marketspark import Marketplace
from marketspark.jobs import AS_OF
from marketspark.operators import catalog, reviews, sellers
from marketspark.plans import exports


def test_catalog_export_keeps_nulls(spark, data_dir):
    m = Marketplace.load(spark, f"{data_dir}/odd")
    records = exports.catalog_records(m)
    back = exports.export(spark, records, "catalog-export-test")
    assert back.count() == m.products.count()
    folder = back.inputFiles()[0].rsplit("/", 1)[0].removeprefix("file:")
    first = json.loads(open(sorted(glob.glob(f"{folder}/part-*.json"))[0]).readline())
    assert set(first) == set(records.columns)
    lines = [json.loads(line) for f in glob.glob(f"{folder}/part-*.json") for line in open(f)]
    assert any(v is None for rec in lines for v in rec.values()), "some NULL field is written as null"


def rows_of(df, *fields):
    return [tuple(r[f] for f in fields) for r in df.collect()]


def test_product_details_hold_every_entry_in_order(spark, data_dir, monkeypatch):
    monkeypatch.setattr(exports, "PART", 3)
    m = Marketplace.load(spark, f"{data_dir}/odd")
    records = exports.product_detail_records(m)
    back = exports.export(spark, records, "product-detail-test").collect()
    heads = {r["id"]: r for r in exports.catalog_records(m).collect()}
    people = {r["id"]: (r["id"], r["firstname"], r["lastname"]) for r in m.accounts.collect()}
    assert {r["id"] for r in back} == set(heads) and len({(r["id"], r["part"]) for r in back}) == len(back)
    entries = {"offers": {}, "reviews": {}}
    offer = ["seller_id", "quantity", "display_price", "firstname", "lastname"]
    for row in catalog.product_offers(m).orderBy("position").collect():
        entries["offers"].setdefault(row["product_id"], []).append(tuple(row[c] for c in offer))
    review = ["user_id", "rating", "comment", "date_reviewed", "firstname", "lastname"]
    for row in reviews.product_reviews_feed(m).orderBy("position").collect():
        entries["reviews"].setdefault(row["product_id"], []).append(tuple(row[c] for c in review))
    for r in back:
        assert all(r[c] == heads[r["id"]][c] for c in heads[r["id"]].asDict())
        assert (tuple(r["creator"]) if r["creator"] else None) == people.get(r["creator_id"])
        longest = max(len(entries[name].get(r["id"], [])) for name in entries)
        assert r["parts"] == max(1, -(-longest // 3))
        for name in entries:
            own = entries[name].get(r["id"], [])[3 * r["part"] - 3 : 3 * r["part"]]
            assert [tuple(x) for x in r[name]] == own


def test_seller_dashboards_hold_the_rows_of_their_queries(spark, data_dir):
    m = Marketplace.load(spark, f"{data_dir}/odd")
    records = {r["seller_id"]: r for r in exports.seller_dashboard_records(m, as_of=AS_OF).collect()}
    accounts = {r["id"] for r in m.accounts.collect()}
    active = {r[0] for r in m.inventory.select("seller_id").union(m.order_lines.select("seller_id")).collect()}
    assert set(records) == accounts & active
    parts = {
        "top_products": (sellers.seller_top_products(m, 10).orderBy("rank"), ["product_id", "name", "total_sold", "order_count", "revenue"]),
        "sales_timeline": (sellers.seller_sales_timeline(m, AS_OF, 30).orderBy("date"), ["date", "order_count", "items_sold", "revenue"]),
        "fulfillment_stats": (sellers.seller_fulfillment_breakdown(m).orderBy(F.col("status").asc_nulls_last()), ["status", "count", "value"]),
    }
    for name, (df, fields) in parts.items():
        want = {}
        for row in df.collect():
            want.setdefault(row["seller_id"], []).append(tuple(row[c] for c in fields))
        assert all([tuple(x) for x in r[name]] == want.get(seller, []) for seller, r in records.items())
    assert all(r["inventory_stats"] is not None for r in records.values())


def test_public_profiles_hide_seller_facts_of_buyers(spark, data_dir):
    m = Marketplace.load(spark, f"{data_dir}/odd")
    records = exports.public_profile_records(m).collect()
    assert {r["user_id"] for r in records} == {r["id"] for r in m.accounts.collect()}
    got = Counter(r["user_id"] for r in records for _ in r["reviews"])
    sellers_only = {r["user_id"] for r in records if r["is_seller"]}
    assert got == Counter(s for s, in rows_of(reviews.seller_review_feed(m), "seller_id") if s in sellers_only)
    assert all((r["seller_stats"] is not None) == r["is_seller"] and r["buyer_summary"] is not None for r in records)
