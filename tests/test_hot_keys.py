"""With a tiny hot-key threshold, per-key positions take the split path and
still equal the reference SQL."""

from __future__ import annotations

import pytest
from oracle import compare, duck

from marketspark import jobs
from marketspark.functions import ranking
from marketspark.operators import buyers_sql, reviews_sql, sellers_sql

CASES = [
    ("purchase_history", jobs.purchase_history, buyers_sql.PURCHASE_HISTORY),
    ("seller_inventory", jobs.seller_inventory, sellers_sql.SELLER_INVENTORY),
    ("seller_order_queue", jobs.seller_order_queue, sellers_sql.SELLER_ORDER_QUEUE),
    ("seller_review_feed", jobs.seller_review_feed, reviews_sql.SELLER_REVIEW_FEED),
    ("authored_reviews", jobs.authored_reviews, reviews_sql.AUTHORED_REVIEWS),
]


@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_split_positions_match_reference(spark, data_dir, monkeypatch, name, job, sql):
    monkeypatch.setattr(ranking, "HOT_KEY_ROWS", 40)
    folder = f"{data_dir}/sf0.01"
    same, message = compare(job(spark, folder), sql, duck(folder))
    assert same, f"{name}: {message}"
