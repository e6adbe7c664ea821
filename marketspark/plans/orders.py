"""Batch checkout as a job: settle all requests, then publish the next snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketspark.operators.settlement import settle_checkouts
from marketspark.plans.snapshot import write_snapshot
from marketspark.schema import STATE_TABLES
from marketspark.sources.scratch import Scratch
from marketspark.sources.tables import Marketplace


def write_checkouts(
    spark: SparkSession, m: Marketplace, requests: DataFrame | None = None, folder: str | None = None
) -> tuple[str, dict[str, DataFrame]]:
    """Check out all requests that compete for stock; returns the new snapshot and its tables.

    New orders and their lines are added to the existing files, which are not written again; stock,
    balances and carts are.  The requests' outcomes lie beside the tables.
    """
    scratch = Scratch(spark, "checkout")
    done = settle_checkouts(m, m.checkout_requests if requests is None else requests, scratch)
    tables = {"inventory": done.inventory, "accounts": done.accounts, "cart_items": done.cart_items, "outcomes": done.outcomes}
    unchanged = {t.name: m.stored_paths(t.name) for t in STATE_TABLES if t.name not in tables and m.stored_paths(t.name)}
    added = {"order_headers": done.orders, "order_lines": done.lines}
    for name in [n for n in added if n not in unchanged]:  # a table made by an operator has no files yet
        added.pop(name)
        tables[name] = done.state(m).table(name)
    written = write_snapshot(spark, "checkout-result", tables, folder, unchanged, added)
    scratch.remove()
    return written
