"""Rebuilding from a folder of seed CSV files equals rebuilding from Parquet."""

from __future__ import annotations

import tempfile
from datetime import datetime

from marketspark import Marketplace
from marketspark.plans.seed import rebuild_from_seed
from marketspark.plans.snapshot import rebuild_snapshot
from marketspark.schema import STATE_TABLES
from marketspark.sources.csv import SEED_FILES, write_seed_csv


def test_seed_folder_rebuild_matches_parquet_rebuild(spark, data_dir):
    source = f"{data_dir}/odd"
    m = Marketplace.load(spark, source)
    seeds = tempfile.mkdtemp(prefix="seeds-", dir="/tmp")
    for t in STATE_TABLES:
        write_seed_csv(m.table(t.name), t.name, f"{seeds}/{SEED_FILES[t.name]}")
    _, from_seed, rejects = rebuild_from_seed(spark, seeds, datetime(2026, 1, 1))
    _, from_parquet = rebuild_snapshot(spark, source)
    assert rejects.count() == 0
    got = {r["table_name"]: tuple(r)[1:] for r in from_seed.collect()}
    want = {r["table_name"]: tuple(r)[1:] for r in from_parquet.collect()}
    assert got == want
