"""Run independent Spark jobs side by side.

A multi-step job often has steps that do not depend on each other (changes
to accounts and to products, the tables of one snapshot level).  Submitting
them from separate driver threads lets Spark's scheduler run their stages
at the same time instead of leaving executors idle between small jobs.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 8


def run_all(steps: list[Callable[[], T]]) -> list[T]:
    """Run the steps concurrently and return their results in order."""
    if len(steps) <= 1:
        return [s() for s in steps]
    with ThreadPoolExecutor(max_workers=min(MAX_CONCURRENT_JOBS, len(steps))) as pool:
        futures = [pool.submit(s) for s in steps]
        return [f.result() for f in futures]
