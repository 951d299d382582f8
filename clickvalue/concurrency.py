"""Helpers for submitting independent Spark jobs concurrently."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 10


def run_concurrently(
    spark: SparkSession, funcs: Sequence[Callable[[], Any]]
) -> list[Any]:
    """Run ``funcs`` in a thread pool and return their results in input order.

    Iterative fits leave executors idle between their many short stages, so overlapping them raises
    utilization. Each thread inherits the caller's job group, so cancelling it stops them all.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func)) for func in funcs
        ]
        return [future.result() for future in futures]


def map_concurrently[Item, Result](
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``func`` to each item using ``run_concurrently``."""
    return run_concurrently(spark, [partial(func, item) for item in items])
