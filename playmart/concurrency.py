"""Helpers for submitting independent Spark jobs concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

DEFAULT_THREADS = 4

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    threads: int = DEFAULT_THREADS,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool, so stragglers do not leave the cluster idle.

    Jobs inherit the caller's job group and tags. All actions finish before the first error is
    raised.
    """
    with ThreadPoolExecutor(threads) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
    return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run the actions concurrently using :func:`map_concurrently` and return their results."""
    return map_concurrently(spark, lambda action: action(), actions, len(actions))
