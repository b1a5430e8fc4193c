"""Run independent Spark actions concurrently so that straggler tasks don't leave executors idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def map_concurrently(
    spark: SparkSession,
    action: Callable[[Item], Result],
    items: Iterable[Item],
    workers: int = 4,
) -> list[Result]:
    """Apply ``action`` to each item in a thread pool and return the results in input order.

    The actions inherit the caller's job group, job tags and scratch scope.
    """
    with ThreadPoolExecutor(workers) as pool:
        futures = [
            pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), item
            )
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run all actions concurrently and return their results in input order."""
    return map_concurrently(
        spark, lambda action: action(), actions, workers=len(actions)
    )
