"""Run independent Spark actions concurrently to use cores that would otherwise be idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Any]]
) -> list[Any]:
    """Run actions in a thread pool and return their results in order. All finish before the first error is raised.

    The actions inherit the caller's job group, so cancelling the group cancels them too.
    """
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
