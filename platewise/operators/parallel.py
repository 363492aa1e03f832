"""Run independent Spark actions concurrently so that straggler tasks don't leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

_MAX_CONCURRENCY = 8


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run the actions and return their results in order. They inherit the caller's job group and scratch scope."""
    inherit_properties = inheritable_thread_target(spark)
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        futures = [
            pool.submit(copy_context().run, inherit_properties(action))
            for action in actions
        ]
        return [future.result() for future in futures]
