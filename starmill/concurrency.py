"""Run independent Spark actions concurrently so that they share cluster resources."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def concurrently(
    spark: SparkSession, *actions: Callable[[], Any], at_most: int | None = None
) -> list[Any]:
    """Run actions in a thread pool and return results in order. A failure cancels pending ones."""
    with ThreadPoolExecutor(at_most or max(1, len(actions))) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        wait(futures, return_when=FIRST_EXCEPTION)
        pool.shutdown(cancel_futures=True)
    return [future.result() for future in futures]
