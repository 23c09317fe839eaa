"""Concurrent execution of independent Spark actions."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENCY = 4


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run actions in a thread pool to improve cluster utilization, returning results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENCY) as pool:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        return [future.result() for future in futures]
