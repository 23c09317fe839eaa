"""Capture every plan a query executes, including those for checkpoints and staged tables."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

UNSCALABLE_NODES = ("CartesianProduct", "NestedLoopJoin", "BatchEvalPython")


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list populated on exit with the physical plans run by any thread during the block."""
    status_store = spark._jsparkSession.sharedState().statusStore()

    def count_executions() -> int:
        spark._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return status_store.executionsCount()

    plans, initial_count = [], count_executions()
    yield plans
    executions = status_store.executionsList(
        initial_count, count_executions() - initial_count
    ).iterator()
    while executions.hasNext():
        plans.append(executions.next().physicalPlanDescription())
