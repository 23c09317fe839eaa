"""DataFrame checkpointing and staging that tolerate executor loss."""

import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from stationload.operators.concurrency import run_concurrently
from stationload.sources import files
from stationload.sources.scratch import make_scratch_path, ensure_checkpoint_dir

_CLEANUP_CALLBACKS: ContextVar[list[Callable[[], None]]] = ContextVar("releases")


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to the cluster's shared storage, truncating its lineage."""
    ensure_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize_all(*dfs: DataFrame) -> list[DataFrame]:
    """Materialize independent DataFrames concurrently."""
    return run_concurrently(
        dfs[0].sparkSession, *(partial(materialize, rows) for rows in dfs)
    )


def materialize_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict]:
    """Checkpoint a DataFrame and compute aggregate metrics in the same job.

    Metrics are collected in the job's final stage, where Spark counts a retried task only once.
    """
    observation = Observation()
    metric_exprs = [metric.alias(name) for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *metric_exprs)), observation.get


def delete_checkpoint(checkpointed_df: DataFrame) -> None:
    """Delete a `materialize` or `materialize_with_metrics` checkpoint that is no longer needed.

    Spark defers cleanup until garbage collection, so a loop can accumulate hundreds of checkpoints.
    """
    path = (
        checkpointed_df._jdf.queryExecution().logical().rdd().getCheckpointFile().get()
    )
    files.remove_own(checkpointed_df.sparkSession, path)


def stage(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage as Parquet and read it back.

    This is much cheaper than a checkpoint for large, narrow datasets that are scanned repeatedly.
    """
    return stage_with_cleanup(rows.sparkSession, lambda: rows)


def stage_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Stage the result of `build_df`, then delete any intermediate tables it staged."""
    path = _staging_folder(spark)
    with releasing_staged():
        rows = build_df()
        rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_bucketed(rows: DataFrame, key: str, n_buckets: int) -> DataFrame:
    """Stage a DataFrame bucketed by `key`, so joins on that key do not need to shuffle it.

    Bucketing requires a catalog table, so one is briefly registered in the current database.
    """
    spark = rows.sparkSession
    name = f"staged_{uuid.uuid4().hex}"
    n_buckets = min(
        n_buckets, int(spark.conf.get("spark.sql.sources.bucketing.maxBuckets"))
    )
    rows.write.bucketBy(n_buckets, key).saveAsTable(
        name, "parquet", path=_staging_folder(spark)
    )
    try:
        return spark.table(name)
    finally:
        spark.sql(f"DROP TABLE {name}")


def _staging_folder(spark: SparkSession) -> str:
    path = make_scratch_path(spark, "staged")
    _CLEANUP_CALLBACKS.get([]).append(partial(files.remove_own, spark, path))
    return path


@contextmanager
def releasing_staged() -> Iterator[None]:
    """Delete tables staged in this context on exit. Write out any results before it exits."""
    callbacks = []
    token = _CLEANUP_CALLBACKS.set(callbacks)
    try:
        yield
    finally:
        _CLEANUP_CALLBACKS.reset(token)
        for callback in callbacks:
            callback()
