"""SparkSession helpers and default settings for this project's jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Let Spark clean up unreferenced checkpoints in long-running streams.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Projections over 96 slots are slow to compile and recur in most jobs.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column triples the time spent building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Master, memory and partition counts come from `spark-submit`."""
    merged_settings = {**SETTINGS, **(settings or {})}
    return (
        SparkSession.builder.appName(app_name).config(map=merged_settings).getOrCreate()
    )


def clone_session(spark: SparkSession, settings: Mapping[str, str]) -> SparkSession:
    """Clone a session with the given setting overrides, leaving the original unchanged."""
    new_session = spark.newSession()
    inherited_settings = {
        key: value
        for key, value in spark.conf.getAll.items()
        if spark.conf.isModifiable(key) or not key.startswith("spark.")
    }
    _apply_settings(new_session, {**inherited_settings, **settings})
    return new_session


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override a session's SQL settings, restoring the original values on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    _apply_settings(spark, settings)
    try:
        yield
    finally:
        _apply_settings(spark, original_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    for key, value in settings.items():
        spark.conf.set(key, value)
