"""Publish the station lookup table used by the crowding service."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, lit, nanvl

from stationload.demand.stored import open_fact
from stationload.operators.lineage import materialize
from stationload.sources import store


def publish_stations(
    stations: DataFrame, target: str, export_format: str | None = None, **properties
) -> store.Snapshot:
    """Overwrite the published table, recording `deleted` and `inserted` row counts as properties.

    A duplicate or null `nlc` raises ValueError before anything is written. With `export_format`,
    such as 'json', the 'export' part holds the same records for loading into a document store.
    """
    double_columns = (
        name for name, data_type in stations.dtypes if data_type == "double"
    )
    stations = materialize(
        stations.withColumns({c: nanvl(c, lit(None)) for c in double_columns})
    )
    inserted, n_keys = stations.agg(count("*"), count_distinct("nlc")).first()
    if inserted != n_keys:
        raise ValueError(
            f"Refusing to publish: {inserted - n_keys} rows repeat or lack an nlc"
        )
    deleted = store.latest(stations.sparkSession, target).properties.get("inserted", 0)
    draft = store.begin_overwrite(stations.sparkSession, target)
    draft.add(stations)
    if export_format:
        draft.save("export", stations.write.format(export_format).save)
    return draft.commit(deleted=deleted, inserted=inserted, **properties)


def publish_from_fact(
    spark: SparkSession,
    fact_path: str,
    target: str,
    export_format: str | None = None,
    **properties,
) -> store.Snapshot:
    """Publish one record per station in the fact table."""
    stations = open_fact(spark, fact_path).stations()
    return publish_stations(stations, target, export_format, **properties)
