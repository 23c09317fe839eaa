"""Merge revisions into the fact table and keep the stored crowding thresholds in sync."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stationload.crowding.thresholds import daytime_quartiles
from stationload.demand.stored import open_fact
from stationload.domain import FACT_YEARS
from stationload.functions.levels import QUARTILES
from stationload.operators.joins import Lookup, build_pushdown_filter
from stationload.operators.lineage import materialize
from stationload.sources import store


def store_quartiles(lines: DataFrame, path: str) -> store.Snapshot:
    """Overwrite the quartile table with one computed from all fact lines."""
    return store.replace(daytime_quartiles(lines), path)


def revised_stations(revisions: DataFrame) -> Lookup:
    """Return the stations with a revision in `FACT_YEARS`, whether or not it takes precedence."""
    station_keys = revisions.filter(col("survey_year").isin(*FACT_YEARS)).select("nlc")
    return Lookup(station_keys.dropna().distinct())


def refresh_quartiles(
    lines: DataFrame, affected_stations: Lookup, path: str
) -> DataFrame:
    """Recompute the stored quartiles of the affected stations and return old and new values.

    `lines` holds those stations' lines after the revisions. Stations without lines are deleted
    from the table.
    """
    existing = store.require_snapshot(lines.sparkSession, path, "quartile table").read()
    updated = materialize(daytime_quartiles(lines))
    store.replace(
        affected_stations.join(existing, ["nlc"], "left_anti").unionByName(updated),
        path,
    )

    changes = affected_stations.table
    for prefix, table in (("old", existing), ("new", updated)):
        renamed = table.withColumnsRenamed(
            {name: f"{prefix}_{name}" for name in ("n", *QUARTILES)}
        )
        changes = changes.join(renamed, "nlc", "left")
    return changes.fillna(0, ["old_n", "new_n"])


def revise_fact(
    revisions: DataFrame,
    dimension: DataFrame,
    fact_path: str,
    quartiles_path: str | None = None,
) -> dict[str, int]:
    """Merge revisions into the fact table and its quartiles, and return counts of changed lines."""
    spark = revisions.sparkSession
    fact, report = open_fact(spark, fact_path).merge(revisions, dimension)
    if quartiles_path and store.latest(spark, quartiles_path).version:
        affected_stations = revised_stations(revisions)
        lines = fact.lines(described=False).filter(
            build_pushdown_filter(affected_stations.table, "nlc")
        )
        lines = materialize(affected_stations.join(lines, ["nlc"], "left_semi"))
        refresh_quartiles(lines, affected_stations, quartiles_path)
    elif quartiles_path:
        store_quartiles(materialize(fact.lines(described=False)), quartiles_path)
    return report
