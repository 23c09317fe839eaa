"""Select and apply the latest revision of each republished sheet line."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    max_by,
    posexplode_outer,
    struct,
)

from stationload.demand.sheets import SHEET_KEYS, in_fact_period, is_measured, to_lines
from stationload.functions.slots import hourly_sums
from stationload.operators.joins import lookup_join
from stationload.operators.ranking import last_per_key
from stationload.operators.unions import union_all
from stationload.sources import schemas

LINE_KEYS = (*SHEET_KEYS, "nlc")
RECENCY_COLUMNS = ("published_at", "revision_id")
# Set in the row_id of lines inserted by a revision so that they sort after all sheet rows.
_INSERTED_BIT = 1 << 62


def latest_revisions(revisions: DataFrame) -> DataFrame:
    """Return the latest revision of each line in the fact period. `is_live` is false for deletes."""
    lines = to_lines(revisions.filter(in_fact_period() & col("nlc").isNotNull()))
    is_live = is_measured().alias("is_live")
    return latest_per_line(
        lines.select(
            *RECENCY_COLUMNS, *SHEET_KEYS, *schemas.STATION_SCHEMA, "slots", is_live
        )
    )


def latest_per_line(revisions: DataFrame) -> DataFrame:
    """Keep the latest revision per line, e.g. across several batches of `latest_revisions`."""
    return last_per_key(revisions, LINE_KEYS, RECENCY_COLUMNS)


def upserted_lines(latest_changes: DataFrame) -> DataFrame:
    """Return the lines that the latest revisions upsert into the fact table."""
    return latest_changes.filter("is_live").drop("is_live", "published_at")


def apply_revisions(lines: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Apply the latest revisions to `lines` as updates, inserts and deletes."""
    unchanged_lines = lookup_join(
        lines, latest_changes.select(*LINE_KEYS), LINE_KEYS, "left_anti"
    )
    return union_all(unchanged_lines, upserted_lines(latest_changes))


def filter_newer_revisions(latest_changes: DataFrame, states: DataFrame) -> DataFrame:
    """Keep the revisions that are newer than every known state of their line.

    `states` has `row_id`, `is_live` and `RECENCY_COLUMNS` (null for original sheet lines). Each
    revision gets `was_live` from the latest state and reuses the line's `row_id` to preserve
    source order.
    """
    recency = struct(*RECENCY_COLUMNS)
    current_states = states.groupBy(*LINE_KEYS).agg(
        F.max(recency).alias("latest"),
        max_by("is_live", recency).alias("was_live"),
        F.min("row_id").alias("row_id"),
    )
    return (
        latest_changes.join(current_states, list(LINE_KEYS), "left")
        .filter(isnull("latest") | (recency > col("latest")))
        .withColumn(
            "row_id", coalesce("row_id", col("revision_id").bitwiseOR(_INSERTED_BIT))
        )
        .fillna({"was_live": False})
        .drop("latest")
    )


def hourly_sheet_demand(lines: DataFrame) -> DataFrame:
    """Return the station count and total passengers per sheet and clock hour."""
    station_totals = lines.groupBy(*LINE_KEYS).agg(hourly_sums().alias("sums"))
    return (
        station_totals.select(
            *SHEET_KEYS, posexplode_outer("sums").alias("hour", "passengers")
        )
        .groupBy(*SHEET_KEYS, "hour")
        .agg(count("*").alias("n_stations"), F.sum("passengers").alias("passengers"))
    )
