"""Queries that build, validate, publish and update the demand fact and station tables."""

from pyspark.sql import DataFrame, SparkSession

from stationload.demand import definitions, fact, sheets, stations
from stationload.demand.inputs import DEFINITION_TABLES, Inputs
from stationload.demand.revisions import apply_revisions, latest_revisions
from stationload.demand.stored import StoredFact
from stationload.jobs import prepare, publish, revise
from stationload.plans.common_sql import DAY_LIST, SHEET_KEY_SQL, with_view_definitions
from stationload.sources import schemas
from stationload.sources.scratch import make_scratch_path


def materialize_fact(inputs: Inputs) -> StoredFact:
    """Write the fact table to a new scratch directory, for queries that read it from storage."""
    return prepare.prepare_fact(
        inputs, make_scratch_path(inputs.spark, "fact"), with_report=False
    )


def prepare_demand_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the fact table from wide-format sheets and station definitions."""
    return prepare.prepare_fact(
        Inputs(spark, data_dir), make_scratch_path(spark, "fact")
    ).snapshot.read()


PREPARE_DEMAND_FACT_SQL = with_view_definitions(
    f"SELECT {', '.join(schemas.FACT_SCHEMA)} FROM v_fact"
)


def sheet_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per sheet that preparation retains and those it drops as unmeasured."""
    return sheets.row_counts(Inputs(spark, data_dir).sheets)


SHEET_ROW_COUNTS_SQL = f"""
    SELECT {SHEET_KEY_SQL}, count(nlc) FILTER (total > 0) AS kept_rows, count(*) - kept_rows AS dropped_rows
    FROM station_entries WHERE survey_year IN (2023, 2024) AND day_type IN {DAY_LIST}
    GROUP BY {SHEET_KEY_SQL}
"""


def station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one record per catalogued station, with its line and mode counts."""
    return Inputs(spark, data_dir).dimension


STATION_DIMENSION_SQL = with_view_definitions("FROM v_dimension")


def definition_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate station keys in the definition tables that would cause join fan-out."""
    return definitions.repeated_keys(Inputs(spark, data_dir).definitions())


_REPEATS_SQL = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, nlc, count(*) - 1 AS n_dropped, min(row_id) AS kept_row_id,
               count(DISTINCT row(*COLUMNS(* EXCLUDE (row_id)))) > 1 AS conflicting
        FROM {table} WHERE nlc IS NOT NULL GROUP BY nlc HAVING count(*) > 1"""
    for table in DEFINITION_TABLES
)
DEFINITION_DUPLICATES_SQL = f"""
    SELECT *, (sum(n_dropped) OVER ())::BIGINT AS total_dropped FROM ({_REPEATS_SQL})
"""


def metadata_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dimension join per network for row count changes and missing attributes."""
    inputs = Inputs(spark, data_dir)
    return fact.join_audit(inputs.lines, inputs.dimension)


METADATA_JOIN_AUDIT_SQL = with_view_definitions("""
    SELECT network_id, any_value(n) AS rows_before, count(*) AS rows_after,
           count(DISTINCT nlc) AS n_stations,
           count(DISTINCT nlc) FILTER (is_unmatched) AS unmatched_stations,
           count(*) FILTER (is_unmatched) AS unmatched_rows,
           count(*) FILTER (unique_name IS NULL) AS unnamed_rows,
           count(*) FILTER (num_lines IS NULL OR num_modes IS NULL) AS uncounted_rows
    FROM (SELECT *, nlc NOT IN (SELECT nlc FROM v_dimension) AS is_unmatched FROM v_fact)
    JOIN (SELECT network_id, count(*) AS n FROM v_demand GROUP BY ALL) USING (network_id)
    GROUP BY network_id
""")


def publish_station_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish one record per measured station, and return the published table."""
    stations_df = Inputs(spark, data_dir).stations
    return publish.publish_stations(
        stations_df, make_scratch_path(spark, "stations")
    ).read()


PUBLISH_STATION_TABLE_SQL = with_view_definitions(
    "SELECT * EXCLUDE (display_name) FROM v_station"
)


def station_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List stations with their display names, numbered in source order and by name."""
    return stations.build_station_directory(Inputs(spark, data_dir).stations)


STATION_DIRECTORY_SQL = with_view_definitions("""
    SELECT nlc, display_name, asc_code, fare_zone, inner_zone, coalesce(num_lines, 0) AS num_lines,
           coalesce(num_modes, 0) AS num_modes, latitude, longitude,
           row_number() OVER (ORDER BY first_row_id) AS list_pos,
           row_number() OVER (ORDER BY display_name, first_row_id) AS name_pos,
           count(*) OVER () AS n_stations
    FROM v_station
""")


def station_picker_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank stations in alphabetical collation order for display in a drop-down list."""
    return stations.rank_by_collation(Inputs(spark, data_dir).named_stations)


def upsert_sheet_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert revised sheet rows into a stored fact table and return all rows with their origin."""
    inputs = Inputs(spark, data_dir)
    merged_fact, _ = materialize_fact(inputs).merge(
        inputs.read("entry_revisions"), inputs.dimension
    )
    output_columns = (
        "slot",
        *sheets.SHEET_KEYS,
        "nlc",
        "station_name",
        "passengers",
        "is_peak",
        "is_night",
    )
    return merged_fact.rows().selectExpr(
        "nvl2(revision_id, 'revision', 'sheet') AS origin",
        "coalesce(revision_id, row_id) AS source_id",
        *output_columns,
    )


UPSERT_SHEET_REVISIONS_SQL = with_view_definitions(f"""
    SELECT origin, source_id, slot, {SHEET_KEY_SQL}, nlc, station_name, passengers, is_peak, is_night
    FROM v_merged
""")


def refresh_changed_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the stored quartiles of revised stations and return the old and new values."""
    inputs = Inputs(spark, data_dir)
    path = make_scratch_path(spark, "quartiles")
    revisions_df = inputs.read("entry_revisions")
    revise.store_quartiles(inputs.lines, path)
    affected_stations_df = revise.revised_stations(revisions_df)
    affected_lines_df = affected_stations_df.join(inputs.lines, ["nlc"], "left_semi")
    merged_df = apply_revisions(affected_lines_df, latest_revisions(revisions_df))
    return revise.refresh_quartiles(merged_df, affected_stations_df, path)


REFRESH_CHANGED_QUARTILES_SQL = with_view_definitions("""
    SELECT nlc, coalesce(n, 0) AS old_n, p25 AS old_p25, p50 AS old_p50, p75 AS old_p75,
           coalesce(merged_n, 0) AS new_n, q[1] AS new_p25, q[2] AS new_p50, q[3] AS new_p75
    FROM (SELECT DISTINCT nlc FROM entry_revisions
          WHERE nlc IS NOT NULL AND survey_year IN (2023, 2024))
    LEFT JOIN v_quartile USING (nlc)
    LEFT JOIN (SELECT nlc, count(passengers) AS merged_n,
                      quantile_cont(passengers, [0.25, 0.5, 0.75]) AS q
               FROM v_merged WHERE hour >= 5 GROUP BY nlc) USING (nlc)
""")
