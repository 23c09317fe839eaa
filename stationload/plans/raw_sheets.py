"""Data quality and exploratory queries on the raw sheets for all years."""

from pyspark.sql import DataFrame, SparkSession

from stationload.demand import audit, profiles
from stationload.demand.inputs import Inputs
from stationload.demand.stations import filter_hub_rows
from stationload.plans.common_sql import SHEET_KEY_SQL, with_view_definitions
from stationload.sources import schemas


def audit_raw_sheets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each sheet's row count, nulls, zero slots and discrepancies with published totals."""
    return audit.sheet_report(Inputs(spark, data_dir).sheets)


AUDIT_RAW_SHEETS_SQL = with_view_definitions(f"""
    SELECT {SHEET_KEY_SQL}, count(*) AS n_rows, count(DISTINCT station_name) AS n_names,
           count(*) FILTER (has_null) AS rows_with_null,
           count(*) FILTER (slot_sum = 0) AS all_zero_rows, count(zeros) AS valid_rows,
           avg(zeros) AS zero_slots_mean, median(zeros) AS zero_slots_median,
           min(zeros) AS zero_slots_min, max(zeros) AS zero_slots_max,
           max(if(gap < 1e-6, 0, gap)) AS max_total_gap, avg(if(gap < 1e-6, 0, gap)) mean_total_gap
    FROM (SELECT *, if(slot_sum > 0, zero_slots, NULL) zeros, abs(slot_sum - total) gap FROM v_row)
    GROUP BY ALL
""")


def sheet_null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the sheet columns by null count, highest first."""
    return audit.count_nulls_per_column(Inputs(spark, data_dir).sheets)


_SHEET_COLUMNS = [*schemas.STATION_SCHEMA, *schemas.COUNTS_SCHEMA]
SHEET_NULL_PROFILE_SQL = with_view_definitions(f"""
    SELECT column_name, n_rows - n AS n_null, n_rows,
           (SELECT count(*) FROM v_row WHERE has_null) AS rows_with_null,
           row_number() OVER (ORDER BY n, list_position({_SHEET_COLUMNS}, column_name))::INT AS rank
    FROM (UNPIVOT (SELECT count(*) AS n_rows, count(COLUMNS({_SHEET_COLUMNS})) FROM station_entries)
          ON COLUMNS(* EXCLUDE (n_rows)) INTO NAME column_name VALUE n)
""")


def unmeasured_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find sheet rows whose slots sum to zero, flagging those with a positive published total."""
    return audit.rows_without_traffic(Inputs(spark, data_dir).sheets)


UNMEASURED_STATIONS_SQL = with_view_definitions(f"""
    SELECT row_id, {SHEET_KEY_SQL}, nlc, asc_code, station_name, fare_zone, total,
           (total > 0) IS TRUE AS total_is_positive
    FROM v_row WHERE slot_sum = 0
""")


def zero_slots_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count zero slots per measured row, with the quartiles for its year and day type."""
    return audit.zero_slots_per_row(Inputs(spark, data_dir).sheets)


ZERO_SLOTS_PER_STATION_SQL = with_view_definitions("""
    SELECT row_id, survey_year, day_type, nlc, zero_slots,
           quantile_cont(zero_slots, 0.25) OVER w AS usual_p25,
           quantile_cont(zero_slots, 0.5) OVER w AS usual_p50,
           quantile_cont(zero_slots, 0.75) OVER w AS usual_p75
    FROM v_row WHERE slot_sum > 0 WINDOW w AS (PARTITION BY survey_year, day_type)
""")


def zero_stations_per_slot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count measured stations with zero entries in each slot to identify closing hours."""
    return audit.zero_rows_per_slot(Inputs(spark, data_dir).sheets)


ZERO_STATIONS_PER_SLOT_SQL = with_view_definitions("""
    SELECT *, CASE WHEN rank <= 10 THEN 'most' WHEN rank >= 87 THEN 'fewest' END AS band
    FROM (SELECT survey_year, day_type, slot, count(*) AS n_valid,
                 count(*) FILTER (x = 0) AS n_zero,
                 row_number() OVER (PARTITION BY survey_year, day_type
                                    ORDER BY n_zero DESC, slot_index)::INT AS rank
          FROM (SELECT survey_year, day_type, unnest(cells) AS x, unnest(range(96)) AS slot_index
                FROM v_row WHERE slot_sum > 0)
          JOIN v_slot USING (slot_index) GROUP BY survey_year, day_type, slot, slot_index)
""")


def top_stations_per_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 stations by daily entries in each sheet."""
    return audit.busiest_rows(Inputs(spark, data_dir).sheets)


TOP_STATIONS_PER_SHEET_SQL = with_view_definitions(f"""
    SELECT {SHEET_KEY_SQL},
           row_number() OVER (PARTITION BY {SHEET_KEY_SQL} ORDER BY slot_sum DESC, row_id)::INT AS rank,
           row_id, nlc, station_name, slot_sum AS daily_entries
    FROM v_row WHERE nlc IS NOT NULL QUALIFY rank <= 20
""")


def sheet_name_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 15 distinct station names in each sheet."""
    return audit.first_names(Inputs(spark, data_dir).sheets)


SHEET_NAME_PREVIEW_SQL = f"""
    SELECT {SHEET_KEY_SQL}, row_number() OVER (PARTITION BY {SHEET_KEY_SQL} ORDER BY min(row_id))::INT AS rank,
           station_name, min(row_id) AS first_row_id
    FROM station_entries WHERE station_name IS NOT NULL
    GROUP BY {SHEET_KEY_SQL}, station_name QUALIFY rank <= 15
"""


def station_name_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find station name variants in the sheets that contain the first word of a hub name."""
    inputs = Inputs(spark, data_dir)
    search_terms_df = inputs.read("hub_names").selectExpr(
        "substring_index(hub_name, ' ', 1) AS term"
    )
    return audit.search_names(inputs.sheets, search_terms_df)


STATION_NAME_SEARCH_SQL = """
    SELECT term, station_name, count(*) AS n_rows, min(row_id) AS first_row_id
    FROM (SELECT DISTINCT lower(split_part(hub_name, ' ', 1)) AS term FROM hub_names)
    JOIN station_entries ON term != '' AND contains(lower(station_name), term) GROUP BY ALL
"""


def hub_daily_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each hub's 96-slot profile per sheet, keyed by the station name used in that sheet."""
    inputs = Inputs(spark, data_dir)
    hub_rows_df = filter_hub_rows(
        inputs.sheets, inputs.catalogue, inputs.read("hub_names")
    )
    return profiles.profiles_by_name(inputs.sheets, hub_rows_df.select("station_name"))


HUB_DAILY_PROFILES_SQL = with_view_definitions(f"""
    SELECT {SHEET_KEY_SQL}, station_name, slot_index, slot, cells[slot_index + 1] AS passengers
    FROM (SELECT *, unnest(range(96))::INT AS slot_index
          FROM (FROM v_row WHERE station_name IN (
                    SELECT station_name FROM station_entries JOIN v_dimension USING (nlc)
                    WHERE unique_name IN (FROM hub_names))
                QUALIFY row_number() OVER (PARTITION BY {SHEET_KEY_SQL}, station_name ORDER BY row_id) = 1))
    JOIN v_slot USING (slot_index)
""")


def _build_profiles_sql(blocks: dict[str, tuple[int, str]]) -> str:
    predicates = {
        name: f"(survey_year, day_type) = {block}" for name, block in blocks.items()
    }
    return with_view_definitions(f"""
        SELECT network_id, station_name, slot_index, slot,
               {", ".join(f"max(x) FILTER ({predicate}) AS {name}" for name, predicate in predicates.items())}
        FROM (SELECT * EXCLUDE (cells), unnest(cells) AS x, unnest(range(96))::INT AS slot_index
              FROM (FROM v_row WHERE nlc IS NOT NULL AND station_name IS NOT NULL
                        AND ({" OR ".join(predicates.values())})
                    QUALIFY row_id = min(row_id) OVER (PARTITION BY {SHEET_KEY_SQL}, station_name)))
        JOIN v_slot USING (slot_index) GROUP BY ALL
    """)


def profiles_by_day_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each station's 2024 profiles into one column for each of the five day types."""
    return profiles.pivot_profiles(
        Inputs(spark, data_dir).sheets, profiles.DAY_TYPE_BLOCKS
    )


PROFILES_BY_DAY_TYPE_SQL = _build_profiles_sql(profiles.DAY_TYPE_BLOCKS)


def profiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each station's midweek profiles by year, for two pre- and two post-pandemic years."""
    return profiles.pivot_profiles(
        Inputs(spark, data_dir).sheets, profiles.MIDWEEK_BLOCKS
    )


PROFILES_BY_YEAR_SQL = _build_profiles_sql(profiles.MIDWEEK_BLOCKS)


def demand_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's 2023 and 2024 daily entries relative to its 2019 baseline."""
    return profiles.recovery(Inputs(spark, data_dir).sheets)


DEMAND_RECOVERY_SQL = with_view_definitions("""
    WITH days AS (
        SELECT nlc, survey_year, day_type, arg_min(slot_sum, row_id) AS entries
        FROM v_row WHERE nlc IS NOT NULL AND total > 0 GROUP BY ALL),
    folded AS (
        FROM days WHERE day_type IN ('FRI', 'SAT', 'SUN') OR day_type = 'MTT' AND survey_year = 2019
        UNION ALL
        SELECT nlc, survey_year, 'MTT', (max(entries) FILTER (day_type = 'MON')
                                         + 3 * max(entries) FILTER (day_type = 'TWT')) / 4
        FROM days WHERE survey_year > 2019 GROUP BY nlc, survey_year)
    SELECT nlc, day_type, max(entries) FILTER (survey_year = 2019) AS entries_2019,
           max(entries) FILTER (survey_year = 2023) AS entries_2023,
           max(entries) FILTER (survey_year = 2024) AS entries_2024,
           entries_2023 / nullif(entries_2019, 0) AS recovery_2023,
           entries_2024 / nullif(entries_2019, 0) AS recovery_2024
    FROM folded GROUP BY nlc, day_type HAVING entries_2019 IS NOT NULL
""")
