"""Crowding queries based on observed demand. None requires a model."""

from pyspark.sql import DataFrame, SparkSession

from stationload.calls.resolution import StationIndex
from stationload.calls.validation import validate_batch_items
from stationload.crowding import advice, interchanges, places, thresholds
from stationload.crowding.thresholds import typical_day_profiles
from stationload.demand.inputs import Inputs
from stationload.plans.common_sql import (
    QUARTILE_LEVEL_SQL,
    LEVEL_LIST,
    REQUEST_DAY_TYPE_SQL,
    with_view_definitions,
)


def daytime_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each station's daytime quartiles, used as its crowding level thresholds."""
    return thresholds.daytime_quartiles(Inputs(spark, data_dir).lines)


DAYTIME_QUARTILES_SQL = with_view_definitions("FROM v_quartile")


def typical_crowding_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify typical crowding by station, day type and hour using per-station thresholds."""
    return thresholds.typical_levels(
        typical_day_profiles(Inputs(spark, data_dir).lines)
    )


TYPICAL_CROWDING_LEVELS_SQL = with_view_definitions("FROM v_typical")


def global_vs_station_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how many crowding labels change when global quartiles replace per-station ones."""
    return thresholds.compare_with_global_levels(Inputs(spark, data_dir).lines)


GLOBAL_VS_STATION_LEVELS_SQL = with_view_definitions(f"""
    SELECT {QUARTILE_LEVEL_SQL} AS global_level, crowding_level AS station_level, count(*) AS n_cells,
           count(DISTINCT nlc) AS n_stations
    FROM (SELECT *, q[1] AS p25, q[2] AS p50, q[3] AS p75
          FROM (SELECT *, (SELECT quantile_cont(passengers, [0.25, 0.5, 0.75]) FROM v_demand
                           WHERE hour >= 5) AS q FROM v_typical))
    GROUP BY ALL
""")


def crowding_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the station map dataset: coordinates, line count and midweek crowding at 18:00."""
    inputs = Inputs(spark, data_dir)
    return places.station_map(inputs.stations, typical_day_profiles(inputs.lines))


CROWDING_MAP_SQL = with_view_definitions("""
    SELECT nlc, display_name, latitude, longitude, num_lines, typical, crowding_level
    FROM v_station LEFT JOIN (FROM v_typical WHERE day_type = 'TWT' AND hour = 18) USING (nlc)
    WHERE latitude + longitude IS NOT NULL
""")


def quieter_nearby_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest less crowded station within 1 km for each saturated station and hour."""
    inputs = Inputs(spark, data_dir)
    return places.find_less_crowded_neighbours(
        inputs.named_stations, typical_day_profiles(inputs.lines)
    )


QUIETER_NEARBY_STATION_SQL = with_view_definitions("""
    WITH near AS (
        SELECT a.nlc, b.nlc AS other_nlc, 2 * 6371000 * asin(sqrt(least(1,
                   pow(sin(radians(b.latitude - a.latitude) / 2), 2)
                   + cos(radians(a.latitude)) * cos(radians(b.latitude))
                     * pow(sin(radians(b.longitude - a.longitude) / 2), 2)))) AS distance_m
        FROM v_station a
        JOIN v_station b ON b.latitude BETWEEN a.latitude - 0.1 AND a.latitude + 0.1
        WHERE a.longitude + b.longitude IS NOT NULL AND distance_m <= 1000),
    best AS (
        SELECT near.*, day_type, hour, crowding_level AS other_level
        FROM near JOIN v_typical ON v_typical.nlc = other_nlc
        WHERE crowding_level != 'Saturado' AND typical > 0
        QUALIFY row_number() OVER (PARTITION BY near.nlc, day_type, hour
                                   ORDER BY distance_m, other_nlc) = 1)
    SELECT nlc, day_type, hour, other_nlc, distance_m, other_level
    FROM v_typical JOIN v_station USING (nlc) LEFT JOIN best USING (nlc, day_type, hour)
    WHERE crowding_level = 'Saturado' AND latitude + longitude IS NOT NULL
""")


def interchange_crowding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate member stations into total demand and worst level per transfer complex and hour."""
    inputs = Inputs(spark, data_dir)
    return interchanges.complex_crowding(
        inputs.read("interchanges"), typical_day_profiles(inputs.lines)
    )


_MEMBERS_SQL = """
    SELECT DISTINCT * FROM interchanges WHERE complex_id IS NOT NULL AND nlc IS NOT NULL"""
INTERCHANGE_CROWDING_SQL = with_view_definitions(f"""
    SELECT complex_id, day_type, hour, n_members, count(*) AS n_measured, sum(typical) AS typical,
           {LEVEL_LIST}[max(list_position({LEVEL_LIST}, crowding_level))] AS worst_level
    FROM (SELECT *, count(*) OVER (PARTITION BY complex_id) AS n_members FROM ({_MEMBERS_SQL}))
    JOIN v_typical USING (nlc) GROUP BY complex_id, day_type, hour, n_members
""")


def interchange_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge overlapping transfer complexes into connected components and sum each one's entries."""
    inputs = Inputs(spark, data_dir)
    return interchanges.merge_overlapping_complexes(
        inputs.read("interchanges"), inputs.lines
    )


INTERCHANGE_GROUPS_SQL = f"""
    WITH RECURSIVE members AS ({_MEMBERS_SQL}),
    reach(nlc, other) AS (
        SELECT nlc, nlc FROM members
        UNION
        SELECT reach.nlc, b.nlc
        FROM reach JOIN members a ON a.nlc = other JOIN members b USING (complex_id)),
    grouped AS (SELECT nlc, min(other) AS group_id FROM reach GROUP BY nlc)
    SELECT nlc, group_id, count(*) OVER w AS n_stations, n_complexes,
           coalesce(sum(total) OVER w, 0) AS group_entries
    FROM grouped
    JOIN (SELECT group_id, count(DISTINCT complex_id) AS n_complexes
          FROM members JOIN grouped USING (nlc) GROUP BY ALL) USING (group_id)
    LEFT JOIN (SELECT nlc, arg_min(total, row_id) AS total FROM station_entries
               WHERE survey_year = 2024 AND day_type = 'TWT' AND total > 0 GROUP BY nlc) USING (nlc)
    WINDOW w AS (PARTITION BY group_id)
"""


def least_crowded_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the least crowded option in each batch request, based on observed demand."""
    inputs = Inputs(spark, data_dir)
    request_bodies = (
        inputs.read_spread("request_bodies").select("body_id", "body_text").distinct()
    )
    valid_items = validate_batch_items(request_bodies).filter("error_code IS NULL")
    options = StationIndex(inputs.named_stations).matched_calls(valid_items)
    return advice.select_least_crowded(options, typical_day_profiles(inputs.lines))


LEAST_CROWDED_CHOICE_SQL = with_view_definitions(f"""
    SELECT body_id, count(*) OVER (PARTITION BY body_id) AS n_options, pos, nlc, day_type, hour,
           typical, crowding_level
    FROM v_checked_item JOIN v_typical USING (nlc, day_type, hour) WHERE outcome = 'ok'
    QUALIFY row_number() OVER (PARTITION BY body_id ORDER BY
        list_position({LEVEL_LIST}, crowding_level), round_even(typical * 10, 0), pos) = 1
""")


def travel_now_or_wait(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each 'now' request, determine whether the station gets less crowded within an hour."""
    inputs = Inputs(spark, data_dir)
    requests = inputs.read("api_requests").filter("route = 'now'")
    requests = requests.select("request_id", "requested_at", "station_text")
    matched_requests = StationIndex(inputs.named_stations).matched_calls(
        requests.distinct(), requests
    )
    return advice.find_best_wait(matched_requests, inputs.lines)


TRAVEL_NOW_OR_WAIT_SQL = with_view_definitions(f"""
    WITH calls AS (
        SELECT request_id, nlc, {REQUEST_DAY_TYPE_SQL} AS day_type, requested_at,
               unnest([0, 15, 30, 45, 60]) AS wait
        FROM v_call JOIN v_match USING (station_text) WHERE route = 'now' AND nlc IS NOT NULL),
    demand AS (
        SELECT nlc, day_type, slot, avg(passengers) AS mean FROM v_demand
        WHERE survey_year = 2024 GROUP BY ALL)
    SELECT request_id, nlc, day_type, max(slot) FILTER (wait = 0) AS slot,
           max(mean) FILTER (wait = 0) AS now_passengers,
           first(wait ORDER BY mean, wait) FILTER (mean > 0) AS wait_minutes,
           min(mean) FILTER (mean > 0) AS best_passengers
    FROM calls JOIN v_slot ON hour = hour(requested_at + to_minutes(wait))
                          AND minute = minute(requested_at + to_minutes(wait)) // 15 * 15
    LEFT JOIN demand USING (nlc, day_type, slot) GROUP BY request_id, nlc, day_type
""")
