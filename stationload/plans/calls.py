"""API request log queries that need no model: parsing, validation, station matching and usage."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from stationload.calls import answers, bodies, history, usage
from stationload.calls.resolution import (
    StationIndex,
    count_station_texts,
    distinct_station_texts,
)
from stationload.calls.validation import STRICT_ROUTES, check_calls
from stationload.demand.inputs import Inputs
from stationload.operators.lineage import materialize
from stationload.plans.common_sql import (
    DAY_LIST,
    WHITESPACE_SQL,
    TEXT_ERROR_SQL,
    REQUEST_DAY_TYPE_SQL,
    with_view_definitions,
)
from stationload.sources.scratch import make_scratch_path


def _load_requests_and_station_index(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, StationIndex]:
    inputs = Inputs(spark, data_dir)
    return inputs.read("api_requests"), StationIndex(inputs.named_stations)


def parse_request_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each JSON body into one row per item with defaults applied, or a single error row."""
    request_bodies = Inputs(spark, data_dir).read_spread("request_bodies")
    return bodies.parse_items(request_bodies.select("body_id", "body_text").distinct())


PARSE_REQUEST_BODIES_SQL = with_view_definitions(
    "SELECT * EXCLUDE (requested_at) FROM v_item"
)


def validate_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 'query' and 'now' request with its first error, or day type and hour if valid."""
    validated = check_calls(
        Inputs(spark, data_dir).read("api_requests"), *STRICT_ROUTES
    )
    return validated.select(
        "request_id", "route", "error_code", "day_type", "hour"
    ).distinct()


_CHECKED_SQL = f"""
    SELECT * EXCLUDE (day_type), {TEXT_ERROR_SQL} AS error_code, day_type AS day_sent,
           try_cast(trim(hour_text, {WHITESPACE_SQL}) AS INT) AS hour_sent
    FROM (SELECT request_id, route, minute_no, coalesce(station_text, '') AS station_text,
                 if(route = 'now', {REQUEST_DAY_TYPE_SQL}, coalesce(day_text, 'TWT')) AS spelling,
                 if(route = 'now', hour(requested_at)::TEXT, coalesce(hour_text, '12')) AS hour_text
          FROM v_call)
    LEFT JOIN v_day USING (spelling)"""
VALIDATE_REQUESTS_SQL = with_view_definitions(f"""
    SELECT request_id, route, error_code, if(error_code IS NULL, day_sent, NULL) AS day_type,
           if(error_code IS NULL, hour_sent, NULL) AS hour
    FROM ({_CHECKED_SQL}) WHERE route IN ('query', 'now')
""")


def day_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day spelling, showing rejections caused only by case or whitespace."""
    return usage.count_day_spellings(Inputs(spark, data_dir).read("api_requests"))


DAY_SPELLINGS_SQL = with_view_definitions(f"""
    SELECT day_text, count(*) AS n_requests, coalesce(day_type, upper(day_text)) AS normalized,
           (day_text = spelling) IS TRUE AS is_accepted
    FROM v_call LEFT JOIN v_day ON lower(spelling) = lower(trim(day_text, {WHITESPACE_SQL}))
    WHERE day_text IS NOT NULL GROUP BY ALL
""")


def resolve_stations_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each requested station text to a station by key, exact name or code."""
    requests, index = _load_requests_and_station_index(spark, data_dir)
    return index.strict(count_station_texts(requests))


RESOLVE_STATIONS_STRICT_SQL = with_view_definitions("""
    SELECT station_text, count(*) AS n_requests, nlc, matched_by
    FROM v_call JOIN v_match USING (station_text) GROUP BY ALL
""")


def resolve_stations_fuzzy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match each requested station text, falling back to the shortest name containing it."""
    requests, index = _load_requests_and_station_index(spark, data_dir)
    return index.loose(count_station_texts(requests))


_LOOSE_SQL = f"""
    SELECT station_text, n_requests, nlc, ['nlc', 'exact', 'partial'][tier] AS matched_by
    FROM (SELECT station_text, count(*) AS n_requests, lower(trim(station_text, {WHITESPACE_SQL})) AS term
          FROM v_call WHERE term != '' GROUP BY station_text)
    LEFT JOIN LATERAL (
        SELECT nlc, CASE WHEN regexp_full_match(term, '[+-]?[0-9]+')
                              AND try_cast(term AS BIGINT) = nlc THEN 1
                         WHEN term IN (lower(unique_name), lower(asc_code)) THEN 2
                         WHEN contains(lower(unique_name), term) THEN 3 END AS tier
        FROM v_station WHERE tier IS NOT NULL
        ORDER BY tier, if(tier = 3, length(unique_name), 0), first_row_id LIMIT 1) ON true"""
RESOLVE_STATIONS_FUZZY_SQL = with_view_definitions(_LOOSE_SQL)


def suggest_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest up to five stations for each text that has no strict match."""
    requests, index = _load_requests_and_station_index(spark, data_dir)
    return index.suggestions(
        materialize(
            index.strict(distinct_station_texts(requests)).filter("nlc IS NULL")
        )
    )


SUGGEST_STATIONS_SQL = with_view_definitions("""
    SELECT station_text,
           row_number() OVER (PARTITION BY station_text ORDER BY first_row_id)::INT AS rank,
           v_station.nlc, display_name
    FROM (FROM v_match SEMI JOIN api_requests USING (station_text) WHERE nlc IS NULL)
    JOIN v_station ON contains(lower(unique_name), lower(station_text))
                   OR contains(lower(station_name), lower(station_text))
    QUALIFY rank <= 5
""")


def answer_station_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each 'detail' request with the full station record, matched by key or exact name."""
    inputs = Inputs(spark, data_dir)
    return answers.station_details(
        inputs.read("api_requests"), StationIndex(inputs.stations)
    )


ANSWER_STATION_DETAILS_SQL = with_view_definitions("""
    SELECT request_id, nlc IS NOT NULL AS found, records.* EXCLUDE (text)
    FROM v_call LEFT JOIN (
        SELECT text, nlc, display_name, station_name, asc_code, fare_zone,
               coalesce(COLUMNS('er_zone$|^num_'), 0),
               fully_gated, hub, is_active, is_operated, coalesce(COLUMNS('itude$'), 0)
        FROM (SELECT *, lower(unnest([nlc::TEXT, unique_name, station_name])) AS text
              FROM v_station)
        WHERE text != '' QUALIFY row_number() OVER (PARTITION BY text ORDER BY first_row_id) = 1
    ) records ON text = lower(station_text)
    WHERE route = 'detail'
""")


def request_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the twelve model features for every valid request that resolves to a station."""
    inputs = Inputs(spark, data_dir)
    return answers.call_features(
        inputs.read("api_requests"), StationIndex(inputs.stations)
    )


REQUEST_FEATURES_SQL = with_view_definitions(f"""
    WITH valid AS (FROM ({_CHECKED_SQL}) WHERE error_code IS NULL),
    resolved AS (
        SELECT request_id, nlc, day_sent, hour_sent, 60 * hour_sent AS minutes
        FROM valid JOIN v_match USING (station_text) WHERE route IN ('query', 'now')
        UNION ALL
        SELECT request_id, nlc, day_sent, hour_sent, 60 * hour_sent + coalesce(minute_no::BIGINT, 0)
        FROM valid JOIN ({_LOOSE_SQL}) USING (station_text)
        WHERE route = 'bundle' AND spelling IN {DAY_LIST})
    SELECT request_id, nlc, day_sent AS day_type, hour_sent AS hour,
           coalesce(COLUMNS('^num_'), 0), ((v_station.num_modes > 0) IS TRUE)::INT AS has_mode,
           coalesce(COLUMNS('er_zone$|itude$'), 0),
           (day_sent IN ('MON', 'TWT', 'FRI')
            AND (minutes BETWEEN 420 AND 569 OR minutes BETWEEN 1020 AND 1169))::INT AS is_peak,
           (hour_sent < 5)::INT AS is_night
    FROM resolved JOIN v_station USING (nlc)
""")


def explain_failed_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid value and client-facing message for each failed request and batch item."""
    requests, index = _load_requests_and_station_index(spark, data_dir)
    request_bodies = Inputs(spark, data_dir).read_spread("request_bodies")
    return answers.explain_failures(requests, request_bodies, index)


def request_history_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the log with 30-day retention and count retained and expired requests per day and route.

    The last week is loaded as a second batch, which expires and deletes a week of stored requests.
    """
    requests = Inputs(spark, data_dir).read("api_requests")
    request_history = history.RequestHistory(spark, make_scratch_path(spark, "history"))
    return history.retention_report(
        requests, request_history.replay(requests, timedelta(weeks=1))
    )


REQUEST_HISTORY_RETENTION_SQL = with_view_definitions("""
    SELECT requested_at::DATE AS request_date, route, count(*) FILTER (is_kept) AS n_kept,
           count(*) FILTER (NOT is_kept) AS n_expired
    FROM (SELECT *, requested_at >= max(requested_at) OVER () - to_seconds(2592000) AS is_kept
          FROM v_call)
    WHERE route IN ('query', 'now', 'bundle') GROUP BY ALL
""")


def approx_distinct_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct station texts per day, per week and overall."""
    return usage.distinct_texts(Inputs(spark, data_dir).read("api_requests"))


def approx_frequent_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent unmatched station texts, as candidates for new aliases."""
    return usage.frequent_unmatched_texts(
        *_load_requests_and_station_index(spark, data_dir)
    )


APPROX_FREQUENT_MISSES_SQL = with_view_definitions("""
    SELECT lower(station_text) AS missed_text, count(*) AS approx_count,
           (sum(count(*)) OVER ())::BIGINT AS n_misses
    FROM v_call JOIN v_match USING (station_text) WHERE nlc IS NULL
    GROUP BY missed_text QUALIFY approx_count >= 0.0015 * n_misses
""")
