"""Common table expressions shared by the queries' reference SQL."""

import re

from stationload.domain import SLOT_COLUMNS
from stationload.sources.schemas import LINE_FLAGS, MODE_FLAGS

WHITESPACE_SQL = "' ' || chr(9) || chr(10) || chr(13)"
LEVEL_LIST = "['Bajo', 'Medio', 'Alto', 'Saturado']"
DAY_LIST = "['MON', 'TWT', 'FRI', 'SAT', 'SUN']"
REQUEST_DAY_TYPE_SQL = (
    "['MON', 'TWT', 'TWT', 'TWT', 'FRI', 'SAT', 'SUN'][isodow(requested_at)]"
)
SHEET_KEY_SQL = "network_id, survey_year, day_type"
CATALOGUE_COLUMNS_SQL = (
    "unique_name, inner_zone, outer_zone, fully_gated, hub, is_active, is_operated,"
    " latitude, longitude"
)
QUARTILE_LEVEL_SQL = """
    CASE WHEN p25 IS NULL THEN 'Desconocido' WHEN typical <= p25 THEN 'Bajo'
         WHEN typical <= p50 THEN 'Medio' WHEN typical <= p75 THEN 'Alto' ELSE 'Saturado' END"""
TEXT_ERROR_SQL = f"""
    CASE WHEN trim(station_text, {WHITESPACE_SQL}) = '' THEN 'missing_station'
         WHEN NOT regexp_full_match(trim(hour_text, {WHITESPACE_SQL}), '[+-]?[0-9]+') THEN 'hour_not_integer'
         WHEN coalesce(try_cast(trim(hour_text, {WHITESPACE_SQL}) AS INT), 99) NOT BETWEEN 0 AND 23
              THEN 'hour_out_of_range'
         WHEN day_type IS NULL THEN 'invalid_day' END"""

_FIRST_ROW_PER_STATION_SQL = "WHERE nlc IS NOT NULL QUALIFY row_number() OVER (PARTITION BY nlc ORDER BY row_id) = 1"
_SLOT_ARRAY_SQL = f"[{', '.join(SLOT_COLUMNS)}]"


def crowding_level_sql(value: str) -> str:
    """Build SQL for the crowding level of `value` from row quartiles, else fixed thresholds."""
    return f"""
        CASE WHEN p25 > 0 OR p50 > 0 OR p75 > 0 THEN {QUARTILE_LEVEL_SQL.replace("typical", value)}
             WHEN {value} < 5 THEN 'Bajo' WHEN {value} < 20 THEN 'Medio'
             WHEN {value} < 80 THEN 'Alto' ELSE 'Saturado' END"""


def _count_true_sql(flags: tuple[str, ...]) -> str:
    return " + ".join(f"({flag} IS TRUE)::INT" for flag in flags)


def _slot_rows_sql(relation: str, id_columns: str) -> str:
    return f"""
        SELECT {id_columns}, {SHEET_KEY_SQL}, nlc, asc_code, station_name, fare_zone, v_slot.*,
               cells[slot_index + 1] AS passengers, hour < 5 AS is_night,
               day_type IN ('MON', 'TWT', 'FRI')
               AND (slot >= '0700' AND slot < '0930' OR slot >= '1700' AND slot < '1930') AS is_peak
        FROM (SELECT *, unnest(range(96)) AS place FROM {relation}
              WHERE survey_year IN (2023, 2024) AND day_type IN {DAY_LIST}
                AND nlc IS NOT NULL AND total > 0)
        JOIN v_slot ON place = slot_index"""


# Listed in dependency order: each view may reference only those defined above it.
_VIEWS = {
    "v_slot": """
        SELECT i::INT AS slot_index, hour(t)::INT AS hour, minute(t)::INT AS minute,
               strftime(t, '%H%M-') || strftime(t + INTERVAL 15 MINUTE, '%H%M') AS slot
        FROM (SELECT i, TIMESTAMP '2024-01-01 05:00:00' + to_minutes(15 * i) AS t
              FROM range(96) r(i))""",
    "v_day": """
        SELECT unnest(['MON', 'TWT', 'FRI', 'SAT', 'SUN', 'lunes', 'martes', 'miercoles', 'jueves',
                       'viernes', 'sabado', 'domingo']) AS spelling,
               unnest(['MON', 'TWT', 'FRI', 'SAT', 'SUN', 'MON', 'TWT', 'TWT', 'TWT',
                       'FRI', 'SAT', 'SUN']) AS day_type""",
    "v_row": f"""
        SELECT row_id, {SHEET_KEY_SQL}, nlc, asc_code, station_name, fare_zone, total, {_SLOT_ARRAY_SQL} AS cells,
               coalesce(list_sum(cells), 0) AS slot_sum,
               len([x FOR x IN cells IF x = 0])::INT AS zero_slots,
               list_count(cells) < 96 OR nlc + total + early + am_peak + midday + pm_peak + evening
                   + late IS NULL OR asc_code || station_name || fare_zone IS NULL AS has_null
        FROM station_entries""",
    "v_demand": _slot_rows_sql("v_row", "row_id"),
    "v_dimension": f"""
        SELECT * FROM (SELECT nlc, {CATALOGUE_COLUMNS_SQL} FROM station_master {_FIRST_ROW_PER_STATION_SQL})
        LEFT JOIN (SELECT nlc, {_count_true_sql(LINE_FLAGS)} AS num_lines FROM station_lines {_FIRST_ROW_PER_STATION_SQL})
            USING (nlc)
        LEFT JOIN (SELECT nlc, {_count_true_sql(MODE_FLAGS)} AS num_modes FROM station_modes {_FIRST_ROW_PER_STATION_SQL})
            USING (nlc)""",
    "v_fact": "SELECT * FROM v_demand LEFT JOIN v_dimension USING (nlc)",
    "v_station": f"""
        SELECT nlc, row_id AS first_row_id, asc_code, station_name, fare_zone, {CATALOGUE_COLUMNS_SQL},
               num_lines, num_modes,
               coalesce(nullif(unique_name, ''), nullif(station_name, ''), nlc::TEXT) display_name
        FROM v_fact WHERE slot_index = 0
        QUALIFY row_number() OVER (PARTITION BY nlc ORDER BY row_id) = 1""",
    "v_quartile": """
        SELECT nlc, count(passengers) AS n, quantile_cont(passengers, 0.25) AS p25,
               quantile_cont(passengers, 0.5) AS p50, quantile_cont(passengers, 0.75) AS p75
        FROM v_demand WHERE hour >= 5 GROUP BY nlc""",
    "v_typical": f"""
        SELECT nlc, day_type, hour, typical, {crowding_level_sql("typical")} AS crowding_level,
               {QUARTILE_LEVEL_SQL} AS bundle_level
        FROM (SELECT nlc, day_type, hour, avg(passengers) AS typical FROM v_demand
              WHERE survey_year = 2024 AND passengers IS NOT NULL GROUP BY ALL)
        JOIN v_quartile USING (nlc)""",
    "v_residual": """
        SELECT later.*, passengers AS actual, coalesce(mean, 0) AS predicted,
               actual - predicted AS residual, abs(residual) AS abs_residual
        FROM (FROM v_fact WHERE survey_year = 2024 AND passengers IS NOT NULL) later
        LEFT JOIN (SELECT nlc, day_type, hour, avg(passengers) AS mean FROM v_demand
                   WHERE survey_year = 2023 GROUP BY ALL) USING (nlc, day_type, hour)""",
    "v_winner": f"""
        SELECT revision_id, {SHEET_KEY_SQL}, nlc, asc_code, station_name, fare_zone, total, {_SLOT_ARRAY_SQL} cells
        FROM entry_revisions WHERE nlc IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY {SHEET_KEY_SQL}, nlc
                                   ORDER BY published_at DESC, revision_id DESC) = 1""",
    "v_merged": f"""
        SELECT 'sheet' AS origin, row_id AS source_id, * EXCLUDE (row_id)
        FROM v_demand ANTI JOIN v_winner USING ({SHEET_KEY_SQL}, nlc)
        UNION ALL {_slot_rows_sql("v_winner", "'revision', revision_id")}""",
    "v_call": "SELECT DISTINCT * FROM api_requests",
    # DuckDB's JSON parser accepts trailing commas, so check for them outside string literals.
    "v_body": r"""
        SELECT body_id, requested_at,
               regexp_replace(body_text, '"([^"\\]|\\.)*"', '""', 'g') AS skeleton,
               CASE WHEN json_valid(body_text) AND NOT regexp_matches(skeleton, ',\s*[\]}]')
                    THEN body_text::JSON END AS doc,
               CASE WHEN json_type(doc) = 'ARRAY' THEN doc
                    WHEN json_type(doc) != 'OBJECT' OR len(json_keys(doc)) = 0 THEN NULL
                    WHEN NOT 'estaciones' IN json_keys(doc) THEN json_array(doc)
                    WHEN json_type(doc, 'estaciones') = 'NULL' THEN json_array()
                    WHEN json_type(doc, 'estaciones') = 'ARRAY' THEN doc -> 'estaciones' END items
        FROM (SELECT DISTINCT * FROM request_bodies)""",
    "v_item": """
        SELECT body_id, requested_at, pos::INT AS pos,
               coalesce(item ->> 'estacion', '') AS station_text,
               coalesce(item ->> 'dia', 'TWT') AS day_text,
               coalesce(item ->> 'hora', '12') AS hour_text, NULL::TEXT AS error_code
        FROM (SELECT *, unnest(items -> '$[*]') AS item,
                     unnest(range(json_array_length(items)::INT)) AS pos FROM v_body)
        UNION ALL
        SELECT body_id, requested_at, -1, NULL, NULL, NULL,
               if(items IS NULL, 'invalid_json', 'empty_batch')
        FROM v_body WHERE coalesce(json_array_length(items), 0) = 0""",
    "v_match": f"""
        SELECT station_text, nlc, matched_by
        FROM (SELECT station_text FROM api_requests UNION SELECT station_text FROM v_item)
        LEFT JOIN LATERAL (
            SELECT nlc, CASE WHEN regexp_full_match(station_text, '[0-9]+')
                                  AND try_cast(station_text AS BIGINT) = nlc THEN 'nlc'
                             WHEN lower(station_text) IN (lower(unique_name), lower(station_name))
                                  THEN 'name'
                             WHEN lower(station_text) = lower(asc_code) THEN 'code' END matched_by
            FROM v_station WHERE matched_by IS NOT NULL
            ORDER BY matched_by != 'nlc', first_row_id LIMIT 1) ON true
        WHERE trim(station_text, {WHITESPACE_SQL}) != ''""",
    "v_checked_item": f"""
        SELECT body_id, requested_at, pos, nlc, day_type,
               try_cast(trim(hour_text, {WHITESPACE_SQL}) AS INT) AS hour,
               coalesce(error_code, {TEXT_ERROR_SQL},
                        if(nlc IS NULL, 'station_not_found', 'ok')) AS outcome
        FROM v_item LEFT JOIN v_day ON lower(spelling) = lower(trim(day_text, {WHITESPACE_SQL}))
        LEFT JOIN v_match USING (station_text)""",
}


def with_view_definitions(query: str) -> str:
    """Prepend CTE definitions for the `v_` views that `query` depends on."""
    definitions = []
    for name, body in reversed(_VIEWS.items()):
        if re.search(rf"\b{name}\b", "".join([query, *definitions])):
            definitions.insert(0, f"{name} AS ({body})")
    return f"WITH {', '.join(definitions)}\nFROM ({query})" if definitions else query


def histogram(values_sql: str) -> str:
    """Build SQL for one histogram per variable from a query returning (variable, bins, x)."""
    return f"""
        WITH spans AS (
            SELECT variable, bins, min(x) - if(min(x) = max(x), 0.5, 0) AS lo,
                   max(x) + if(min(x) = max(x), 0.5, 0) AS hi
            FROM ({values_sql}) WHERE x IS NOT NULL GROUP BY ALL),
        counts AS (
            SELECT variable, least(floor(bins * (x - lo) / (hi - lo)), bins - 1) AS bin, count(*) n
            FROM ({values_sql}) JOIN spans USING (variable, bins) WHERE x IS NOT NULL GROUP BY ALL)
        SELECT variable, bin::INT AS bin, lo + bin * (hi - lo) / bins AS lower_edge,
               lo + (bin + 1) * (hi - lo) / bins AS upper_edge, coalesce(n, 0) AS n
        FROM (SELECT *, unnest(range(bins)) AS bin FROM spans)
        LEFT JOIN counts USING (variable, bin)
    """
