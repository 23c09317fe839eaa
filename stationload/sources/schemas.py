"""Schema definitions for the input tables and the fact table."""

from stationload.domain import LINE_CODES, MODE_CODES, SLOT_COLUMNS

LINE_FLAGS = tuple(f"line_{code.lower()}" for code in LINE_CODES)
MODE_FLAGS = tuple(f"mode_{code}" for code in MODE_CODES)
SUBTOTALS = ("early", "am_peak", "midday", "pm_peak", "evening", "late")

SHEET_KEY_SCHEMA = {"network_id": "bigint", "survey_year": "int", "day_type": "string"}
STATION_SCHEMA = {
    "nlc": "bigint",
    "asc_code": "string",
    "station_name": "string",
    "fare_zone": "string",
}
COUNTS_SCHEMA = dict.fromkeys(("total", *SUBTOTALS, *SLOT_COLUMNS), "double")
CATALOGUE_SCHEMA = {
    "unique_name": "string",
    "inner_zone": "int",
    "outer_zone": "int",
    "fully_gated": "string",
    "hub": "string",
    "is_active": "boolean",
    "is_operated": "boolean",
    "latitude": "double",
    "longitude": "double",
}
ATTRIBUTES_SCHEMA = {**CATALOGUE_SCHEMA, "num_lines": "int", "num_modes": "int"}
SLOT_TIME_SCHEMA = {
    "hour": "int",
    "minute": "int",
    "is_peak": "boolean",
    "is_night": "boolean",
}
_LOG_TIMESTAMPS_SCHEMA = {"requested_at": "timestamp_ntz", "logged_at": "timestamp_ntz"}

FACT_SCHEMA = {
    "row_id": "bigint",
    "slot": "string",
    **SHEET_KEY_SCHEMA,
    **STATION_SCHEMA,
    "passengers": "double",
    **ATTRIBUTES_SCHEMA,
    **SLOT_TIME_SCHEMA,
}

# The first column of each input table identifies its rows.
INPUT_SCHEMAS = {
    "station_entries": {
        "row_id": "bigint",
        **SHEET_KEY_SCHEMA,
        **STATION_SCHEMA,
        **COUNTS_SCHEMA,
    },
    "entry_revisions": {
        "revision_id": "bigint",
        "published_at": "timestamp_ntz",
        **SHEET_KEY_SCHEMA,
        **STATION_SCHEMA,
        **COUNTS_SCHEMA,
    },
    "station_master": {
        "row_id": "bigint",
        "nlc": "bigint",
        "asc_code": "string",
        **CATALOGUE_SCHEMA,
    },
    "station_lines": {
        "row_id": "bigint",
        "nlc": "bigint",
        **dict.fromkeys(LINE_FLAGS, "boolean"),
    },
    "station_modes": {
        "row_id": "bigint",
        "nlc": "bigint",
        **dict.fromkeys(MODE_FLAGS, "boolean"),
    },
    "interchanges": {"complex_id": "bigint", "nlc": "bigint"},
    "hub_names": {"hub_name": "string"},
    "file_manifest": {
        "file_name": "string",
        "survey_year": "int",
        "day_type": "string",
        "is_required": "boolean",
    },
    "landing_files": {
        "file_path": "string",
        "modified_at": "timestamp_ntz",
        "file_bytes": "binary",
    },
    "api_requests": {
        "request_id": "bigint",
        **_LOG_TIMESTAMPS_SCHEMA,
        "route": "string",
        "station_text": "string",
        "day_text": "string",
        "hour_text": "string",
        "minute_no": "int",
    },
    "request_bodies": {
        "body_id": "bigint",
        **_LOG_TIMESTAMPS_SCHEMA,
        "body_text": "string",
    },
}


def to_ddl(schema: dict[str, str]) -> str:
    """Format a schema as a DDL string for Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


def build_cast_exprs(schema: dict[str, str], existing_columns: list[str]) -> list[str]:
    """Build select expressions that project and cast to `schema`; missing columns become null."""
    return [
        f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {data_type}) AS `{name}`"
        for name, data_type in schema.items()
    ]
