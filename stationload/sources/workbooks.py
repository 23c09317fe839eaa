"""Parse sheets from XLSX workbooks into typed DataFrames.

Tasks parse one file at a time into blocks of rows that include the sheet header, so Spark can
resolve columns by name and cast them without a join. Corrupt files are reported and never fail a job.

Numeric and boolean columns accept only cells of the matching type; text such as 'n/a' and error
cells become null. String columns also accept numbers, formatting integers without a decimal point.
"""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_distinct,
    array_position,
    array_size,
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    get,
    inline,
    inline_outer,
    size,
    transform,
    try_element_at,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationload import domain
from stationload.functions.literals import constant
from stationload.sources import schemas
from stationload.sources.landing import filter_expected_files, filter_workbooks
from stationload.tasks import xlsx

ENTRIES_SHEET = "Station_Entries"
ENTRIES_HEADER_ROW = 3
DEFINITIONS_YEAR = 2024
DATA_FILE_COLUMNS = ("file_path", "network", "survey_year", "day_type")

# Column name -> source header used by publishers, per sheet.
ENTRY_HEADERS = {
    "nlc": "NLC",
    "asc_code": "ASC",
    "station_name": "Station",
    "fare_zone": "Fare Zone",
    "total": "Total",
    "early": "Early",
    "am_peak": "AM Peak",
    "midday": "Midday",
    "pm_peak": "PM Peak",
    "evening": "Evening",
    "late": "Late",
}
DEFINITION_HEADERS = {
    "Stations": {
        "nlc": "MasterNLC",
        "asc_code": "MasterASC",
        "unique_name": "UniqueStationName",
        "inner_zone": "InnerFareZone",
        "outer_zone": "OuterFareZone",
        "fully_gated": "FullyGated",
        "hub": "Hub",
        "is_active": "Active",
        "is_operated": "Operated",
        "latitude": "Latitude",
        "longitude": "Longitude",
    },
    "Stn-Line": {
        "nlc": "MasterNLC",
        **dict(zip(schemas.LINE_FLAGS, domain.LINE_CODES)),
    },
    "Stn-Mode": {
        "nlc": "MasterNLC",
        **dict(zip(schemas.MODE_FLAGS, domain.MODE_CODES)),
    },
}
DEFINITION_SHEETS = {
    "station_master": "Stations",
    "station_lines": "Stn-Line",
    "station_modes": "Stn-Mode",
}

# Flags for other operators' lines and for other modes are published but never loaded.
_OTHER_LINE_HEADERS = {f"line_r{number:02}": f"R{number:02}" for number in range(1, 26)}
_OTHER_MODE_HEADERS = {f"mode_{code}": code for code in ("t", "r", "rr", "or", "er")}

# Sheet -> source header -> target column. Jobs accept a custom map for other publishers.
HeaderMap = Mapping[str, Mapping[str, str]]
_CANONICAL_HEADERS = {
    ENTRIES_SHEET: ENTRY_HEADERS | dict(zip(domain.SLOT_COLUMNS, domain.SLOT_LABELS)),
    "Stations": DEFINITION_HEADERS["Stations"],
    "Stn-Line": DEFINITION_HEADERS["Stn-Line"] | _OTHER_LINE_HEADERS,
    "Stn-Mode": DEFINITION_HEADERS["Stn-Mode"] | _OTHER_MODE_HEADERS,
}
DEFAULT_HEADER_MAP: HeaderMap = {
    sheet: {header: column for column, header in sheet_headers.items()}
    for sheet, sheet_headers in _CANONICAL_HEADERS.items()
}

_BLOCK_SCHEMA = """
    damage string, sheets_found array<string>, sheet_pos int, sheet_name string,
    n_rows int, n_body_rows int, n_columns int, header array<string>, header_columns array<int>,
    header_cells array<struct<column_no int, kind string, text string>>,
    block int, rows array<struct<sheet_row int, cells array<struct<kind string, text string>>>>
"""
_SLOT_HEADER_PATTERN = r"\A[0-9]{4}-[0-9]{4}\z"
_PREVIEW_COLUMNS = 12


def parse_sheet_blocks(
    workbooks_df: DataFrame,
    sheets: tuple[str, ...] | None,
    header_row: int,
    with_rows: bool = True,
) -> DataFrame:
    """Parse the given sheets (all if None) into blocks, keeping all columns except `file_bytes`.

    Every file produces at least one row with `block` 0: one per sheet found or, if there are none,
    a single row with no sheet and any parse error in `damage`.
    """
    passthrough_schema = workbooks_df.drop("file_bytes").schema
    schema = StructType(
        passthrough_schema.fields + StructType.fromDDL(_BLOCK_SCHEMA).fields
    )
    options = {"wanted": sheets, "header_row": header_row, "with_rows": with_rows}
    decode = partial(xlsx.decode, schema=to_arrow_schema(schema), **options)
    return workbooks_df.mapInArrow(decode, schema)


def _cast_cell_sql(cell: str, data_type: str) -> str:
    """Build a SQL expression that casts a (kind, text) cell to `data_type`."""
    number_sql = (
        f"if({cell}.kind = '{xlsx.NUMBER}', try_cast({cell}.text AS double), NULL)"
    )
    number_sql = f"nanvl({number_sql}, NULL)"
    bigint_sql = (
        f"coalesce(try_cast({cell}.text AS bigint), try_cast({number_sql} AS bigint))"
    )
    integral_sql = f"if({number_sql} % 1 = 0, {bigint_sql}, NULL)"
    boolean_sql = (
        f"if({cell}.kind = '{xlsx.BOOLEAN}', try_cast({cell}.text AS boolean), NULL)"
    )
    text_sql = f"if({cell}.kind = '{xlsx.ERROR}', NULL, {cell}.text)"
    return {
        "double": number_sql,
        "bigint": integral_sql,
        "int": f"try_cast({integral_sql} AS int)",
        "boolean": boolean_sql,
        "string": f"coalesce(string({integral_sql}), string({boolean_sql}), {text_sql})",
    }[data_type]


def build_header_map(overrides: HeaderMap) -> HeaderMap:
    """Merge overrides with `DEFAULT_HEADER_MAP`, replacing the headers of overridden columns."""
    for sheet, sheet_overrides in overrides.items():
        if unknown_columns := set(sheet_overrides.values()).difference(
            _CANONICAL_HEADERS.get(sheet, ())
        ):
            raise ValueError(
                f"The sheet {sheet} has no columns {sorted(unknown_columns)}"
            )
    merged = {sheet: dict(overrides.get(sheet, {})) for sheet in DEFAULT_HEADER_MAP}
    for sheet, headers in merged.items():
        headers |= {
            h: name
            for h, name in DEFAULT_HEADER_MAP[sheet].items()
            if name not in headers.values()
        }
    return merged


def _normalize_headers(blocks_df: DataFrame, headers: HeaderMap) -> DataFrame:
    """Replace each mapped header with the canonical header of its target column."""
    canonical_by_key = {
        f"{sheet}/{header}": _CANONICAL_HEADERS[sheet][column]
        for sheet, columns in headers.items()
        for header, column in columns.items()
        if header != _CANONICAL_HEADERS[sheet][column]
    }

    def to_canonical(header: Column) -> Column:
        lookup_key = concat_ws("/", "sheet_name", header)
        return coalesce(
            try_element_at(
                constant(canonical_by_key, "map<string, string>"), lookup_key
            ),
            header,
        )

    return blocks_df.withColumn("header", transform("header", to_canonical))


def audit_headers(
    landing_df: DataFrame,
    expected_files: Column,
    headers: HeaderMap = DEFAULT_HEADER_MAP,
) -> DataFrame:
    """Report the `status` of every actual or expected sheet header in the expected files.

    `n_cells` counts the cells with that header, and `column_no` is the 1-based index of the first.
    """
    files_df = filter_expected_files(landing_df, expected_files)

    def list_headers(
        condition: str, sheets: tuple[str, ...], header_row: int
    ) -> DataFrame:
        workbooks_df = files_df.where(condition).select("file_path", "file_bytes")
        expected_headers = [
            {"sheet": sheet, "header": h} for sheet in sheets for h in headers[sheet]
        ]
        expected_headers = constant(
            expected_headers,
            "array<struct<sheet string, header string, column_no int>>",
        )
        text_sql = _cast_cell_sql("cell", "string")
        cell_sql = f"struct(sheet_name AS sheet, {text_sql} AS header, cell.column_no AS column_no)"
        actual_headers = expr(
            f"coalesce(transform(header_cells, cell -> {cell_sql}), array())"
        )
        blocks_df = parse_sheet_blocks(
            workbooks_df, sheets, header_row, with_rows=False
        )
        exploded_headers = inline(concat(expected_headers, actual_headers))
        return blocks_df.select("file_path", "damage", "sheets_found", exploded_headers)

    data_headers_df = list_headers(
        "day_type IS NOT NULL", (ENTRIES_SHEET,), ENTRIES_HEADER_ROW
    )
    definition_headers_df = list_headers(
        "day_type IS NULL", tuple(DEFINITION_HEADERS), 1
    )
    status = """CASE WHEN count(damage) > 0 THEN 'unreadable'
                     WHEN NOT any(array_contains(sheets_found, sheet)) THEN 'no_sheet'
                     WHEN count(column_no) = 0 THEN 'absent'
                     WHEN count(column_no) = count(*) THEN 'unexpected'
                     WHEN count(column_no) > 1 THEN 'repeated' ELSE 'ok' END AS status"""
    agg_exprs = (
        "int(count(column_no)) AS n_cells",
        "min(column_no) AS column_no",
        status,
    )
    headers_df = data_headers_df.union(definition_headers_df).where(
        "header IS NOT NULL"
    )
    audit_df = headers_df.groupBy("file_path", "sheet", "header").agg(
        *map(expr, agg_exprs)
    )
    return audit_df.withColumnRenamed("sheet", "sheet_name")


def extract_typed_rows(
    blocks_df: DataFrame,
    headers: Mapping[str, str],
    column_types: Mapping[str, str],
    *extra_exprs: str,
) -> DataFrame:
    """Explode blocks into sheet rows with typed columns selected by header; missing ones are null.

    An empty block produces one row with a null `sheet_row`. `extra_exprs` are additional select
    expressions, which may reference the row's `cells`.
    """
    header_names = constant(list(headers.values()), "array<string>")
    column_indices = transform(
        header_names, lambda name: array_position("header", name).cast("int") - 1
    )
    rows_df = (
        blocks_df.withColumn("places", column_indices)
        .select("*", inline_outer("rows"))
        .drop("rows")
    )
    cell_exprs = (
        f"get(cells, places[{i}]) AS {name}" for i, name in enumerate(headers)
    )
    cast_exprs = (
        f"{_cast_cell_sql(name, column_types[name])} AS {name}" for name in headers
    )
    return rows_df.selectExpr("*", *cell_exprs).selectExpr(
        "sheet_row", *cast_exprs, *extra_exprs
    )


def build_sheet_catalog(landing_df: DataFrame) -> DataFrame:
    """List every workbook's sheets with their dimensions and a preview of the first row."""
    workbooks_df = filter_workbooks(landing_df).select("file_path", "file_bytes")
    blocks_df = parse_sheet_blocks(workbooks_df, None, header_row=1, with_rows=False)
    preview_sql = (
        f"filter(header, (text, place) -> header_columns[place] <= {_PREVIEW_COLUMNS})"
    )
    return blocks_df.selectExpr(
        "file_path",
        "coalesce(sheet_pos, 0) AS sheet_pos",
        "sheet_pos IS NOT NULL AS readable",
        "sheet_name",
        "n_rows",
        "n_columns",
        f"array_join({preview_sql}, '|') AS first_headers",
    )


def filter_data_workbooks(landing_df: DataFrame, expected_files: Column) -> DataFrame:
    """Keep the expected entries workbooks, with the network, year and day type for each path."""
    data_files_df = filter_expected_files(landing_df, expected_files).where(
        "day_type IS NOT NULL"
    )
    return data_files_df.select(*DATA_FILE_COLUMNS, "file_bytes")


def parse_entry_blocks(
    workbooks_df: DataFrame,
    with_rows: bool = True,
    headers: HeaderMap = DEFAULT_HEADER_MAP,
) -> DataFrame:
    """Parse the entries sheet of each file from `filter_data_workbooks` and add its `status`."""
    blocks_df = parse_sheet_blocks(
        workbooks_df, (ENTRIES_SHEET,), ENTRIES_HEADER_ROW, with_rows
    )
    blocks_df = _normalize_headers(blocks_df, headers)
    slot_indices = transform(
        "header", lambda header, i: when(header.rlike(_SLOT_HEADER_PATTERN), i)
    )
    status = (
        when(col("damage").isNotNull(), "unreadable")
        .when(col("sheet_name").isNull(), "no_sheet")
        .when(array_size("slot_places") != domain.SLOTS_PER_DAY, "bad_slots")
        .otherwise("ok")
    )
    return blocks_df.withColumn("slot_places", array_compact(slot_indices)).withColumn(
        "status", status
    )


def build_layout_report(blocks_df: DataFrame, *extra_exprs: str) -> DataFrame:
    """Report the status, slot column count and row count of each file from `parse_entry_blocks`."""
    return blocks_df.where("block = 0").selectExpr(
        *DATA_FILE_COLUMNS,
        "status",
        "array_size(slot_places) AS n_slots",
        "n_body_rows AS n_rows",
        *extra_exprs,
    )


def extract_typed_entries(blocks_df: DataFrame) -> DataFrame:
    """Extract entry rows with `status` and `damage`; files with no entries get a placeholder row."""
    slot_labels = expr("transform(slot_places, place -> header[place])")
    slots_sql = f"transform(slot_places, place -> {_cast_cell_sql('cells[place]', 'double')}) AS slots"
    valid_rows = expr("if(status = 'ok', rows, NULL)")
    prepared_df = blocks_df.withColumns(
        {"slot_labels": slot_labels, "rows": valid_rows}
    )
    extra_exprs = (*DATA_FILE_COLUMNS, "slot_labels", slots_sql, "status", "damage")
    return extract_typed_rows(
        prepared_df,
        ENTRY_HEADERS,
        schemas.INPUT_SCHEMAS["station_entries"],
        *extra_exprs,
    )


def filter_entry_lines(entries_df: DataFrame) -> DataFrame:
    """Drop placeholder rows and file status columns from the output of `extract_typed_entries`."""
    return entries_df.where("sheet_row IS NOT NULL").drop("status", "damage")


def extract_entry_lines(blocks_df: DataFrame) -> DataFrame:
    """Extract the rows of 'ok' files from `parse_entry_blocks`, with `slots` in `slot_labels` order."""
    return filter_entry_lines(extract_typed_entries(blocks_df))


def expand_slot_columns(lines_df: DataFrame) -> DataFrame:
    """Expand `extract_entry_lines` output to one column per slot, as in the raw entries table."""
    canonical_labels = constant(domain.SLOT_LABELS, "array<string>")
    slots_by_label = transform(
        canonical_labels,
        lambda label: get(
            "slots", array_position("slot_labels", label).cast("int") - 1
        ),
    )
    ordered_slots = when(
        col("slot_labels") == canonical_labels, col("slots")
    ).otherwise(slots_by_label)
    slot_exprs = (f"slots[{i}] AS {name}" for i, name in enumerate(domain.SLOT_COLUMNS))
    lines_df = lines_df.withColumn("slots", ordered_slots)
    return lines_df.selectExpr(
        *DATA_FILE_COLUMNS, "sheet_row", *ENTRY_HEADERS, *slot_exprs
    )


def parse_definition_blocks(
    landing_df: DataFrame,
    expected_files: Column,
    headers: HeaderMap = DEFAULT_HEADER_MAP,
) -> DataFrame:
    """Parse each network's definitions workbook; `status` is 'ok' if all sheets are present."""
    workbooks_df = filter_expected_files(landing_df, expected_files).where(
        f"day_type IS NULL AND survey_year = {DEFINITIONS_YEAR}"
    )
    sheets = tuple(DEFINITION_HEADERS)
    blocks_df = parse_sheet_blocks(
        workbooks_df.select("file_path", "network", "file_bytes"), sheets, 1
    )
    status = (
        when(col("damage").isNotNull(), "unreadable")
        .when(size(array_distinct("sheets_found")) < len(sheets), "no_sheet")
        .otherwise("ok")
    )
    return _normalize_headers(blocks_df, headers).withColumn("status", status)


def extract_definition_tables(blocks_df: DataFrame) -> dict[str, DataFrame]:
    """Extract the three definition tables from the output of `parse_definition_blocks`.

    Each table includes `network` and uses the sheet row number as `row_id`.
    """
    tables = {}
    for table, sheet in DEFINITION_SHEETS.items():
        sheet_blocks_df = blocks_df.where(
            (col("status") == "ok") & (col("sheet_name") == sheet)
        )
        rows_df = extract_typed_rows(
            sheet_blocks_df,
            DEFINITION_HEADERS[sheet],
            schemas.INPUT_SCHEMAS[table],
            "network",
        )
        tables[table] = rows_df.where("sheet_row IS NOT NULL").withColumnRenamed(
            "sheet_row", "row_id"
        )
    return tables
