"""Build and store the demand fact table, from input tables or directly from workbooks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    count_if,
    inline_outer,
    isnull,
    lit,
)

from stationload.demand import sheets
from stationload.demand.definitions import build_station_dimension
from stationload.demand.inputs import DEFINITION_TABLES, Inputs
from stationload.demand.stored import StoredFact, write_rows
from stationload.domain import SLOTS_PER_DAY
from stationload.functions.clock import day_code, parse_slot, slot_index
from stationload.operators.concurrency import run_concurrently
from stationload.operators.joins import Lookup, lookup_join
from stationload.operators.lineage import materialize, releasing_staged, stage
from stationload.operators.ranking import add_global_row_number
from stationload.operators.unions import merge_summaries, union_all
from stationload.sources import landing, schemas, store, workbooks
from stationload.sources.workbooks import DEFAULT_HEADER_MAP, HeaderMap

# Snapshot parts stored alongside the fact rows.
SHEET_REPORT = "sheet_report"
REJECTED = "refused"

# Row limit of an XLSX worksheet.
_MAX_SHEET_ROWS = 1 << 20
_IS_TIME_OF_DAY = "hour < 24"

WORKBOOK_SLOTS = {
    "file_path": "string",
    "sheet_row": "int",
    "slot": "string",
    "network": "string",
    "survey_year": "int",
    "day_type": "string",
    **schemas.STATION_SCHEMA,
    "passengers": "double",
}


def prepare_fact(
    inputs: Inputs, fact_path: str, with_report: bool = True, **properties
) -> StoredFact:
    """Overwrite the fact table with one built from the input tables.

    With `with_report`, the `SHEET_REPORT` part counts each sheet's kept and dropped rows and its
    fact rows without station metadata. The `report` property holds the totals and the number of
    duplicate rows in each definition table.
    """
    dimension = Lookup(inputs.dimension.withColumn("is_known", lit(True)))
    lines = dimension.join(inputs.spread_lines, ["nlc"], key_source=inputs.lines)
    draft = store.begin_overwrite(inputs.spark, fact_path)
    if with_report:
        _, properties["report"] = run_concurrently(
            inputs.spark,
            lambda: write_rows(draft, lines),
            lambda: _add_report(draft, inputs, dimension),
        )
    else:
        write_rows(draft, lines)
    return StoredFact(draft.commit(**properties))


def _add_report(
    draft: store.Draft, inputs: Inputs, dimension: Lookup
) -> dict[str, int]:
    n_unmatched = count_if(sheets.is_measured() & isnull("is_known")) * SLOTS_PER_DAY
    rows = dimension.join(
        inputs.sheets.select(*sheets.SHEET_KEYS, "nlc", "total"), ["nlc"]
    )
    draft.add(
        sheets.row_counts(rows, n_unmatched.alias("rows_without_metadata")),
        SHEET_REPORT,
    )
    totals = draft.read(SHEET_REPORT).drop(*sheets.SHEET_KEYS)
    totals = totals.selectExpr(
        *(f"coalesce(sum({name}), 0) AS {name}" for name in totals.columns)
    )
    duplicate_counts = (
        inputs.read(name).selectExpr(
            f"count(nlc) - count(DISTINCT nlc) AS repeated_in_{name}"
        )
        for name in DEFINITION_TABLES
    )
    return merge_summaries(totals, *duplicate_counts).first().asDict()


def workbook_slot_rows(lines: DataFrame, *attributes: str) -> DataFrame:
    """Explode measured workbook lines into one row per slot, labelled with its column header."""
    exploded_slots = inline_outer(arrays_zip("slot_labels", "slots")).alias(
        "slot", "passengers"
    )
    rows = lines.filter(sheets.is_measured()).select("*", exploded_slots)
    rows = rows.withColumns(sheets.time_columns(*parse_slot(col("slot"))))
    return rows.select(*WORKBOOK_SLOTS, *attributes, *schemas.SLOT_TIME_SCHEMA)


def workbook_dimension(definition_blocks: DataFrame) -> DataFrame:
    """Build each network's station dimension from its parsed definitions workbook."""
    tables = workbooks.extract_definition_tables(definition_blocks)
    return build_station_dimension(
        *(tables[name] for name in DEFINITION_TABLES), ("network", "nlc")
    )


def _parse_workbooks(
    published: DataFrame, manifest: DataFrame, file_filter: Column, headers: HeaderMap
) -> list[DataFrame]:
    """Return the typed entries of workbooks matching `file_filter`, and the definition blocks.

    Each workbook is read only once.
    """
    expected_files = landing.build_expected_files_map(manifest)
    files = workbooks.filter_data_workbooks(published, expected_files).filter(
        file_filter
    )
    entries = workbooks.extract_typed_entries(
        workbooks.parse_entry_blocks(files, headers=headers)
    )
    blocks = workbooks.parse_definition_blocks(published, expected_files, headers)
    return run_concurrently(
        published.sparkSession, lambda: stage(entries), lambda: materialize(blocks)
    )


def _find_rejected_files(entries: DataFrame, definitions: DataFrame) -> DataFrame:
    """Return the unusable files, and the networks that have data but no definitions file."""
    columns = ("network", "file_path", "status", "damage")
    unmatched_networks = (
        entries.select("network").distinct().join(definitions, "network", "left_anti")
    )
    unmatched_networks = unmatched_networks.withColumn("status", lit("no_definitions"))
    statuses = union_all(
        entries.select(*columns), definitions.select(*columns), unmatched_networks
    )
    return statuses.filter("status != 'ok'").distinct()


@releasing_staged()
def prepare_from_workbooks(
    published: DataFrame,
    manifest: DataFrame,
    path: str,
    headers: HeaderMap = DEFAULT_HEADER_MAP,
) -> store.Snapshot:
    """Overwrite the long-format table with one built from workbooks.

    Unusable workbooks do not fail the job. The `REJECTED` part lists each one with the reason.
    """
    entries, definitions = _parse_workbooks(
        published, manifest, sheets.in_fact_period(), headers
    )
    lines = workbooks.filter_entry_lines(entries)
    lines = lookup_join(lines, workbook_dimension(definitions), ["network", "nlc"])
    draft = store.begin_overwrite(published.sparkSession, path)
    rows = workbook_slot_rows(lines, *schemas.ATTRIBUTES_SCHEMA)
    draft.add_parts(
        {store.ROWS_PART: rows, REJECTED: _find_rejected_files(entries, definitions)}
    )
    return draft.commit()


def import_workbooks(
    published: DataFrame,
    manifest: DataFrame,
    tables_folder: str,
    headers: HeaderMap = DEFAULT_HEADER_MAP,
) -> DataFrame:
    """Write the sheet and definition tables that all other jobs read, and return rejected files.

    Networks are numbered in name order, and `row_id` increases in read order. The tables must not
    already exist.
    """
    entries, definitions = _parse_workbooks(published, manifest, lit(True), headers)
    tables = {"station_entries": _entry_rows_with_ids(entries)}
    for name, table in workbooks.extract_definition_tables(definitions).items():
        tables[name], _ = add_global_row_number(table, ["network", "row_id"], "row_id")
    for name, table in tables.items():
        table.select(*schemas.INPUT_SCHEMAS[name]).write.parquet(
            f"{tables_folder}/{name}.parquet"
        )
    return _find_rejected_files(entries, definitions)


def _entry_rows_with_ids(entries: DataFrame) -> DataFrame:
    """Return the data workbook rows with `network_id` and `row_id` added."""
    networks, _ = add_global_row_number(
        entries.select("network").distinct(), ["network"], "network_id"
    )
    rows = _with_row_ids(
        workbooks.expand_slot_columns(workbooks.filter_entry_lines(entries))
    )
    return lookup_join(rows, networks, ["network"], key_source=entries)


def _with_row_ids(df: DataFrame) -> DataFrame:
    """Add a `row_id` that increases in read order. Only the file list is sorted, not the rows."""
    sort_keys = ["survey_year", day_code(col("day_type")), "file_path"]
    files, _ = add_global_row_number(
        df.select(*workbooks.DATA_FILE_COLUMNS).distinct(), sort_keys, "file_no"
    )
    df = lookup_join(df, files.select("file_path", "file_no"), ["file_path"])
    return df.withColumn("row_id", col("file_no") * _MAX_SHEET_ROWS + col("sheet_row"))


def to_indexed_slot_rows(long_table: DataFrame) -> DataFrame:
    """Convert the output of `prepare_from_workbooks` to slot rows with `row_id` and `slot_index`.

    Slots with an invalid time of day are excluded; see `timeless_slots`.
    """
    rows = _with_row_ids(long_table.filter(_IS_TIME_OF_DAY))
    return rows.withColumn("slot_index", slot_index(col("hour"), col("minute")))


def timeless_slots(long_table: DataFrame) -> DataFrame:
    """Total the rows and passengers per file for each slot with an invalid time, e.g. 2500-2515."""
    invalid_slots = long_table.filter(f"NOT {_IS_TIME_OF_DAY}").groupBy(
        "network", "file_path", "slot"
    )
    return invalid_slots.agg(
        count("*").alias("n_rows"), F.sum("passengers").alias("passengers")
    )
