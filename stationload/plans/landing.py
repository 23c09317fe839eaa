"""Queries that list, validate and ingest the source files in the landing zone."""

from pyspark.sql import Column, DataFrame, SparkSession

from stationload.jobs import prepare, sync
from stationload.operators.lineage import materialize
from stationload.sources import landing, workbooks
from stationload.sources.scratch import make_scratch_path
from stationload.sources.tables import TableReader


def _read_landing_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Column]:
    reader = TableReader(spark, data_dir)
    return reader.read_spread("landing_files"), landing.build_expected_files_map(
        reader.read("file_manifest")
    )


def sync_landing_zone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy valid expected files to a raw directory and report which files block each network."""
    reader = TableReader(spark, data_dir)
    files_df = reader.read("landing_files")
    manifest_df = reader.read("file_manifest")
    return sync.sync_raw_folder(
        files_df, manifest_df, make_scratch_path(spark, "raw")
    ).status


SYNC_LANDING_ZONE_SQL = """
    SELECT file_path, network, survey_year, day_type, is_required,
           octet_length(file_bytes) AS size_bytes,
           CASE WHEN size_bytes IS NULL THEN 'missing'
                WHEN size_bytes < 100000 THEN 'too_small' ELSE 'ok' END AS status,
           bool_or(is_required AND status != 'ok') OVER (PARTITION BY network) AS network_blocked
    FROM (SELECT *, concat_ws('/', network, survey_year, file_name) AS file_path
          FROM (SELECT *, unnest((SELECT list(DISTINCT split_part(file_path, '/', 1))
                                  FROM landing_files WHERE contains(file_path, '/'))) AS network
                FROM file_manifest))
    LEFT JOIN landing_files USING (file_path)
"""


def landing_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all workbooks in the landing zone with their sizes, ordered by path."""
    return landing.build_inventory(TableReader(spark, data_dir).read("landing_files"))


LANDING_INVENTORY_SQL = """
    SELECT file_path, octet_length(file_bytes) / 1e6 AS size_mb,
           row_number() OVER (ORDER BY file_path) AS path_pos, count(*) OVER () AS n_files
    FROM landing_files WHERE ends_with(file_path, '.xlsx')
"""


def workbook_sheet_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each workbook's sheets with their shapes and report unreadable files."""
    return workbooks.build_sheet_catalog(
        TableReader(spark, data_dir).read_spread("landing_files")
    )


def workbook_layout_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each data workbook is readable and has an entries sheet with 96 slot columns."""
    files_df = workbooks.filter_data_workbooks(*_read_landing_inputs(spark, data_dir))
    return workbooks.build_layout_report(
        workbooks.parse_entry_blocks(files_df, with_rows=False)
    )


def workbook_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, unexpected and duplicate headers in each expected workbook."""
    return workbooks.audit_headers(*_read_landing_inputs(spark, data_dir))


def workbook_entry_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the entries sheet of every well-formed data workbook into typed rows, for all years."""
    files_df = workbooks.filter_data_workbooks(*_read_landing_inputs(spark, data_dir))
    return workbooks.expand_slot_columns(
        workbooks.extract_entry_lines(workbooks.parse_entry_blocks(files_df))
    )


def workbook_station_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each network's station dimension from the three sheets of its definitions workbook."""
    blocks_df = workbooks.parse_definition_blocks(
        *_read_landing_inputs(spark, data_dir)
    )
    return prepare.workbook_dimension(materialize(blocks_df))


def prepare_from_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, write and return the long-format demand table directly from the workbooks."""
    reader = TableReader(spark, data_dir)
    files_df = reader.read_spread("landing_files")
    manifest_df = reader.read("file_manifest")
    return prepare.prepare_from_workbooks(
        files_df, manifest_df, make_scratch_path(spark, "long")
    ).read()
