"""Read and validate landing zone files as rows of `file_path`, `modified_at` and `file_bytes`.

Files listed in the manifest are expected at `<network>/<survey_year>/<file_name>`.
"""

from urllib.parse import unquote, urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    exists,
    explode,
    length,
    lit,
    map_entries,
    map_from_entries,
    regexp_replace,
    struct,
    substr,
    try_element_at,
    when,
)

from stationload.functions.literals import constant
from stationload.operators.ranking import with_row_number_and_total
from stationload.sources import files
from stationload.sources.listing import list_files, with_contents
from stationload.sources.tables import FILES_PER_BATCH

# A smaller file is an error page or a broken download, not a workbook.
MIN_WORKBOOK_BYTES = 100_000
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def build_expected_files_map(manifest_df: DataFrame, max_rows: int = 1000) -> Column:
    """Convert the manifest to a map literal from '<survey_year>/<file_name>' to file metadata.

    The manifest is configuration: one row per year and day type, regardless of the network count.
    """
    rows = manifest_df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"A manifest lists one network's files, at most {max_rows}")
    metadata_by_key = {
        f"{row.survey_year}/{row.file_name}": row.asDict() for row in rows
    }
    metadata_type = "struct<survey_year int, day_type string, is_required boolean>"
    return constant(metadata_by_key, f"map<string, {metadata_type}>")


def _with_network_columns(landing_df: DataFrame) -> DataFrame:
    return landing_df.filter("contains(file_path, '/')").selectExpr(
        "*",
        "substring_index(file_path, '/', 1) AS network",
        "substring(file_path, instr(file_path, '/') + 1) AS place",
    )


def filter_expected_files(landing_df: DataFrame, expected_files: Column) -> DataFrame:
    """Keep files whose path exactly matches the manifest, adding their network and metadata."""
    enriched_df = _with_network_columns(landing_df).withColumn(
        "known", try_element_at(expected_files, "place")
    )
    return enriched_df.filter("known IS NOT NULL").select(
        *landing_df.columns, "network", "known.*"
    )


def filter_workbooks(landing_df: DataFrame) -> DataFrame:
    """Keep files with an `.xlsx` extension, at any depth."""
    return landing_df.filter(col("file_path").endswith(".xlsx"))


def file_size(landing_df: DataFrame) -> Column:
    """Return the file size in bytes, using `size_bytes` if available to avoid reading contents."""
    has_size_column = "size_bytes" in landing_df.columns
    return col("size_bytes") if has_size_column else length("file_bytes").cast("bigint")


def build_inventory(landing_df: DataFrame) -> DataFrame:
    """List all workbooks with their size in megabytes, numbered in path order."""
    sizes_df = filter_workbooks(landing_df).select(
        "file_path", (file_size(landing_df) / 1e6).alias("size_mb")
    )
    return with_row_number_and_total(sizes_df, ["file_path"], "path_pos", "n_files")


def check_delivery_status(
    landing_df: DataFrame, expected_files: Column, min_bytes: int = MIN_WORKBOOK_BYTES
) -> DataFrame:
    """Classify each network's expected files as 'ok', 'too_small' or 'missing'.

    A network is blocked if any of its required files is not 'ok'.
    """
    is_expected = try_element_at(expected_files, "place").isNotNull()
    delivered_files = collect_list(
        when(is_expected, struct("place", file_size(landing_df)))
    )
    networks = _with_network_columns(landing_df).groupBy("network")
    networks = networks.agg(map_from_entries(delivered_files).alias("sizes"))

    def get_status(file_key: Column) -> Column:
        size = try_element_at("sizes", file_key)
        return (
            when(size >= min_bytes, "ok")
            .when(size.isNull(), "missing")
            .otherwise("too_small")
        )

    is_blocked = exists(
        map_entries(expected_files),
        lambda entry: entry.value.is_required & (get_status(entry.key) != "ok"),
    )
    return (
        networks.withColumn("network_blocked", is_blocked)
        .select("*", explode(expected_files).alias("place", "file"))
        .select(
            concat_ws("/", "network", "place").alias("file_path"),
            "network",
            "file.*",
            try_element_at("sizes", "place").alias("size_bytes"),
            get_status(col("place")).alias("status"),
            "network_blocked",
        )
    )


def _relative_path(spark: SparkSession, folder: str, path: Column) -> Column:
    root = unquote(urlsplit(files.qualify_path(spark, folder)).path).rstrip("/")
    return substr(regexp_replace(path, r"^[^/]*:(//[^/]*)?", ""), lit(len(root) + 2))


def _to_landing_rows(listing_df: DataFrame, folder: str) -> DataFrame:
    return listing_df.select(
        _relative_path(listing_df.sparkSession, folder, col("path")).alias("file_path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").alias("file_bytes"),
        col("length").alias("size_bytes"),
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read the files under a folder as landing rows with relative paths; see `listing`."""
    return with_contents(list_files(spark, folder), folder)


def stream_folder(
    spark: SparkSession, folder: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Stream the files under a folder as landing rows, regardless of modification time."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": files.MAX_FILE_AGE}
    return _to_landing_rows(
        reader.load(folder, recursiveFileLookup=True, **options), folder
    )
