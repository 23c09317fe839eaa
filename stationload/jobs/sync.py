"""Sync every expected, fully published workbook to the raw folder."""

import uuid
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from stationload.operators.lineage import materialize_with_metrics
from stationload.sources import files, landing
from stationload.tasks import copying


@dataclass(frozen=True)
class SyncResult:
    """The status of every expected file, and file counts by outcome."""

    status: DataFrame
    tally: dict[str, int]

    @property
    def is_blocked(self) -> bool:
        """Whether a required file is missing or too small. Optional files never block."""
        return self.tally["required_failed"] > 0


def sync_raw_folder(
    published: DataFrame,
    manifest: DataFrame,
    raw_folder: str,
    min_bytes: int = landing.MIN_WORKBOOK_BYTES,
) -> SyncResult:
    """Copy the expected files of at least `min_bytes`, skipping those already present."""
    expected_files = landing.build_expected_files_map(manifest)
    status, status_counts = materialize_with_metrics(
        landing.check_delivery_status(published, expected_files, min_bytes),
        ok=expr("count_if(status = 'ok')"),
        required_failed=expr("count_if(status != 'ok' AND is_required)"),
        optional_failed=expr("count_if(status != 'ok' AND NOT is_required)"),
    )
    # These network names would cause path traversal out of the raw folder or path collisions.
    is_safe_path = ~col("network").isin("", ".", "..")
    files_to_copy = landing.filter_expected_files(published, expected_files)
    files_to_copy = files_to_copy.filter(
        is_safe_path & (landing.file_size(files_to_copy) >= min_bytes)
    )
    return SyncResult(status, status_counts | write_files(files_to_copy, raw_folder))


def write_files(df: DataFrame, folder: str) -> dict[str, int]:
    """Write each row's `file_bytes` to its `file_path` and return `copied` and `skipped` counts.

    Tasks write each file to a sibling staging folder and then rename it into place, so neither a
    lost executor nor an interrupted run leaves a partial file in `folder`.
    """
    folder_uri = files.qualify_path(df.sparkSession, folder).rstrip("/")
    staging_uri = f"{folder_uri}.staging-{uuid.uuid4().hex}"
    filesystem, staging_path = copying.resolve_uri(staging_uri)
    filesystem.create_dir(copying.resolve_uri(folder_uri)[1])
    filesystem.create_dir(staging_path)
    try:
        copy_partition = partial(
            copying.copy_files, folder_uri=folder_uri, staging_uri=staging_uri
        )
        results = df.select("file_path", "file_bytes").mapInArrow(
            copy_partition, "copied boolean"
        )
        count_exprs = ("count_if(copied) AS copied", "count_if(NOT copied) AS skipped")
        return results.selectExpr(*count_exprs).first().asDict()
    finally:
        filesystem.delete_dir(staging_path)
