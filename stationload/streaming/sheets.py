"""Streaming ingestion of workbooks and revisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, lit, pmod, xxhash64

from stationload.demand import revisions as revising
from stationload.demand.sheets import SHEET_KEYS, in_fact_period
from stationload.domain import FACT_YEARS, SLOTS_PER_DAY
from stationload.jobs.prepare import workbook_slot_rows
from stationload.operators.joins import Lookup, lookup_join, build_pushdown_filter
from stationload.operators.lineage import materialize
from stationload.sources import landing, store, workbooks
from stationload.streaming.runner import StreamJob

# Store part that records every received workbook with its status and any parse error.
FILES_PART = "files"
# Store part that holds the latest revisions from each micro-batch.
_REVISIONS_PART = "revisions"
# Hourly demand is bucketed by network so that a small micro-batch rewrites only a few buckets.
_NUM_NETWORK_BUCKETS = 64


def ingest_workbooks(
    files_df: DataFrame,
    manifest_df: DataFrame,
    output_path: str,
    headers: workbooks.HeaderMap = workbooks.DEFAULT_HEADER_MAP,
) -> StreamJob:
    """Append each incoming data workbook's slot rows exactly once and record rejected files."""
    workbooks_df = workbooks.filter_data_workbooks(
        files_df, landing.build_expected_files_map(manifest_df)
    )

    def process_batch(batch_df: DataFrame) -> None:
        snapshot = store.latest(batch_df.sparkSession, output_path)
        blocks_df = materialize(workbooks.parse_entry_blocks(batch_df, headers=headers))
        if snapshot.version:
            incoming_df = blocks_df.filter("block = 0").select("file_path")
            ingested_df = lookup_join(
                snapshot.read(FILES_PART), incoming_df, ["file_path"], "left_semi"
            )
            blocks_df = lookup_join(
                blocks_df, ingested_df.select("file_path"), ["file_path"], "left_anti"
            )
        draft = snapshot.amend()
        slots_df = workbook_slot_rows(workbooks.extract_entry_lines(blocks_df))
        draft.add_parts(
            {
                store.ROWS_PART: slots_df,
                FILES_PART: workbooks.build_layout_report(blocks_df, "damage"),
            }
        )
        draft.compact()
        draft.compact(FILES_PART)
        draft.commit()

    return StreamJob(
        workbooks_df.filter(col("survey_year").isin(*FACT_YEARS)),
        process_batch,
        output_path,
    )


def build_ingestion_report(snapshot: store.Snapshot) -> DataFrame:
    """Return each received workbook's status, dropped and loaded row counts, and passenger total."""
    loaded = snapshot.read().groupBy("file_path")
    loaded = loaded.agg(
        count("*").alias("long_rows"), F.sum("passengers").alias("passengers")
    )
    dropped_rows_expr = (
        f"if(status = 'ok', n_rows - long_rows div {SLOTS_PER_DAY}, 0) AS dropped_rows"
    )
    report_df = snapshot.read(FILES_PART).join(loaded, "file_path", "left").fillna(0)
    return report_df.selectExpr(
        "file_path", "status", dropped_rows_expr, "long_rows", "passengers"
    )


def maintain_hourly_demand(
    revisions_df: DataFrame, lines_df: DataFrame, output_path: str
) -> StreamJob:
    """Incrementally update each sheet's hourly demand as revisions to the fact lines arrive.

    The first micro-batch aggregates all sheets. Later ones recompute the affected sheets instead
    of applying deltas, so updates are idempotent and independent of arrival order.
    """

    def process_batch(batch_df: DataFrame) -> None:
        snapshot = store.latest(batch_df.sparkSession, output_path)
        draft = snapshot.amend()
        draft.add(revising.latest_revisions(batch_df), _REVISIONS_PART)
        if snapshot.version:
            _recompute_affected_sheets(draft, lines_df, batch_df)
        else:
            draft.add_by_section(
                _compute_hourly_demand(lines_df, draft.read(_REVISIONS_PART)),
                _network_bucket(),
            )
        draft.compact(_REVISIONS_PART)
        draft.commit()

    return StreamJob(revisions_df.filter(in_fact_period()), process_batch, output_path)


def _network_bucket() -> Column:
    return pmod(xxhash64("network_id"), lit(_NUM_NETWORK_BUCKETS)).cast("string")


def _compute_hourly_demand(lines_df: DataFrame, revisions_df: DataFrame) -> DataFrame:
    revised_df = revising.apply_revisions(
        lines_df, revising.latest_per_line(revisions_df)
    )
    return revising.hourly_sheet_demand(revised_df)


def _recompute_affected_sheets(
    draft: store.Draft, lines_df: DataFrame, batch_df: DataFrame
) -> None:
    affected_sheets = Lookup(
        batch_df.select(*SHEET_KEYS).distinct(), sections=collect_set(_network_bucket())
    )
    network_filter = build_pushdown_filter(affected_sheets.table, "network_id")

    def filter_affected(df: DataFrame) -> DataFrame:
        return affected_sheets.join(df.filter(network_filter), SHEET_KEYS, "left_semi")

    buckets = affected_sheets.metrics["sections"]
    recomputed_df = _compute_hourly_demand(
        filter_affected(lines_df), filter_affected(draft.read(_REVISIONS_PART))
    )
    unchanged_df = affected_sheets.join(
        draft.read(sections=buckets), SHEET_KEYS, "left_anti"
    )
    draft.drop(sections=buckets)
    draft.add_by_section(unchanged_df.unionByName(recomputed_df), _network_bucket())
