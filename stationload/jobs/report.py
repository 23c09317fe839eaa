"""Reports for analysts. Each commits its tables as a single snapshot, with one part per table."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stationload.demand import audit, definitions, profiles, statistics
from stationload.demand.inputs import Inputs
from stationload.demand.sheets import slot_columns
from stationload.demand.stations import filter_hub_rows, filter_geolocated, without_mode
from stationload.demand.stored import open_fact
from stationload.functions.levels import QUARTILES
from stationload.model import evaluation
from stationload.model.bundle import VALIDATION, load_bundle
from stationload.model.forecasts import (
    RESIDUAL_COLUMNS,
    model_residuals,
    with_historical_quartiles,
)
from stationload.operators.concurrency import run_concurrently
from stationload.operators.lineage import materialize, releasing_staged, stage
from stationload.sources import store

_SCORED_COLUMNS = (
    "row_id",
    "slot_index",
    "slot",
    "nlc",
    "unique_name",
    "day_type",
    "hour",
    "is_peak",
    "is_night",
    *RESIDUAL_COLUMNS,
    *QUARTILES,
)


def _store_report(
    draft: store.Draft, table_builders: Mapping[str, Callable[[], DataFrame]]
) -> None:
    def write_part(part: str) -> None:
        draft.add(table_builders[part](), part)

    run_concurrently(
        draft.spark, *(partial(write_part, part) for part in table_builders)
    )


def audit_sheets(inputs: Inputs, output: str) -> store.Snapshot:
    """Run data quality checks on all years' raw sheets and the definitions, before filtering."""
    sheets = inputs.sheets
    table_builders = {
        "sheets": lambda: audit.sheet_report(sheets),
        "nulls": lambda: audit.count_nulls_per_column(sheets),
        "rows_without_traffic": lambda: audit.rows_without_traffic(sheets),
        "zero_slots_per_row": lambda: audit.zero_slots_per_row(sheets),
        "zero_rows_per_slot": lambda: audit.zero_rows_per_slot(sheets),
        "busiest_rows": lambda: audit.busiest_rows(sheets),
        "first_names": lambda: audit.first_names(sheets),
        "recovery": lambda: profiles.recovery(sheets),
        "repeated_keys": lambda: definitions.repeated_keys(inputs.definitions()),
    }
    draft = store.begin_overwrite(inputs.spark, output)
    _store_report(draft, table_builders)
    return draft.commit(n_slot_columns=len(slot_columns(sheets)))


@releasing_staged()
def explore_fact(spark: SparkSession, fact_path: str, output: str) -> store.Snapshot:
    """Profile the fact table, including revisions, for exploratory analysis before training."""
    fact = open_fact(spark, fact_path)
    lines = stage(fact.lines(described=False))
    stations = materialize(fact.stations())
    table_builders = {
        "shape": lambda: statistics.shape(lines),
        "columns": lambda: statistics.profile(fact.rows()),
        "block_balance": lambda: statistics.block_balance(lines),
        "coverage_gaps": lambda: statistics.coverage_gaps(lines),
        "zero_share": lambda: statistics.zero_share(lines),
        "distribution": lambda: statistics.distribution(lines),
        "histograms": lambda: statistics.fact_histograms(lines, stations),
        "box_stats": lambda: statistics.log_box_stats(lines),
        "correlations": lambda: statistics.correlations(lines, stations),
        "hourly_by_day_type": lambda: statistics.hourly_by_day_type(lines),
        "hourly_by_year": lambda: statistics.hourly_by_year(lines),
        "busiest_slots": lambda: statistics.busiest_slots(lines, stations),
        "volume_extremes": lambda: statistics.volume_extremes(lines, stations),
        "line_and_mode_counts": lambda: statistics.line_and_mode_counts(stations),
        "stations_without_mode": lambda: without_mode(stations),
        "map_points": lambda: filter_geolocated(stations).select(
            "nlc", "latitude", "longitude", "num_lines"
        ),
    }
    draft = store.begin_overwrite(spark, output)
    _store_report(draft, table_builders)
    return draft.commit()


@releasing_staged()
def diagnose_model(
    spark: SparkSession, fact_path: str, bundle_path: str, hubs: DataFrame, output: str
) -> store.Snapshot:
    """Write an error analysis of a saved validation model on the fact table's test year.

    The test year is scored once into the 'residuals' part, and all other tables derive from it.
    """
    bundle = load_bundle(spark, bundle_path, VALIDATION)
    fact = open_fact(spark, fact_path)
    stations = materialize(with_historical_quartiles(fact.stations(), fact.slots()))
    draft = store.begin_overwrite(spark, output)
    draft.add(
        model_residuals(fact.slots(), stations, bundle).select(*_SCORED_COLUMNS),
        "residuals",
    )
    residuals = draft.read("residuals")
    table_builders = {
        store.ROWS_PART: lambda: evaluation.diagnose(residuals, hubs),
        "accuracy": lambda: evaluation.accuracy(residuals),
        "levels": lambda: evaluation.level_confusion(residuals),
        "histogram": lambda: evaluation.residual_histogram(residuals),
        "sample": lambda: evaluation.scatter_sample(residuals),
        "worst_stations": lambda: evaluation.worst_stations(residuals, stations),
        "hub_peak_bias": lambda: evaluation.hub_peak_bias(
            filter_hub_rows(residuals, stations, hubs)
        ),
    }
    _store_report(draft, table_builders)
    return draft.commit()
