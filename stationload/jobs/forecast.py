"""End-to-end pipeline from published workbooks to stored forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count

from stationload.demand.sheets import observed_slots
from stationload.demand.stations import build_station_table
from stationload.functions.literals import constant_table
from stationload.jobs import prepare, sync, train
from stationload.model.bundle import PRODUCTION, load_bundle
from stationload.model.forecasts import forecast_grid
from stationload.model.training import (
    Parameters,
    fit_production,
    mark_progress_superseded,
)
from stationload.operators.lineage import materialize, releasing_staged, stage
from stationload.sources import landing, schemas, store, workbooks

# Snapshot part listing the required files that are missing or undersized and so block a network.
BLOCKED = "blocked"
# Snapshot part listing the slots excluded from training because they have no valid time of day.
TIMELESS = "timeless_slots"

_CELL = ["nlc", "day_type", "hour"]
_LEARNED_FROM = [
    *_CELL,
    "row_id",
    "slot_index",
    "survey_year",
    "is_peak",
    "is_night",
    "passengers",
]
_FORECAST = {
    "nlc": "bigint",
    "day_type": "string",
    "hour": "int",
    "n": "bigint",
    **dict.fromkeys(("measured", "p25", "p50", "p75", "predicted"), "double"),
    "crowding_level": "string",
}


@releasing_staged()
def forecast_from_workbooks(
    published: DataFrame,
    manifest: DataFrame,
    folder: str,
    parameters: Parameters = Parameters(),
    headers: workbooks.HeaderMap = workbooks.DEFAULT_HEADER_MAP,
) -> store.Snapshot:
    """Build `raw`, `fact`, the production bundle and `forecasts` in sequence under `folder`.

    The forecasts cover every station, day type and hour, with the observed mean in `measured`. A
    blocked network's available files are still used. The `BLOCKED` and `REJECTED` parts list
    missing or unusable files, and `TIMELESS` lists slots with an invalid time of day. If there are
    no passengers, no model is trained and the forecast table is empty.
    """
    spark = published.sparkSession
    bundle_path = f"{folder}/{PRODUCTION}"
    sync_result = sync.sync_raw_folder(published, manifest, f"{folder}/raw")
    raw_files = landing.read_folder(spark, f"{folder}/raw")
    fact = prepare.prepare_from_workbooks(
        raw_files, manifest, f"{folder}/fact", headers
    )
    slot_rows = prepare.to_indexed_slot_rows(fact.read())

    forecasts = constant_table(spark, [], schemas.to_ddl(_FORECAST))
    if not observed_slots(slot_rows).isEmpty():
        stations = materialize(build_station_table(slot_rows))
        progress_folder = f"{folder}/{train.PROGRESS}"
        # Stage the slots: training scans them many times, and each scan would repeat the file join.
        slot_rows = stage(slot_rows.select(_LEARNED_FROM))
        fit_production(
            slot_rows, stations, parameters, progress_folder=progress_folder
        ).save(bundle_path)
        mark_progress_superseded(spark, progress_folder)
        grid = forecast_grid(load_bundle(spark, bundle_path, PRODUCTION))
        actuals = slot_rows.groupBy(_CELL).agg(
            count("passengers").alias("n"), avg("passengers").alias("measured")
        )
        forecasts = (
            grid.join(actuals, _CELL, "left").fillna(0, ["n"]).select(*_FORECAST)
        )

    draft = store.begin_overwrite(spark, f"{folder}/forecasts")
    draft.add_parts(
        {
            store.ROWS_PART: forecasts,
            BLOCKED: sync_result.status.filter("is_required AND status != 'ok'"),
            prepare.REJECTED: fact.read(prepare.REJECTED),
            TIMELESS: prepare.timeless_slots(fact.read()),
        }
    )
    return draft.commit(
        **sync_result.tally, timeless_slots=draft.read(TIMELESS).count()
    )
