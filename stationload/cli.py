"""Command-line interface. Each job prints a JSON summary of its run."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import fields
from datetime import datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from stationload.calls import history
from stationload.calls.bodies import read_body_files
from stationload.calls.resolution import StationIndex
from stationload.calls.validation import ROUTES
from stationload.demand.inputs import Inputs
from stationload.demand.stored import open_fact
from stationload.functions.literals import constant_table
from stationload.jobs import (
    forecast,
    prepare,
    publish,
    refresh,
    report,
    revise,
    score,
    sync,
    train,
)
from stationload.model.training import Parameters
from stationload.operators.lineage import releasing_staged
from stationload.plans.lookup import discover_queries
from stationload.session import build_session, changed_settings
from stationload.sources import landing, schemas, store, workbooks
from stationload.sources.tables import FILES_PER_BATCH, WHOLE_FILE_SCAN_SETTINGS
from stationload.streaming import calls as call_streams
from stationload.streaming import sheets as sheet_streams
from stationload.streaming.runner import StreamJob

Arguments = argparse.Namespace


def _header_map(path: str) -> workbooks.HeaderMap:
    return workbooks.build_header_map(
        json.loads(Path(path).read_text(encoding="utf-8"))
    )


_OPTIONS = {
    "tables": {"required": True, "help": "folder of the input tables"},
    "raw": {
        "required": True,
        "help": "folder of workbooks, as <network>/<year>/<file>",
    },
    "landing": {
        "help": "folder of published files; by default the table landing_files is read"
    },
    "headers": {
        "type": _header_map,
        "default": workbooks.DEFAULT_HEADER_MAP,
        "help": "JSON file of the headers that differ from the usual: {sheet: {header: column}}",
    },
    "fact": {"required": True, "help": "path of the stored fact"},
    "stations": {"required": True, "help": "path of the published station table"},
    "models": {"required": True, "help": "folder for both bundles and the report"},
    "bundle": {"required": True, "help": "path of a saved bundle"},
    "output": {"required": True, "help": "where the result is stored"},
    "quartiles": {"help": "path of a quartile table to keep in step"},
    "compact": {
        "action": "store_true",
        "help": "fold the revisions into the fact's files",
    },
    "export": {
        "metavar": "FORMAT",
        "help": "also write the records in this format, such as json",
    },
    "json-files": {
        "help": "folder of bodies; by default the table request_bodies is read"
    },
    "route": {
        "choices": ROUTES,
        "default": "query",
        "help": "which kind of call to answer",
    },
    "station": {"required": True, "help": "a station's name, key or code"},
    "day": {"help": "a day type or Spanish weekday name; by default TWT"},
    "hour": {"help": "0 to 23; by default 12"},
    "minute": {"type": int, "help": "only the route 'bundle' heeds it"},
    "stages": {"nargs": "+", "choices": refresh.STAGES, "default": refresh.STAGES},
    "every": {
        "metavar": "INTERVAL",
        "help": "keep running, with one batch per interval",
    },
    "files-per-batch": {
        "type": int,
        "default": FILES_PER_BATCH,
        "help": "most files in one batch",
    },
    "part": {
        "default": store.ROWS_PART,
        "help": "which of the output's tables to read",
    },
    "rows": {"type": int, "default": 10, "help": "how many rows to print"},
    "name": {"required": True, "choices": discover_queries(), "metavar": "QUERY"},
}
_TRAINING_OPTIONS = {
    field.name.replace("_", "-"): {"type": field.type, "default": field.default}
    for field in fields(Parameters)
}
_STREAM_OPTIONS = ("tables", "output", "every", "files-per-batch")
_JOBS: dict[str, tuple[Callable, Sequence[str]]] = {}


def _register_job(*options: str) -> Callable:
    """Register the decorated function as a subcommand of the same name, with the given options."""

    def register(job_fn: Callable[[SparkSession, Arguments], dict]) -> Callable:
        _JOBS[job_fn.__name__.strip("_").replace("_", "-")] = job_fn, options
        return job_fn

    return register


def _summarize_snapshot(snapshot: store.Snapshot) -> dict:
    folders = {part: snapshot.folders(part) for part in snapshot.parts}
    return {"version": snapshot.version, **snapshot.properties, "folders": folders}


def _parameters(args: Arguments) -> Parameters:
    return Parameters(
        **{field.name: getattr(args, field.name) for field in fields(Parameters)}
    )


def _read_manifest(spark: SparkSession, args: Arguments) -> DataFrame:
    return Inputs(spark, args.tables).read("file_manifest")


def _read_landing_files(spark: SparkSession, args: Arguments) -> DataFrame:
    if args.landing:
        return landing.read_folder(spark, args.landing)
    return Inputs(spark, args.tables).read("landing_files")


def _count_rejected_by_status(rejected: DataFrame) -> dict:
    return {"refused": dict(rejected.groupBy("status").count().collect())}


def _run_stream(job: StreamJob, args: Arguments) -> dict:
    if args.every:
        job.follow(args.every).awaitTermination()
    return _summarize_snapshot(job.catch_up())


@_register_job("tables", "landing", "raw")
def _sync(spark: SparkSession, args: Arguments) -> dict:
    """Copy the expected workbooks into the raw folder. Exits with 1 if a required one failed."""
    result = sync.sync_raw_folder(
        _read_landing_files(spark, args), _read_manifest(spark, args), args.raw
    )
    return {**result.tally, "blocked": result.is_blocked}


@_register_job("tables", "landing", "headers", "output")
def _audit_headers(spark: SparkSession, args: Arguments) -> dict:
    """Write every workbook's headers with their status, such as absent or unexpected."""
    expected = landing.build_expected_files_map(_read_manifest(spark, args))
    audit = workbooks.audit_headers(
        _read_landing_files(spark, args), expected, args.headers
    )
    snapshot = store.replace(audit, args.output)
    return {
        "headers": dict(snapshot.read().groupBy("status").count().collect())
    } | _summarize_snapshot(snapshot)


@_register_job("tables", "raw", "headers")
def _import_workbooks(spark: SparkSession, args: Arguments) -> dict:
    """Import raw workbooks into the sheet and definition tables, alongside the manifest."""
    raw_files = landing.read_folder(spark, args.raw)
    manifest = _read_manifest(spark, args)
    return _count_rejected_by_status(
        prepare.import_workbooks(raw_files, manifest, args.tables, args.headers)
    )


@_register_job("tables", "output")
def _audit(spark: SparkSession, args: Arguments) -> dict:
    """Write a data quality report for the raw sheets and definitions."""
    return _summarize_snapshot(
        report.audit_sheets(Inputs(spark, args.tables), args.output)
    )


@_register_job("tables", "fact")
def _prepare(spark: SparkSession, args: Arguments) -> dict:
    """Build the demand fact table from the sheet and definition tables."""
    return _summarize_snapshot(
        prepare.prepare_fact(Inputs(spark, args.tables), args.fact).snapshot
    )


@_register_job("tables", "raw", "headers", "output")
def _prepare_workbooks(spark: SparkSession, args: Arguments) -> dict:
    """Build the long-format demand table directly from the raw folder."""
    raw_files = landing.read_folder(spark, args.raw)
    manifest = _read_manifest(spark, args)
    snapshot = prepare.prepare_from_workbooks(
        raw_files, manifest, args.output, args.headers
    )
    return _count_rejected_by_status(
        snapshot.read(prepare.REJECTED)
    ) | _summarize_snapshot(snapshot)


@_register_job("tables", "fact", "quartiles", "compact")
def _revise(spark: SparkSession, args: Arguments) -> dict:
    """Merge revised sheet lines into the fact table."""
    inputs = Inputs(spark, args.tables)
    revisions = inputs.read("entry_revisions")
    changes = revise.revise_fact(revisions, inputs.dimension, args.fact, args.quartiles)
    if args.compact:
        open_fact(spark, args.fact).compact()
    return changes


@_register_job("fact", "output")
def _explore(spark: SparkSession, args: Arguments) -> dict:
    """Write a profiling report for the fact table."""
    return _summarize_snapshot(report.explore_fact(spark, args.fact, args.output))


@_register_job("fact", "stations", "export")
def _publish(spark: SparkSession, args: Arguments) -> dict:
    """Overwrite the published station table with the stations in the fact table."""
    return _summarize_snapshot(
        publish.publish_from_fact(spark, args.fact, args.stations, args.export)
    )


@_register_job("fact", "models", *_TRAINING_OPTIONS)
def _train(spark: SparkSession, args: Arguments) -> dict:
    """Train and save the validation and production models, with a report."""
    return train.train_models(spark, args.fact, args.models, _parameters(args))


@_register_job("tables", "fact", "bundle", "output")
def _diagnose(spark: SparkSession, args: Arguments) -> dict:
    """Write an error analysis report for a validation bundle on the test year."""
    hubs = Inputs(spark, args.tables).read("hub_names")
    return _summarize_snapshot(
        report.diagnose_model(spark, args.fact, args.bundle, hubs, args.output)
    )


@_register_job("bundle", "output")
def _forecast(spark: SparkSession, args: Arguments) -> dict:
    """Write a production bundle's forecast for every station, day type and hour."""
    return _summarize_snapshot(
        score.write_forecast_grid(spark, args.bundle, args.output)
    )


@_register_job("tables", "landing", "headers", "output", *_TRAINING_OPTIONS)
def _forecast_workbooks(spark: SparkSession, args: Arguments) -> dict:
    """Run the end-to-end pipeline on published workbooks: sync, prepare, train and forecast."""
    inputs = _read_landing_files(spark, args), _read_manifest(spark, args)
    snapshot = forecast.forecast_from_workbooks(
        *inputs, args.output, _parameters(args), args.headers
    )
    return _count_rejected_by_status(
        snapshot.read(prepare.REJECTED)
    ) | _summarize_snapshot(snapshot)


@_register_job("tables", "json-files", "bundle", "output")
def _score_bodies(spark: SparkSession, args: Arguments) -> dict:
    """Score JSON batch requests and write one response per request."""
    if args.json_files:
        bodies = read_body_files(spark, args.json_files)
    else:
        bodies = Inputs(spark, args.tables).read_spread("request_bodies")
    return _summarize_snapshot(score.score_bodies(bodies, args.bundle, args.output))


@_register_job("tables", "bundle", "route", "output")
def _score_calls(spark: SparkSession, args: Arguments) -> dict:
    """Score the logged non-batch requests for one route."""
    requests = Inputs(spark, args.tables).read("api_requests")
    responses = score.open_service(spark, args.bundle).answer_route(
        requests, args.route
    )
    return _summarize_snapshot(store.replace(responses, args.output))


@_register_job("bundle", "route", "station", "day", "hour", "minute")
def _ask(spark: SparkSession, args: Arguments) -> dict:
    """Score a single ad hoc request to smoke-test a bundle."""
    now = datetime.now()
    row = (0, now, now, args.route, args.station, args.day, args.hour, args.minute)
    requests = constant_table(
        spark, [row], schemas.to_ddl(schemas.INPUT_SCHEMAS["api_requests"])
    )
    service = score.open_service(spark, args.bundle)
    return service.answer_route(requests, args.route).first().asDict()


@_register_job("tables", "output")
def _history(spark: SparkSession, args: Arguments) -> dict:
    """Append logged requests to the 30-day history and list its superseded folders."""
    request_history = history.RequestHistory(spark, args.output)
    snapshot = request_history.load(Inputs(spark, args.tables).read("api_requests"))
    return {**snapshot.properties, "superseded": request_history.purge()}


@_register_job("tables", "output", "stages", *_TRAINING_OPTIONS)
def _refresh(spark: SparkSession, args: Arguments) -> dict:
    """Prepare, publish, train and score, skipping the stages that are up to date."""
    inputs = Inputs(spark, args.tables)
    stages = refresh.refresh(inputs, args.output, _parameters(args), args.stages)
    return {"stages": [row.asDict() for row in stages.collect()]}


@_register_job("bundle", *_STREAM_OPTIONS)
def _stream_answers(spark: SparkSession, args: Arguments) -> dict:
    """Score requests as they are logged."""
    requests = Inputs(spark, args.tables).stream("api_requests", args.files_per_batch)
    service = score.open_service(spark, args.bundle)
    return _run_stream(call_streams.answer_calls(requests, service, args.output), args)


@_register_job("stations", *_STREAM_OPTIONS)
def _stream_interest(spark: SparkSession, args: Arguments) -> dict:
    """Count requests per station and hour as they are logged."""
    requests = Inputs(spark, args.tables).stream("api_requests", args.files_per_batch)
    index = StationIndex(
        store.require_snapshot(spark, args.stations, "station table").read()
    )
    return _run_stream(
        call_streams.count_station_interest(requests, index, args.output), args
    )


@_register_job("stations", *_STREAM_OPTIONS)
def _stream_outcomes(spark: SparkSession, args: Arguments) -> dict:
    """Count the outcomes of batch requests as they are logged."""
    bodies = Inputs(spark, args.tables).stream("request_bodies", args.files_per_batch)
    index = StationIndex(
        store.require_snapshot(spark, args.stations, "station table").read()
    )
    return _run_stream(
        call_streams.count_body_outcomes(bodies, index, args.output), args
    )


@_register_job("landing", "headers", *_STREAM_OPTIONS)
def _stream_workbooks(spark: SparkSession, args: Arguments) -> dict:
    """Ingest workbooks into a long-format table as they arrive."""
    if args.landing:
        landing_files = landing.stream_folder(spark, args.landing, args.files_per_batch)
    else:
        landing_files = Inputs(spark, args.tables).stream(
            "landing_files", args.files_per_batch
        )
    manifest = _read_manifest(spark, args)
    job = sheet_streams.ingest_workbooks(
        landing_files, manifest, args.output, args.headers
    )
    with changed_settings(spark, WHOLE_FILE_SCAN_SETTINGS):
        return _run_stream(job, args)


@_register_job("fact", *_STREAM_OPTIONS)
def _stream_revisions(spark: SparkSession, args: Arguments) -> dict:
    """Incrementally update each sheet's hourly demand as revisions arrive."""
    revisions = Inputs(spark, args.tables).stream(
        "entry_revisions", args.files_per_batch
    )
    lines = open_fact(spark, args.fact).lines(described=False)
    return _run_stream(
        sheet_streams.maintain_hourly_demand(revisions, lines, args.output), args
    )


@_register_job("name", "tables", "output")
def _query(spark: SparkSession, args: Arguments) -> dict:
    """Run a predefined query and write its result."""
    return _summarize_snapshot(
        store.replace(discover_queries()[args.name](spark, args.tables), args.output)
    )


@_register_job("output")
def _show(spark: SparkSession, args: Arguments) -> dict:
    """List a stored output's current folders and the superseded ones that can be deleted."""
    snapshot = store.require_snapshot(spark, args.output, "stored output")
    return _summarize_snapshot(snapshot) | {"superseded": snapshot.superseded()}


@_register_job("output", "part", "rows")
def _head(spark: SparkSession, args: Arguments) -> dict:
    """Print the first rows of a stored output."""
    rows = (
        store.require_snapshot(spark, args.output, "stored output")
        .read(args.part)
        .take(args.rows)
    )
    return {"rows": [row.asDict(recursive=True) for row in rows]}


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="stationload", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")
    for name, (job_fn, options) in _JOBS.items():
        subparser = subparsers.add_parser(
            name, help=inspect.getdoc(job_fn), description=inspect.getdoc(job_fn)
        )
        subparser.set_defaults(run=job_fn, job=name)
        for option in options:
            subparser.add_argument(
                f"--{option}", **(_OPTIONS | _TRAINING_OPTIONS)[option]
            )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one job. Return 0 on success, 1 if required files fail to sync, 2 on a missing input."""
    args = _parser().parse_args(argv)
    logging.basicConfig(format="%(name)s: %(message)s")
    logging.getLogger("stationload").setLevel(logging.INFO)
    try:
        with releasing_staged():
            summary = args.run(build_session(f"stationload {args.job}"), args)
    except FileNotFoundError as exc:
        print(f"stationload {args.job}: {exc}", file=sys.stderr)
        return 2
    print(json.dumps(summary, indent=2, default=str))
    return 1 if summary.get("blocked") else 0
