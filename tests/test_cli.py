"""Tests for the CLI and the resumable refresh job."""

import json
import random
from pathlib import Path

import pytest

from stationload import cli
from stationload.sources import store
from tests import odd_rows
from tests.builders import (
    make_batch_request,
    append_input_file,
    make_entries_sheet,
    make_landing_file,
    sheet_row,
    make_workbook,
    write_tables,
)


@pytest.fixture
def run(spark, capsys):
    """Run a job with keyword arguments as CLI options and return its exit status and output."""

    def run_job(job: str, *extra_args: str, **options) -> tuple[int, dict | str]:
        flags = (
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        )
        status = cli.main([job, *flags, *extra_args])
        captured = capsys.readouterr()
        return status, json.loads(captured.out) if captured.out else captured.err

    return run_job


def test_refresh_reruns_only_stale_or_incomplete_stages(run, tmp_path):
    tables = write_tables(tmp_path / "tables", **odd_rows.tables())
    output = tmp_path / "out"

    def run_refresh(*stages):
        stage_args = ("--stages", *stages) if stages else ()
        return run(
            "refresh",
            *stage_args,
            tables=tables,
            output=output,
            max_trees=1,
            max_depth=3,
        )

    def refresh_and_get_reuse_flags(*stages):
        return [stage["reused"] for stage in run_refresh(*stages)[1]["stages"]]

    status, message = run_refresh("train")
    assert status == 2 and "no demand fact" in message
    assert refresh_and_get_reuse_flags("prepare", "publish") == [False, False]
    assert refresh_and_get_reuse_flags() == [True, True, False, False]

    next((output / "stations").rglob("*.parquet")).write_bytes(b"")
    append_input_file(tables, "request_bodies", [make_batch_request(999, "[]")])
    assert refresh_and_get_reuse_flags() == [True, False, True, False]
    assert [stage["n_rows"] for stage in run_refresh()[1]["stages"]] == [
        137 * 96,
        10,
        10,
        71,
    ]

    assert run("revise", tables=tables, fact=output / "fact")[1]["inserted"] == 1
    assert refresh_and_get_reuse_flags("prepare", "publish") == [True, False]


def test_downstream_jobs_read_upstream_output_paths(spark, run, odd_dir, tmp_path):
    fact, models, stations = (
        tmp_path / name for name in ("fact", "models", "stations")
    )
    assert run("prepare", tables=odd_dir, fact=fact)[1]["report"]["kept_rows"] == 137
    assert run("publish", fact=fact, stations=stations)[1]["inserted"] == 10
    assert (
        run("train", fact=fact, models=models, max_trees=1, max_depth=3)[1][
            "n_features"
        ]
        == 12
    )
    (tmp_path / "bodies").mkdir()
    (tmp_path / "bodies" / "trip.json").write_text(
        '[{"estacion": "502"}, {"estacion": "503"}]'
    )

    production_options = {"bundle": models / "v1_produccion"}
    jobs = [
        (
            "diagnose",
            {"tables": odd_dir, "fact": fact, "bundle": models / "v1_validacion"},
        ),
        ("forecast", production_options),
        (
            "score-bodies",
            {
                "tables": odd_dir,
                "json_files": tmp_path / "bodies",
                **production_options,
            },
        ),
        ("score-calls", {"tables": odd_dir, "route": "bundle", **production_options}),
        ("stream-outcomes", {"tables": odd_dir, "stations": stations}),
        ("stream-interest", {"tables": odd_dir, "stations": stations}),
        ("stream-answers", {"tables": odd_dir, **production_options}),
        ("stream-revisions", {"tables": odd_dir, "fact": fact}),
        ("history", {"tables": odd_dir}),
        ("query", {"tables": odd_dir, "name": "zero_share"}),
    ]
    for job, options in jobs:
        assert run(job, output=tmp_path / job, **options)[0] == 0
        assert not store.require_snapshot(spark, str(tmp_path / job)).read().isEmpty()
    ask_options = {"station": "alder gate", **production_options}
    assert run("ask", day="lunes", hour=9, **ask_options)[1]["estimate"] > 0
    assert run("ask", route="detail", **ask_options)[1]["fare_zone"] == "2/3"
    assert all(
        Path(folder).is_dir()
        for folder in run("show", output=fact)[1]["folders"]["rows"]
    )


def test_workbook_to_reports_end_to_end(run, tmp_path):
    landing, tables, raw, fact = (
        tmp_path / name for name in ("landing", "tables", "raw", "fact")
    )
    padding = {"docProps/thumbnail.txt": random.Random(0).randbytes(100_000).hex()}
    workbook = make_workbook(
        {"Station_Entries": make_entries_sheet([sheet_row(1, 502, 2.0)])}, padding
    )
    (landing / "n1" / "2024").mkdir(parents=True)
    (landing / "n1" / "2024" / "midweek.xlsx").write_bytes(workbook)
    append_input_file(tables, "file_manifest", odd_rows.tables()["file_manifest"])

    assert run("sync", tables=tables, landing=landing, raw=raw)[1]["copied"] == 1
    assert run("import-workbooks", tables=tables, raw=raw)[1] == {
        "refused": {"no_definitions": 1}
    }
    assert (
        run("prepare", tables=tables, fact=fact)[1]["report"]["rows_without_metadata"]
        == 96
    )

    def run_and_get_first_row(job: str, part: str, **options) -> dict:
        assert run(job, output=tmp_path / job, **options)[0] == 0
        return run("head", output=tmp_path / job, part=part, rows=1)[1]["rows"][0]

    assert (
        run_and_get_first_row("prepare-workbooks", "rows", tables=tables, raw=raw)[
            "passengers"
        ]
        == 2
    )
    assert (
        run_and_get_first_row("stream-workbooks", "rows", tables=tables, landing=raw)[
            "passengers"
        ]
        == 2
    )
    assert (
        run_and_get_first_row("audit", "busiest_rows", tables=tables)["daily_entries"]
        == 192
    )
    assert run_and_get_first_row("explore", "distribution", fact=fact)["p50"] == 2


@pytest.mark.parametrize(("size", "status"), [(100_000, 0), (99_999, 1)])
def test_sync_fails_only_for_required_files(run, tmp_path, size, status):
    files = [make_landing_file("n1/2024/midweek.xlsx", b"x" * size)]
    manifest = odd_rows.tables()["file_manifest"]
    tables = write_tables(tmp_path, landing_files=files, file_manifest=manifest)
    exit_status, summary = run("sync", tables=tables, raw=tmp_path / "raw")
    assert (exit_status, summary["optional_failed"]) == (status, 1)
