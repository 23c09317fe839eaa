"""Tests for workbook header mapping and the end-to-end workbook-to-forecast pipeline."""

import json
import random

import pytest

from stationload import cli
from stationload.domain import SLOT_LABELS
from stationload.jobs import forecast, prepare
from stationload.model.training import Parameters
from stationload.sources import landing, workbooks
from tests.builders import (
    make_entries_sheet,
    make_dataframe,
    make_landing_file,
    sheet_row,
    make_workbook,
    write_tables,
)
from tests.compare import collect_sorted
from tests.plans import executed_plans

MANIFEST = [
    {
        "file_name": "twt.xlsx",
        "survey_year": 2024,
        "day_type": "TWT",
        "is_required": True,
    },
    {
        "file_name": "defs.xlsx",
        "survey_year": 2024,
        "day_type": None,
        "is_required": False,
    },
]
RENAMED = {
    "Stations": {"Own": "is_operated"},
    "Station_Entries": {"First": "q0500_0515"},
}
# Synthetic random bytes that pad a test workbook to a realistic size.
PADDING = {"padding": random.Random(0).randbytes(110_000).hex()}


@pytest.fixture(scope="module")
def manifest(spark):
    return make_dataframe(spark, "file_manifest", MANIFEST)


@pytest.fixture(scope="module")
def files(spark):
    rows = [sheet_row(1, 7, 10.0), sheet_row(2, 8, 1000.0)]
    entries = make_entries_sheet(rows, ("First", *SLOT_LABELS[1:], "Total", 2024, True))
    definitions = {
        "Stations": [["MasterNLC", None, "Own"], [7, None, True]],
        "Stn-Line": [["MasterNLC"]],
        "Stn-Mode": [["MasterNLC"]],
    }
    contents = {
        "a/2024/twt.xlsx": make_workbook({"Station_Entries": entries}, PADDING),
        "a/2024/defs.xlsx": make_workbook(definitions, PADDING),
        "b/2024/twt.xlsx": b"broken on purpose",
        "b/2024/defs.xlsx": make_workbook({"Stations": [["masternlc"]]}, PADDING),
        "b/2024/notes.xlsx": b"",
    }
    return make_dataframe(
        spark, "landing_files", [make_landing_file(*file) for file in contents.items()]
    )


def test_audit_reports_every_header_status(files, manifest):
    expected_files = landing.build_expected_files_map(manifest)
    audit = {
        row[:3]: row[3:]
        for row in collect_sorted(workbooks.audit_headers(files, expected_files))
    }
    entries = ("a/2024/twt.xlsx", "Station_Entries")
    stations = ("a/2024/defs.xlsx", "Stations")
    assert (
        audit.items()
        >= {
            (*entries, "NLC"): (1, 1, "ok"),
            (*entries, "Total"): (2, 5, "repeated"),
            (*entries, "0500-0515"): (0, None, "absent"),
            (*entries, "2024"): (1, 109, "unexpected"),
            (*entries, "true"): (1, 110, "unexpected"),
            (*stations, "Operated"): (0, None, "absent"),
            (*stations, "Own"): (1, 3, "unexpected"),
            ("b/2024/twt.xlsx", "Station_Entries", "NLC"): (0, None, "unreadable"),
            ("b/2024/defs.xlsx", "Stations", "MasterNLC"): (0, None, "absent"),
            ("b/2024/defs.xlsx", "Stn-Mode", "u"): (0, None, "no_sheet"),
        }.items()
    )
    assert len(audit) == 2 * (107 + 11 + 45 + 10) + 5

    mapped_audit_df = workbooks.audit_headers(
        files, expected_files, workbooks.build_header_map(RENAMED)
    )
    renamed_df = mapped_audit_df.filter(
        "file_path LIKE 'a/%' AND header IN ('Own', 'Operated', 'First')"
    )
    assert collect_sorted(renamed_df, "header", "status") == [
        ("First", "ok"),
        ("Own", "ok"),
    ]


def test_renamed_headers_map_to_target_columns(files, manifest, tmp_path):
    header_map = workbooks.build_header_map(RENAMED)
    prepared_df = prepare.prepare_from_workbooks(
        files, manifest, str(tmp_path), header_map
    ).read()
    first_slot_rows = collect_sorted(
        prepared_df.filter("slot = '0500-0515'"), "nlc", "passengers", "is_operated"
    )
    assert first_slot_rows == [(7, 10, True), (8, 1000, None)]
    with pytest.raises(ValueError, match="no columns"):
        workbooks.build_header_map({"Stations": {"Own": "operated"}})


def test_training_does_not_join_slots_to_source_files(
    spark, files, manifest, tmp_path, monkeypatch
):
    original_fit, plans = forecast.fit_production, []

    def spy_fit(*args, **kwargs):
        with executed_plans(spark) as fit_plans:
            bundle = original_fit(*args, **kwargs)
        plans.extend(fit_plans)
        return bundle

    monkeypatch.setattr(forecast, "fit_production", spy_fit)
    header_map = workbooks.build_header_map(RENAMED)
    fast_params = Parameters(max_trees=1)
    stored = forecast.forecast_from_workbooks(
        files, manifest, str(tmp_path), fast_params, header_map
    )
    assert plans and not any("file_path" in plan for plan in plans)
    assert stored.read().count() == 2 * 120


def test_slots_with_invalid_times_are_reported_and_excluded_from_training(
    spark, manifest, tmp_path
):
    sheet = make_entries_sheet([sheet_row(1, 7, 2.0)], (*SLOT_LABELS[:-1], "2500-2515"))
    content = make_workbook({workbooks.ENTRIES_SHEET: sheet})
    files_df = make_dataframe(
        spark, "landing_files", [make_landing_file("a/2024/twt.xlsx", content)]
    )
    prepared_df = prepare.prepare_from_workbooks(
        files_df, manifest, str(tmp_path)
    ).read()
    assert collect_sorted(prepare.timeless_slots(prepared_df)) == [
        ("a", "a/2024/twt.xlsx", "2500-2515", 1, 2.0)
    ]
    assert prepare.to_indexed_slot_rows(prepared_df).count() == 95


def test_empty_input_produces_no_forecasts(files, manifest, tmp_path):
    stored = forecast.forecast_from_workbooks(files.limit(0), manifest, str(tmp_path))
    assert stored.read().isEmpty()


def test_cli_accepts_header_map_and_landing_folder(spark, files, tmp_path, capsys):
    for file in files.collect():
        (tmp_path / "landing" / file.file_path).parent.mkdir(
            parents=True, exist_ok=True
        )
        (tmp_path / "landing" / file.file_path).write_bytes(file.file_bytes)
    (tmp_path / "headers").write_text(json.dumps(RENAMED))
    write_tables(tmp_path / "tables", file_manifest=MANIFEST)
    options = [
        f"--{name}={tmp_path / name}" for name in ("tables", "landing", "headers")
    ]

    assert cli.main(["audit-headers", *options, f"--output={tmp_path}/audit"]) == 0
    assert json.loads(capsys.readouterr().out)["headers"]["unexpected"] == 3
    options += [f"--output={tmp_path}/forecast", "--max-trees=1"]
    assert cli.main(["forecast-workbooks", *options]) == 0
    assert json.loads(capsys.readouterr().out)["refused"] == {"no_sheet": 1}
