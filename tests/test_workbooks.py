"""Tests for parsing generated workbooks and syncing the raw folder.

The error pages and corrupt files in this module are synthetic test data.
"""

import html
import io
import re
import zipfile
from pathlib import Path

import pytest

from stationload.demand.inputs import Inputs
from stationload.domain import SLOT_COLUMNS, SLOT_LABELS
from stationload.jobs import prepare, sync
from stationload.plans import landing as queries
from stationload.sources import landing
from stationload.sources.workbooks import ENTRY_HEADERS
from tests.builders import (
    RawCell,
    make_entries_sheet,
    make_landing_file,
    sheet_row,
    make_workbook,
    write_tables,
)
from tests.compare import assert_same_rows, collect_sorted
from tests.plans import executed_plans

MANIFEST = [
    dict(file_name="old.xlsx", survey_year=2019, day_type="MTT", is_required=False),
    dict(file_name="twt.xlsx", survey_year=2024, day_type="TWT", is_required=True),
    dict(
        file_name="the stations.xlsx",
        survey_year=2024,
        day_type=None,
        is_required=False,
    ),
]
RICH_TEXT_CELL = RawCell(
    ' t="inlineStr"><is><r><t>Ébro </t></r><r><t>&amp; Co</t></r><rPh><t>x</t></rPh></is>'
)
ERROR = RawCell(' t="e"><v>#N/A</v>')
FORMULA_CELL = RawCell("><f>SUM(L4:M4)</f><v>9.765625E-4</v>")
ROWS = [
    sheet_row(4, 502, [i / 8 for i in range(96)], station_name=" Alder "),
    sheet_row(5, 503, 0.0),
    sheet_row(6, None, 1.0),
    sheet_row(7, 504, [None] * 95 + [2.0], asc_code=None),
]
EDGE_CASE_ROW = sheet_row(8, 0, 1.0) | dict(
    zip(
        ("nlc", "station_name", "fare_zone", "total"),
        (505.0, RICH_TEXT_CELL, 3.0, FORMULA_CELL),
    ),
    **dict(zip(SLOT_COLUMNS, ("n/a", ERROR, True, RawCell("><f>A1</f>")))),
)
DEFINITIONS = {
    "Stn-Mode": [
        ["MasterNLC", "u", "t"],
        [502, False, True],
        [502, True, True],
        [None, True],
    ],
    "Stations": [
        ["Note", "MasterNLC", "UniqueStationName", "FullyGated", "Active", "Latitude"],
        ["x", 502, "Alder ML", 2021, True, 51.5],
        [None, 502, "Again", "No", False, 0],
        [None, 505, None, "Yes", None, "north"],
    ],
    "Stn-Line": [["MasterNLC", "TRM", "R01", "BAK"], [502, True, True, None]],
}


def make_entries_workbook(rows=ROWS, labels=SLOT_LABELS, replace=None) -> bytes:
    cover = [["Title", 7, None, ERROR, *"EFGHIJKLM"], [], [None, True]]
    sheets = {
        "Cover": cover,
        "Station_Entries": make_entries_sheet(rows, labels),
        "Blank": [],
    }
    return make_workbook(sheets, replace)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    files = {
        "a/2024/twt.xlsx": make_entries_workbook([*ROWS, EDGE_CASE_ROW]),
        "a/2019/old.xlsx": make_entries_workbook(),
        "a/2024/the stations.xlsx": make_workbook(DEFINITIONS),
        "reversed/2024/twt.xlsx": make_entries_workbook(
            ROWS[:1], (*SLOT_LABELS[::-1], "0500-0515 seen")
        ),
        "reversed/2024/the stations.xlsx": make_workbook(
            {"Stations": DEFINITIONS["Stations"]}
        ),
        "few/2024/twt.xlsx": make_entries_workbook(labels=SLOT_LABELS[1:]),
        "many/2024/twt.xlsx": make_entries_workbook(labels=(*SLOT_LABELS, "9999-9999")),
        "other/2024/twt.xlsx": make_workbook(
            {"station_entries": make_entries_sheet(ROWS)}
        ),
        "cut/2024/twt.xlsx": make_entries_workbook()[:-40],
        "empty/2024/twt.xlsx": b"",
        "page/2024/twt.xlsx": b"<html>Try again later</html>",
        "part/2024/twt.xlsx": make_entries_workbook(
            replace={"xl/worksheets/sheet1.xml": None}
        ),
        "xml/2024/twt.xlsx": make_entries_workbook(
            replace={"xl/worksheets/sheet1.xml": "<worksheet>"}
        ),
        "a/2024/TWT.xlsx": make_entries_workbook(),
        "a/b/2024/twt.xlsx": make_entries_workbook(),
        "a/notes.txt": b"notes",
    }
    rows = [make_landing_file(*file) for file in files.items()]
    data_dir = tmp_path_factory.mktemp("books")
    return write_tables(data_dir, landing_files=rows, file_manifest=MANIFEST)


def test_sheet_catalog(spark, folder):
    catalog = collect_sorted(queries.workbook_sheet_catalog(spark, folder))
    assert [row[1:] for row in catalog if row[0] == "a/b/2024/twt.xlsx"] == [
        (1, True, "Cover", 2, 13, "Title|E|F|G|H|I|J|K|L"),
        (2, True, "Station_Entries", 6, 107, "Station Entries"),
        (3, True, "Blank", 0, 0, ""),
    ]
    corrupt_paths = [
        f"{network}/2024/twt.xlsx"
        for network in ("cut", "empty", "page", "part", "xml")
    ]
    assert [row for row in catalog if not row[2]] == [
        (p, 0, False, *[None] * 4) for p in corrupt_paths
    ]


def test_layout_check(spark, folder):
    layout_df = queries.workbook_layout_check(spark, folder)
    assert collect_sorted(layout_df, "status", "network", "n_slots", "n_rows") == [
        ("bad_slots", "few", 95, 4),
        ("bad_slots", "many", 97, 4),
        ("no_sheet", "other", None, None),
        ("ok", "a", 96, 4),
        ("ok", "a", 96, 5),
        ("ok", "reversed", 96, 1),
        *(
            ("unreadable", name, None, None)
            for name in ("cut", "empty", "page", "part", "xml")
        ),
    ]


def test_cells_are_cast_to_column_types(spark, folder):
    rows = (
        queries.workbook_entry_rows(spark, folder).where("survey_year = 2024").collect()
    )
    (edge_case,) = (row for row in rows if row.sheet_row == 8)
    assert (
        edge_case.nlc,
        edge_case.station_name,
        edge_case.fare_zone,
        edge_case.total,
    ) == (505, "Ébro & Co", "3", 2**-10)
    assert [edge_case[name] for name in SLOT_COLUMNS[:5]] == [
        None,
        None,
        None,
        None,
        1.0,
    ]
    (reversed_row,) = (row for row in rows if row.network == "reversed")
    assert (reversed_row.q0445_0500, reversed_row.q0500_0515) == (0, 95 / 8)


def test_multi_block_sheet_round_trips(spark, tmp_path):
    input_rows = [
        ROWS[i % 4] | {"asc_code": f"c{i}", "q1200_1215": i / 7} for i in range(1100)
    ]
    files = [make_landing_file("a/2024/twt.xlsx", make_entries_workbook(input_rows))]
    data_dir = write_tables(tmp_path, landing_files=files, file_manifest=MANIFEST)
    columns = [*ENTRY_HEADERS, *SLOT_COLUMNS]
    expected = [
        (i, *(row[name] for name in columns)) for i, row in enumerate(input_rows, 4)
    ]
    assert (
        collect_sorted(
            queries.workbook_entry_rows(spark, data_dir), "sheet_row", *columns
        )
        == expected
    )


def test_station_dimension_keeps_first_row_per_key_from_valid_definitions(
    spark, folder
):
    assert collect_sorted(queries.workbook_station_dimension(spark, folder)) == [
        ("a", 502, "Alder ML", None, None, "2021", None, True, None, 51.5, None, 1, 0),
        ("a", 505, None, None, None, "Yes", *[None] * 7),
    ]


def test_prepare_from_workbooks_writes_long_table_and_rejections(
    spark, folder, tmp_path
):
    inputs = Inputs(spark, folder)
    files_df = inputs.read("landing_files")
    manifest_df = inputs.read("file_manifest")
    output = prepare.prepare_from_workbooks(files_df, manifest_df, str(tmp_path))
    assert output.read().count() == 4 * 96
    columns = (
        "network",
        "nlc",
        "passengers",
        "unique_name",
        "hour",
        "minute",
        "is_peak",
    )
    assert collect_sorted(output.read().where("slot = '0915-0930'"), *columns) == [
        ("a", 502, 17 / 8, "Alder ML", 9, 15, True),
        ("a", 504, None, None, 9, 15, True),
        ("a", 505, 1.0, None, 9, 15, True),
        ("reversed", 502, 78 / 8, None, 9, 15, True),
    ]
    rejections = set(collect_sorted(output.read(prepare.REJECTED), "network", "status"))
    assert {
        ("few", "bad_slots"),
        ("few", "no_definitions"),
        ("reversed", "no_sheet"),
    } < rejections
    assert "a" not in dict(rejections)


def test_fact_from_imported_workbooks_matches_direct_load(spark, folder, tmp_path):
    inputs = Inputs(spark, folder)
    files_df = inputs.read("landing_files").where("file_path NOT LIKE 'reversed%'")
    manifest_df = inputs.read("file_manifest")
    prepare.import_workbooks(files_df, manifest_df, str(tmp_path))
    fact_df = prepare.prepare_fact(
        Inputs(spark, str(tmp_path)), str(tmp_path / "fact")
    ).rows()
    direct_df = prepare.prepare_from_workbooks(
        files_df, manifest_df, str(tmp_path / "long")
    ).read()
    common_columns = [name for name in direct_df.columns if name in fact_df.columns]
    assert len(common_columns) == 23
    assert_same_rows(fact_df.select(common_columns), direct_df.select(common_columns))


def test_sample_workbook_totals_reconcile(spark, sample_dir):
    entries_pdf = queries.workbook_entry_rows(spark, sample_dir).toPandas()
    layout_pdf = (
        queries.workbook_layout_check(spark, sample_dir)
        .where("status = 'ok'")
        .toPandas()
    )
    assert len(entries_pdf) == layout_pdf.n_rows.sum() > 0
    assert (
        (entries_pdf[list(SLOT_COLUMNS)].sum(axis=1) - entries_pdf.total).abs() < 1e-6
    ).mean() > 0.8
    measured_pdf = entries_pdf[
        (entries_pdf.survey_year >= 2023)
        & entries_pdf.nlc.notna()
        & (entries_pdf.total > 0)
    ]
    long_pdf = (
        queries.prepare_from_workbooks(spark, sample_dir)
        .select("passengers")
        .toPandas()
    )
    assert len(long_pdf) == 96 * len(measured_pdf)
    assert long_pdf.passengers.sum() == pytest.approx(
        measured_pdf[list(SLOT_COLUMNS)].sum().sum()
    )


def parse_entry_cells_with_regex(content: bytes) -> dict[int, dict[str, float | str]]:
    """Return the entries sheet's values by row number and header, without using an XML parser."""
    archive = zipfile.ZipFile(io.BytesIO(content))
    parts = {
        name: archive.read(name).decode()
        for name in archive.namelist()
        if name.endswith(".xml")
    }

    def extract_text(xml: str) -> str:
        return html.unescape("".join(re.findall(r"<[tv](?: [^>]*)?>([^<]*)<", xml)))

    shared_strings = re.findall(
        r"<si>(.*?)</si>", parts.get("xl/sharedStrings.xml", ""), re.DOTALL
    )
    sheet_xml = max(
        (xml for name, xml in parts.items() if "worksheets" in name), key=len
    )
    rows = {}
    for column, row, cell in re.findall(
        r'<c r="([A-Z]+)(\d+)"(.*?)</c>', sheet_xml, re.DOTALL
    ):
        cell_type = re.match(r'(?:[^>]* t="(\w+)")?', cell)[1] or "n"
        value = extract_text(
            shared_strings[int(extract_text(cell))] if cell_type == "s" else cell
        )
        if cell_type != "e":
            rows.setdefault(int(row), {})[column] = (
                float(value) if cell_type == "n" else value
            )
    return {
        n: {rows[3][c]: value for c, value in row.items()}
        for n, row in rows.items()
        if n > 3
    }


def test_sample_workbook_rows_match_reference_parser(spark, sample_dir):
    files = dict(
        Inputs(spark, sample_dir).read("landing_files").drop("modified_at").collect()
    )
    rows = queries.workbook_entry_rows(spark, sample_dir).collect()
    sheets = {
        path: parse_entry_cells_with_regex(files[path])
        for path in {r.file_path for r in rows}
    }
    assert len(rows) == sum(map(len, sheets.values())) > 0
    for row in rows:
        for name, header in (
            ENTRY_HEADERS | dict(zip(SLOT_COLUMNS, SLOT_LABELS))
        ).items():
            cell = sheets[row.file_path][row.sheet_row].get(header)
            if name in ("asc_code", "station_name", "fare_zone"):
                assert row[name] == (f"{cell:g}" if isinstance(cell, float) else cell)
            else:
                assert row[name] == (cell if isinstance(cell, float) else None)


def contents(root: Path) -> dict[str, bytes]:
    return {
        str(p.relative_to(root)): p.read_bytes() for p in root.rglob("*") if p.is_file()
    }


def test_sync_copies_only_valid_files_and_skips_unchanged_on_rerun(spark, tmp_path):
    valid_files = {
        "n 1/2024/twt.xlsx": b"a" * 100_000,
        "né%20/2024/the stations.xlsx": b"b" * 100_001,
    }
    invalid_files = {
        "né%20/2024/twt.xlsx": b"",
        "n 1/2019/old.xlsx": b"c" * 99_999,
        "n 1/x": b"d" * 100_000,
    }
    source_dir = tmp_path / "the source"
    raw_dir = tmp_path / "target" / "raw files"
    for path, content in (valid_files | invalid_files).items():
        (source_dir / path).parent.mkdir(parents=True, exist_ok=True)
        (source_dir / path).write_bytes(content)
    files_df = landing.read_folder(spark, str(source_dir))
    manifest_df = Inputs(spark, write_tables(tmp_path, file_manifest=MANIFEST)).read(
        "file_manifest"
    )

    with executed_plans(spark) as plans:
        first_run = sync.sync_raw_folder(files_df, manifest_df, str(raw_dir))
    assert not any("binaryFile" in plan for plan in plans)
    assert first_run.tally == dict(
        ok=2, required_failed=1, optional_failed=3, copied=2, skipped=0
    )
    required = collect_sorted(
        first_run.status.where("is_required"), "network", "status", "network_blocked"
    )
    assert (
        required == [("n 1", "ok", False), ("né%20", "too_small", True)]
        and first_run.is_blocked
    )
    assert contents(raw_dir) == valid_files

    (raw_dir / "n 1/2024/twt.xlsx").write_bytes(b"z" * 100_000)
    second_run = sync.sync_raw_folder(files_df, manifest_df, str(raw_dir))
    assert (second_run.tally["copied"], second_run.tally["skipped"]) == (1, 1)
    assert contents(raw_dir) == valid_files and list(raw_dir.parent.iterdir()) == [
        raw_dir
    ]
    assert_same_rows(second_run.status, first_run.status)


def test_sync_prevents_path_traversal(spark, tmp_path):
    files = [make_landing_file("../2024/twt.xlsx", b"a" * 100_000)]
    data_dir = write_tables(
        tmp_path / "in", landing_files=files, file_manifest=MANIFEST
    )
    inputs = Inputs(spark, data_dir)
    raw_dir = tmp_path / "out" / "raw"
    sync.sync_raw_folder(
        inputs.read("landing_files"), inputs.read("file_manifest"), str(raw_dir)
    )
    assert contents(raw_dir.parent) == {}
