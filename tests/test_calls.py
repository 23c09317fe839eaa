"""Tests for request parsing, validation, station matching and history, using synthetic requests."""

import json
from datetime import datetime, timedelta

import pyarrow.parquet as pq
import pytest
from hypothesis import strategies as st

from stationload.calls import history
from stationload.calls.resolution import StationIndex
from stationload.calls.validation import check_calls
from stationload.functions.literals import constant_table
from stationload.plans.calls import explain_failed_calls
from tests.builders import (
    MONDAY,
    make_batch_request,
    make_request,
    make_dataframe,
    sheet_row,
    write_tables,
)
from tests.compare import collect_sorted

# Synthetic request bodies that are deliberately malformed or easy to misparse.
EDGE_CASE_BODIES = [
    None,
    "",
    " ",
    "3",
    "null",
    '"[1]"',
    '"{}"',
    "{}",
    "{ }",
    "[]",
    " [ ] ",
    "[[]]",
    "[{}]",
    '{"estaciones": []}',
    '{"estaciones": null}',
    '{"estaciones": "[1]"}',
    '{"estaciones": {}}',
    '{"a": 1} x',
    '{"a": 1}{"a": 2}',
    '{"a": 1}, 2',
    "[1]]",
    "[1], [2]",
    '[{"a": 1},]',
    "[1,",
    "{'estacion': 'a'}",
    '{"hora": NaN}',
    '{"hora": 08}',
    '{"dia": "a\tb"}',
    "[1] // c",
    "{a: 1}",
    '{"estacion": "a", "estacion": "b", "Dia": "MON", "hora": 1, "hora": null}',
    '{"estaciones": [{"estacion": "a"}], "estaciones": [{"estacion": "b"}, 7]}',
    '{"estaciones": [{"estacion": "a"}], "estaciones": null}',
    '{"x": {"estaciones": [1, 2]}, "hora": {"y": [1, true]}, "dia": 9.0}',
    '{"estaci\\u006fnes": [{"estacion": " \\u00c9bro\\n", "hora": "{8"}]}',
    json.dumps([json.dumps({"estacion": "hidden"}), {"estacion": '"{x"[', "dia": "["}]),
    '\r\n[{"estacion": 123456789012345678901234567890, "hora": false}]\n',
]


def reference_parse(text: str | None) -> list[tuple]:
    def reject_constant(constant):
        raise ValueError(constant)

    def get_field(item, name, default):
        value = item.get(name) if isinstance(item, dict) else None
        if value is None or isinstance(value, str):
            return default if value is None else value
        return json.dumps(value, separators=(",", ":"), ensure_ascii=False)

    try:
        items = json.loads(text or "", parse_constant=reject_constant)
    except ValueError:
        items = None
    if items and isinstance(items, dict):
        items = items.get("estaciones", [items])
        items = [] if items is None else items
    if not isinstance(items, list) or not items:
        return [
            (-1, None, None, None, "empty_batch" if items == [] else "invalid_json")
        ]
    fields = (("estacion", ""), ("dia", "TWT"), ("hora", "12"))
    return [
        (pos, *(get_field(item, *f) for f in fields), None)
        for pos, item in enumerate(items)
    ]


JSON_KEY_STRATEGY = st.sampled_from(["estaciones", "estacion", "dia", "hora", "{"])
JSON = st.recursive(
    st.none() | st.booleans() | st.integers() | st.text('{["\\, aé', max_size=4),
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_KEY_STRATEGY, children),
    max_leaves=8,
)


def test_validation_order_depends_on_route(spark):
    cases = [
        ("query", " ", "x", "x", "missing_station"),
        ("query", "a", "mon", "9.5", "hour_not_integer"),
        ("query", "a", "mon", "24", "hour_out_of_range"),
        ("query", "a", "MON", "9" * 40, "hour_out_of_range"),
        ("query", "a", "mon", " +9\n", "invalid_day"),
        ("query", "a", "lunes", None, None),
        ("bundle", "a", "lunes", "24", "invalid_day"),
        ("bundle", "a", None, "", "hour_not_integer"),
        ("now", "a", "x", "x", None),
    ]
    requests = [
        make_request(i, c[1], c[0], day_text=c[2], hour_text=c[3])
        for i, c in enumerate(cases)
    ]
    validated_df = check_calls(
        make_dataframe(spark, "api_requests", requests), "query", "now", "bundle"
    )
    assert collect_sorted(validated_df, "request_id", "error_code") == [
        (i, c[4]) for i, c in enumerate(cases)
    ]


@pytest.fixture(scope="module")
def index(spark):
    stations = [
        (9, 1, "Waterside East", "Waterside E", "ALDu"),
        (502, 2, "Alder", "Aldu", "XYZu"),
        (7, 3, "Waterside ML", "502", "WATu"),
    ]
    schema = "nlc long, first_row_id long, unique_name string, station_name string, asc_code string"
    return StationIndex(constant_table(spark, stations, schema))


def test_strict_detail_and_loose_station_matching(spark, index):
    # Input text -> expected NLC under the strict, detail and loose matching rules.
    cases = {
        "502": (502, 502, 502),
        "0502": (502, None, 502),
        "+502": (None, None, 502),
        "ALDER": (502, 502, 502),
        " Alder": (None, None, 502),
        "aldu": (9, 502, 9),
        "waterside e": (9, 9, 9),
        "Waterside": (None, None, 7),
        "W_terside%": (None, None, None),
    }
    texts_df = constant_table(spark, zip(cases), "station_text string")
    for i, matcher in enumerate((index.strict, index.by_key_or_name, index.loose)):
        matches = dict(collect_sorted(matcher(texts_df), "station_text", "nlc"))
        assert matches == {
            text: expected_nlcs[i] for text, expected_nlcs in cases.items()
        }


def test_suggestions_preserve_list_order_without_duplicates(spark, index):
    texts_df = constant_table(
        spark, [["WATERSIDE"], ["nothing"]], "station_text string"
    )
    suggestions = collect_sorted(index.suggestions(texts_df), "rank", "display_name")
    assert suggestions == [(1, "Waterside East"), (2, "Waterside ML")]


def test_history_expires_requests_and_does_not_reingest_them(spark, tmp_path):
    start = datetime(2025, 5, 1, 12)

    def load_requests(*requests):
        rows = [
            make_request(i, "a", route, requested_at=start + offset)
            for i, offset, route in requests
        ]
        log_df = make_dataframe(spark, "api_requests", rows)
        return history.RequestHistory(spark, str(tmp_path)).load(log_df)

    day = timedelta(days=1)
    microsecond = timedelta(microseconds=1)
    first_batch = [
        (1, 0 * day, "now"),
        (2, day - microsecond, "now"),
        (3, day, "now"),
        (4, 9 * day, "query"),
    ]
    first_snapshot = load_requests(*first_batch, *first_batch)
    assert collect_sorted(first_snapshot.read(), "request_id") == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]

    second_snapshot = load_requests(
        first_batch[3], (5, 2 * day, "bundle"), (6, 31 * day, "detail")
    )
    assert collect_sorted(second_snapshot.read(), "request_id") == [(3,), (4,), (5,)]
    assert second_snapshot.superseded() == first_snapshot.folders(
        sections=["2025-05-01", "2025-05-02"]
    )
    assert load_requests(*first_batch).folders() == second_snapshot.folders()


def test_purge_removes_expired_requests_from_files_written_by_same_run(spark, tmp_path):
    def make_request_log(*half_day_offsets):
        requests = [
            make_request(i, "a", requested_at=MONDAY + timedelta(days=i / 2))
            for i in half_day_offsets
        ]
        return make_dataframe(spark, "api_requests", requests)

    def read_ids_from_disk():
        files = list(tmp_path.rglob("*.parquet"))
        return sorted(pq.read_table(files, partitioning=None)["request_id"].to_pylist())

    history.RequestHistory(spark, str(tmp_path)).replay(
        make_request_log(*range(81)), timedelta(weeks=1)
    )
    assert read_ids_from_disk() == list(range(20, 81))

    later_run = history.RequestHistory(spark, str(tmp_path))
    later_run.load(make_request_log(82))
    assert len(later_run.purge()) == 2 and read_ids_from_disk()[0] == 20


def test_failed_requests_report_error_message_and_received_value(spark, tmp_path):
    requests = [
        make_request(1, None, "now"),
        make_request(2, "7", hour_text=" 9%s "),
        make_request(3, "nowhere", hour_text="24"),
        make_request(4, "7", day_text="mon"),
        *[make_request(5, "100%")] * 2,
        make_request(6, "stop"),
        make_request(7, "7"),
        make_request(8, "nowhere", "bundle"),
    ]
    batches = [
        make_batch_request(1, "{"),
        make_batch_request(2, "[]"),
        make_batch_request(3, '[{"estacion": "7"}, {"hora": 1}]'),
    ]
    stations = [sheet_row(1, 7), sheet_row(2, 8)]
    tables = dict(
        station_entries=stations, api_requests=requests, request_bodies=batches
    )
    errors_df = explain_failed_calls(spark, write_tables(tmp_path, **tables))
    not_found_message = (
        "Estacion '100%' no encontrada. Usa GET /stations para ver el listado completo."
    )
    assert collect_sorted(errors_df.drop("error_code")) == [
        ("batch", 1, -1, None, "Cuerpo JSON requerido"),
        ("batch", 2, -1, None, "Lista de estaciones vacia"),
        ("batch", 3, 1, "", "Parametro obligatorio: ?estacion=..."),
        ("now", 1, 0, "", "Parametro obligatorio: ?estacion=..."),
        ("query", 2, 0, " 9%s ", "La hora debe ser un entero, recibido:  9%s "),
        ("query", 3, 0, "24", "La hora debe estar entre 0 y 23"),
        (
            "query",
            4,
            0,
            "mon",
            "Dia invalido. Usa: MON/TWT/FRI/SAT/SUN o nombre en espanol",
        ),
        ("query", 5, 0, "100%", not_found_message),
        (
            "query",
            6,
            0,
            "stop",
            "Estacion no encontrada. Quizas quisiste decir: Stop 7, Stop 8",
        ),
    ]
