"""Small input tables covering every data quality issue the jobs must handle.

All names, requests and malformed strings are synthetic test data.
"""

import json
import random
from datetime import datetime, timedelta
from itertools import count, product

from stationload.domain import DAY_TYPES
from tests.builders import (
    make_batch_request,
    make_request,
    make_entries_sheet,
    make_landing_file,
    make_revision,
    sheet_row,
    make_workbook,
)

LONG_NAME = "Halt of " + "the long and winding valley " * 4 + "End"
STATION_TEXTS = [
    "502",
    "0502",
    "+502",
    " 502 ",
    "-7",
    "1000",
    "77",
    "9" * 30,
    "502\n",
    "ALDER GATE",
    "alder gate ml",
    " Alder Gate",
    "s502u",
    "S503u",
    "Stop 1000",
    "stop",
    "Water",
    "waterside",
    "Waterside East",
    "ébro",
    "ÉBRO CROSS",
    "ebro",
    "a",
    "%",
    "_",
    ".*",
    "100%",
    LONG_NAME,
    LONG_NAME[3:-2],
    LONG_NAME[3:-2] + "x",
    "x" * 300,
    "nowhere",
    "",
    " \t\n",
    None,
]
DAY_TEXTS = [
    "MON",
    "TWT",
    "SAT",
    "jueves",
    "domingo",
    None,
    "mon",
    " Viernes ",
    "sábado",
    "",
    "MTT",
]
HOUR_TEXTS = [
    "8",
    "9",
    "19",
    "03",
    " +7\t",
    "-0",
    None,
    "24",
    "-1",
    "9.5",
    "",
    "9" * 25,
]


def _make_day_counts(rng: random.Random, scale: float) -> list[float | None]:
    profile = [
        0 if i >= 80 else 6 if 8 <= i < 18 or 48 <= i < 58 else 2 for i in range(96)
    ]
    return [
        None if rng.random() < 0.02 else scale * weight * rng.randint(14, 18) / 16
        for weight in profile
    ]


def _make_sheet_rows(rng: random.Random) -> list[dict]:
    rows, ids = [], count(1)
    survey_days = [
        (2017, "MTT"),
        (2019, "MTT"),
        (2019, "SAT"),
        *product((2023, 2024), DAY_TYPES),
    ]
    for year, day_type in [*survey_days, (2024, "MTT"), (2025, "MON")]:

        def add_row(nlc, slots, **overrides):
            rows.append(
                sheet_row(next(ids), nlc, slots, survey_year=year, day_type=day_type)
            )
            rows[-1].update(overrides)

        add_row(
            1000,
            _make_day_counts(rng, 40),
            station_name="Stop 1000" if year < 2024 else " RENAMED ",
        )
        add_row(
            502, _make_day_counts(rng, 90), station_name="Alder Gate", fare_zone="2/3"
        )
        # Simulate key skew: one station accounts for about a third of all rows.
        for _ in range(6):
            add_row(503, _make_day_counts(rng, 10), network_id=2)
        add_row(
            504,
            _make_day_counts(rng, 3),
            station_name=None,
            asc_code=None,
            network_id=2,
        )
        add_row(505, [0.0] * 90 + [0.001, 7.0, 30.0, 90.0, 500.0, 0.0])
        add_row(506, [None] * 76 + [4.0] * 20, network_id=2)
        add_row(507, _make_day_counts(rng, 20), total=None if year == 2023 else 5.0)
        add_row(508, 0.0, total=3.0 if day_type == "SAT" else 0.0)
        add_row(509, None, total=1.0)
        add_row(-7, 5.0, station_name="77")
        add_row(None, 2.0, station_name="Footnote: " + "counts are modelled. " * 20)
    return rows


def _make_definition_tables() -> dict[str, list[dict]]:
    master = [
        (502, "Alder Gate ML", 51.5, -0.1),
        (502, "Second Entry", 0.0, 0.0),
        (503, "Waterside East", 51.5, -0.1),
        (1000, "Waterside ML", 51.503, -0.1),
        (504, "", 10.0, 179.999),
        (505, "Ébro Cross", 10.0, -179.999),
        (506, LONG_NAME, None, 3.0),
        (507, "Waterside East", 51.497, -0.1),
        (508, "100% Park", 51.6, -0.1),
        (509, None, None, None),
        (900, "Never Measured", 1.0, 1.0),
        (None, "No Key", 1.0, 1.0),
    ]
    lines = [
        (502, True, True),
        (502, True, True),
        (503, None, True),
        (505, False, False),
    ]
    modes = [
        (502, True),
        (503, False),
        (503, None),
        (1000, None),
        (901, True),
        (None, True),
    ]
    return {
        "station_master": [
            dict(
                row_id=i,
                nlc=nlc,
                unique_name=name,
                latitude=lat,
                longitude=lon,
                inner_zone=i or None,
            )
            for i, (nlc, name, lat, lon) in enumerate(master)
        ],
        "station_lines": [
            dict(row_id=i, nlc=nlc, line_bak=line_bak, line_trm=line_trm)
            for i, (nlc, line_bak, line_trm) in enumerate(lines)
        ],
        "station_modes": [
            dict(row_id=i, nlc=nlc, mode_u=u) for i, (nlc, u) in enumerate(modes)
        ],
    }


def _make_requests(rng: random.Random) -> list[dict]:
    requests = []
    for request_id in range(900):
        # The range includes 9 March, when the test time zone skips an hour for DST.
        requested_at = datetime(2025, 3, 9, 2, 30) + timedelta(minutes=request_id * 61)
        fields = {
            "requested_at": requested_at,
            "logged_at": requested_at
            + timedelta(minutes=rng.choice([0, 0, 60, 61, 9000])),
            "day_text": rng.choice(DAY_TEXTS[:6] + DAY_TEXTS),
            "hour_text": rng.choice(HOUR_TEXTS[:7] + HOUR_TEXTS),
            "minute_no": rng.choice([None, 0, 29, 30, -200, 2**31 - 1]),
        }
        station = "502" if request_id % 3 == 0 else rng.choice(STATION_TEXTS)
        route = rng.choice(["query", "now", "bundle", "detail", "query", "other"])
        requests.append(make_request(request_id, station, route, **fields))
    return requests + requests[::7]


def _make_batch_requests(rng: random.Random) -> list[dict]:
    def make_item() -> dict:
        hour = rng.choice([8, 8, 18, 3, "9", None, 9.5, 99, True])
        station = rng.choice([502, 503, 1000, "Ébro Cross", *STATION_TEXTS[::3]])
        return {"estacion": station, "dia": rng.choice(DAY_TEXTS), "hora": hour}

    payloads = [
        json.dumps({"estaciones": [make_item() for _ in range(n % 6)]})
        for n in range(60)
    ]
    payloads += [
        json.dumps([make_item(), 3, None]),
        json.dumps(make_item(), indent=1),
        '[{"hora": 8,}]',
    ]
    payloads += [
        None,
        "",
        "{}",
        "3",
        '{"estaciones": null}',
        '{"estaciones": "all"}',
        '[{"estac',
    ]
    start = datetime(2025, 5, 5, 23)
    requests = [
        make_batch_request(i, payload, start + timedelta(hours=i))
        for i, payload in enumerate(payloads)
    ]
    return requests + requests[::5]


def tables() -> dict[str, list[dict]]:
    """Return each table's rows in random order, keyed by table name."""
    rng = random.Random(7)
    workbook = make_workbook(
        {
            "Station_Entries": make_entries_sheet(
                [sheet_row(1, 502), sheet_row(2, 503, 0.0)]
            )
        }
    )
    chained_members = [(i, nlc) for i in range(10, 30) for nlc in (2000 + i, 2001 + i)]
    members = [
        (1, 502),
        (1, 502),
        (1, 503),
        (2, 503),
        (2, 1000),
        (2, 42),
        (3, 505),
        (4, None),
    ]
    rows_by_table = {
        "station_entries": _make_sheet_rows(rng),
        **_make_definition_tables(),
        "entry_revisions": [
            *[make_revision(1, 5, 502, _make_day_counts(rng, 7))] * 2,
            make_revision(2, 4, 502, 9.0),
            make_revision(3, 5, 503, 1.0, network_id=2),
            make_revision(4, 5, 503, 8.0, network_id=2),
            make_revision(5, 6, 1000, 0.0),
            make_revision(6, 2, 1000, 3.0),
            make_revision(7, 1, 777),
            make_revision(8, 1, None),
            make_revision(9, 1, 504, survey_year=2019),
            make_revision(10, 1, 508, day_type="SAT", total=None),
            make_revision(11, 1, 508, 0.0, day_type="SAT", survey_year=2023),
            make_revision(12, 1, 778, 0.0),
        ],
        "interchanges": [
            dict(complex_id=c, nlc=n)
            for c, n in [*members, (None, 507), *chained_members]
        ],
        "hub_names": [
            {"hub_name": name}
            for name in (
                "Waterside East",
                "Waterside East",
                "Alder Gate ML",
                "stop x",
                " ",
                "%",
            )
        ],
        "file_manifest": [
            dict(
                file_name="midweek.xlsx",
                survey_year=2024,
                day_type="TWT",
                is_required=True,
            ),
            dict(
                file_name="stations.xlsx",
                survey_year=2024,
                day_type=None,
                is_required=False,
            ),
        ],
        "landing_files": [
            make_landing_file("n1/2024/midweek.xlsx", workbook),
            make_landing_file("n2/2024/midweek.xlsx", b"x" * 100_000),
            make_landing_file("n2/2024/stations.xlsx", b"x" * 99_999),
            make_landing_file("n3/2024/old/midweek.xlsx", workbook),
            make_landing_file("n3/2024/MIDWEEK.XLSX", workbook),
            make_landing_file("loose.xlsx", b""),
        ],
        "api_requests": _make_requests(rng),
        "request_bodies": _make_batch_requests(rng),
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}
