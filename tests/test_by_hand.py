"""Query tests with hand-computed results: ties, nulls, midnight, weights and outlier fences."""

import json
from datetime import datetime
from math import expm1

import pytest

from stationload.plans import backtest, crowding, exploration, preparation, raw_sheets
from tests.builders import make_batch_request, make_request, sheet_row, write_tables
from tests.compare import collect_sorted


def day(fill_value: float | None = None, **overrides: list) -> list:
    """Build 96 slots of `fill_value`, with each `at<index>` list overwriting them from that index.

    Slots are indexed from 05:00, so 12 is 08:00, 28 is noon and 76 is midnight.
    """
    slots = [fill_value] * 96
    for start, values in overrides.items():
        slots[int(start[2:]) : int(start[2:]) + len(values)] = values
    return slots


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a query against tables containing only the given rows."""
    return lambda query, **rows: query(
        spark, write_tables(tmp_path_factory.mktemp("hand"), **rows)
    )


def test_demand_recovery_weights_monday_and_midweek_one_to_three(run):
    def make_row(row_id, nlc, year, day_type, entries):
        return sheet_row(
            row_id, nlc, day(at0=[entries]), survey_year=year, day_type=day_type
        )

    rows = [
        *(
            make_row(1, 7, 2019, "MTT", 0),
            make_row(2, 7, 2019, "MTT", 200),
            make_row(3, 7, 2019, "MTT", 999),
        ),
        *(
            make_row(4, 7, 2023, "MON", 40),
            make_row(5, 7, 2023, "TWT", 120),
            make_row(6, 7, 2024, "TWT", 180),
        ),
        *(
            make_row(7, 7, 2019, "SAT", 50),
            make_row(8, 7, 2024, "SAT", 60),
            make_row(9, 8, 2024, "SAT", 1),
        ),
    ]
    assert collect_sorted(run(raw_sheets.demand_recovery, station_entries=rows)) == [
        (7, "MTT", 200, 100, None, 0.5, None),
        (7, "SAT", 50, None, 60, None, 1.2),
    ]


def test_profiles_by_day_type_keep_first_row_per_exact_name(run):
    rows = [
        sheet_row(2, 7, 9.0, day_type="MON"),
        sheet_row(1, 7, day(1.0, at76=[None]), day_type="MON"),
        sheet_row(3, 7, 0.0, day_type="SUN"),
        sheet_row(4, 7, 4.0, station_name="STOP 7"),
        sheet_row(5, 7, 5.0, survey_year=2023),
        sheet_row(6, None, 6.0),
    ]
    profiles_df = run(raw_sheets.profiles_by_day_type, station_entries=rows)
    assert collect_sorted(
        profiles_df.filter("slot_index IN (75, 76)").drop("network_id")
    ) == [
        ("STOP 7", 75, "2345-0000", None, 4, None, None, None),
        ("STOP 7", 76, "0000-0015", None, 4, None, None, None),
        ("Stop 7", 75, "2345-0000", 1, None, None, None, 0),
        ("Stop 7", 76, "0000-0015", None, None, None, None, 0),
    ]


def test_profiles_by_year_compare_midweek_days_and_split_renamed_station(run):
    rows = [
        sheet_row(1, 7, 17.0, survey_year=2017, day_type="MTT"),
        sheet_row(2, 7, 19.0, survey_year=2019, day_type="FRI"),
        sheet_row(3, 7, 23.0, survey_year=2023),
        sheet_row(4, 7, 24.0, station_name="New"),
    ]
    profiles_df = run(raw_sheets.profiles_by_year, station_entries=rows)
    assert collect_sorted(
        profiles_df.filter("slot_index = 95").drop("network_id", "slot_index")
    ) == [
        ("New", "0445-0500", None, None, None, 24),
        ("Stop 7", "0445-0500", 17, None, 23, None),
    ]


def test_hub_profiles_are_deduplicated_and_use_station_name_from_sheet(run):
    profiles_df = run(
        raw_sheets.hub_daily_profiles,
        station_entries=[
            sheet_row(2, 7, 2.0),
            sheet_row(1, 7, day(at0=[1])),
            sheet_row(3, 8),
        ],
        station_master=[{"row_id": 1, "nlc": 7, "unique_name": "Hub"}],
        hub_names=[{"hub_name": name} for name in ("Hub", "Hub", "Stop 8")],
    )
    assert collect_sorted(profiles_df.filter("slot_index < 2")) == [
        (1, 2024, "TWT", "Stop 7", 0, "0500-0515", 1),
        (1, 2024, "TWT", "Stop 7", 1, "0515-0530", None),
    ]


def test_wait_advice_wraps_around_and_skips_closed_slots(run):
    slots = day(at0=[2], at12=[0, 0], at75=[9, 0, 3, None, 3, 1], at95=[8])
    times = {1: (23, 50), 2: (4, 45), 3: (8, 0)}
    requests = [
        make_request(i, "7", "now", requested_at=datetime(2025, 5, 6, *time))
        for i, time in times.items()
    ]
    rows = [sheet_row(1, 7, slots)]
    advice_df = run(
        crowding.travel_now_or_wait, station_entries=rows, api_requests=requests
    )
    assert collect_sorted(advice_df) == [
        (1, 7, "TWT", "2345-0000", 9, 30, 3),
        (2, 7, "TWT", "0445-0500", 8, 15, 2),
        (3, 7, "TWT", "0800-0815", 0, None, None),
    ]


# The quartiles are 100, 200 and 300 for station 1, and 2, 3 and 4 for station 2. The global
# quartiles are 3.5, 52 and 150.
HIGH_AND_LOW_DEMAND_ROWS = [
    sheet_row(1, 1, day(at12=[300] * 4, at28=[100] * 4)),
    sheet_row(2, 2, day(at12=[2] * 4, at28=[4] * 4, at76=[3])),
]


def test_least_crowded_choice_uses_relative_crowding_and_breaks_ties_by_position(run):
    def make_choice_request(body_id, *options):
        return make_batch_request(
            body_id,
            json.dumps([{"estacion": nlc, "hora": hour} for nlc, hour in options]),
        )

    bodies = [
        make_choice_request(1, ("2", 12), ("1", 12), ("1", 12)),
        make_choice_request(2, ("1", 99), ("1", 12), ("1", 15), ("2", 8)),
        make_choice_request(3, ("3", 8)),
    ]
    choices_df = run(
        crowding.least_crowded_choice,
        station_entries=HIGH_AND_LOW_DEMAND_ROWS,
        request_bodies=bodies,
    )
    assert collect_sorted(choices_df) == [
        (1, 3, 1, 1, "TWT", 12, 100, "Bajo"),
        (2, 2, 3, 2, "TWT", 8, 2, "Bajo"),
    ]


def test_interchange_sums_member_demand_and_takes_highest_level(run):
    members = [{"complex_id": 5, "nlc": nlc} for nlc in (1, 2, 2, 404, None)]
    result_df = run(
        crowding.interchange_crowding,
        station_entries=HIGH_AND_LOW_DEMAND_ROWS,
        interchanges=members,
    )
    assert collect_sorted(result_df) == [
        (5, "TWT", 0, 3, 1, 3, "Medio"),
        (5, "TWT", 8, 3, 2, 302, "Alto"),
        (5, "TWT", 12, 3, 2, 104, "Alto"),
    ]


def test_global_quartiles_only_reflect_station_size(run):
    assert collect_sorted(
        run(crowding.global_vs_station_levels, station_entries=HIGH_AND_LOW_DEMAND_ROWS)
    ) == [
        ("Alto", "Bajo", 1, 1),
        ("Bajo", "Bajo", 1, 1),
        ("Bajo", "Medio", 1, 1),
        ("Medio", "Alto", 1, 1),
        ("Saturado", "Alto", 1, 1),
    ]


def test_whiskers_end_at_most_extreme_values_within_iqr_fences(run):
    log_values = [0, 1.5, 4, 4.5, 5, 5.5, 6, 8.5, 9.5]
    rows = [
        sheet_row(1, 7, day(at0=[expm1(value) for value in log_values])),
        sheet_row(2, 7, day(0.0, at0=[expm1(1)]), day_type="SUN"),
    ]
    assert collect_sorted(run(exploration.demand_box_stats, station_entries=rows)) == [
        ("SUN", 96, 0, 0, 0, 0, 0, 0, 1),
        pytest.approx(("TWT", 9, 4, 5, 6, 1.5, 8.5, 1, 1)),
    ]


def test_join_audit_distinguishes_unmatched_from_unnamed_stations(run):
    names = [(1, ""), (1, "again"), (2, None)]
    audit_df = run(
        preparation.metadata_join_audit,
        station_entries=[sheet_row(i, nlc) for i, nlc in enumerate([1, 2, 3, 3, None])],
        station_master=[
            dict(row_id=i, nlc=nlc, unique_name=name)
            for i, (nlc, name) in enumerate(names)
        ],
        station_lines=[{"row_id": 1, "nlc": 1}, {"row_id": 2, "nlc": 2}],
        station_modes=[{"row_id": 1, "nlc": 1}, {"row_id": 2, "nlc": 1}],
    )
    assert collect_sorted(audit_df) == [(1, 384, 384, 3, 1, 192, 288, 288)]


def test_coverage_gaps_list_missing_sheets_in_calendar_order(run):
    days = ("SUN", "SAT", "FRI", "TWT", "MON")
    sheets = [(nlc, year, d) for nlc in (1, 2) for year in (2023, 2024) for d in days]
    sheets += [(2, 2023, "FRI"), *((3, 2024, d) for d in days[1:])]
    rows = [
        sheet_row(i, n, survey_year=y, day_type=d) for i, (n, y, d) in enumerate(sheets)
    ]
    assert collect_sorted(
        run(exploration.station_coverage_gaps, station_entries=rows)
    ) == [
        (2, 10, "", 1, False),
        (3, 4, "2023 MON, 2023 TWT, 2023 FRI, 2023 SAT, 2023 SUN, 2024 SUN", 0, True),
    ]


def test_bias_is_actual_minus_prior_year_and_null_for_missing_days(run):
    rows = [
        sheet_row(1, 7, day(at12=[10, None, 20]), survey_year=2023),
        sheet_row(2, 7, day(at12=[12, 21], at76=[3])),
    ]
    assert collect_sorted(
        run(backtest.baseline_bias_by_time, station_entries=rows)
    ) == [
        *(
            ("day_type", name, 0, None, None, None)
            for name in ("FRI", "MON", "SAT", "SUN")
        ),
        ("day_type", "TWT", 3, 4, 2, 12),
        ("hour", "0", 1, 3, 3, 3),
        ("hour", "8", 2, 4.5, 1.5, 16.5),
    ]


RAW_SHEET_ROWS = [
    sheet_row(1, 1, day(1.0, at0=[0, 0]), total=100.0),
    sheet_row(2, 1, day(0.0, at0=[0.001, None])),
    sheet_row(3, 2, day(at5=[0]), total=3.0),
    sheet_row(4, None, 0.0, total=None, station_name=None),
]


def test_sheet_audit_counts_null_as_empty_but_not_zero(run):
    assert collect_sorted(
        run(raw_sheets.audit_raw_sheets, station_entries=RAW_SHEET_ROWS)
    ) == [(1, 2024, "TWT", 4, 2, 3, 2, 2, 48, 48, 2, 94, 6, 3)]


def test_unmeasured_stations_excludes_rows_with_small_nonzero_value(run):
    unmeasured_df = run(raw_sheets.unmeasured_stations, station_entries=RAW_SHEET_ROWS)
    assert collect_sorted(unmeasured_df, "row_id", "total_is_positive") == [
        (3, True),
        (4, False),
    ]


def test_zero_slot_quartiles_are_interpolated(run):
    assert collect_sorted(
        run(raw_sheets.zero_slots_per_station, station_entries=RAW_SHEET_ROWS)
    ) == [
        (1, 2024, "TWT", 1, 2, 25, 48, 71),
        (2, 2024, "TWT", 1, 94, 25, 48, 71),
    ]


def test_zero_count_ties_are_ranked_in_service_day_order(run):
    rows = [*RAW_SHEET_ROWS, sheet_row(5, 3, day(1.0, at76=[0]))]
    ranked_df = run(raw_sheets.zero_stations_per_slot, station_entries=rows)
    assert collect_sorted(
        ranked_df.filter("rank IN (1, 2, 11, 96)"), "rank", "slot", "n_zero", "band"
    ) == [
        (1, "0000-0015", 2, "most"),
        (2, "0500-0515", 1, "most"),
        (11, "0715-0730", 1, None),
        (96, "0445-0500", 1, "fewest"),
    ]


def test_null_count_ties_are_ranked_in_schema_order(run):
    ranked_df = run(
        raw_sheets.sheet_null_profile, station_entries=RAW_SHEET_ROWS
    ).filter("rank <= 4")
    assert collect_sorted(
        ranked_df, "rank", "column_name", "n_null", "n_rows", "rows_with_null"
    ) == [
        (1, "q0515_0530", 2, 4, 3),
        (2, "nlc", 1, 4, 3),
        (3, "station_name", 1, 4, 3),
        (4, "total", 1, 4, 3),
    ]
