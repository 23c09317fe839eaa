"""Tests for column expressions against hand-computed expected values."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col

from stationload.domain import SLOT_LABELS
from stationload.functions import clock, estimates, levels, text
from stationload.functions.literals import constant_table

x = col


def assert_expression_results(spark, schema, expression, cases):
    """Check `expression` against `cases`, each a tuple of inputs followed by the expected value."""
    input_df = constant_table(spark, [case[:-1] for case in cases], schema)
    assert [tuple(row) for row in input_df.select("*", expression).collect()] == cases


def test_slots_start_at_5am(spark):
    cases = [(0, "0500-0515"), (75, "2345-0000"), (76, "0000-0015"), (95, "0445-0500")]
    assert_expression_results(spark, "i int", clock.slot_label(x("i")), cases)
    label_cases = [(label, index) for index, label in enumerate(SLOT_LABELS)]
    assert_expression_results(
        spark, "s string", clock.slot_index(*clock.parse_slot(x("s"))), label_cases
    )
    round_trip = clock.slot_index(clock.slot_hour(x("i")), clock.slot_minute(x("i")))
    assert_expression_results(spark, "i int", round_trip, [(i, i) for i in range(96)])


def test_peak_windows_include_start_and_exclude_end(spark):
    times = [(6, 45, False), (7, 0, True), (9, 29, True), (9, 30, False), (17, 0, True)]
    times += [
        (19, 15, True),
        (19, 30, False),
        (6, 75, True),
        (7, -5, False),
        (8, 2**31 - 1, False),
    ]
    cases = [("MON", *time) for time in times] + [
        ("FRI", 8, 0, True),
        ("SAT", 8, 0, False),
    ]
    assert_expression_results(
        spark, "d string, h int, m int", clock.is_peak(x("d"), x("h"), x("m")), cases
    )


def test_night_ends_at_5am(spark):
    assert_expression_results(
        spark,
        "h int",
        clock.is_night(x("h")),
        [(0, True), (4, True), (5, False), (23, False)],
    )


def test_weekend_runs_from_midnight_to_midnight(spark):
    cases = [("FRI", 23, False), ("FRI", 0, True), ("SAT", 5, True), ("SAT", 4, True)]
    cases += [("SUN", 23, True), ("SUN", 0, False), ("TWT", 2, False)]
    assert_expression_results(
        spark, "d string, h int", clock.is_weekend(x("d"), x("h")), cases
    )


def test_day_name_parsing_and_normalization(spark):
    strict_cases = [
        ("jueves", "TWT"),
        ("SUN", "SUN"),
        ("mon", None),
        (" lunes", None),
        (None, None),
    ]
    assert_expression_results(
        spark, "d string", clock.parse_day_strict(x("d")), strict_cases
    )
    normalize_cases = [
        (" Jueves\t", "TWT"),
        ("mon", "MON"),
        ("sábado", "SÁBADO"),
        (" x ", " X "),
    ]
    assert_expression_results(
        spark, "d string", clock.normalize_day(x("d")), normalize_cases
    )


def test_local_times_ignore_session_time_zone(spark):
    days = ["MON", "TWT", "TWT", "TWT", "FRI", "SAT", "SUN"]
    week_cases = [(datetime(2025, 5, 5 + i, 0, 10), day) for i, day in enumerate(days)]
    assert_expression_results(
        spark, "t timestamp_ntz", clock.day_type_of(x("t")), week_cases
    )
    dst_gap_cases = [(datetime(2025, 3, 9, 2, 59), datetime(2025, 3, 9, 2))]
    assert_expression_results(
        spark, "t timestamp_ntz", clock.hour_start(x("t")), dst_gap_cases
    )


def test_to_integer_accepts_only_ascii_integers(spark):
    cases = [
        ("0" * 40 + "502", 502),
        ("+7", 7),
        ("-1", -1),
        ("9" * 30, None),
        ("8.0", None),
    ]
    cases += [("8\n", None), ("٣", None), ("1e1", None), ("", None)]
    assert_expression_results(spark, "t string", text.to_integer(x("t")), cases)


def test_display_name_skips_null_and_empty_but_does_not_trim(spark):
    cases = [
        ("A", "B", 1, "A"),
        ("", "B", 1, "B"),
        (None, "", 1, "1"),
        (" ", "B", 1, " "),
    ]
    assert_expression_results(
        spark,
        "unique_name string, station_name string, nlc bigint",
        text.display_name(),
        cases,
    )


def test_quartile_thresholds_are_inclusive_and_fallback_thresholds_exclusive(spark):
    quartile_cases = [
        (10, "Bajo"),
        (10.04, "Medio"),
        (20, "Medio"),
        (30, "Alto"),
        (30.01, "Saturado"),
    ]
    fallback_cases = [
        (4.99, "Bajo"),
        (5, "Medio"),
        (20, "Alto"),
        (80, "Saturado"),
        (None, None),
    ]
    cases = [(10, 20, 30, *case) for case in quartile_cases]
    cases += [
        (threshold, threshold, threshold, *case)
        for threshold in (0, None)
        for case in fallback_cases
    ]
    schema = "p25 double, p50 double, p75 double, n double"
    assert_expression_results(spark, schema, levels.crowding_level(x("n")), cases)
    no_fallback_cases = [
        (0, 0, 0, 0, "Bajo"),
        (0, 0, 0, 0.1, "Saturado"),
        (None, None, None, 1, "Desconocido"),
    ]
    assert_expression_results(
        spark, schema, levels.quartile_level(x("n")), no_fallback_cases
    )


def test_estimates(spark):
    inverse_cases = [
        (-0.5, 0.0),
        (0.0, 0.0),
        (None, None),
        (math.log(3), pytest.approx(2)),
    ]
    assert_expression_results(
        spark, "v double", estimates.inverse_target(x("v")), inverse_cases
    )
    assert_expression_results(
        spark,
        "v double",
        estimates.estimate(x("v")),
        [(0.25, 0.2), (0.75, 0.8), (7.26, 7.3)],
    )
    assert_expression_results(
        spark, "v double", estimates.score(x("v")), [(9000.0, 1.5), (100.0, 0.02)]
    )
