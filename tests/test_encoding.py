"""Tests for station effects against hand-computed values, and for input-to-feature attribution."""

from itertools import combinations, product
from math import factorial, log

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import array, col, lit

from stationload.demand.inputs import Inputs
from stationload.domain import DAY_TYPES
from stationload.functions.literals import constant_table
from stationload.model import attribution, encoding, training
from stationload.plans import modelling
from stationload.session import clone_session
from tests.builders import sheet_row, write_tables
from tests.compare import collect_sorted
from tests.plans import executed_plans

EFFECT_COLUMNS = ("daytime_effect", "hourly_effect", "day_type_effect")


def approx_effect(value: float):
    return pytest.approx(value, abs=2 * encoding.EFFECT_STEP)


@pytest.fixture(scope="module")
def lone_station(tmp_path_factory) -> str:
    """Write tables for one station whose demand varies by day and hour, with two rows per sheet."""
    rng, rows = np.random.default_rng(0), []
    for row_id, day in enumerate(DAY_TYPES * 2):
        slots = (1 + row_id % 5) * np.arange(96) * rng.uniform(0.5, 1.5, 96)
        rows.append(sheet_row(row_id, 7, list(slots), survey_year=2023, day_type=day))
    return write_tables(tmp_path_factory.mktemp("lone"), station_entries=rows)


def test_station_effects_are_zero_for_single_station(spark, lone_station):
    assert (
        collect_sorted(modelling.station_effects(spark, lone_station), *EFFECT_COLUMNS)
        == [(0, 0, 0)] * 120
    )


def test_station_features_have_zero_importance_for_single_station(spark, lone_station):
    session = clone_session(spark, {modelling.MAX_TREES_CONF_KEY: "6"})
    importance_df = modelling.feature_importance(session, lone_station)
    shares = dict(collect_sorted(importance_df, "feature", "importance"))
    varying_features = {"hour", "day_type", "is_peak", "is_night"}
    assert {
        share for feature, share in shares.items() if feature not in varying_features
    } == {0}
    assert shares["hour"] > shares["day_type"] > 0.1 and sum(
        shares.values()
    ) == pytest.approx(1)
    attribution_by_feature = modelling.input_attribution(session, lone_station).groupBy(
        "feature"
    )
    assert dict(attribution_by_feature.sum("importance").collect()) == pytest.approx(
        shares
    )


def test_sparse_hour_effect_shrinks_toward_daytime_effect(spark, tmp_path):
    # At 08:00 one slot is observed, at 09:00 all four, and at 10:00 none.
    slots = [3.0] * 12 + [99.0, None, None, None] + [99.0] * 4 + [None] * 4 + [3.0] * 72
    tables_dir = write_tables(
        tmp_path, station_entries=[sheet_row(1, 7, slots), sheet_row(2, 8, 1.0)]
    )
    effects_df = modelling.station_effects(spark, tables_dir).where(
        "nlc = 7 AND day_type = 'TWT'"
    )
    hourly_effects = dict(collect_sorted(effects_df, "hour", "hourly_effect"))
    base_residual = log(4 / 2) / 2
    spike_residual = log(100 / 2) / 2
    daytime_effect = (64 * base_residual + 5 * spike_residual) / 69.25
    assert (
        hourly_effects[10]
        == effects_df.first().daytime_effect
        == approx_effect(daytime_effect)
    )
    assert hourly_effects[8] == approx_effect(
        (spike_residual + daytime_effect / 4) / 1.25
    )
    assert hourly_effects[9] == approx_effect(
        (4 * spike_residual + daytime_effect / 4) / 4.25
    )
    assert daytime_effect < hourly_effects[8] < hourly_effects[9] < spike_residual


def get_feature_by_day_type(
    spark, tables_dir, entries: list[tuple], input_name: str
) -> dict[str, float]:
    """Return the named training input for station 7 at 08:00, keyed by day type."""
    rows = [
        sheet_row(i, nlc, slots, day_type=day)
        for i, (nlc, day, slots) in enumerate(entries)
    ]
    tables = Inputs(spark, write_tables(tables_dir, station_entries=rows))
    cells_df = training.TrainingSet(tables.lines, tables.stations).cells.where(
        "nlc = 7 AND hour = 8"
    )
    input_col = col("inputs")[list(encoding.INPUT_SOURCES).index(input_name)]
    return dict(cells_df.select("day_type", input_col).collect())


def test_hourly_effect_has_no_target_leakage(spark, tmp_path):
    entries = [(7, "TWT", [1.0] * 12 + [999.0] * 4 + [1.0] * 80), (7, "MON", 1.0)]
    entries += product(range(10, 20), ("MON", "TWT"), [1.0])
    effects = get_feature_by_day_type(spark, tmp_path, entries, "hourly_effect")
    assert effects == {
        "TWT": 0,
        "MON": pytest.approx(log(500) * 10 / 11 * 4 / 4.25, rel=0.05),
    }


def test_day_type_effect_is_estimated_from_out_of_fold_hours(spark, tmp_path):
    slots_with_spike = [7.0] * 12 + [999.0] * 4 + [7.0] * 80
    entries = [(7, "SAT", slots_with_spike), (7, "SUN", 1.0), (7, "MON", 50.0)]
    entries += product([8], ("SAT", "SUN", "MON"), [1.0])
    # Centring on the two-station mean halves ln(8 / 2), and centring on the two-day mean halves it again.
    # The other folds cover 11 or 12 hours of both days. Monday has no other weekday to compare with.
    expected = {
        "SAT": approx_effect(log(2) / 2 * 44 / 48),
        "SUN": approx_effect(-log(2) / 2 * 48 / 52),
        "MON": 0,
    }
    assert (
        get_feature_by_day_type(spark, tmp_path, entries, "day_type_effect") == expected
    )


def reference_shapley_values(
    pdf: pd.DataFrame, features: tuple[str, ...]
) -> dict[str, float]:
    def explained_variance(subset: tuple[str, ...]) -> float:
        return (
            pdf.groupby(list(subset)).value.transform("mean").var(ddof=0)
            if subset
            else 0.0
        )

    def compute_share(feature: str) -> float:
        others = [other for other in features if other != feature]
        n = len(features)
        return sum(
            (explained_variance((*subset, feature)) - explained_variance(subset))
            * factorial(k)
            * factorial(n - 1 - k)
            for k in range(n)
            for subset in combinations(others, k)
        ) / (factorial(n) * explained_variance(features))

    return {feature: compute_share(feature) for feature in features}


def test_variance_shares_match_shapley_values_and_are_zero_for_constants(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        rng.integers(1, 5, (400, 4)), columns=["a", "b", "c", "n"]
    ).assign(same=1)
    pdf = pdf.assign(
        c=pdf.c // pdf.a, value=pdf.a * pdf.b + rng.integers(0, 8, 400) / 8
    )
    schema = "a int, b int, c int, n int, same int, value double"
    df = constant_table(spark, pdf.itertuples(index=False), schema)
    sources = {
        "x": ("a", "b", "c", "same"),
        "y": ("a", "b"),
        "flat": ("a", "b"),
        "a": ("a",),
    }
    inputs = array("value", "value", lit(2.0), "a")
    shares = attribution.variance_shares(df, inputs, sources, col("n"))

    weighted_pdf = pdf.loc[pdf.index.repeat(pdf.n)]
    assert shares["x"] == pytest.approx(
        reference_shapley_values(weighted_pdf, sources["x"])
    )
    assert shares["y"] == pytest.approx(
        reference_shapley_values(weighted_pdf, sources["y"])
    )
    assert (shares["x"]["same"], shares["flat"], shares["a"]) == (
        0,
        {"a": 0, "b": 0},
        {"a": 1},
    )


def test_variance_shares_plan_has_no_higher_order_functions(spark, configure):
    configure("spark.sql.ui.explainMode", "formatted")
    df = spark.range(60).selectExpr("id % 3 AS a", "id % 4 AS b")
    with executed_plans(spark) as plans:
        shares = attribution.variance_shares(df, array("a"), {"x": ("a", "b")}, lit(1))
    assert shares == {"x": {"a": 1, "b": 0}}
    assert plans and not any("lambdafunction" in plan for plan in plans)
