"""Tests that training and scoring avoid redundant work and parallelize across the cluster."""

import pickle
import sys
import threading
import tracemalloc
from functools import partial
from itertools import repeat
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, spark_partition_id

from stationload.demand.inputs import Inputs
from stationload.functions.literals import constant_table
from stationload.model import (
    attribution,
    blocks,
    boosting,
    encoding,
    forecasts,
    intervals,
    splits,
)
from stationload.model.bundle import VALIDATION, ModelBundle
from stationload.plans import modelling
from stationload.session import clone_session
from stationload.tasks import cells as in_tasks
from tests.builders import sheet_row, write_tables
from tests.compare import collect_sorted
from tests.plans import executed_plans
from tests.test_blocks import random_cells


@pytest.fixture(scope="module")
def folder(tmp_path_factory) -> str:
    """Write a weekday and a Sunday in both years for 12 stations, with 90 observed slots a day."""
    sheets = [(year, day) for year in (2023, 2024) for day in ("TWT", "SUN")]
    rows = []
    for row_id, (year, day) in enumerate(sheets * 12):
        slots = [None] * 6 + [float(slot * (1 + row_id)) for slot in range(90)]
        rows.append(
            sheet_row(row_id, row_id // 4, slots, survey_year=year, day_type=day)
        )
    return write_tables(tmp_path_factory.mktemp("costs"), station_entries=rows)


@pytest.fixture(scope="module")
def source(spark, folder) -> Inputs:
    return Inputs(clone_session(spark, {modelling.MAX_TREES_CONF_KEY: "2"}), folder)


@pytest.fixture(scope="module")
def bundle(source) -> ModelBundle:
    return modelling.train_bundle(source, VALIDATION)


def test_joined_stations_are_scored_across_multiple_partitions(source, bundle):
    keys_df = source.spark.range(12).toDF("nlc").hint("merge")
    outputs_df = bundle.outputs(bundle.stations.join(keys_df, "nlc", "left"))
    rows = outputs_df.select(spark_partition_id(), F.size("outputs")).collect()
    assert [size for _, size in rows] == [240] * 12
    assert len({partition_id for partition_id, _ in rows}) > 3


def test_residuals_score_only_times_that_match_slots(source, bundle, monkeypatch):
    with monkeypatch.context() as patch:
        patch.setattr(bundle, "log_output", log_output := Mock(wraps=bundle.log_output))
        scored_df = forecasts.model_residuals(source.lines, source.stations, bundle)
    # On the three weekday day types, both peak windows end partway through an hour.
    assert log_output.call_args.args[0].count() == 12 * (5 * 24 + 3 * 2)
    segments_df = forecasts.split_into_segments(
        source.lines.where("survey_year = 2024"), bundle.stations
    )
    expected_df = forecasts.explode_observed_slots(bundle.predict(segments_df))
    key_columns = ("row_id", "slot")
    assert collect_sorted(scored_df, *key_columns, "predicted") == collect_sorted(
        expected_df, *key_columns, "predicted"
    )


def test_fold_effects_avoid_interpreted_higher_order_functions(spark, configure):
    configure("spark.sql.ui.explainMode", "formatted")
    rows = [(7, "MON", 8, 17.0, 4), (9, "MON", 8, 16.5, 4), (9, "SUN", 8, None, 4)]
    schema = "nlc bigint, day_type string, hour int, above double, n_slots bigint"
    with executed_plans(spark) as plans:
        effects_df = encoding.compute_station_effects(
            constant_table(spark, rows, schema), with_folds=True
        )
        effects_by_key = {(row.nlc, row.fold): row for row in effects_df.collect()}
    assert plans and not any("lambdafunction" in plan for plan in plans)
    assert (
        len(effects_by_key) == 11
        and (7, 3) not in effects_by_key
        and effects_by_key[7, 0].daytime_effect == 17 / 4.25
    )
    hourly_effects = effects_by_key[9, encoding.ALL_FOLDS].hourly_effects
    assert hourly_effects == ([2] * 8 + [4] + [2] * 15) * 2


def test_variance_shares_avoid_decimal_arithmetic(spark, configure):
    configure("spark.sql.ui.explainMode", "formatted")
    df = spark.range(4000).selectExpr("id DIV 4 AS a", "nullif(id % 4, 0) AS b")
    inputs = expr("array(a % 2 + 2 * int(nvl(b, 0) > 1))")
    with executed_plans(spark) as plans:
        shares = attribution.variance_shares(df, inputs, {"x": ("a", "b")}, lit(3))
    assert shares == {"x": {"a": 0.2, "b": 0.8}}
    assert plans and not any("decimal" in plan for plan in plans)


def test_intervals_predict_each_cell_once_and_explode_slots_once(
    source, bundle, monkeypatch
):
    monkeypatch.setattr(
        bundle, "log_output", log_output := Mock(wraps=bundle.log_output)
    )
    with executed_plans(source.spark) as plans:
        intervals_pdf = intervals.prediction_intervals(source.lines, bundle).toPandas()
    assert sum("posexplode" in plan for plan in plans) == 1
    predicted_keys = collect_sorted(log_output.call_args.args[0], *encoding.CELL_KEY)
    assert len(predicted_keys) == len(set(predicted_keys))
    slots_pdf = (
        forecasts.observed_slots(source.lines)
        .select(*encoding.CELL_KEY, "passengers")
        .toPandas()
    )
    slots_pdf = slots_pdf.merge(intervals_pdf).eval("inside = p10 <= passengers <= p90")
    expected = slots_pdf.groupby(list(encoding.CELL_KEY)).inside.agg(["size", "sum"])
    actual = intervals_pdf.sort_values(list(encoding.CELL_KEY))[["n", "n_inside"]]
    assert (
        len(slots_pdf) == 48 * 90 and actual.values.tolist() == expected.values.tolist()
    )


@pytest.fixture
def trees_wait_for_shares(monkeypatch):
    shares_started = threading.Event()
    original_shares = attribution.variance_shares
    original_grow = boosting.Booster.grow

    def wait_then_grow(booster):
        assert shares_started.wait(timeout=30)
        original_grow(booster)

    monkeypatch.setattr(
        attribution,
        "variance_shares",
        lambda *args: shares_started.set() or original_shares(*args),
    )
    monkeypatch.setattr(boosting.Booster, "grow", wait_then_grow)


def test_train_bundle_computes_variance_shares_during_boosting(
    source, bundle, trees_wait_for_shares
):
    assert (
        modelling.train_bundle(source, VALIDATION).importances() == bundle.importances()
    )


def test_training_job_computes_variance_shares_during_boosting(
    source, folder, trees_wait_for_shares
):
    metrics_df = modelling.train_demand_model(source.spark, folder)
    assert metrics_df.where("stratum = 'global'").first().n == 24 * 90


def test_binning_does_not_copy_target_matrix():
    rng = np.random.default_rng(0)
    targets = rng.integers(1, 9, (32, 5000)) / np.where(
        rng.random((32, 5000)) < 0.2, np.nan, 4
    )
    sample_mask = ~np.isnan(targets) & (rng.random((32, 5000)) < 0.85)
    codes = np.arange(5000) % 9
    block = {"values": [np.arange(9.0)], "codes": [codes], "targets": targets}
    block |= {
        "estimate": np.ones(5000),
        "is_holdout": codes < 0,
        "draws": [np.packbits(sample_mask, 1)],
    }
    thresholds = np.array([-1, 2, 2.5, 6.5, 20])
    tracemalloc.start()
    try:
        (bins,), _, labels, (error, _) = in_tasks.bin_sampled_cells(block, [thresholds])
        assert tracemalloc.get_traced_memory()[1] < targets.nbytes / 2
    finally:
        tracemalloc.stop()
    assert bins.tolist() == thresholds.searchsorted(codes).tolist()
    assert labels == pytest.approx(
        targets.mean(0, where=sample_mask) - 1, abs=in_tasks.RESIDUAL_STEP
    )
    assert error * in_tasks.ERROR_STEP == np.nansum((targets - 1) ** 2)


def test_empty_bins_are_not_sent_to_driver(spark, monkeypatch):
    cells = [
        (np.array([[i, 7]]), np.array([1, 2]), np.array([0.5, 0]), []) for i in range(3)
    ]
    root = splits.build_leaves(np.zeros((4, 1)))
    thresholds = [np.arange(9999.0)]
    build_histograms = partial(
        in_tasks.histograms, tree=root, nodes=[0], thresholds=thresholds
    )
    (expected,), cells_rdd = build_histograms(cells), spark.sparkContext.parallelize(
        cells, 4
    )
    assert (
        len(pickle.dumps(list(in_tasks.filled_bins([expected])))) < expected.nbytes / 20
    )
    for max_direct_tasks in (4, 3):
        monkeypatch.setattr(blocks, "_MAX_DIRECT_TASKS", max_direct_tasks)
        assert np.array_equal(
            blocks.sum_histograms(cells_rdd, build_histograms), expected
        )


def test_growing_a_tree_does_not_repickle_task_code(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_ROW_CELLS", 0)
    booster = boosting.Booster(
        random_cells(spark, 600), 0.0, boosting.TreeSettings(max_depth=2)
    )
    # A lock cannot be pickled, so serializing the task code again would fail.
    monkeypatch.setattr(in_tasks, "_reached", threading.Lock())
    booster.grow()
    assert booster.finish(1).model.totalNumNodes == 7


def count_executed_lines(func) -> tuple:
    """Call `func` and return its result and the number of lines it executed in `splits`."""
    events, previous_trace = [], sys.gettrace()

    def trace(frame, event, _):
        events.append(event)
        return trace if frame.f_code.co_filename == splits.__file__ else None

    sys.settrace(trace)
    try:
        return func(), events.count("line")
    finally:
        sys.settrace(previous_trace)


def test_node_splitting_is_vectorized_per_level():
    values = np.arange(512)
    thresholds = [np.arange(511) + 0.5]
    cells = [(values[None], np.ones(512, int), values / 4, [])]

    def build_histograms(tree, nodes):
        return next(in_tasks.histograms(cells, tree, nodes, thresholds))

    grow = partial(splits.grow_tree, build_histograms, thresholds, repeat([0]), 9, 1)
    tree, n_lines = count_executed_lines(grow)
    assert sorted(tree["prediction"][tree["input"] < 0]) == list(values / 4)
    assert n_lines < len(tree)


def test_bin_thresholds_does_not_loop_over_values():
    compute_thresholds = partial(
        splits.bin_thresholds, np.arange(1.0, 10_001), np.ones(10_000), 10_000, 10
    )
    thresholds, n_lines = count_executed_lines(compute_thresholds)
    assert (
        thresholds.tolist() == [1000 * n + 0.5 for n in range(1, 10)] and n_lines < 200
    )
