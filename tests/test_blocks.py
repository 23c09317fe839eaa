"""Tests comparing trees trained on packed blocks with MLlib trees trained on the same cells."""

import gc
import pickle
from dataclasses import replace
from pathlib import Path
from unittest.mock import Mock
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark import RDD
from pyspark.ml.regression import GBTRegressionModel, RandomForestRegressor

from stationload.model import blocks, boosting, splits
from stationload.model.boosting import Booster, TreeSettings
from stationload.sources.scratch import get_app_scratch_dir
from tests.test_boosting import grow_trees, collect_predictions

DEFAULT_TREE_SETTINGS = TreeSettings()


def random_cells(spark, n_cells: int, n_partitions: int = 3):
    """Generate cells with high-cardinality, low-cardinality and constant features.

    The targets are small enough that MLlib's sums are exact.
    """
    cardinalities = (9999, 150, 9, 2, 1, 24, 5, 500)
    feature_exprs = (
        f"float(pmod(xxhash64(id, {i}), {n}) - {n // 3})"
        for i, n in enumerate(cardinalities)
    )
    signal = "inputs[0] / 4e4 * int(inputs[2] > 1) + inputs[5] / 1e2"
    return (
        spark.range(n_cells, numPartitions=n_partitions)
        .selectExpr(
            "id AS ticket",
            f"array({', '.join(feature_exprs)}) AS inputs",
            "id % 7 = 6 AS is_holdout",
        )
        .selectExpr(
            "*",
            f"transform(sequence(0, ticket % 4), i -> {signal} + hash(ticket, i) / 4e10) targets",
        )
    )


def assert_same_training_history(actual: Booster, expected: Booster) -> None:
    for actual_step, expected_step in zip(
        actual.iterations, expected.iterations, strict=True
    ):
        assert actual_step[:2] == expected_step[
            :2
        ] and actual_step.gains == pytest.approx(expected_step.gains, rel=1e-9)


@pytest.mark.parametrize(
    ("n_cells", "settings"),
    [
        (1, DEFAULT_TREE_SETTINGS),
        (60, replace(DEFAULT_TREE_SETTINGS, row_sampling=0)),
        (
            600,
            replace(
                DEFAULT_TREE_SETTINGS,
                seed=-7,
                min_rows_per_leaf=1,
                feature_sampling=1,
                max_bins=300,
            ),
        ),
        (20_000, DEFAULT_TREE_SETTINGS),
        (50_000, DEFAULT_TREE_SETTINGS),
    ],
)
def test_block_training_matches_mllib(spark, monkeypatch, n_cells, settings):
    cells_df = random_cells(spark, n_cells)
    expected = grow_trees(Booster(cells_df, 0.0, settings), 2)
    monkeypatch.setattr(boosting, "MAX_ROW_CELLS", 0)
    monkeypatch.setattr(blocks.in_tasks, "_PIECE", 1000)
    actual = grow_trees(Booster(cells_df, 0.0, settings), 2)
    assert_same_training_history(actual, expected)
    assert collect_predictions(actual, cells_df) == collect_predictions(
        expected, cells_df
    )


def test_large_table_is_packed_once_and_checkpoints_are_cleaned_up(spark, monkeypatch):
    monkeypatch.setattr(
        RandomForestRegressor, "fit", lambda *_: pytest.fail("rows read anew")
    )
    monkeypatch.setattr(blocks, "_STEPS_PER_CHECKPOINT", 2)
    checkpoint_dir = Path(urlsplit(get_app_scratch_dir(spark)).path)
    initial_paths = set(checkpoint_dir.iterdir())
    booster = grow_trees(
        Booster(
            random_cells(spark, 260_000),
            0.0,
            replace(DEFAULT_TREE_SETTINGS, max_depth=3),
        ),
        5,
    )
    assert (
        np.diff([iteration.holdout_error for iteration in booster.iterations]) < 0
    ).all()
    assert len(set(checkpoint_dir.iterdir()) - initial_paths) == 1
    assert (
        booster.finish(4).n_trees == 4
        and set(checkpoint_dir.iterdir()) <= initial_paths
    )


def test_block_training_resumes_from_saved_mllib_and_block_runs(
    spark, monkeypatch, tmp_path
):
    cells_df = random_cells(spark, 600)
    settings = replace(DEFAULT_TREE_SETTINGS, max_depth=3)
    uninterrupted = grow_trees(Booster(cells_df, 0.0, settings), 5)
    grow_trees(Booster(cells_df, 0.0, settings, str(tmp_path), trees_per_run=2), 2)
    monkeypatch.setattr(boosting, "MAX_ROW_CELLS", 0)
    for n_saved in (2, 4):
        resumed = Booster(cells_df, 0.0, settings, str(tmp_path), trees_per_run=2)
        assert len(resumed.trees) == n_saved
        assert_same_training_history(grow_trees(resumed, 5), uninterrupted)
    assert collect_predictions(resumed, cells_df) == collect_predictions(
        uninterrupted, cells_df
    )


def test_block_training_runs_one_job_per_tree_level(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_ROW_CELLS", 0)
    booster = Booster(
        random_cells(spark, 600), 0.0, replace(DEFAULT_TREE_SETTINGS, max_depth=3)
    )
    sc = spark.sparkContext
    sc.setLocalProperty("spark.jobGroup.id", "two trees")
    try:
        grow_trees(booster, 2)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    assert len(sc.statusTracker().getJobIdsForGroup("two trees")) == 2 * 3


def test_trees_are_independent_of_slot_sampling_lookahead(spark, monkeypatch, tmp_path):
    cells_df = random_cells(spark, 30_000)
    settings = replace(DEFAULT_TREE_SETTINGS, max_depth=2)
    expected = grow_trees(
        Booster(cells_df, 0.0, settings, str(tmp_path), trees_per_run=3), 5
    )
    monkeypatch.setattr(boosting, "MAX_ROW_CELLS", 0)
    monkeypatch.setattr(blocks, "_TREES_PER_DRAW", 2)
    for checkpoint_dir in (None, str(tmp_path)):
        assert_same_training_history(
            grow_trees(Booster(cells_df, 0.0, settings, checkpoint_dir, 3), 5), expected
        )


def test_histograms_take_two_passes_per_low_cardinality_feature_group(monkeypatch):
    rng = np.random.default_rng(0)
    bin_counts = (300, 5, 1, 24, 100, 2)
    bins = np.array(
        [rng.integers(n_bins, size=999) for n_bins in bin_counts], np.uint16
    )
    weights = rng.integers(1, 5, 999, np.uint8)
    labels = rng.integers(-999, 999, 999) / 2**10
    thresholds = [np.arange(n_bins - 1.0) for n_bins in bin_counts]
    root = splits.build_leaves(np.zeros((4, 1)))
    with monkeypatch.context() as patch:
        patch.setattr(np, "add", add_spy := Mock(wraps=np.add))
        (histogram,) = blocks.in_tasks.histograms(
            [(bins, weights, labels, [])], root, [0], thresholds
        )
    assert add_spy.at.call_count == 2 * 3
    for power, sums in enumerate(
        (histogram[0], histogram[1], histogram[2] + histogram[3])
    ):
        expected = [
            np.bincount(feature_bins, weights * labels**power, n)
            for feature_bins, n in zip(bins, bin_counts)
        ]
        assert sums[:, 0].tolist() == np.concatenate(expected).tolist()


def test_saved_trees_are_written_once_and_loadable_by_mllib(
    spark, monkeypatch, tmp_path
):
    cells_df = random_cells(spark, 600)
    settings = replace(DEFAULT_TREE_SETTINGS, max_depth=3)
    with monkeypatch.context() as patch:
        patch.setattr(boosting, "MAX_ROW_CELLS", 0)
        patch.setattr(
            GBTRegressionModel, "load", lambda *_: pytest.fail("loaded to be saved")
        )
        original = grow_trees(
            Booster(cells_df, 0.0, settings, str(tmp_path), trees_per_run=2), 2
        )
    resumed = Booster(cells_df, 0.0, settings, str(tmp_path), trees_per_run=2)
    assert len(resumed.trees) == 2 and collect_predictions(
        resumed, cells_df
    ) == collect_predictions(original, cells_df)


def test_growing_a_tree_persists_far_fewer_bytes_than_the_input(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_ROW_CELLS", 0)
    booster = Booster(
        random_cells(spark, 20_000), 0.0, replace(DEFAULT_TREE_SETTINGS, max_depth=2)
    )
    persisted_rdds, persist = [], RDD.persist
    monkeypatch.setattr(
        RDD, "persist", lambda *args: persisted_rdds.append(args[0]) or persist(*args)
    )
    booster.grow()
    # A cell's four targets alone take 32 bytes.
    assert (
        0
        < sum(rdd.map(pickle.dumps).map(len).sum() for rdd in persisted_rdds)
        < 32 * 20_000
    )


def test_recomputing_evicted_blocks_and_states_yields_same_trees(spark, monkeypatch):
    monkeypatch.setattr(boosting, "MAX_ROW_CELLS", 0)
    monkeypatch.setattr(blocks, "_STEPS_PER_CHECKPOINT", 2)
    monkeypatch.setattr(blocks, "_TREES_PER_DRAW", 4)
    cells_df = random_cells(spark, 600)
    settings = replace(DEFAULT_TREE_SETTINGS, max_depth=2)
    expected, actual = (
        grow_trees(Booster(cells_df, 0.0, settings), n_trees) for n_trees in (5, 3)
    )
    for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    assert grow_trees(actual, 5).iterations == expected.iterations


@pytest.mark.parametrize("target", [16 - 2.0**-20, 16 + 2.0**-20, -700 - 2.0**-20])
def test_labels_retain_full_precision(target):
    block = {
        "values": [np.zeros(1)],
        "codes": [np.zeros(1, np.uint8)],
        "estimate": np.zeros(1),
    }
    block |= {"targets": np.full((3, 1), target), "is_holdout": np.zeros(1, bool)}
    block["draws"], thresholds = [np.packbits(np.ones((3, 1), bool), axis=1)], [
        np.zeros(0)
    ]
    binned = blocks.in_tasks.bin_sampled_cells(block, thresholds)
    root = splits.build_leaves(np.zeros((4, 1)))
    (histogram,) = blocks.in_tasks.histograms([binned], root, [0], thresholds)
    assert histogram[:2].ravel().tolist() == [3, 3 * target]


def test_scan_keeps_gc_tracked_object_count_low(spark):
    rdd = spark.sparkContext.parallelize(range(4), 4)
    assert (
        blocks.sum_over_blocks(
            rdd, lambda _: [np.array(len(gc.get_objects()) > 25_000, int)]
        )
        == 0
    )
