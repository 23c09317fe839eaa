"""Tests for boosting updates, row sampling and resuming from saved runs, on small cell tables."""

from dataclasses import replace
from math import comb
from pathlib import Path
from urllib.parse import urlsplit

import numpy as np
import pytest
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql.functions import col, expr

from stationload.functions.literals import constant_table
from stationload.model.boosting import Booster, TreeSettings, sample_columns
from stationload.operators.lineage import materialize
from stationload.sources.scratch import get_app_scratch_dir
from tests.compare import collect_sorted

CELLS_SCHEMA = (
    "ticket bigint, inputs array<float>, targets array<double>, is_holdout boolean"
)
SHALLOW_TREE_SETTINGS = TreeSettings(max_depth=2)


@pytest.fixture(scope="module")
def cells(spark):
    rng, rows = np.random.default_rng(0), []
    for ticket, (x, y) in enumerate(rng.integers(0, 9, (600, 2)).tolist()):
        targets = rng.normal(x * (y > 3), size=1 + ticket % 4)
        rows.append((ticket, [x, y, 1], targets.tolist(), ticket % 7 == 0))
    return materialize(constant_table(spark, rows, CELLS_SCHEMA).coalesce(2))


def grow_trees(booster: Booster, n_trees: int) -> Booster:
    while len(booster.trees) < n_trees:
        booster.grow()
    return booster


def collect_predictions(booster: Booster, cells) -> list[float]:
    scored_df = booster.finish(len(booster.trees)).with_output(cells, col("inputs"))
    return [
        prediction
        for _, prediction in collect_sorted(scored_df, "ticket", "prediction")
    ]


def test_learning_rate_applies_to_every_tree_including_the_first(spark):
    rows = [(i, [i % 2], [4.0 * (i % 2)] * 4, False) for i in range(20)]
    cells = constant_table(spark, rows, CELLS_SCHEMA)
    expected_shift = 2 * (1 - 0.92**3)
    predictions = collect_predictions(
        grow_trees(Booster(cells, 2.0, SHALLOW_TREE_SETTINGS), 3), cells
    )
    assert predictions == pytest.approx(
        [2 - expected_shift, 2 + expected_shift] * 10, abs=1e-6
    )


def test_slots_are_sampled_independently_and_resampled_per_tree(spark):
    constant_exprs = (
        "array(1D, 2D, 4D, 8D) AS targets",
        "0D AS estimate",
        "false AS is_holdout",
    )
    cells = spark.range(40_000).selectExpr("id AS ticket", *constant_exprs)
    sampling_cols = sample_columns(0.85, 5)
    slot_mask = expr("int(rint(nvl(label * weight, 0)))")
    resampled_df = (
        cells.withColumns(sampling_cols)
        .withColumn("before", slot_mask)
        .withColumns(sampling_cols)
    )
    rows = resampled_df.select("before", slot_mask.alias("now"), "weight").toPandas()
    assert (np.bitwise_count(rows.now) == rows.weight).all()
    binomial_pmf = [comb(4, k) * 0.85**k * 0.15 ** (4 - k) for k in range(5)]
    assert np.bincount(rows.weight) / len(rows) == pytest.approx(binomial_pmf, abs=0.01)
    assert np.bitwise_count(rows.before & rows.now).mean() == pytest.approx(
        4 * 0.85**2, abs=0.02
    )


def test_each_tree_is_applied_once_and_tracked_errors_match_model(
    spark, cells, monkeypatch
):
    applied_trees = []
    original_transform = DecisionTreeRegressionModel.transform

    def spy_transform(tree, df):
        applied_trees.append(tree)
        return original_transform(tree, df)

    monkeypatch.setattr(DecisionTreeRegressionModel, "transform", spy_transform)
    checkpoint_dir = Path(urlsplit(get_app_scratch_dir(spark)).path)
    existing_paths = set(checkpoint_dir.iterdir())
    booster = grow_trees(Booster(cells, 2.0, SHALLOW_TREE_SETTINGS), 4)
    assert (
        applied_trees == booster.trees
        and len(set(checkpoint_dir.iterdir()) - existing_paths) == 1
    )

    rows = (
        cells.toPandas()
        .assign(predicted=collect_predictions(booster, cells))
        .explode("targets")
    )
    sse_by_split = ((rows.targets - rows.predicted) ** 2).groupby(rows.is_holdout).sum()
    assert booster.iterations[-1][:2] == pytest.approx(
        (sse_by_split[False], sse_by_split[True])
    )
    gains = np.sum([iteration.gains for iteration in booster.iterations], axis=0)
    initial_sse = ((rows.targets[~rows.is_holdout] - 2) ** 2).sum()
    assert (
        gains.sum() == pytest.approx(initial_sse - sse_by_split[False])
        and gains[2] == 0
    )


def test_resumed_booster_matches_uninterrupted_training(cells, tmp_path):
    def make_booster(cells=cells, settings=SHALLOW_TREE_SETTINGS) -> Booster:
        return Booster(cells, 2.0, settings, str(tmp_path), trees_per_run=2)

    uninterrupted = grow_trees(Booster(cells, 2.0, SHALLOW_TREE_SETTINGS), 6)
    grow_trees(make_booster(), 5)
    resumed = make_booster()
    assert resumed.iterations == uninterrupted.iterations[:4]
    assert grow_trees(resumed, 6).iterations == uninterrupted.iterations
    assert collect_predictions(resumed, cells) == collect_predictions(
        uninterrupted, cells
    )
    assert not make_booster(cells=cells.where("ticket != 1")).trees
    assert not make_booster(settings=replace(SHALLOW_TREE_SETTINGS, seed=1)).trees


def test_tree_with_empty_sample_leaves_predictions_unchanged(spark):
    cells = constant_table(spark, [(1, [0], [5.0], False)], CELLS_SCHEMA)
    assert collect_predictions(
        grow_trees(Booster(cells, 2.0, TreeSettings(row_sampling=0)), 1), cells
    ) == [2]
