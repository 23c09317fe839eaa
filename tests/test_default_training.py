"""Tests for the training defaults: early stopping on the holdout sets the production tree count."""

import pytest

from stationload.demand.inputs import Inputs
from stationload.model.bundle import PRODUCTION, load_bundle
from stationload.plans import backtest, modelling
from tests.compare import run_sql


@pytest.fixture(scope="module")
def by_day(spark, sample_dir):
    return (
        modelling.train_demand_model(spark, sample_dir)
        .where("stratum = 'diurno'")
        .first()
    )


@pytest.fixture(scope="module")
def curve(spark, sample_dir, by_day):
    return modelling.boosting_learning_curve(spark, sample_dir).toPandas()


def test_training_stops_forty_iterations_after_best_iteration(curve, by_day):
    assert list(curve.iteration[curve.is_best]) == [by_day.best_iteration]
    assert curve.holdout_rmse.idxmin() == by_day.best_iteration
    assert list(curve.iteration) == list(range(by_day.best_iteration + 41))


def test_rmse_drops_substantially_after_first_tree(curve):
    # A late tree may add slightly more error on unsampled slots than it removes on sampled ones.
    assert (
        curve.fit_rmse[::10].is_monotonic_decreasing
        and curve.fit_rmse.diff().max() < 1e-3
    )
    assert curve.fit_rmse[1] / curve.fit_rmse[0] == pytest.approx(0.92, abs=0.01)
    assert curve.holdout_rmse.min() < 0.3 * curve.holdout_rmse[0]


def test_production_model_has_ten_percent_more_trees_and_at_least_fifty(
    spark, sample_dir, by_day
):
    path = modelling.ensure_saved_bundle(Inputs(spark, sample_dir), PRODUCTION)
    n_trees = load_bundle(spark, path, PRODUCTION).trees.n_trees
    assert (
        n_trees == by_day.production_trees == max(50, int(1.1 * by_day.best_iteration))
    )


def test_model_mae_is_under_half_of_all_station_mean_baseline(by_day, daytime_bar):
    assert by_day.mae < daytime_bar / 2


def test_model_mae_does_not_exceed_prior_year_baseline(by_day, sample_dir):
    baseline_metrics = (
        run_sql(backtest.BASELINE_METRICS_SQL, sample_dir)
        .to_pandas()
        .set_index("stratum")
    )
    assert by_day.mae <= baseline_metrics.mae["diurno"]
