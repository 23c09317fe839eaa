"""Tests for training, saved bundles and evaluation, using holdout data and brute-force checks."""

from dataclasses import replace
from functools import partial
from itertools import product
from pathlib import Path
from queue import SimpleQueue

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, expr

from stationload.demand.inputs import Inputs
from stationload.demand.sheets import observed_slots, filter_by_year
from stationload.demand.stored import open_fact
from stationload.jobs import prepare, train
from stationload.jobs.report import diagnose_model
from stationload.model import boosting, encoding, features, forecasts, training
from stationload.model.boosting import Booster
from stationload.model.bundle import PRODUCTION, VALIDATION, load_bundle
from stationload.model.intervals import QUANTILE_LEVELS, prediction_intervals
from stationload.model.sequence import NetworkDataset
from stationload.operators.concurrency import run_concurrently
from stationload.plans.common_sql import with_view_definitions
from stationload.sources import store
from stationload.tasks import recurrent
from tests.builders import sheet_row, write_tables
from tests.compare import assert_same_rows, collect_sorted, run_sql
from tests.plans import executed_plans

# Use a high learning rate so that a few trees give a usable model.
FAST_TRAINING_PARAMS = training.Parameters(max_trees=4, learning_rate=0.7)


@pytest.fixture(scope="module")
def inputs(spark, sample_dir):
    return Inputs(spark, sample_dir)


@pytest.fixture(scope="module")
def run(spark, inputs, tmp_path_factory):
    """Train on the sample tables and return the run's output folder."""
    folder = str(tmp_path_factory.mktemp("training"))
    prepare.prepare_fact(inputs, f"{folder}/fact", with_report=False)
    train.train_models(spark, f"{folder}/fact", folder, FAST_TRAINING_PARAMS)
    return folder


@pytest.fixture(scope="module")
def validation(inputs):
    return training.validate(
        training.build_validation_set(
            inputs.lines, inputs.stations, FAST_TRAINING_PARAMS
        ),
        FAST_TRAINING_PARAMS,
    )


@pytest.fixture(scope="module")
def residuals(spark, inputs, run):
    bundle = load_bundle(spark, f"{run}/{VALIDATION}", VALIDATION)
    scored_df = forecasts.model_residuals(inputs.lines, inputs.stations, bundle)
    return scored_df.select("row_id", "slot", *forecasts.RESIDUAL_COLUMNS).toArrow()


def test_report_matches_saved_model_on_test_year(spark, run, residuals, daytime_bar):
    report = train.read_report(spark, run)
    scored_pdf = residuals.to_pandas()
    daytime_pdf = scored_pdf[scored_pdf.slot >= "0500"]
    assert np.isfinite(scored_pdf.predicted).all() and (scored_pdf.predicted >= 0).all()
    assert (report["n_test"], report["diurno_n"]) == (len(scored_pdf), len(daytime_pdf))
    assert report["diurno_mae"] == pytest.approx(daytime_pdf.abs_residual.mean())
    unexplained_fraction = (daytime_pdf.residual**2).mean() / daytime_pdf.actual.var(
        ddof=0
    )
    assert report["diurno_r2"] == pytest.approx(1 - unexplained_fraction)
    assert report["diurno_mae"] < daytime_bar
    assert report["parameters"]["max_trees"] == report["production_trees"] == 4
    assert len(report["top_features"]) == 10


def test_predictions_are_independent_of_partitioning_and_test_labels(inputs, residuals):
    doubled_slots = expr("if(survey_year = 2024, transform(slots, x -> 2 * x), slots)")
    lines_df = inputs.lines.withColumn("slots", doubled_slots).repartition(5)
    data = training.build_validation_set(
        lines_df, inputs.stations, FAST_TRAINING_PARAMS
    )
    bundle = training.validate(data, FAST_TRAINING_PARAMS).bundle()
    columns = ["row_id", "slot", "predicted"]
    rescored_df = forecasts.model_residuals(lines_df, inputs.stations, bundle)
    assert_same_rows(rescored_df.select(columns), residuals.select(columns))


def test_learning_curve_reports_slot_level_rmse(inputs, validation):
    curve = training.learning_curve(validation.bundle()).toPandas()
    assert (
        list(curve.iteration) == [0, 1, 2, 3] and curve.fit_rmse.is_monotonic_decreasing
    )
    assert list(curve.iteration[curve.is_best]) == [curve.holdout_rmse.idxmin()]

    bundle = validation.bundle()
    best_iteration = validation.best_iteration
    metric_exprs = ("count(*)", "sqrt(avg(pow(log1p(passengers) - prediction, 2)))")
    slots_df = observed_slots(filter_by_year(inputs.lines, 2023))
    is_holdout = features.sample_holdout(inputs.lines).chosen
    holdout_df = bundle.log_output(
        slots_df.where(is_holdout).join(bundle.stations, "nlc")
    )
    train_df = validation.data.cells.where("NOT is_holdout").select(
        *encoding.CELL_KEY, "inputs"
    )
    train_df = slots_df.where(~is_holdout).join(
        train_df.distinct(), list(encoding.CELL_KEY)
    )
    train_df = bundle.trees.with_output(train_df, col("inputs"))
    assert [
        tuple(df.selectExpr(*metric_exprs).first()) for df in (train_df, holdout_df)
    ] == [
        (curve.n_fit[best_iteration], pytest.approx(curve.fit_rmse[best_iteration])),
        (
            curve.n_holdout[best_iteration],
            pytest.approx(curve.holdout_rmse[best_iteration]),
        ),
    ]


def test_early_stopping_respects_patience():
    assert training.early_stop([3, 2, 2, 2.5, 1], patience=2) == (1, 3)
    assert training.early_stop([3, 2, 2.5, 1, 4], patience=2) == (3, None)


def test_production_tree_count():
    assert [training.Parameters().production_trees(n) for n in (10, 305, 799)] == [
        50,
        335,
        800,
    ]


def test_training_stops_early_on_noise_and_truncated_model_can_be_saved(
    spark, tmp_path
):
    rng = np.random.default_rng(0)
    rows = [
        sheet_row(i, i, list(rng.uniform(0, 99, 96)), survey_year=2023)
        for i in range(8)
    ]
    source = Inputs(spark, write_tables(tmp_path, station_entries=rows))
    parameters = training.Parameters(patience=2, max_depth=4, min_production_trees=3)
    data = training.build_validation_set(source.lines, source.stations, parameters)
    result = training.validate(data, parameters)
    assert training.learning_curve(result.bundle()).count() == result.best_iteration + 3

    result.bundle().save(str(tmp_path / "bundle"))
    loaded = load_bundle(spark, str(tmp_path / "bundle"), VALIDATION)
    assert loaded.trees.n_trees == result.best_iteration + 1
    assert (
        loaded.predict(
            forecasts.expand_station_times(loaded.stations, ["SUN"], [8])
        ).count()
        == 8
    )
    importances = loaded.importances()
    assert sum(importances.values()) == pytest.approx(1)
    assert importances["day_type"] == importances["latitude"] == 0
    production = training.fit_production(source.lines, source.stations, parameters)
    assert production.trees.n_trees == parameters.production_trees(
        result.best_iteration
    )


def test_production_fit_overlaps_validation_and_builds_identical_trees(
    spark, tmp_path, monkeypatch
):
    rows = [sheet_row(i, 100 + i, 2.0**i, survey_year=2023) for i in range(8)]
    source = Inputs(spark, write_tables(tmp_path, station_entries=rows))
    parameters = training.Parameters(max_depth=2, min_production_trees=1)
    fit = partial(training.fit_production, source.lines, source.stations, parameters)
    original_grow = Booster.grow
    started_trees = SimpleQueue()

    def spy_grow(booster):
        started_trees.put(len(booster.trees))
        original_grow(booster)

    def validate_and_wait_for_production(listener):
        listener(training.Progress(3, is_final=False))
        assert [started_trees.get(timeout=120) for _ in range(3)] == [0, 1, 2]
        return 5

    monkeypatch.setattr(Booster, "grow", spy_grow)
    overlapped = fit(validate_and_wait_for_production)
    sequential = fit(lambda listener: 5)
    assert overlapped.trees.n_trees == 5 and get_tree_structure(
        overlapped
    ) == get_tree_structure(sequential)
    with pytest.raises(ZeroDivisionError):
        fit(lambda listener: 1 // 0)


def get_tree_structure(bundle) -> list[str]:
    return bundle.trees.model.toDebugString.splitlines()[1:]


def test_interrupted_training_resumes_and_builds_identical_models(
    spark, run, tmp_path, monkeypatch
):
    run_training = partial(train.train_models, spark, f"{run}/fact", str(tmp_path))
    original_grow, started_trees, interrupt_at = Booster.grow, [], 3

    def grow_or_interrupt(booster):
        if len(booster.trees) == interrupt_at:
            raise InterruptedError
        started_trees.append(len(booster.trees))
        original_grow(booster)

    monkeypatch.setattr(Booster, "grow", grow_or_interrupt)
    with pytest.raises(InterruptedError):
        run_training(replace(FAST_TRAINING_PARAMS, trees_per_run=2))
    started_trees, interrupt_at = [], None
    run_training(replace(FAST_TRAINING_PARAMS, trees_per_run=2))
    assert sorted(started_trees) == [2, 2, 3, 3]
    for version in (VALIDATION, PRODUCTION):
        resumed, uninterrupted = (
            load_bundle(spark, f"{folder}/{version}", version)
            for folder in (tmp_path, run)
        )
        assert get_tree_structure(resumed) == get_tree_structure(uninterrupted)
        assert (
            len(
                store.latest(
                    spark, f"{tmp_path}/{train.PROGRESS}/{version}"
                ).superseded()
            )
            == 2
        )


def test_station_is_top_feature_when_only_station_volume_varies(spark, tmp_path):
    rows = [sheet_row(i, 100 + i, 2.0**i, survey_year=2023) for i in range(8)]
    source = Inputs(spark, write_tables(tmp_path, station_entries=rows))
    data = training.build_validation_set(
        source.lines, source.stations, FAST_TRAINING_PARAMS
    )
    (top_feature, importance), *_ = (
        training.validate(data, FAST_TRAINING_PARAMS).bundle().importances().items()
    )
    assert top_feature == "nlc" and importance > 0.95


def test_slot_rows_are_scored_in_jvm_without_shuffle(spark, run, residuals):
    fact = open_fact(spark, f"{run}/fact")
    bundle = load_bundle(spark, f"{run}/{VALIDATION}", VALIDATION)
    with executed_plans(spark) as plans:
        scored_df = forecasts.model_residuals(fact.slots(), fact.stations(), bundle)
        assert_same_rows(scored_df.select(residuals.column_names), residuals)
    assert not any("Python" in plan or "InArrow" in plan for plan in plans)
    assert "Exchange hashpartitioning" not in plans[-1]


def test_training_on_empty_input_raises(spark, empty_dir):
    empty_source = Inputs(spark, empty_dir)
    with pytest.raises(ValueError, match="no slots"):
        training.build_validation_set(
            empty_source.lines, empty_source.stations, FAST_TRAINING_PARAMS
        )


def test_tuning_matches_default_fit(validation):
    trials = training.tune(
        validation.data, FAST_TRAINING_PARAMS, list(product((6, 8), (0.3, 0.7)))
    ).toPandas()
    trials = trials.set_index(["max_depth", "learning_rate"])
    assert trials.holdout_rmse[8, 0.7] == pytest.approx(min(validation.holdout_errors))
    assert len(trials) == 4 and list(trials.index[trials.is_best]) == [
        trials.holdout_rmse.idxmin()
    ]


def test_tuning_packs_cells_once_for_all_candidates(spark, tmp_path, monkeypatch):
    rows = [sheet_row(i, 100 + i, 2.0**i, survey_year=2023) for i in range(8)]
    source = Inputs(spark, write_tables(tmp_path, station_entries=rows))
    data = training.build_validation_set(
        source.lines, source.stations, FAST_TRAINING_PARAMS
    )
    df_class = type(data.cells)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    pack_calls = []
    map_in_arrow = df_class.mapInArrow
    cached_before = set(get_cached_rdds())
    monkeypatch.setattr(boosting, "MAX_ROW_CELLS", 0)
    monkeypatch.setattr(
        df_class,
        "mapInArrow",
        lambda *args: pack_calls.append(1) or map_in_arrow(*args),
    )
    trials = training.tune(data, FAST_TRAINING_PARAMS, [(1, 0.3), (2, 0.7)])
    assert len(pack_calls) == 1 and set(get_cached_rdds()) <= cached_before
    for depth, rate, rmse in collect_sorted(
        trials, "max_depth", "learning_rate", "holdout_rmse"
    ):
        standalone = training.validate(
            data, replace(FAST_TRAINING_PARAMS, max_depth=depth, learning_rate=rate)
        )
        assert rmse == min(standalone.holdout_errors)


def test_diagnostics_match_scored_rows(spark, inputs, run, residuals, sample_dir):
    slices = {
        "all": "'all'",
        "hour": "hour::TEXT",
        "day_type": "day_type",
        "station": "unique_name",
        "hub_peak": "if(is_peak AND unique_name IN (FROM hub_names), unique_name, NULL)",
    }
    sql = " UNION ALL ".join(
        f"""SELECT '{name}' AS slice, label, count(*) AS n, avg(actual) AS mean_actual,
                   avg(predicted) AS mean_predicted, avg(residual) AS bias,
                   avg(abs_residual) AS mae,
                   avg(abs_residual / actual) FILTER (actual > 5) AS mape,
                   count(*) FILTER (actual > 5) AS mape_n,
                   row_number() OVER (ORDER BY mae DESC, label) AS mae_rank
            FROM (SELECT *, {label} AS label FROM scored JOIN v_fact USING (row_id, slot))
            WHERE label IS NOT NULL AND actual = passengers GROUP BY label"""
        for name, label in slices.items()
    )
    hubs_df = inputs.read("hub_names")
    stored = diagnose_model(
        spark, f"{run}/fact", f"{run}/{VALIDATION}", hubs_df, f"{run}/diagnosis"
    )
    slices = stored.read()
    assert_same_rows(
        slices, run_sql(with_view_definitions(sql), sample_dir, scored=residuals)
    )

    worst_stations_df = stored.read("worst_stations").where("ranking = 'mae'")
    assert_same_rows(
        worst_stations_df.selectExpr("unique_name AS label", "n", "mae"),
        slices.where("slice = 'station' AND mae_rank <= 20").select(
            "label", "n", "mae"
        ),
    )
    assert_same_rows(
        stored.read("hub_peak_bias").selectExpr("hub_name AS label", "n", "bias"),
        slices.where("slice = 'hub_peak'").select("label", "n", "bias"),
    )
    counts, _ = np.histogram(residuals["residual"], bins=120)
    assert collect_sorted(stored.read("histogram"), "bin", "n") == list(
        enumerate(counts)
    )
    assert stored.read("sample").count() == min(20_000, residuals.num_rows)


@pytest.mark.parametrize("tables", ["sample_dir", "odd_dir"])
def test_intervals_are_ordered_calibrated_and_sharp(spark, request, tables):
    source = Inputs(spark, request.getfixturevalue(tables))
    point_model = training.fit_production(
        source.lines, source.stations, FAST_TRAINING_PARAMS, lambda listener: 3
    )
    intervals_pdf = prediction_intervals(source.lines, point_model).toPandas()
    sql = "SELECT nlc, day_type, hour, is_peak, passengers FROM v_demand WHERE passengers NOTNULL"
    slots_pdf = (
        run_sql(with_view_definitions(sql), source.folder)
        .to_pandas()
        .merge(intervals_pdf, how="left")
    )
    assert (
        (0 <= slots_pdf.p10)
        & (slots_pdf.p10 <= slots_pdf.p50)
        & (slots_pdf.p50 <= slots_pdf.p90)
    ).all()
    assert intervals_pdf.n.sum() == len(slots_pdf)
    assert (
        intervals_pdf.n_inside.sum()
        == slots_pdf.passengers.between(slots_pdf.p10, slots_pdf.p90).sum()
    )
    daytime_pdf = slots_pdf[slots_pdf.hour >= 5]
    for name, q in QUANTILE_LEVELS.items():
        assert (daytime_pdf.passengers < daytime_pdf[name]).mean() <= q + 0.03
        assert (daytime_pdf.passengers <= daytime_pdf[name]).mean() >= q - 0.03
    baseline = daytime_pdf.groupby(["day_type", "hour"]).passengers.transform("mean")
    assert (daytime_pdf.passengers - daytime_pdf.p50).abs().mean() < 0.6 * (
        daytime_pdf.passengers - baseline
    ).abs().mean()


def test_rnn_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    weights, direction = rng.normal(size=(2, recurrent.N_INPUTS + 3, 4))
    inputs = rng.normal(size=(6, 2, recurrent.N_INPUTS))
    targets = rng.normal(size=(6, 2))
    targets[2, 1] = np.nan

    def loss(step):
        outputs, _ = recurrent.forward(weights + step * direction, inputs)
        return np.nansum(np.abs(np.expm1(outputs) - np.expm1(targets)))

    directional_derivative = (
        recurrent.compute_gradient(weights, inputs, targets) * direction
    ).sum()
    assert directional_derivative == pytest.approx(
        (loss(1e-6) - loss(-1e-6)) / 2e-6, rel=1e-5
    )


def test_rnn_step_uses_one_forward_pass_for_gradient_and_error(monkeypatch):
    day = dict.fromkeys(("slots", "hourly", "daytime"), [1.0, 2.0, 3.0])
    batch = pa.RecordBatch.from_pylist(
        [day | {"day_code": 0, "is_working_day": 1, "held_out": [1]}]
    )
    forward_calls = []
    original_forward = recurrent.forward
    monkeypatch.setattr(
        recurrent,
        "forward",
        lambda *args: forward_calls.append(1) or original_forward(*args),
    )
    (partial_sums,) = recurrent.assess(
        [batch], np.zeros((recurrent.N_INPUTS + 1, 2)), np.zeros((1, 3))
    )
    *gradient, error = partial_sums["share"].to_pylist()
    assert len(forward_calls) == 1 and error == pytest.approx(2) and gradient[3] == -4


def compute_error_metrics(dataset: NetworkDataset, weights: np.ndarray):
    msle_expr = "avg(pow(log1p(actual) - log1p(predicted), 2)) AS loss"
    daytime_mae_expr = "avg(abs_residual) FILTER (WHERE NOT is_night) AS mae"
    return (
        dataset.residuals(weights)
        .selectExpr("count(predicted) n", msle_expr, daytime_mae_expr)
        .first()
    )


def test_rnn_outperforms_lookup_baseline(inputs, validation, residuals, daytime_bar):
    dataset = NetworkDataset(
        inputs.lines, validation.data.stations, FAST_TRAINING_PARAMS
    )
    untrained = compute_error_metrics(dataset, dataset.untrained)
    trained = compute_error_metrics(dataset, dataset.train())
    assert trained.n == residuals.num_rows
    assert trained.loss < untrained.loss and trained.mae < untrained.mae < daytime_bar


def test_rnn_is_independent_of_partitioning(spark, inputs, validation):
    def train_and_evaluate(n_partitions: int):
        dataset = NetworkDataset(
            inputs.lines.repartition(n_partitions),
            validation.data.stations,
            FAST_TRAINING_PARAMS,
        )
        weights = dataset.train(patience=10, min_gain=0.5)
        assert not np.array_equal(weights, dataset.untrained)
        return tuple(compute_error_metrics(dataset, weights))

    metrics_1, metrics_4, metrics_32 = run_concurrently(
        spark, *(partial(train_and_evaluate, n) for n in (1, 4, 32))
    )
    assert metrics_4 == pytest.approx(
        metrics_1, rel=1e-9
    ) and metrics_32 == pytest.approx(metrics_1, rel=1e-9)


def test_rnn_training_runs_no_queries_and_leaves_no_cached_rdds(spark, tmp_path):
    rows = [sheet_row(i, 100 + i, 2.0**i, survey_year=2023) for i in range(8)]
    lines_df = Inputs(spark, write_tables(tmp_path, station_entries=rows)).lines
    slots_df = observed_slots(lines_df)
    effects_df = encoding.compute_station_effects(
        encoding.aggregate_demand_cells(slots_df, encoding.usual_demand(slots_df))
    )
    dataset = NetworkDataset(lines_df, effects_df, FAST_TRAINING_PARAMS)
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    with executed_plans(spark) as plans:
        weights = dataset.train(patience=3, min_gain=0.9)
        # This should be the only query captured.
        spark.range(1).collect()
    assert (
        np.isfinite(weights).all()
        and len(plans) == 1
        and set(get_cached_rdds()) <= cached_before
    )
