"""Demand model training: validation with early stopping, and the production refit on both years."""

import math
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, fields, replace
from functools import cached_property, partial
from queue import SimpleQueue
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    sequence,
    size,
    when,
    xxhash64,
)

from stationload import domain
from stationload.crowding.thresholds import daytime_quartiles
from stationload.demand.sheets import observed_slots, filter_by_year
from stationload.functions.literals import constant_table
from stationload.model import attribution, encoding
from stationload.model.blocks import SharedBlockCache
from stationload.model.boosting import Booster, Iteration, TreeSettings
from stationload.model.bundle import PRODUCTION, VALIDATION, ModelBundle
from stationload.model.features import STATION_FEATURES, sample_holdout
from stationload.model.forest import Forest
from stationload.operators.concurrency import run_concurrently
from stationload.operators.joins import Lookup
from stationload.operators.lineage import (
    materialize,
    materialize_all,
    materialize_with_metrics,
)
from stationload.sources import store

# Tuning candidates as (tree depth, learning rate).
PARAM_GRID = ((6, 0.08), (6, 0.16), (8, 0.08), (8, 0.16))

_CURVE_SCHEMA = """iteration int, n_fit bigint, n_holdout bigint,
    fit_rmse double, holdout_rmse double, is_best boolean"""
_TRIALS_SCHEMA = """max_depth int, learning_rate double, n_fit bigint, n_holdout bigint,
    best_iteration int, holdout_rmse double, is_best boolean"""


@dataclass(frozen=True)
class Parameters(TreeSettings):
    """Training hyperparameters. `max_trees` caps both the validation and production models.

    With checkpointing enabled, an interruption loses fewer than `trees_per_run` trees.
    """

    max_trees: int = 800
    patience: int = 40
    holdout_percent: int = 15
    min_production_trees: int = 50
    trees_per_run: int = 25

    def __post_init__(self):
        if min(self.max_trees, self.min_production_trees, self.trees_per_run) < 1:
            raise ValueError("A model and a run need at least one tree")

    def production_trees(self, best_iteration: int) -> int:
        """Return the best iteration plus 10%, clamped, since production trains on both years."""
        return min(
            max(best_iteration * 11 // 10, self.min_production_trees), self.max_trees
        )


class Progress(NamedTuple):
    """The best validation iteration so far (non-decreasing), and whether validation is done."""

    best_iteration: int
    is_final: bool


ProgressListener = Callable[[Progress], None]


class TrainingSet:
    """Encoded cells built from demand lines or slot rows, materialized for reuse across fits.

    Ordering and partitioning depend only on the data, so training is reproducible.
    """

    def __init__(
        self, lines: DataFrame, stations: DataFrame, is_holdout: Column | bool = False
    ):
        slots = observed_slots(lines)
        self.usual = encoding.usual_demand(slots.filter(~lit(is_holdout)))
        cells, counts = materialize_with_metrics(
            encoding.aggregate_demand_cells(slots, self.usual, is_holdout),
            n_cells=count("*"),
            n_fit=expr("sum(if(is_holdout, 0, n_slots))"),
            n_holdout=expr("sum(if(is_holdout, n_slots, 0))"),
        )
        self.n_fit = counts["n_fit"]
        self.n_holdout = counts["n_holdout"]
        if not self.n_fit:
            raise ValueError("There are no slots with passengers to learn from")

        effects = encoding.compute_station_effects(
            cells.filter("NOT is_holdout"), with_folds=True
        )
        stations, effects = materialize_all(stations, effects)
        overall_effects = effects.filter(col("fold") == encoding.ALL_FOLDS).drop("fold")
        self.stations = stations.join(overall_effects, "nlc", "left")

        fold_ids = explode(sequence(lit(0), lit(encoding.ALL_FOLDS))).alias("fold")
        station_folds = stations.select("nlc", *STATION_FEATURES, fold_ids)
        station_lookup = Lookup(station_folds.join(effects, ["nlc", "fold"], "left"))
        fold = when(col("is_holdout"), encoding.ALL_FOLDS).otherwise(
            encoding.fold_index()
        )
        row_hash = xxhash64(*encoding.CELL_KEY, "row_id", "is_holdout").alias("ticket")
        inputs = encoding.inputs(self.usual.by_time).alias("inputs")
        self.cells = materialize(
            station_lookup.join(cells.withColumn("fold", fold), ["nlc", "fold"])
            .select(*encoding.CELL_KEY, row_hash, inputs, "targets", "is_holdout")
            .repartition(_task_count(counts["n_cells"]), "ticket")
            .sortWithinPartitions("ticket")
        )
        self._packings_by_seed: dict[int, SharedBlockCache] = {}

    def booster(self, parameters: Parameters, path: str | None = None) -> Booster:
        """Create a booster initialized from the target mean, or from the trees saved at `path`."""
        settings = {
            field.name: getattr(parameters, field.name)
            for field in fields(TreeSettings)
        }
        base_score = self.usual.overall
        save_interval = parameters.trees_per_run
        cache = self._packings_by_seed.setdefault(parameters.seed, SharedBlockCache())
        return Booster(
            self.cells, base_score, TreeSettings(**settings), path, save_interval, cache
        )

    def errors(self, iterations: Sequence[Iteration], held_out: bool) -> list[float]:
        """Return slot-level RMSE per iteration, using the training set if the holdout is empty."""
        if held_out and self.n_holdout:
            return [
                math.sqrt(step.holdout_error / self.n_holdout) for step in iterations
            ]
        return [math.sqrt(step.fit_error / self.n_fit) for step in iterations]

    @cached_property
    def input_shares(self) -> attribution.Shares:
        """Each feature's share of each input's variance over the training slots."""
        cells = self.cells.filter("NOT is_holdout")
        inputs = col("inputs")
        return attribution.variance_shares(
            cells, inputs, encoding.INPUT_SOURCES, size("targets")
        )


def _task_count(n_cells: int) -> int:
    """Choose a partition count for many short jobs: up to 32 small tasks, then larger ones."""
    return max(2, min(math.ceil(n_cells / 20_000), 32), math.ceil(n_cells / 2_000_000))


def early_stop(errors: Sequence[float], patience: int) -> tuple[int, int | None]:
    """Return the best iteration and the early stopping iteration (None if not triggered)."""
    best = 0
    for iteration, error in enumerate(errors):
        if error < errors[best]:
            best = iteration
        elif iteration - best >= patience:
            return best, iteration
    return best, None


@dataclass(frozen=True)
class Validation:
    """A model fitted on the training year with early stopping on its holdout set."""

    data: TrainingSet
    parameters: Parameters
    trees: Forest
    iterations: list[Iteration]
    best_iteration: int

    @property
    def holdout_errors(self) -> list[float]:
        """The early stopping metric for each iteration until training stopped."""
        return self.data.errors(self.iterations, held_out=True)

    def bundle(self) -> ModelBundle:
        """Bundle the trees up to the best iteration for scoring the test year."""
        gains = zip(
            *(step.gains for step in self.iterations[: self.best_iteration + 1])
        )
        properties = {
            "model_version": VALIDATION,
            "trained_on_years": [domain.TRAIN_YEAR],
            "evaluated_on_year": domain.TEST_YEAR,
            "best_iteration": self.best_iteration,
            "parameters": asdict(self.parameters),
            "n_fit": self.data.n_fit,
            "n_holdout": self.data.n_holdout,
            "fit_errors": self.data.errors(self.iterations, held_out=False),
            "holdout_errors": self.holdout_errors,
            "input_gains": dict(zip(encoding.INPUT_SOURCES, map(sum, gains))),
            "input_shares": self.data.input_shares,
            "usual_demand": self.data.usual.by_time,
        }
        return ModelBundle(self.trees, self.data.stations, properties)


def learning_curve(bundle: ModelBundle) -> DataFrame:
    """Return a validation bundle's training and holdout RMSE for each iteration."""
    props = bundle.properties
    best = bundle.properties["best_iteration"]
    rows = (
        (iteration, props["n_fit"], props["n_holdout"], *errors, iteration == best)
        for iteration, errors in enumerate(
            zip(props["fit_errors"], props["holdout_errors"])
        )
    )
    return constant_table(bundle.stations.sparkSession, rows, _CURVE_SCHEMA)


def build_validation_set(
    lines: DataFrame, stations: DataFrame, parameters: Parameters
) -> TrainingSet:
    """Build the training year's train/holdout split without leaking test-year passenger counts."""
    holdout = sample_holdout(lines, parameters.holdout_percent, parameters.seed)
    return TrainingSet(
        filter_by_year(lines, domain.TRAIN_YEAR), stations, holdout.chosen
    )


def validate(
    data: TrainingSet,
    parameters: Parameters,
    listener: ProgressListener | None = None,
    progress_folder: str | None = None,
) -> Validation:
    """Train until holdout error has not improved for `patience` iterations, up to `max_trees`.

    `listener` receives a `Progress` after each tree. Set `progress_folder` to allow resuming.
    """
    booster = data.booster(
        parameters, progress_folder and f"{progress_folder}/{VALIDATION}"
    )
    while True:
        errors = data.errors(booster.iterations[: parameters.max_trees], held_out=True)
        best, last = early_stop(errors, parameters.patience)
        progress = Progress(
            best, last is not None or len(errors) == parameters.max_trees
        )
        if listener:
            listener(progress)
        if progress.is_final:
            history = booster.iterations[: len(errors) if last is None else last + 1]
            return Validation(data, parameters, booster.finish(best + 1), history, best)
        booster.grow()


def validate_for_bundle(
    data: TrainingSet,
    parameters: Parameters,
    listener: ProgressListener | None = None,
    progress_folder: str | None = None,
) -> Validation:
    """Run `validate` while concurrently computing the input variance shares for the bundle."""
    fit = partial(validate, data, parameters, listener, progress_folder)
    return run_concurrently(data.cells.sparkSession, fit, lambda: data.input_shares)[0]


def fit_production(
    lines: DataFrame,
    stations: DataFrame,
    parameters: Parameters,
    best_iteration: Callable[[ProgressListener], int] | None = None,
    progress_folder: str | None = None,
) -> ModelBundle:
    """Refit on both years without early stopping, and add the stations' daytime quartiles.

    `best_iteration` returns the validation result. The default runs a new validation fit, or
    returns 0 if the holdout is empty. The production model trains concurrently, up to the tree
    count implied by the progress reported to the listener. With `progress_folder`, an interrupted
    refit resumes from its last checkpoint.
    """
    updates = SimpleQueue()

    def find_best_iteration(listener: ProgressListener) -> int:
        holdout = sample_holdout(lines, parameters.holdout_percent, parameters.seed)
        if not holdout.size:
            return 0
        data = TrainingSet(
            filter_by_year(lines, domain.TRAIN_YEAR), stations, holdout.chosen
        )
        return validate(data, parameters, listener, progress_folder).best_iteration

    def run_validation() -> None:
        try:
            updates.put(
                Progress(
                    (best_iteration or find_best_iteration)(updates.put), is_final=True
                )
            )
        except BaseException as exc:
            updates.put(exc)
            raise

    def train_production() -> tuple[TrainingSet, Forest]:
        quartiles = daytime_quartiles(lines).drop("n")
        data = TrainingSet(lines, stations.join(quartiles, "nlc", "left"))
        booster = data.booster(
            parameters, progress_folder and f"{progress_folder}/{PRODUCTION}"
        )
        update = Progress(best_iteration=0, is_final=False)
        while isinstance(update, Progress):
            n_trees = parameters.production_trees(update.best_iteration)
            while len(booster.trees) < n_trees:
                booster.grow()
            if update.is_final:
                return data, booster.finish(n_trees)
            update = updates.get()
        raise update

    _, (data, trees) = run_concurrently(
        lines.sparkSession, run_validation, train_production
    )
    properties = {
        "model_version": PRODUCTION,
        "trained_on_years": list(domain.FACT_YEARS),
        "trees_used": trees.n_trees,
        "parameters": asdict(parameters),
        "usual_demand": data.usual.by_time,
    }
    return ModelBundle(trees, data.stations, properties)


def mark_progress_superseded(spark: SparkSession, progress_folder: str) -> None:
    """Mark the checkpoints of a completed fit as superseded so they can be cleaned up."""
    for version in (VALIDATION, PRODUCTION):
        if store.latest(spark, path := f"{progress_folder}/{version}").parts:
            store.begin_overwrite(spark, path).commit()


def tune(
    data: TrainingSet,
    parameters: Parameters,
    param_grid: Sequence[tuple[int, float]] = PARAM_GRID,
) -> DataFrame:
    """Run a concurrent grid search over (depth, learning rate) pairs and flag the best trial."""
    spark = data.cells.sparkSession

    def run_trial(depth: int, rate: float) -> tuple:
        result = validate(
            data, replace(parameters, max_depth=depth, learning_rate=rate)
        )
        return (
            result.holdout_errors[result.best_iteration],
            depth,
            rate,
            result.best_iteration,
        )

    trials = sorted(
        run_concurrently(spark, *(partial(run_trial, *pair) for pair in param_grid))
    )
    rows = (
        (depth, rate, data.n_fit, data.n_holdout, best_iteration, error, rank == 0)
        for rank, (error, depth, rate, best_iteration) in enumerate(trials)
    )
    return constant_table(spark, rows, _TRIALS_SCHEMA)
