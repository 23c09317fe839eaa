"""Gradient boosting with squared error loss.

MLlib's boosting loop applies no shrinkage to its first tree, has no early-stopping patience and
cannot be resumed, so this module fits one tree at a time. Each cell stores a running prediction.
One scan per tree updates that prediction, computes the errors and samples slots for the next tree.

MLlib re-reads, validates and bins every row for each tree, which dominates the runtime on all but
small tables. Larger tables are therefore fitted on packed blocks, with the same split rules and
random sampling. The two backends can differ only on tied splits, where MLlib's choice depends on
rounding error.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    GBTRegressionModel,
    RandomForestRegressor,
)
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    rint,
    size,
    try_divide,
    xxhash64,
)

from stationload.model.blocks import BlockCells, SharedBlockCache
from stationload.model.encoding import quantize
from stationload.model.forest import Forest, chain, with_feature_vector
from stationload.operators.lineage import delete_checkpoint, materialize_with_metrics
from stationload.sources import store
from stationload.tasks.cells import ERROR_STEP, LOTS, RESIDUAL_STEP

# Up to this many cells, job startup overhead outweighs the cost of reading the rows for a tree.
MAX_ROW_CELLS = 250_000

_TREES = "trees"


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters. Rows are subsampled per tree and features per split."""

    learning_rate: float = 0.08
    max_depth: int = 8
    min_rows_per_leaf: int = 5
    row_sampling: float = 0.85
    feature_sampling: float = 0.85
    seed: int = 42
    max_bins: int = 100


class Iteration(NamedTuple):
    """Metrics for one boosting iteration: sums of squared errors and error reduction per input."""

    fit_error: float
    holdout_error: float
    gains: list[float]


def min_weight_fraction(n_rows: int, n_total: int) -> float:
    """Convert a minimum row count per leaf to MLlib's fraction of total weight, kept below 0.5."""
    return min(max(n_rows - 0.5, 0) / n_total, 0.499)


def sample_columns(share: float, max_slots: int) -> dict[str, Column]:
    """Build columns that sample each of a cell's slots independently, seeded by its `ticket`.

    With squared error loss, fitting on the sampled slots' count (`weight`) and mean residual
    (`label`) is equivalent to fitting on the slots themselves. `ticket` is rehashed to seed the
    next sample.
    """
    threshold = round(share * LOTS)
    hash_checks = (
        f"(xxhash64(ticket, {i}) & {LOTS - 1}) < {threshold}" for i in range(max_slots)
    )
    predicates = [
        f"{check} AND {i} < size(targets) AND NOT is_holdout"
        for i, check in enumerate(hash_checks)
    ]
    weight = expr(" + ".join(f"int({predicate})" for predicate in predicates))
    target_sum = expr(
        " + ".join(
            f"if({predicate}, targets[{i}], 0D)"
            for i, predicate in enumerate(predicates)
        )
    )
    label = quantize(try_divide(target_sum, weight) - col("estimate"), RESIDUAL_STEP)
    return {"weight": weight, "label": label, "ticket": xxhash64("ticket")}


def _squared_error(max_slots: int) -> Column:
    """Sum the squared errors of a cell's slots, in integer units of `ERROR_STEP`."""
    squares = (
        f"nvl(pow(get(targets, {i}) - estimate, 2), 0D)" for i in range(max_slots)
    )
    return rint(expr(" + ".join(squares)) / ERROR_STEP).cast("bigint")


class RowCells:
    """Cells and their running predictions, stored as checkpointed rows. MLlib fits the trees."""

    def __init__(
        self, cells: DataFrame, start: float, settings: TreeSettings, max_slots: int
    ):
        self._spark = cells.sparkSession
        self._settings = settings
        self._cells = None
        self._derived = sample_columns(settings.row_sampling, max_slots)
        self._derived["error"] = _squared_error(max_slots)
        # Each tree reads the rows four times, so store them as MLlib feature vectors.
        cells = with_feature_vector(cells, col("inputs")).drop("inputs")
        self._keep(cells.withColumn("estimate", lit(start)).withColumns(self._derived))

    def fit(self, seed: int, min_leaf_fraction: float) -> DecisionTreeRegressionModel:
        """Fit a tree to the sampled slots, with at least `min_leaf_fraction` of them per leaf."""
        settings = self._settings
        sample_df = self._cells.filter("weight > 0")
        if not self.sums["n_drawn"]:
            sample_df = self._cells.withColumns({"weight": lit(1), "label": lit(0.0)})
        regressor = RandomForestRegressor(
            numTrees=1,
            bootstrap=False,
            weightCol="weight",
            maxDepth=settings.max_depth,
            maxBins=settings.max_bins,
            minWeightFractionPerNode=min_leaf_fraction,
            featureSubsetStrategy=str(float(settings.feature_sampling)),
            seed=seed,
        )
        (tree,) = regressor.fit(sample_df).trees
        return tree

    def advance(self, trees: Sequence[DecisionTreeRegressionModel]) -> None:
        """Add `trees` to the prediction, sample slots for the next tree and update `sums`."""
        cells = self._cells
        estimate = col("estimate") + self._settings.learning_rate * col("prediction")
        for tree in trees:
            updated_df = (
                tree.transform(cells)
                .withColumn("estimate", estimate)
                .drop("prediction")
            )
            cells = updated_df.withColumns(self._derived)
        self._keep(cells)

    def importances(self, tree: DecisionTreeRegressionModel) -> np.ndarray:
        """Return each input's fraction of the tree's total split gain."""
        return tree.featureImportances.toArray()

    def chain(self, trees: Sequence[DecisionTreeRegressionModel]) -> GBTRegressionModel:
        """Combine the trees into a single GBT model."""
        return chain(self._spark, trees, self._settings.learning_rate)

    def save(self, trees: Sequence[DecisionTreeRegressionModel], folder: str) -> None:
        """Save the trees as a single GBT model."""
        self.chain(trees).save(folder)

    def load(self, folder: str) -> list[DecisionTreeRegressionModel]:
        """Load the trees of a saved model."""
        return GBTRegressionModel.load(folder).trees

    def release(self) -> None:
        """Delete the checkpoint files."""
        delete_checkpoint(self._cells)

    def _keep(self, cells: DataFrame) -> None:
        """Checkpoint the cells, collect their metrics and delete the previous checkpoint."""
        previous_df = self._cells
        self._cells, self.sums = materialize_with_metrics(
            cells,
            fit=expr("sum(CAST(if(is_holdout, 0, error) AS decimal(20, 0)))"),
            holdout=expr("sum(CAST(if(is_holdout, error, 0) AS decimal(20, 0)))"),
            n_drawn=F.sum("weight"),
        )
        if previous_df is not None:
            delete_checkpoint(previous_df)


class Booster:
    """Fits boosted trees to cells with `ticket`, `inputs`, `targets` and `is_holdout` columns.

    `start` is the initial prediction. If `path` is set, trees are saved there in batches of
    `trees_per_run`. A later booster with the same cells and settings resumes from the last saved
    batch and produces the same trees as an uninterrupted run. Trees saved for different cells or
    settings are ignored and overwritten.

    Boosters with the same cells and seed may share a `block_cache`.
    """

    def __init__(
        self,
        cells: DataFrame,
        start: float,
        settings: TreeSettings,
        path: str | None = None,
        trees_per_run: int = 25,
        block_cache: SharedBlockCache | None = None,
    ):
        self.trees: list[DecisionTreeRegressionModel | np.ndarray] = []
        self.iterations: list[Iteration] = []
        self._spark = cells.sparkSession
        self._start = start
        self._settings = settings
        self._trees_per_run = trees_per_run
        self._draft = None

        cells = cells.select("ticket", "inputs", "targets", "is_holdout")
        checksum = F.sum(xxhash64(*cells.columns).cast("decimal(38, 0)")).cast("string")
        size_exprs = count("*"), F.max(size("inputs")), F.max(size("targets"))
        checksum, n_cells, n_inputs, max_slots = cells.agg(
            checksum, *size_exprs
        ).first()
        cells = cells.withColumn("ticket", xxhash64("ticket", lit(settings.seed)))
        if n_cells <= MAX_ROW_CELLS:
            self._cells = RowCells(cells, start, settings, max_slots)
        else:
            self._cells = BlockCells(
                cells, start, settings, n_inputs, block_cache or SharedBlockCache()
            )
        if path:
            origin = {"cells": checksum, "start": start, **asdict(settings)}
            self._resume(store.latest(self._spark, path), origin)

    def grow(self) -> None:
        """Fit one tree and add it to the ensemble."""
        cells = self._cells
        previous_error = self._cells.sums["fit"]
        min_leaf_fraction = min_weight_fraction(
            self._settings.min_rows_per_leaf, cells.sums["n_drawn"] or 1
        )
        tree = cells.fit(self._settings.seed + len(self.trees), min_leaf_fraction)
        cells.advance([tree])
        fit_error, holdout_error = (
            float(cells.sums[name]) * ERROR_STEP for name in ("fit", "holdout")
        )
        error_reduction = max(float(previous_error) * ERROR_STEP - fit_error, 0.0)
        gains = error_reduction * cells.importances(tree)
        self.trees.append(tree)
        self.iterations.append(Iteration(fit_error, holdout_error, gains.tolist()))
        if self._draft and len(self.trees) % self._trees_per_run == 0:
            self._save()

    def finish(self, n_trees: int) -> Forest:
        """Release resources and return a model of the first `n_trees`. No more can be added."""
        self._cells.release()
        return Forest(self._start, self._cells.chain(self.trees[:n_trees]))

    def _resume(self, snapshot: store.Snapshot, origin: dict) -> None:
        if snapshot.properties.get("origin") != origin or not snapshot.is_complete():
            self._draft = store.begin_overwrite(self._spark, snapshot.root)
            self._draft.properties = {"origin": origin, "iterations": []}
            return
        for folder in snapshot.folders(_TREES):
            saved_trees = self._cells.load(folder)
            self._cells.advance(saved_trees)
            self.trees += saved_trees
        self.iterations = [
            Iteration(*metrics) for metrics in snapshot.properties["iterations"]
        ]
        self._draft = snapshot.amend()

    def _save(self) -> None:
        unsaved_trees = self.trees[len(self._draft.properties["iterations"]) :]
        self._draft.save(_TREES, partial(self._cells.save, unsaved_trees))
        self._draft = self._draft.commit(iterations=self.iterations).amend()
