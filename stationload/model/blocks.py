"""Histogram-based tree fitting on cells that are packed once into blocks cached on the executors.

For each tree level, Spark sums the per-block histograms. The driver collects only these sums and
the fixed-size samples used to choose bin thresholds. Splits are evaluated on every cell in the
tree's subsample.

Each tree takes one job per level. The job that adds a tree to the prediction also builds the next
tree's root histogram. Row subsamples and binning samples do not depend on the fitted trees, so they
are drawn for several trees at once.

Blocks are written once. Each tree writes only the block states, which are zipped with the blocks
when needed.
"""

import math
import pickle
import threading
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import islice
from operator import itemgetter
from typing import NamedTuple

import numpy as np
from pyspark import RDD, CPickleSerializer, StorageLevel, cloudpickle
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id

from stationload.model import forest, splits
from stationload.sources import files
from stationload.sources.scratch import ensure_checkpoint_dir
from stationload.tasks import cells as in_tasks
from stationload.tasks import draws
from stationload.tasks.memory import after_freezing

_STORAGE = StorageLevel.MEMORY_AND_DISK_DESER
# After an executor loss, at most this many steps are recomputed for its blocks.
_STEPS_PER_CHECKPOINT = 10
_TREES_PER_DRAW = 10
_MIN_BIN_SAMPLE = 10_000
_MAX_DIRECT_TASKS = 64


class _Sample(NamedTuple):
    """Weights and inputs for binning, from a `share` of the cells with a tree's `n_drawn` slots."""

    cells: np.ndarray
    share: float
    n_drawn: int
    n_bins: int

    def thresholds(self) -> list[np.ndarray]:
        """Compute the tree's bin thresholds for each input."""
        (weights, *inputs), total_weight = self.cells, self.share * self.n_drawn
        return [
            splits.bin_thresholds(values, weights, total_weight, self.n_bins)
            for values in inputs
        ]


class _PrepickledFunction:
    """A function pickled once for reuse across many jobs. It unpickles as the original function."""

    def __init__(self, function: Callable):
        self._function = function
        self._pickled = cloudpickle.dumps(function)

    def __call__(self, *args, **kwargs):
        return self._function(*args, **kwargs)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


class SharedBlockCache:
    """A reference-counted cache of one DataFrame's blocks, built lazily and shared across fits.

    The cells must have a deterministic order, because lost blocks are recomputed from them.
    """

    def __init__(self):
        self._lock = threading.Lock()
        self._n_users = 0
        self._packed = None

    def acquire(self, cells: DataFrame) -> tuple[RDD, int]:
        """Take a reference and return the cached blocks and the partition count of `cells`."""
        with self._lock:
            if not self._n_users:
                tagged_df = cells.withColumn("partition", spark_partition_id())
                packed_rdd = tagged_df.mapInArrow(in_tasks.pack, "block binary").rdd
                # Scans are short and frequent, so coalesce to one task per core.
                coalesced_rdd = packed_rdd.coalesce(
                    packed_rdd.context.defaultParallelism
                )
                blocks = _cache_blocks(
                    coalesced_rdd.map(lambda row: pickle.loads(row.block))
                )
                # Materialize now, or concurrent fits would each pack a copy on different executors.
                blocks.count()
                self._packed = blocks, packed_rdd.getNumPartitions()
            self._n_users += 1
            return self._packed

    def release(self) -> None:
        """Release a reference and unpersist the blocks if no other fit is using them."""
        with self._lock:
            self._n_users -= 1
            if not self._n_users:
                self._packed[0].unpersist()


class BlockCells:
    """Cells and their running predictions, stored as cached blocks. Trees are node arrays."""

    def __init__(
        self,
        cells: DataFrame,
        start: float,
        settings,
        n_inputs: int,
        block_cache: SharedBlockCache,
    ):
        self._spark = cells.sparkSession
        self._settings = settings
        self._n_inputs = n_inputs
        ensure_checkpoint_dir(self._spark)
        self._packing = block_cache
        self._n_steps = 0
        self._checkpoint = None
        self._blocks, self._n_partitions = block_cache.acquire(cells)
        self._states = self._drawn = _cache_blocks(
            self._blocks.map(partial(in_tasks.first_state, start=start))
        )
        self._n_trees, self._samples = 0, []
        self._advance, self._count_root, self._count_level = map(
            _PrepickledFunction,
            (in_tasks.advance, in_tasks.errors_and_root, in_tasks.histograms),
        )
        self.advance([])

    def fit(self, seed: int, min_leaf_fraction: float) -> np.ndarray:
        """Fit a tree to the sampled slots, with at least `min_leaf_fraction` of them per leaf."""
        if not self.sums["n_drawn"]:
            return splits.build_leaves(np.zeros((4, 1)))
        thresholds = self._thresholds
        min_weight = min_leaf_fraction * self.sums["n_drawn"]

        def compute_histograms(tree: np.ndarray, nodes: list[int]) -> np.ndarray:
            if nodes == [0]:
                return self._root
            scan_level = partial(
                self._count_level, tree=tree, nodes=nodes, thresholds=thresholds
            )
            return sum_histograms(self._binned(), scan_level)

        subset_size = math.ceil(self._settings.feature_sampling * self._n_inputs)
        subsets = (
            draws.subset(self._n_inputs, subset_size, node_seed)
            for node_seed in draws.generate_seeds(seed)
        )
        max_depth = self._settings.max_depth
        return splits.grow_tree(
            compute_histograms, thresholds, subsets, max_depth, min_weight
        )

    def advance(self, trees: Sequence[np.ndarray]) -> None:
        """Add `trees` to the prediction, sample slots for the next tree and update `sums`."""
        learning_rate = self._settings.learning_rate
        sampling_rate = self._settings.row_sampling
        previous_rdds = {self._states, self._drawn}
        self._n_trees, self._samples = (
            self._n_trees + len(trees),
            self._samples[len(trees) :],
        )
        if not self._samples or self._n_steps % _STEPS_PER_CHECKPOINT == 0:
            resample = partial(
                in_tasks.redraw,
                rate=learning_rate,
                share=sampling_rate,
                n_ahead=_TREES_PER_DRAW,
            )
            zipped_rdd = self._blocks.zip(self._states).zip(self._drawn)
            self._states = self._drawn = _cache_blocks(
                zipped_rdd.map(partial(resample, trees=trees))
            )
            self._drawn.checkpoint()
            self._samples, self._n_steps, trees = (
                self._samples or self._coming_samples(),
                0,
                [],
            )
        self._n_steps += 1

        sample = self._samples[0]
        thresholds = self._thresholds = sample.thresholds()
        update_state = partial(
            self._advance, trees=trees, rate=learning_rate, thresholds=thresholds
        )
        self._states = _cache_blocks(self._blocks.zip(self._states).map(update_state))
        root = splits.build_leaves(np.zeros((4, 1)))
        scan_root = partial(self._count_root, root=root, thresholds=thresholds)
        fit_error, holdout_error, self._root = sum_over_blocks(
            self._binned(), scan_root
        )
        self.sums = {
            "fit": fit_error,
            "holdout": holdout_error,
            "n_drawn": sample.n_drawn,
        }
        for stale_rdd in previous_rdds - {self._drawn}:
            stale_rdd.unpersist()
        if self._drawn not in previous_rdds:
            self._replace_checkpoint(self._drawn.getCheckpointFile())

    def importances(self, tree: np.ndarray) -> np.ndarray:
        """Return each input's fraction of the tree's total split gain."""
        return splits.importances(tree, self._n_inputs)

    def chain(self, trees: Sequence[np.ndarray]) -> GBTRegressionModel:
        """Combine the trees into a single GBT model."""
        return forest.build_model_from_nodes(
            self._spark, trees, self._settings.learning_rate, self._n_inputs
        )

    def save(self, trees: Sequence[np.ndarray], folder: str) -> None:
        """Save the trees as a single GBT model."""
        forest.write_nodes(
            self._spark, trees, self._settings.learning_rate, self._n_inputs, folder
        )

    def load(self, folder: str) -> list[np.ndarray]:
        """Load the trees of a saved model."""
        return forest.read_nodes(self._spark, folder)

    def release(self) -> None:
        """Release the cached RDDs and delete the checkpoint files."""
        self._states.unpersist()
        self._drawn.unpersist()
        self._packing.release()
        self._replace_checkpoint(None)

    def _binned(self) -> RDD:
        return self._states.map(itemgetter("binned"))

    def _coming_samples(self) -> list[_Sample]:
        """Collect a binning sample for each upcoming tree whose slots are already sampled."""
        n_slots, n_cells = sum_over_blocks(
            self._drawn, partial(map, in_tasks.draw_sizes)
        ).T
        n_cells = np.maximum(n_cells, 1)
        first_seed = self._settings.seed + self._n_trees
        n_bins = np.minimum(self._settings.max_bins, n_cells)
        fractions = np.minimum(
            np.maximum(n_bins**2, _MIN_BIN_SAMPLE) / n_cells, 1.0
        ).tolist()
        seeds = map(
            draws.partition_seeds, range(first_seed, first_seed + len(fractions))
        )
        seeds = [list(islice(seed_iter, self._n_partitions)) for seed_iter in seeds]
        blocks = self._blocks.zip(self._drawn).map(lambda pair: pair[0] | pair[1])
        samples_rdd = blocks.mapPartitions(
            partial(in_tasks.samples, shares=fractions, seeds=seeds)
        )
        cells = map(np.hstack, zip(*samples_rdd.collect()))
        return list(map(_Sample, cells, fractions, n_slots.tolist(), n_bins.tolist()))

    def _replace_checkpoint(self, folder: str | None) -> None:
        if self._checkpoint:
            files.remove_own(self._spark, self._checkpoint)
        self._checkpoint = folder


def _cache_blocks(blocks: RDD) -> RDD:
    """Cache blocks with an unbatched serializer, so that `zip` does not reserialize them."""
    return blocks._reserialize(CPickleSerializer()).persist(_STORAGE)


def sum_over_blocks(
    blocks: RDD, scan: Callable[[Iterable], Iterable[np.ndarray]]
) -> np.ndarray:
    """Sum the arrays from `scan`, pre-aggregating on the executors if there are many partitions."""
    partial_sums = blocks.mapPartitions(partial(after_freezing, scan))
    return partial_sums.treeReduce(
        np.add, 1 if partial_sums.getNumPartitions() <= _MAX_DIRECT_TASKS else 2
    )


def sum_histograms(
    blocks: RDD, scan: Callable[[Iterable], Iterable[np.ndarray]]
) -> np.ndarray:
    """Sum histograms like `sum_over_blocks`, skipping empty bins because deep nodes are sparse."""
    if blocks.getNumPartitions() > _MAX_DIRECT_TASKS:
        return sum_over_blocks(blocks, scan)
    histograms_rdd = blocks.mapPartitions(partial(after_freezing, scan))
    sparse_histograms = histograms_rdd.mapPartitions(in_tasks.filled_bins).collect()
    totals = np.zeros((4, *sparse_histograms[0][0].shape))
    for nonempty_mask, sums in sparse_histograms:
        bin_indices = np.flatnonzero(nonempty_mask)
        for total, bin_sums in zip(totals.reshape(4, -1), sums):
            total += np.bincount(bin_indices, bin_sums, len(total))
    return totals
