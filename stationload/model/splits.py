"""Histogram-based split finding for regression trees, following MLlib's rules.

Histogram size depends on the tree depth, inputs and bins, not on the number of cells.
"""

from bisect import bisect_right
from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np

# A tree is an array of nodes. Leaves have `input` -1, and the right child is at `left + 1`.
NODE_DTYPE = np.dtype(
    [
        *((name, int) for name in ("depth", "input", "left")),
        *((name, float) for name in ("threshold", "gain", "prediction", "variance")),
        ("sums", float, 3),
    ]
)
_SPLIT_FIELDS = ("input", "left", "threshold", "gain")
_EPSILON = np.finfo(float).eps


def bin_thresholds(
    values: np.ndarray, weights: np.ndarray, total: float, n_bins: int
) -> np.ndarray:
    """Return thresholds for equal-weight bins. Any weight short of `total` is assigned to zero."""
    distinct, codes = np.unique(values[values != 0], return_inverse=True)
    counts = np.bincount(codes, weights[values != 0])
    if (zero_weight := total - counts.sum()) > _EPSILON * len(codes) * 100:
        i = distinct.searchsorted(0)
        distinct = np.insert(distinct, i, 0)
        counts = np.insert(counts, i, zero_weight)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(midpoints) < n_bins:
        return midpoints
    cumulative = np.cumsum(counts).tolist()
    split_indices = []
    target = total / n_bins
    i = 0
    while (i := bisect_right(cumulative, target, i + 1) - 1) < len(midpoints):
        if abs(cumulative[i] - target) < cumulative[i + 1] - target:
            split_indices.append(i)
            target += total / n_bins
        i += 1
    return midpoints[split_indices]


def _variance(sums: np.ndarray) -> np.ndarray:
    weight, total, sum_sq_hi, sum_sq_lo = sums
    return (sum_sq_hi + sum_sq_lo - total * total / np.maximum(weight, 1)) / np.maximum(
        weight, 1
    )


def build_leaves(sums: np.ndarray, depth: int = 0) -> np.ndarray:
    """Build a leaf per column of `sums`: weights, labels, and high/low parts of squared labels."""
    weight, total, sum_sq_hi, sum_sq_lo = sums
    leaves = np.full(len(weight), -1, NODE_DTYPE)
    leaves["depth"], leaves["sums"] = depth, np.transpose(
        [weight, total, sum_sq_hi + sum_sq_lo]
    )
    leaves["prediction"], leaves["variance"] = total / np.maximum(weight, 1), _variance(
        sums
    )
    return leaves


def _compute_split_gains(
    left: np.ndarray, parent: np.ndarray, min_weight: float
) -> np.ndarray:
    """Return each split's variance reduction, or 0 if either child is below the minimum weight."""
    right = parent - left
    left_impurity, right_impurity = (
        child[0] / parent[0] * _variance(child) for child in (left, right)
    )
    is_valid = np.minimum(left[0], right[0]) >= max(min_weight, 1)
    return np.where(is_valid, _variance(parent) - left_impurity - right_impurity, 0)


def _find_best_splits(
    hist: np.ndarray,
    bin_slices: Sequence[slice],
    candidate_inputs: np.ndarray,
    min_weight: float,
) -> tuple[np.ndarray, ...]:
    """Return each node's best bin among `candidate_inputs`, its gain, left sums and total sums.

    Ties are broken by the order of the candidate inputs, then by the lowest bin.
    """
    parent = hist[:, bin_slices[-1]].cumsum(axis=1)[:, -1:]
    node_indices = np.arange(len(candidate_inputs))

    def find_best_bin(bins: slice) -> tuple[np.ndarray, ...]:
        left = hist[:, bins].cumsum(axis=1)
        gains = _compute_split_gains(left, parent, min_weight)
        best_bins = gains.argmax(axis=0)
        return (
            bins.start + best_bins,
            gains[best_bins, node_indices],
            left[:, best_bins, node_indices].T,
        )

    best_bins, gains, left = map(np.array, zip(*map(find_best_bin, bin_slices)))
    selected = (
        candidate_inputs[
            node_indices, gains[candidate_inputs.T, node_indices].argmax(axis=0)
        ],
        node_indices,
    )
    return best_bins[selected], gains[selected], left[selected].T, parent[:, 0]


def grow_tree(
    histograms: Callable[[np.ndarray, list[int]], np.ndarray],
    thresholds: Sequence[np.ndarray],
    subsets: Iterator[list[int]],
    max_depth: int,
    min_weight: float,
) -> np.ndarray:
    """Grow a tree level by level, drawing each node's candidate inputs from `subsets`.

    `histograms` computes histograms for the given nodes of the current tree. It is called only for
    the lower-weight sibling; the other sibling's histogram is derived by subtraction from the parent.
    """
    bin_offsets = np.cumsum([0, *(len(edges) + 1 for edges in thresholds)])
    bin_slices = list(map(slice, bin_offsets, bin_offsets[1:]))
    input_by_bin = np.repeat(np.arange(len(thresholds)), np.diff(bin_offsets))
    upper_bounds = np.concatenate([np.append(edges, np.inf) for edges in thresholds])

    hist = histograms(build_leaves(np.zeros((4, 1))), [0])
    frontier = np.zeros(1, int)
    tree = build_leaves(hist[:, np.arange(bin_offsets[1])].sum(axis=1))
    for depth in range(1, max_depth + 1):
        candidate_inputs = np.array(list(islice(subsets, len(frontier))))
        best_bins, gains, left_sums, parent_sums = _find_best_splits(
            hist, bin_slices, candidate_inputs, min_weight
        )
        parents = np.flatnonzero(gains > 0)
        children = len(tree) + np.arange(2 * len(parents)).reshape(-1, 2)
        best_bins = best_bins[parents]
        split = (
            input_by_bin[best_bins],
            children[:, 0],
            upper_bounds[best_bins],
            gains[parents],
        )
        for name, values in zip(_SPLIT_FIELDS, split):
            tree[name][frontier[parents]] = values
        child_sums = np.stack([left_sums, parent_sums - left_sums], axis=2)[:, parents]
        tree = np.append(tree, build_leaves(child_sums.reshape(4, -1), depth))
        frontier = children[np.abs(tree["variance"][children]) >= _EPSILON][::-1]
        if not len(frontier) or depth == max_depth:
            break
        smaller, larger = np.take_along_axis(
            children, tree["sums"][children, 0].argsort(), 1
        ).T.tolist()
        smaller_hist = histograms(tree, smaller)
        child_hist = np.concatenate(
            [smaller_hist, hist.take(parents, axis=2) - smaller_hist], axis=2
        )
        hist = child_hist.take(
            np.argsort(smaller + larger)[frontier - children[0, 0]], axis=2
        )
    return _prune_tree(tree)


def _prune_tree(tree: np.ndarray) -> np.ndarray:
    """Prune splits whose two leaves have equal predictions, as their gain is only rounding error."""
    for depth in reversed(range(tree["depth"].max())):
        nodes = np.flatnonzero((tree["input"] >= 0) & (tree["depth"] == depth))
        left = tree[tree["left"][nodes]]
        right = tree[tree["left"][nodes] + 1]
        are_leaves = (left["input"] == -1) & (right["input"] == -1)
        pruned_nodes = nodes[are_leaves & (left["prediction"] == right["prediction"])]
        for name in _SPLIT_FIELDS:
            tree[name][pruned_nodes] = -1
    return tree


def importances(tree: np.ndarray, n_inputs: int) -> np.ndarray:
    """Return each input's fraction of the tree's total squared error reduction."""
    internal_nodes = tree[tree["input"] >= 0]
    error_reduction = np.bincount(
        internal_nodes["input"],
        internal_nodes["gain"] * internal_nodes["sums"][:, 0],
        n_inputs,
    )
    return error_reduction / (error_reduction.sum() or 1)
