"""One partition's share of boosting, on blocks of cells that are stored column by column.

A block has each input's distinct `values` and the cells' `codes` among these, the `targets` by slot
and cell with NaN for none, and each cell's `is_holdout` and first `ticket`. It never changes. What
does is kept in a small state beside it: each cell's running `estimate`, and the `draws`, which say
for each of the next few trees which slots it learns from, a bit per slot.
"""

import math
import pickle
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched, groupby

import numpy as np
import pyarrow as pa

from stationload.tasks.draws import sample_indices

# Residuals and squared errors are multiples of these, so that their sums are the same in any order.
RESIDUAL_STEP, ERROR_STEP = 2.0**-20, 2.0**-32
LOTS = 1 << 20
# Squared residuals have too many digits for that, so they are summed in a coarse and a fine part.
_SQUARE_STEP = 2.0**-14
# A block has fewer than 2**16 cells, so that a code takes two bytes at most.
_PIECE, _PIECES_PER_BLOCK = 10_000, 6
# Down to this depth, testing all cells at every node is faster than looking up each cell's own node.
_SHALLOW_DEPTH = 5
_MAX_JOINT_BINS = 255
_P1 = 0x9E3779B185EBCA87
_P2 = 0xC2B2AE3D27D4EB4F
_P3 = 0x165667B19E3779F9
_P4, _P5 = 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5


def _rotate_left(bits: np.ndarray, by: int) -> np.ndarray:
    return bits << by | bits >> 64 - by


def _avalanche(bits: np.ndarray) -> np.ndarray:
    bits = (bits ^ bits >> 33) * _P2
    bits = (bits ^ bits >> 29) * _P3
    return bits ^ bits >> 32


def _rehash_tickets(tickets: np.ndarray) -> np.ndarray:
    """SQL's `xxhash64(ticket)`."""
    return _avalanche(
        _rotate_left(_rotate_left(tickets * _P2, 31) * _P1 ^ (42 + _P5 + 8), 27) * _P1
        + _P4
    )


def _hash_slots(renewed: np.ndarray, slot: int) -> np.ndarray:
    """The low bits of SQL's `xxhash64(ticket, slot)`."""
    bits = (renewed + (_P5 + 4)) ^ (slot * _P1 % 2**64)
    return _avalanche(_rotate_left(bits, 23) * _P2 + _P3) & (LOTS - 1)


def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A partition's cells in their order, as pickled blocks."""
    pieces = (
        batch.slice(at, _PIECE)
        for batch in batches
        for at in range(0, len(batch), _PIECE)
    )
    for some in batched(pieces, _PIECES_PER_BLOCK):
        cells = pa.concat_batches(some)
        inputs = cells["inputs"].flatten().to_numpy().reshape(len(cells), -1).T
        sizes = cells["targets"].value_lengths().to_numpy()
        flat = cells["targets"].flatten()
        if not (np.isfinite(inputs).all() and np.isfinite(flat).all()):
            raise ValueError("Inputs and targets must not be NaN or infinite")
        values, codes = zip(*(np.unique(each, return_inverse=True) for each in inputs))
        targets = np.full((sizes.max(), len(cells)), np.nan)
        targets.T[np.arange(len(targets)) < sizes[:, None]] = flat
        block = {
            "partition": cells["partition"][0].as_py(),
            "values": values,
            "codes": [own.astype(np.min_scalar_type(own.max())) for own in codes],
            "targets": targets,
            "is_holdout": cells["is_holdout"].to_numpy(zero_copy_only=False),
            "ticket": cells["ticket"].to_numpy().astype(np.uint64),
        }
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _traverse_top_levels(
    tree: np.ndarray, codes: np.ndarray, limits: np.ndarray, node: int = 0
):
    """Where each cell would get from a node, down to `_SHALLOW_DEPTH` at most."""
    depth, each, left = (tree[name][node] for name in ("depth", "input", "left"))
    if each < 0 or depth == _SHALLOW_DEPTH:
        return np.uint8(node)
    first, second = (
        _traverse_top_levels(tree, codes, limits, child) for child in (left, left + 1)
    )
    return first ^ (codes[each] >= limits[node]).view(np.uint8) * (first ^ second)


def _reached(
    tree: np.ndarray, codes: np.ndarray, tops: Sequence[np.ndarray]
) -> np.ndarray:
    """The node at which each cell ends. `tops` has the largest value of each code, by input."""
    inputs, n_cells = tree["input"], codes.shape[1]
    # A leaf is its own left child, and no code reaches its limit. Right children follow left ones.
    left = np.where(inputs < 0, np.arange(len(tree)), tree["left"])
    limits = np.full(len(tree), 2**16 - 1, np.uint16)
    for each in np.unique(inputs[inputs >= 0]):
        limits[inputs == each] = tops[each].searchsorted(
            tree["threshold"][inputs == each], "right"
        )
    starts = np.maximum(inputs, 0).astype(np.intp) * n_cells
    places = np.arange(n_cells)
    nodes = np.full(n_cells, _traverse_top_levels(tree, codes, limits), np.intp)
    for _ in range(_SHALLOW_DEPTH, tree["depth"].max()):
        nodes = left.take(nodes) + (
            codes.take(starts.take(nodes) + places) >= limits.take(nodes)
        )
    return nodes


def first_state(block: dict, start: float) -> dict:
    """A block's state before any tree or draw."""
    estimate = np.full(len(block["ticket"]), float(start))
    return {"estimate": estimate, "draws": [], "ticket": block["ticket"]}


def _apply_trees(
    block: dict, state: dict, trees: Sequence[np.ndarray], rate: float
) -> dict:
    """A state with some trees added to its estimates, and without their draws."""
    estimate = state["estimate"]
    codes = np.array(block["codes"], np.uint16)
    for tree in trees:
        leaves = _reached(tree, codes, block["values"])
        estimate = estimate + (rate * tree["prediction"]).take(leaves)
    return {"estimate": estimate, "draws": state["draws"][len(trees) :]}


def redraw(
    parts: tuple, trees: Sequence[np.ndarray], rate: float, share: float, n_ahead: int
) -> dict:
    """Add some trees to a state. If that uses up the draws, draw for `n_ahead` more trees.

    The parts are a block with its state, and the last result of this, which has the `ticket`.
    """
    (block, before), ticket = parts[0], parts[1]["ticket"]
    state = _apply_trees(block, before, trees, rate)
    if not state["draws"]:
        for _ in range(len(trees) - len(before["draws"])):
            ticket = _rehash_tickets(ticket)
        eligible = ~np.isnan(block["targets"]) & ~block["is_holdout"]
        contenders = list(map(np.flatnonzero, eligible))
        for _ in range(n_ahead):
            ticket = _rehash_tickets(ticket)
            won = np.zeros_like(eligible)
            for slot, cells in enumerate(contenders):
                won[slot][cells] = _hash_slots(ticket.take(cells), slot) < round(
                    share * LOTS
                )
            state["draws"].append(np.packbits(won, axis=1))
    return state | {"ticket": ticket}


def advance(
    parts: tuple, trees: Sequence[np.ndarray], rate: float, thresholds: Sequence
) -> dict:
    """Add some trees to a block's state, which also gets the next tree's cells as `binned`."""
    state = _apply_trees(*parts, trees, rate)
    return state | {"binned": bin_sampled_cells(parts[0] | state, thresholds)}


def _iter_subsamples(state: dict) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each coming tree, which slots are drawn and each cell's weight, which is their number."""
    for bits in state["draws"]:
        drawn = np.unpackbits(bits, axis=1, count=len(state["estimate"]))
        yield drawn.view(bool), drawn.sum(axis=0, dtype=np.min_scalar_type(len(drawn)))


def draw_sizes(state: dict) -> np.ndarray:
    """How many slots and cells are drawn for each coming tree."""
    return np.array(
        [
            (int(each.sum()), np.count_nonzero(each))
            for _, each in _iter_subsamples(state)
        ]
    )


def samples(
    blocks: Iterable[dict], shares: Sequence[float], seeds: Sequence[Sequence[int]]
) -> Iterator[list[np.ndarray]]:
    """A share of each coming tree's drawn cells, as a row of weights and a row for each input."""
    for partition, own in groupby(blocks, lambda block: block["partition"]):
        places = [
            sample_indices(share, each[partition]) for share, each in zip(shares, seeds)
        ]
        place = list(map(next, places))
        n_before = [0] * len(places)
        for block in own:
            found = []
            for tree, (_, weights) in enumerate(_iter_subsamples(block)):
                drawn, taken = np.flatnonzero(weights > 0), []
                while place[tree] < n_before[tree] + len(drawn):
                    taken.append(drawn[place[tree] - n_before[tree]])
                    place[tree] = next(places[tree])
                n_before[tree] += len(drawn)
                inputs = map(
                    np.take, block["values"], (own[taken] for own in block["codes"])
                )
                found.append(np.array([weights[taken], *inputs], float))
            yield found


def _apply_mask(values: np.ndarray, is_kept: np.ndarray) -> np.ndarray:
    """0 in place of the values that are not kept, even NaN. Unlike `where`, it does not branch."""
    return (values.view(np.int64) * is_kept).view(float)


def _sum_squared_errors(block: dict) -> list[int]:
    """The squared error of fit and holdout in whole steps."""
    squares, error = np.zeros((2, len(block["estimate"])))
    for targets in block["targets"]:
        np.square(np.subtract(targets, block["estimate"], out=error), out=error)
        squares += _apply_mask(error, ~np.isnan(targets))
    errors = np.rint(squares / ERROR_STEP).astype(np.int64)
    held_out = block["is_holdout"]
    return [
        (int((some >> 32).sum()) << 32) + int((some & 0xFFFFFFFF).sum())
        for some in (errors * ~held_out, errors * held_out)
    ]


def bin_sampled_cells(block: dict, thresholds: Sequence[np.ndarray]) -> tuple:
    """The next tree's drawn cells: their bins by input, weights and labels; and the block's errors.

    A cell's label is the mean residual of its drawn slots.
    """
    slots, weights = next(_iter_subsamples(block))
    # Slot by slot, so that the arrays in between stay in the processor's cache.
    total = sum(map(_apply_mask, block["targets"], slots))
    drawn = np.flatnonzero(weights > 0)
    kind = np.min_scalar_type(max(map(len, thresholds)))
    residuals = (total / np.maximum(weights, 1) - block["estimate"]).take(drawn)
    labels = np.rint(residuals / RESIDUAL_STEP) * RESIDUAL_STEP
    # Every level reads the labels, so they take four bytes if that loses nothing.
    if np.abs(labels).max(initial=0) < RESIDUAL_STEP * 2**24:
        labels = labels.astype(np.float32)
    bins = np.empty((len(thresholds), len(drawn)), kind)
    for row, own, values, codes in zip(
        bins, thresholds, block["values"], block["codes"]
    ):
        n_values = np.diff(
            values.searchsorted(own, "right"), prepend=0, append=len(values)
        )
        bin_of = np.arange(len(n_values), dtype=kind).repeat(n_values)
        codes = codes.take(drawn)
        row[:] = codes if (n_values == 1).all() else bin_of.take(codes)
    return bins, weights.take(drawn), labels, _sum_squared_errors(block)


def errors_and_root(
    binned: Iterable[tuple], root: np.ndarray, thresholds: Sequence[np.ndarray]
) -> Iterator[np.ndarray]:
    """The errors of fit and holdout so far, and the `histograms` of the next tree's root."""
    sums = np.zeros(3, object)

    def noted(block: tuple) -> tuple:
        sums[:2] += np.array(block[-1], object)
        return block

    (sums[2],) = histograms(map(noted, binned), root, [0], thresholds)
    yield sums


def _group_features(sizes: Sequence[int]) -> list[dict[int, int]]:
    """The inputs with their numbers of bins, grouped so that a group has few combinations."""
    groups = []
    for size, each in sorted(zip(sizes, range(len(sizes)))):
        if not groups or math.prod(groups[-1].values()) * size > _MAX_JOINT_BINS:
            groups.append({})
        groups[-1][each] = size
    return groups


def histograms(
    binned: Iterable[tuple],
    tree: np.ndarray,
    nodes: list[int],
    thresholds: Sequence[np.ndarray],
) -> Iterator[np.ndarray]:
    """Sums of weights, labels and both parts of their squares, by bin of each input and by node.

    To save passes over the cells, two sums are taken at once as the parts of a complex number, and
    inputs with few bins are counted by their combination.
    """
    groups = _group_features([len(own) + 1 for own in thresholds])
    place_of = np.full(len(tree), -1)
    joint = [np.zeros((2, *group.values(), len(nodes)), complex) for group in groups]
    place_of[nodes] = range(len(nodes))
    for bins, weights, labels, _ in binned:
        places = place_of.take(_reached(tree, bins, thresholds))
        if len(rows := np.flatnonzero(places >= 0)) < len(places):
            places = places.take(rows)
            weights = weights.take(rows)
            labels = labels.take(rows)
            bins = [own.take(rows) for own in bins]
        terms = np.empty((2, len(rows)), complex)
        totals = weights * labels.astype(float)
        squares = totals * labels
        coarse = np.rint(squares / _SQUARE_STEP) * _SQUARE_STEP
        terms[0].real, terms[1].real = weights, totals
        terms[0].imag, terms[1].imag = coarse, squares - coarse
        for group, sums in zip(groups, joint):
            (first, *others), sums = group, sums.reshape(2, -1)
            index = bins[first]
            for each in others:
                index = index * group[each] + bins[each]
            index = index.astype(np.intp) * len(nodes) + places
            for total, term in zip(sums, terms):
                np.add.at(total, index, term)
    by_input = {
        each: sums.sum(
            axis=tuple(at for at, other in enumerate(group, 1) if other != each)
        )
        for group, sums in zip(groups, joint)
        for each in group
    }
    sums = np.concatenate([by_input[each] for each in sorted(by_input)], axis=1)
    yield np.concatenate([sums.real, sums.imag])


def filled_bins(found: Iterable[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Which bins of some `histograms` hold any cell, by node, and the sums of these alone."""
    for sums in found:
        is_filled = sums[0] > 0
        yield is_filled, sums.reshape(len(sums), -1).compress(is_filled.ravel(), axis=1)
