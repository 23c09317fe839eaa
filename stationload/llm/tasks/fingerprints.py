"""SimHash fingerprinting and a Hamming-distance self-join over small binary tries."""

from collections.abc import Iterable, Iterator
from itertools import repeat
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash

from stationload.llm.tasks.texts import iter_bytes
from stationload.tasks.links import to_stars

_SHINGLES_PER_BATCH = 60_000
_PAIRS_PER_BATCH = 100_000


def compute_fingerprints(texts: pa.Array, shingle_size: int, seed: int) -> pa.Array:
    """Return the 64-bit SimHash of each text as a signed integer."""
    fingerprints = [
        _compute_simhash(text.lower().split(), shingle_size, seed)
        for text in iter_bytes(texts)
    ]
    return pa.array(fingerprints, pa.int64())


def _compute_simhash(words: list[bytes], shingle_size: int, seed: int) -> int:
    if not words:
        return 0
    width = min(shingle_size, len(words))
    n_shingles = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, n_shingles, _SHINGLES_PER_BATCH):
        columns = (
            words[start + i : start + i + _SHINGLES_PER_BATCH] for i in range(width)
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*columns)), repeat(seed)
        )
        bits = np.unpackbits(
            np.fromiter(hashes, "<u8").view(np.uint8), bitorder="little"
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int(
        np.packbits(2 * bit_counts > n_shingles, bitorder="little").view("<i8")[0]
    )


class _Tries(NamedTuple):
    """Node arrays for a forest of path-compressed binary tries, with the roots stored first."""

    path: (
        np.ndarray
    )  # A representative fingerprint; all under the node match outside `open_bits`.
    open_bits: np.ndarray  # Mask of the branching bit and all lower bits; 0 for a leaf.
    child: np.ndarray  # Index of the left child; the right child is at the next index.
    n_roots: int


def _build_tries(values: np.ndarray, starts: np.ndarray) -> _Tries:
    """Build one trie per sorted run of values, given the start offset of each run."""
    low = starts
    high = np.append(starts[1:], len(values)) - 1
    levels, n_nodes = [], 0
    while len(low):
        open_bits = values[low] ^ values[high]
        for shift in (1, 2, 4, 8, 16, 32):
            open_bits |= open_bits >> shift
        is_internal = open_bits > 0
        n_nodes = n_nodes + len(low)
        levels.append(
            (values[low], open_bits, n_nodes + 2 * (np.cumsum(is_internal) - 1))
        )

        # Binary search each internal node for the index where its branching bit flips from 0 to 1.
        low, high = low[is_internal], high[is_internal]
        limit = values[low] | open_bits[is_internal] >> 1
        last_zero = low
        first_one = high
        while (first_one - last_zero > 1).any():
            middle = (last_zero + first_one) // 2
            is_zero = values[middle] <= limit
            last_zero = np.where(is_zero, middle, last_zero)
            first_one = np.where(is_zero, first_one, middle)
        low = np.ravel([low, first_one], "F")
        high = np.ravel([last_zero, high], "F")
    return _Tries(*map(np.concatenate, zip(*levels)), len(starts))


def _self_join(tries: _Tries, budget: int) -> Iterator[pa.RecordBatch]:
    """Yield each trie's leaf pairs within Hamming distance `budget`, traversing depth first."""
    path, open_bits, child, n_roots = tries
    stack = [np.tile(np.arange(n_roots), (2, 1))]
    while stack:
        a, b = pairs = stack.pop()
        prefix_mask = ~(open_bits[a] | open_bits[b])
        a, b = pairs = pairs[
            :, np.bitwise_count((path[a] ^ path[b]) & prefix_mask) <= budget
        ]

        # Expand the node with the shorter prefix. If that node is a leaf, both are.
        a, b = pairs = np.where(open_bits[a] >= open_bits[b], pairs, pairs[::-1])
        is_leaf_pair = open_bits[a] == 0
        is_self_pair = a == b
        node, parent = path[pairs[:, is_leaf_pair & ~is_self_pair]].astype(np.int64)
        yield pa.record_batch({"node": node, "parent": parent})

        left = child[a[is_self_pair & ~is_leaf_pair]]
        is_cross_pair = ~is_self_pair & ~is_leaf_pair
        a_left = child[a[is_cross_pair]]
        other = b[is_cross_pair]
        child_pairs = np.hstack(
            [
                (left, left),
                (left, left + 1),
                (left + 1, left + 1),
                (a_left, other),
                (a_left + 1, other),
            ]
        )
        starts = range(0, child_pairs.shape[1], _PAIRS_PER_BATCH)
        stack.extend(
            child_pairs[:, start : start + _PAIRS_PER_BATCH] for start in starts
        )


def _iter_subtree_tries(batches: Iterable[pa.RecordBatch]) -> Iterator[_Tries]:
    """Yield tries from rows sorted by (`mask`, `prefix`), never splitting rows that share a key."""

    def rows_to_tries(rows: np.ndarray) -> _Tries:
        rows = rows[:, np.lexsort(rows[::-1])]
        boundaries = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(axis=0))
        return _build_tries(rows[2], np.append(0, boundaries + 1))

    buffered_rows = np.empty((3, 0), np.uint64)
    for batch in filter(len, batches):
        columns = [batch[name].to_numpy() for name in ("mask", "prefix", "fingerprint")]
        rows = np.hstack([buffered_rows, np.stack(columns).view(np.uint64)])
        in_last_group = (rows[:2] == rows[:2, -1:]).all(axis=0)
        buffered_rows = rows[:, in_last_group]
        if not in_last_group.all():
            yield rows_to_tries(rows[:, ~in_last_group])
    if buffered_rows.size:
        yield rows_to_tries(buffered_rows)


def spanning_links(
    batches: Iterable[pa.RecordBatch], budget: int
) -> Iterator[pa.RecordBatch]:
    """Reduce the subtrees' near-duplicate pairs to a small edge set with the same connectivity."""
    return to_stars(
        edges
        for tries in _iter_subtree_tries(batches)
        for edges in _self_join(tries, budget)
    )
