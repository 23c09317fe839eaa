"""Partition documents into shards of nearly equal byte size using histogram sort.

Splitters are computed before any documents are shuffled (Kale and Krishnan, "A Comparison Based
Parallel Sorting Algorithm", 1993). Each round counts the exact bytes between probe keys and adds
probes wherever a splitter is still too far from its target. The documents are then shuffled once.
A tie-breaker is appended to each key, so a splitter can also fall between rows with equal keys.
Only DataFrame functions are used.
"""

import math
from bisect import bisect_right
from collections import Counter
from collections.abc import Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    shiftleft,
    shiftrightunsigned,
    when,
    xxhash64,
)

from stationload.functions.literals import constant
from stationload.functions.names import unused_names
from stationload.llm.columns import parquet_origin, storage_position
from stationload.operators.joins import Lookup, get_shuffle_partitions
from stationload.operators.lineage import stage
from stationload.operators.ranking import add_global_row_number

_BYTES_PER_SPLIT = 256 << 20
# Composite key layout: a 64-bit key, then a content hash and a storage position hash of these widths.
_LONG_KEY = "decimal(38, 0)"
_CONTENT_BITS = 32
_PLACE_BITS = 24
# Wide enough for the row index within one file.
_ROW_BITS = 36


class _HistogramBin(NamedTuple):
    """A non-empty key range, bounded by its minimum and maximum observed keys."""

    low: int
    high: int
    n_rows: int
    n_bytes: int


class _Histogram:
    """Exact row counts and `size` totals binned by `key`, with bins refined on demand."""

    def __init__(self, keys: DataFrame):
        self._keys = keys
        self._count([])

    def _count(self, probes: Sequence[int]) -> None:
        bins = self._keys.groupBy(_search_sorted(col("key"), probes).alias("cell"))
        bins = bins.agg(F.min("key"), F.max("key"), count("*"), F.sum("size")).drop(
            "cell"
        )
        self.cells = sorted(_HistogramBin(*map(int, row)) for row in bins.collect())
        self.bytes_below = list(
            accumulate((bin_.n_bytes for bin_ in self.cells), initial=0)
        )

    def splitters(
        self, targets: Sequence[float], max_error: float, fan_out: int
    ) -> list[float]:
        """Return a splitter key for each target byte offset; infinity marks the end of the data.

        Each splitter is within `max_error` bytes of its target, or within half of one key's bytes.
        """
        while True:
            bounds = [self._nearest_bound(target) for target in targets]
            bins_to_refine = Counter(
                self.cells[bisect_right(self.bytes_below, target) - 1]
                for target, bound in zip(targets, bounds)
                if abs(self.bytes_below[bound] - target) > max_error
            )
            probes = {
                bin_.high - (bin_.high - bin_.low) * step // (fan_out * n_targets)
                for bin_, n_targets in bins_to_refine.items()
                for step in range(fan_out * n_targets)
                if bin_.low < bin_.high
            }
            lower_bounds = [bin_.low for bin_ in self.cells]
            if not probes:
                return [
                    lower_bounds[bound] if bound < len(lower_bounds) else math.inf
                    for bound in bounds
                ]
            self._count(sorted(probes.union(lower_bounds)))

    def _nearest_bound(self, target: float) -> int:
        upper = bisect_right(self.bytes_below, target)
        return min(
            (upper - 1, upper), key=lambda bound: abs(self.bytes_below[bound] - target)
        )

    def rows_below(self) -> dict[int, int]:
        """Map each bin's minimum key to the number of rows with a smaller key."""
        cumulative_counts = accumulate((bin_.n_rows for bin_ in self.cells), initial=0)
        return {bin_.low: n_rows for bin_, n_rows in zip(self.cells, cumulative_counts)}


def _search_sorted(key: Column, probes: Sequence[int]) -> Column:
    """Count the sorted probes that are less than or equal to `key`, using binary search."""
    probe_array = constant(list(probes), f"array<{_LONG_KEY}>")
    steps = [1 << bit for bit in reversed(range(len(probes).bit_length()))]

    def advance(index: Column, step: Column) -> Column:
        return when(get(probe_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(constant(steps, "array<int>"), lit(0), advance)


def _plan_shard_splits(
    keys: DataFrame, n_shards: int, tolerance: float
) -> list[tuple[int, int, int]]:
    """Divide shards into task-sized splits, returning (minimum key, shard, first slot) for each."""
    histogram = _Histogram(keys)
    if not histogram.cells:
        return [(0, 0, 0)]
    shard_bytes = histogram.bytes_below[-1] / n_shards
    targets = [shard_bytes * shard for shard in range(1, n_shards)]
    shard_starts = [
        histogram.cells[0].low,
        *histogram.splitters(targets, tolerance * shard_bytes, 64),
    ]

    # Shard boundaries are fixed at this point, so cluster size cannot affect them.
    n_tasks = get_shuffle_partitions(keys.sparkSession)
    splits_per_shard = math.ceil(
        max(n_tasks / n_shards, shard_bytes / _BYTES_PER_SPLIT)
    )
    split_bytes = shard_bytes / splits_per_shard
    targets = [
        split_bytes * split
        for split in range(n_shards * splits_per_shard)
        if split % splits_per_shard
    ]
    split_starts = {
        *shard_starts,
        *histogram.splitters(targets, split_bytes / 4, 4),
    } - {math.inf}

    row_offsets = histogram.rows_below()
    shard_by_start = {
        start: bisect_right(shard_starts, start) - 1 for start in sorted(split_starts)
    }
    return [
        (start, shard, row_offsets[start] - row_offsets[shard_starts[shard]])
        for start, shard in shard_by_start.items()
    ]


def _composite_sort_key(key: Column, position: Column) -> Column:
    """Append a tie-breaker to `key`. `position` only orders rows with the same content hash."""
    content_hash = shiftrightunsigned(xxhash64("text", "doc_id"), 64 - _CONTENT_BITS)
    position_hash = shiftrightunsigned(xxhash64(position), 64 - _PLACE_BITS)
    base_key = coalesce(key.cast("bigint"), lit(0)).cast("decimal(19, 0)")
    tie_breaker = shiftleft(content_hash, _PLACE_BITS) + position_hash
    return (base_key * (1 << _CONTENT_BITS + _PLACE_BITS) + tie_breaker).cast(_LONG_KEY)


def with_input_order_key(docs: DataFrame, output_col: str) -> DataFrame:
    """Add a key that increases with input row order, for order-preserving sharding.

    A direct Parquet scan is ordered by file path, regardless of the file naming scheme. Any other
    input follows partition order and is staged first to make that order stable.
    """
    is_leaf_plan = docs._jdf.queryExecution().analyzed().children().isEmpty()
    if not is_leaf_plan or parquet_origin(docs) is None:
        docs = stage(docs)
    file_metadata, (path_col, file_number_col) = parquet_origin(docs), unused_names(
        docs, wanted="path number"
    )
    indexed = docs.withColumns(
        {path_col: file_metadata["file_path"], output_col: file_metadata["row_index"]}
    )
    files, _ = add_global_row_number(
        indexed.select(path_col).distinct(), [path_col], file_number_col
    )
    indexed = Lookup(files).join(indexed, [path_col], row_key=[output_col])
    return indexed.withColumn(
        output_col, shiftleft(file_number_col, _ROW_BITS) + col(output_col)
    ).drop(path_col, file_number_col)


def shard_by_bytes(
    docs: DataFrame, n_shards: int, key: Column | None = None, tolerance: float = 0.001
) -> DataFrame:
    """Add `size`, `shard` and `slot`, and sort by shard and slot. No partition spans two shards.

    `size` is the UTF-8 byte length of `text` (0 for null) plus 1. Rows are ordered by the integer
    `key`, with null treated as 0. The default, a hash of `doc_id` and `text`, gives a pseudorandom
    order. Slots are consecutive zero-based row numbers within a shard. Ties are broken by a hash of
    `doc_id` and `text`, then a hash of `storage_position`, so hot keys and duplicate rows are also
    split across tasks and shards. Only duplicate rows not read from Parquet are indistinguishable
    and stay together.

    Each shard boundary is off by at most `tolerance` times the shard size, or by half a document.
    Some shards are empty if there are too few rows, and empty input returns no rows.
    """
    if n_shards < 1:
        raise ValueError("There must be at least one shard")
    sort_key_col, text_hash_col, split_col = unused_names(
        docs, wanted="order text_hash piece"
    )
    key = xxhash64("doc_id", "text") if key is None else key
    keyed = docs.withColumns(
        {
            sort_key_col: _composite_sort_key(key, storage_position(docs)),
            text_hash_col: xxhash64("text"),
            "size": expr("coalesce(octet_length(text), 0) + 1L"),
        }
    )
    keys = stage(keyed.select(col(sort_key_col).alias("key"), "size"))
    split_starts, shards, first_slots = zip(
        *_plan_shard_splits(keys, n_shards, tolerance)
    )

    assigned = keyed.withColumn(
        split_col, _search_sorted(col(sort_key_col), split_starts[1:])
    )
    row_number = F.row_number().over(
        Window.partitionBy(split_col).orderBy(sort_key_col, "doc_id", text_hash_col)
    )
    numbered = assigned.repartitionById(len(split_starts), col(split_col)).withColumns(
        {
            "shard": get(constant(shards, "array<int>"), split_col),
            "slot": get(constant(first_slots, "array<bigint>"), split_col)
            + row_number
            - 1,
        }
    )
    return numbered.drop(sort_key_col, text_hash_col, split_col)


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write a new Parquet directory per shard. Reading its files in name order gives slot order."""
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
