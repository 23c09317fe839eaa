"""Exact-size random sampling, independent of row order and partitioning."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, shiftright, struct, xxhash64

_BITS_PER_SCAN = 12
_SORT_LIMIT = 50_000


class ExactSample(NamedTuple):
    """A predicate that selects exactly `size` rows from the source DataFrame."""

    chosen: Column
    size: int


def sample_exact(
    df: DataFrame,
    keys: Sequence[str],
    size_fn: Callable[[int], int],
    seed: int,
    sort_limit: int = _SORT_LIMIT,
) -> ExactSample:
    """Sample `size_fn(row_count)` rows uniformly at random. `keys` must uniquely identify a row.

    Selects the rows with the lowest seeded hashes of their keys. The cutoff is found by counting
    hashes by their leading bits and repeatedly refining the bucket that contains it. No input rows
    are shuffled, and the result is applied as a plain filter.
    """
    row_hash = xxhash64(lit(seed), *keys)
    candidates, shift = df, 64 - _BITS_PER_SCAN
    buckets = _count_buckets(candidates, shiftright(row_hash, shift))
    n_rows = sum(count for _, count in buckets)
    size = remaining = min(size_fn(n_rows), n_rows)
    if size in (0, n_rows):
        return ExactSample(lit(size > 0), size)

    while True:
        for bucket, count in buckets:
            if count >= remaining:
                break
            remaining -= count
        candidates = df.filter(shiftright(row_hash, shift) == bucket)
        if count <= sort_limit or shift == 0:
            break
        shift = max(shift - _BITS_PER_SCAN, 0)
        buckets = _count_buckets(candidates, shiftright(row_hash, shift))

    sort_key = struct(row_hash.alias("ticket"), *keys)
    selected = (
        candidates.select(sort_key.alias("standing"))
        .orderBy("standing")
        .limit(remaining)
    )
    cutoff = struct(*map(lit, selected.agg(F.max("standing")).first()[0]))
    cutoff = cutoff.cast(selected.schema["standing"].dataType)
    return ExactSample((row_hash <= cutoff["ticket"]) & (sort_key <= cutoff), size)


def _count_buckets(df: DataFrame, bucket: Column) -> list[tuple[int, int]]:
    return sorted(df.groupBy(bucket).count().collect())
