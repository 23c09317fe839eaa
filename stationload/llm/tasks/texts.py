"""Helpers for iterating over Arrow text arrays and packing sparse feature counts."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa

Counts = tuple[np.ndarray, np.ndarray]
COUNTS = "struct<ids array<int>, counts array<int>>"


def iter_bytes(texts: pa.Array) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes, treating null as empty."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def iter_strings(texts: pa.Array) -> Iterator[str]:
    """Yield each text as a string, treating null as empty and replacing invalid UTF-8 with U+FFFD."""
    return (text.decode(errors="replace") for text in iter_bytes(texts))


def pack_counts(rows: Iterable[Counts]) -> pa.StructArray:
    """Pack (feature ids, counts) pairs into a column of type `COUNTS`."""
    rows = list(rows)
    fields = [
        pa.array(
            [row[field_idx].astype(np.int32) for row in rows], pa.list_(pa.int32())
        )
        for field_idx in (0, 1)
    ]
    return pa.StructArray.from_arrays(fields, ["ids", "counts"])


def unpack_counts(column: pa.StructArray) -> Iterator[Counts]:
    """Yield the (feature ids, counts) pair for each row. Inverse of `pack_counts`."""
    ids, counts = column.flatten()
    offsets = np.append(0, np.cumsum(ids.value_lengths().to_numpy()))
    ids, counts = ids.flatten().to_numpy(), counts.flatten().to_numpy()
    return ((ids[start:end], counts[start:end]) for start, end in pairwise(offsets))
