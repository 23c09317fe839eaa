"""Batched multiplication of a vector column by small matrices."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa


def to_centred_matrix(vectors: pa.Array, mean: np.ndarray) -> np.ndarray:
    """Stack vectors as rows and subtract `mean`. Vectors must be non-null and match its length."""
    return vectors.flatten().to_numpy().reshape(len(vectors), len(mean)) - mean


def add_up(
    batches: Iterable[pa.RecordBatch],
    mean: np.ndarray,
    share: Callable[[np.ndarray], np.ndarray],
) -> Iterator[pa.RecordBatch]:
    """Apply `share` to each batch of centred rows and sum the results over the partition."""
    totals = sum(share(to_centred_matrix(batch["vector"], mean)) for batch in batches)
    if np.ndim(totals):
        yield pa.record_batch({"place": np.arange(len(totals)), "total": totals})


def lanczos_products(
    rows: np.ndarray, right: np.ndarray, triangle: np.ndarray
) -> np.ndarray:
    """Return the partial sums of p^T p, U^T p and X^T p for a batch of rows.

    Here p = X v - beta * u, where v is the last vector in `right`. The left vectors U have one
    entry per row, so instead of being stored they are recomputed from X V = U `triangle`, using
    exactly the operations that originally produced them.
    """
    left = np.zeros((len(right) - 1, len(rows)))
    for step, right_vector in enumerate(right):
        product = rows @ right_vector - triangle[:step, step] @ left[:step]
        if step < len(left):
            left[step] = product / triangle[step, step]
    return np.concatenate([[product @ product], left @ product, product @ rows])


def moments(rows: np.ndarray, projection: np.ndarray) -> np.ndarray:
    """Return the column sums of the projected rows, followed by the flattened Gram matrix."""
    projected = rows @ projection
    return np.concatenate([projected.sum(axis=0), (projected.T @ projected).ravel()])


def project(vectors: pa.Array, mean: np.ndarray, projection: np.ndarray) -> pa.Array:
    """Centre each vector and multiply it by `projection`, preserving nulls."""
    projected = to_centred_matrix(vectors.drop_null(), mean) @ projection
    lengths = vectors.is_valid().to_numpy(zero_copy_only=False) * projection.shape[1]
    offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
    return pa.ListArray.from_arrays(offsets, projected.ravel(), mask=vectors.is_null())
