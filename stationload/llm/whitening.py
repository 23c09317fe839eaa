"""PCA whitening of embeddings using Golub-Kahan-Lanczos bidiagonalisation.

Let X be the matrix of centred row vectors. Alternating products X v and X^T u build orthonormal
bases U and V with X V = U B for a small bidiagonal matrix B (Golub and Kahan, "Calculating the
Singular Values and Pseudo-Inverse of a Matrix", 1965). The singular values of B converge quickly to
the largest ones of X, giving the principal components and their standard deviations without
forming a covariance matrix.

Each iteration is a single scan that computes both products and a few partial sums per task. Every
new u and v is reorthogonalised against all previous ones. The entries of U stay local to the tasks
that hold the corresponding rows.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrow_udf,
    col,
    concat,
    count,
    floor,
    forall,
    lit,
    posexplode,
    size,
    transform,
    try_add,
    try_multiply,
    try_subtract,
    when,
    zip_with,
)

from stationload.functions.literals import constant
from stationload.llm.tasks import vectors as in_tasks
from stationload.operators.lineage import stage

# Relative to the norm of X: the rounding tolerance, and the minimum singular value of a component.
_ROUNDING, _NEGLIGIBLE = 1e-14, 1e-11
# A singular value is considered below another once its error is within this fraction of their gap.
_CONVERGENCE_MARGIN = 1e-4
# With up to this many tasks, collect partial sums directly. With more, pre-aggregate via a shuffle.
_TASK_COUNT_THRESHOLD = 64


class WhiteningModel(NamedTuple):
    """The fitted `mean`, leading principal `components` (as rows) and their standard deviations."""

    mean: np.ndarray
    components: np.ndarray
    deviations: np.ndarray
    total_variance: float

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component."""
        return self.deviations**2 / self.total_variance

    @property
    def projection(self) -> np.ndarray:
        """The matrix that maps centred vectors to whitened vectors."""
        return self.components.T / self.deviations

    def apply(self, vector: Column) -> Column:
        """Whiten a vector column, returning null where `is_finite_vector` is false.

        Vectors are zero-padded or truncated to the fitted dimension.
        """
        mean, matrix = self.mean, self.projection
        project_udf = arrow_udf(
            lambda batch: in_tasks.project(batch, mean, matrix), "array<double>"
        )
        return project_udf(when(is_finite_vector(vector), _zero_pad(vector, len(mean))))


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is non-null and contains only finite numbers."""
    return forall(vector, lambda entry: entry.between(-1e150, 1e150)).eqNullSafe(True)


def quantize_vector(vector: Column, scale: int) -> Column:
    """Multiply each entry by `scale` and round down, so that near-duplicates compare equal."""
    return transform(vector, lambda entry: floor(entry.cast("double") * scale))


def _zero_pad(vector: Column, length: int) -> Column:
    return F.slice(
        concat(vector, array_repeat(lit(0), length - size(vector))), 1, length
    )


class VectorSet:
    """The distinct finite vectors of a DataFrame, materialized once for repeated scans.

    Deduplication keeps frequently repeated vectors from biasing the components. Shorter vectors
    are zero-padded to the maximum length. Integer entries are summed exactly.
    """

    def __init__(self, df: DataFrame, vector: Column):
        valid_df = df.select(vector.alias("vector")).filter(
            is_finite_vector(col("vector"))
        )
        distinct_df = stage(valid_df.distinct())
        self.n_rows, n_dims = distinct_df.agg(count("*"), F.max(size("vector"))).first()
        self._rows = distinct_df.select(
            _zero_pad(col("vector"), n_dims or 0).alias("vector")
        )
        self._n_tasks = self._rows.rdd.getNumPartitions()

        entries_df = distinct_df.select(posexplode("vector").alias("place", "entry"))
        sum_type = (
            "decimal(38, 0)" if "int" in dict(entries_df.dtypes)["entry"] else "double"
        )
        sums = sorted(
            entries_df.groupBy("place")
            .agg(F.sum(col("entry").cast(sum_type)))
            .collect()
        )
        self.sums = [total for _, total in sums]
        self.mean = np.array([total / self.n_rows for total in self.sums], float)

    def add_up(self, share: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Apply `share` to each batch of centred rows and sum the results element-wise."""
        sum_partition = partial(in_tasks.add_up, mean=self.mean, share=share)
        partial_sums_df = self._rows.mapInArrow(
            sum_partition, "place bigint, total double"
        )
        if self._n_tasks > _TASK_COUNT_THRESHOLD:
            partial_sums_df = partial_sums_df.groupBy("place").sum("total")
        return np.bincount(*zip(*partial_sums_df.collect()))

    def exact_deviation(self, vector: Column) -> Column:
        """Return an integer vector's squared distance from the mean, scaled by `n_rows` squared.

        The scaled result is an exact integer, or null if it overflows 64 bits.
        """
        mean_parts = (divmod(int(total), self.n_rows) for total in self.sums)
        means = [
            {"whole": quotient, "rest": remainder} for quotient, remainder in mean_parts
        ]

        def squared_difference(entry: Column, mean: Column) -> Column:
            diff = try_multiply(try_subtract(entry, mean["whole"]), lit(self.n_rows))
            diff = try_subtract(diff, mean["rest"])
            return try_multiply(diff, diff)

        means = constant(means, "array<struct<whole bigint, rest bigint>>")
        squares = zip_with(_zero_pad(vector, len(self.sums)), means, squared_difference)
        return aggregate(squares, lit(0).cast("bigint"), try_add)

    def identity_error(self, model: WhiteningModel) -> float:
        """Return the maximum absolute difference of the whitened covariance from the identity."""
        n_dims = len(model.deviations)
        if not n_dims:
            return 0.0
        moments = (
            self.add_up(partial(in_tasks.moments, projection=model.projection))
            / self.n_rows
        )
        covariance = moments[n_dims:].reshape(n_dims, n_dims) - np.outer(
            moments[:n_dims], moments[:n_dims]
        )
        return float(np.abs(covariance - np.eye(n_dims)).max())


class _SvdEstimates(NamedTuple):
    """Estimated singular values of X (descending), right singular vectors and error bounds."""

    values: np.ndarray
    vectors: np.ndarray
    errors: np.ndarray


def fit_whitening(
    vectors: VectorSet, n_components: int, seed: int = 42
) -> WhiteningModel:
    """Fit the leading components to double precision, each with its largest entry positive.

    Zero-variance directions are dropped, so the result may have fewer than `n_components`, and has
    none for fewer than two vectors. Components with equal variance are returned in an arbitrary
    orthonormal basis of their subspace. One Lanczos run may find only one of them, so the solver
    restarts from random directions until a run adds nothing or all dimensions are covered.
    """
    if n_components < 1:
        raise ValueError("There must be at least one component")
    n_dims = len(vectors.mean)
    rng = np.random.default_rng(seed)
    values = np.empty(0)
    components = np.empty((0, n_dims))
    if vectors.n_rows < 2:
        return WhiteningModel(vectors.mean, components, values, 0.0)

    norm = math.sqrt(vectors.add_up(lambda batch: np.square(batch).sum(axis=0)).sum())
    n_remaining = n_leading = n_dims
    while n_remaining and n_leading:
        start = _orthogonalise(rng.normal(size=n_dims), components)
        for svd in _bidiagonalise(vectors, start, components, _ROUNDING * norm):
            ranked = np.sort(
                [*values, *svd.values, *[_NEGLIGIBLE * norm] * n_components]
            )
            cutoff = ranked[-n_components]
            tolerance = np.maximum(
                _ROUNDING * norm, _CONVERGENCE_MARGIN * (cutoff - svd.values)
            )
            n_leading = np.count_nonzero((svd.values >= cutoff) & (svd.values > 0))
            n_remaining = n_dims - len(values) - len(svd.values)
            # When few dimensions remain, finishing this run takes fewer scans than restarting.
            if (svd.errors <= tolerance)[: n_leading + 1].all() and n_remaining > len(
                svd.values
            ):
                break
        values = np.append(values, svd.values[:n_leading])
        components = np.vstack([components, svd.vectors[:n_leading]])

    top_k = np.argsort(-values, kind="stable")[:n_components]
    sqrt_n = math.sqrt(vectors.n_rows)
    components[top_k] *= np.sign(
        components[top_k, np.abs(components[top_k]).argmax(axis=1)]
    )[:, None]
    return WhiteningModel(
        vectors.mean, components[top_k], values[top_k] / sqrt_n, (norm / sqrt_n) ** 2
    )


def _orthogonalise(vector: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """Orthogonalise a vector against orthonormal rows. The second pass corrects rounding error."""
    for _ in range(2):
        vector = vector - (basis @ vector) @ basis
    return vector


def _bidiagonalise(
    vectors: VectorSet, start: np.ndarray, converged: np.ndarray, tolerance: float
) -> Iterator[_SvdEstimates]:
    """Yield SVD estimates after each Lanczos step, staying orthogonal to the `converged` vectors.

    `b_matrix` is B, with small reorthogonalisation corrections for U above the superdiagonal.
    `xt_u` caches X^T U, so reorthogonalising a left vector needs no extra scan.
    """
    right_basis = (start / np.linalg.norm(start))[None]
    b_matrix = np.zeros((1, 1))
    xt_u = np.empty((0, len(start)))
    while True:
        sums = vectors.add_up(
            partial(in_tasks.lanczos_products, right=right_basis, triangle=b_matrix)
        )
        (squared_norm,), overlaps, xt_product = np.split(sums, [1, len(right_basis)])
        b_matrix[:-1, -1] += overlaps
        b_matrix[-1, -1] = alpha = math.sqrt(max(squared_norm - overlaps @ overlaps, 0))

        full_basis = np.vstack([converged, right_basis])
        beta = 0.0
        if alpha > tolerance and len(full_basis) < len(start):
            xt_u = np.vstack([xt_u, (xt_product - overlaps @ xt_u) / alpha])
            residual = _orthogonalise(xt_u[-1] - alpha * right_basis[-1], full_basis)
            beta = np.linalg.norm(residual)

        b_left, values, b_right = np.linalg.svd(np.tril(b_matrix, 1))
        yield _SvdEstimates(values, b_right @ right_basis, beta * np.abs(b_left[-1]))
        if beta <= tolerance:
            return
        right_basis = np.vstack([right_basis, residual / beta])
        b_matrix = np.pad(b_matrix, (0, 1))
        b_matrix[-2, -1] = beta
