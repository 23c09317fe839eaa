"""Tests for whitening by bidiagonalisation against a direct covariance eigendecomposition."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array, col, lit

from stationload.functions.literals import constant_table
from stationload.llm import queries
from stationload.llm.whitening import VectorSet, fit_whitening
from tests.compare import collect_sorted
from tests.llm.rows import read_rows, with_conflicting_columns, write_corpus

RNG = np.random.default_rng(0)
RANDOM_ORTHOGONAL_MATRIX = np.linalg.qr(RNG.normal(size=(60, 60)))[0]


class FakeVectorSet:
    """In-memory `VectorSet` that splits its rows into three batches and counts scans."""

    def __init__(self, rows: np.ndarray):
        self.n_rows = len(rows)
        self.mean = rows.mean(axis=0)
        self.n_scans = 0
        self._batches = np.array_split(rows - self.mean, 3)

    def add_up(self, share):
        self.n_scans += 1
        return sum(map(share, self._batches))


def make_vectors_with_stddevs(*stddevs: float) -> np.ndarray:
    """Return vectors with standard deviations proportional to `stddevs` along orthogonal axes."""
    axes = np.array(stddevs)[:, None] * RANDOM_ORTHOGONAL_MATRIX[: len(stddevs)]
    return np.vstack([axes, -axes])


HARD_CASES = {
    "nearly round": RNG.normal(size=(500, 60)),
    "far from the origin": RNG.integers(-9, 9, (200, 12)) + 1e9,
    "exactly round": make_vectors_with_stddevs(*[1] * 60),
    "ties at the top": make_vectors_with_stddevs(
        9, 9, 9, 5, 4, 3, *np.linspace(1, 0.1, 54)
    ),
    "a tie at the cut": make_vectors_with_stddevs(9, 8, 7, 5, 5, 5, 1),
    "nearly tied": make_vectors_with_stddevs(
        9 + 1e-9, 9, 5 + 1e-6, 5, *np.linspace(1, 0.1, 40)
    ),
    "very unequal": make_vectors_with_stddevs(1e4, 1e2, 1, 0.1, 0.01),
    "repeated columns": np.tile(RNG.normal(size=(2000, 30)), 2),
    "a plane": make_vectors_with_stddevs(3, 2),
    "three rows": RNG.normal(size=(3, 60)),
    "one dimension": RNG.normal(size=(9, 1)),
}


@pytest.mark.parametrize("case", HARD_CASES)
def test_components_are_the_leading_eigenvectors(case):
    rows = HARD_CASES[case]
    model = fit_whitening(FakeVectorSet(rows), 4)
    centred = rows - rows.mean(axis=0)
    covariance = centred.T @ centred / len(rows)
    expected = np.linalg.svdvals(centred)[: min(4, np.linalg.matrix_rank(centred))]
    assert model.deviations == pytest.approx(expected / math.sqrt(len(rows)), rel=1e-10)
    assert model.total_variance == pytest.approx(np.trace(covariance))
    residuals = (
        model.components @ covariance
        - model.deviations[:, None] ** 2 * model.components
    )
    assert np.abs(residuals).max() < 1e-12 * model.deviations[0] ** 2
    whitened = centred @ model.projection
    assert whitened.T @ whitened / len(rows) == pytest.approx(
        np.eye(len(expected)), abs=1e-9
    )


def test_decaying_spectrum_converges_in_far_fewer_scans_than_dimensions():
    vectors = FakeVectorSet(RNG.normal(size=(2000, 500)) / np.arange(1, 501))
    assert len(fit_whitening(vectors, 4).deviations) == 4 and vectors.n_scans < 40


def assert_query_matches_reference(spark, corpus_dir: str, n_components: int) -> None:
    input_rows = read_rows(corpus_dir, "embeddings", "vec_id", "embedding")
    valid_rows = sorted(
        row
        for row in input_rows
        if row[1] and np.isfinite(np.array(row[1], float)).all()
    )
    quantized = np.floor(256 * np.array([vector for _, vector in valid_rows])).astype(
        np.int64
    )
    distinct_vectors = np.unique(quantized, axis=0)
    n = len(distinct_vectors)
    sums = distinct_vectors.sum(axis=0)
    eigenvalues, eigenvectors = np.linalg.eigh(np.cov(distinct_vectors.T, bias=True))

    result_pdf = (
        queries.whitened_embeddings(spark, corpus_dir).toPandas().sort_values("vec_id")
    )
    assert set(result_pdf.component) == set(range(1, n_components + 1)) and set(
        result_pdf.n
    ) == {n}
    assert (
        result_pdf.identity_error.nunique() == 1
        and result_pdf.identity_error.max() < 1e-10
    )
    for component, component_pdf in result_pdf.groupby("component"):
        expected = (
            (quantized - sums / n)
            @ eigenvectors[:, -component]
            / math.sqrt(eigenvalues[-component])
        )
        expected *= np.sign(expected @ component_pdf.whitened.to_numpy())
        assert list(component_pdf.vec_id) == [vec_id for vec_id, _ in valid_rows]
        assert list(component_pdf.deviation) == list(
            ((n * quantized - sums) ** 2).sum(axis=1)
        )
        assert list(component_pdf.whitened) == pytest.approx(expected, abs=1e-9)
        assert component_pdf.explained.unique() == pytest.approx(
            [eigenvalues[-component] / eigenvalues.sum()]
        )


def test_query_matches_reference_eigendecomposition(spark, sample_dir):
    assert_query_matches_reference(spark, sample_dir, 4)


def test_invalid_vectors_are_dropped_and_duplicates_are_fitted_once(spark, tmp_path):
    vectors = [[0.5, -0.25, 1]] * 300 + [
        [0.501, -0.249, 1],
        [-1, 0.1, 1],
        [2, 2, 1],
        [0, -3, 1],
    ]
    vectors += [
        None,
        [1, None, 1],
        [math.nan, 0, 0],
        [0, math.inf, 0],
        [0, 0, -math.inf],
    ]
    assert_query_matches_reference(
        spark, write_corpus(tmp_path, embeddings=list(enumerate(vectors))), 2
    )


def test_identical_vectors_yield_no_components(spark, tmp_path):
    corpus_dir = write_corpus(tmp_path, embeddings=[(1, [1, 2]), (2, [1, 2])])
    assert queries.whitened_embeddings(spark, corpus_dir).isEmpty()


def test_short_vectors_are_zero_padded_and_other_columns_are_ignored(spark):
    vectors = [[], [2.0], [0.0, 1.0], [2.0, 1.0], None, [math.nan]]
    df = constant_table(spark, enumerate(vectors), "vector int, place array<double>")
    model = fit_whitening(VectorSet(with_conflicting_columns(df), col("place")), 4)
    whitened = [
        row[1]
        for row in collect_sorted(df.withColumn("place", model.apply(col("place"))))
    ]
    assert np.allclose(whitened[:4], [[-1, -1], [1, -1], [-1, 1], [1, 1]])
    assert whitened[4:] == [None, None]


def test_exact_deviation_handles_large_values_and_is_null_on_int64_overflow(spark):
    df = constant_table(
        spark, [([2**62 + k],) for k in (0, 1, 3)], "vector array<bigint>"
    )
    deviation = VectorSet(df, col("vector")).exact_deviation
    deviations_df = df.select(
        deviation(col("vector")), deviation(array(lit(0).cast("bigint")))
    )
    assert collect_sorted(deviations_df) == [(1, None), (16, None), (25, None)]
