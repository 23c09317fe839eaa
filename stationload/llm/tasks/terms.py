"""Hashed term features and a factorization machine for scoring text passages."""

import re
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stationload.llm.tasks.texts import iter_strings

ID_BITS = 21
# Passages are sliding windows of 2 * STRIDE words, so consecutive passages overlap by half.
STRIDE = 128
NO_TERM = 0

_NON_ASCII_SYMBOL = re.compile(r"[^\x00-\x7F\w]")
# Indexed by ASCII code; the last entry covers all non-ASCII characters.
_IS_WORD_CHAR = np.array([chr(code).isalnum() for code in range(128)] + [True])
_STEM_LENGTHS = (4, 6)
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
# Long texts are hashed in chunks that end on a word boundary.
_CHUNK_PATTERN = re.compile(r"(?s).{1,100000}[0-9a-z\x80-\U0010FFFF]*")
_WORDS_PER_BATCH = 100_000
# Term frequency saturation, like k1 in BM25.
_SATURATION = 5


def hashed_words(text: str) -> np.ndarray:
    """Return one row per word: its id and its prefix stem ids (`NO_TERM` if it is too short)."""
    text = text.lower() if text.isascii() else _NON_ASCII_SYMBOL.sub(" ", text.lower())
    return np.concatenate(
        [_hash_terms(chunk) for chunk in _CHUNK_PATTERN.findall(text) or [""]]
    )


def _hash_terms(text: str) -> np.ndarray:
    """Hash words and stems by subtracting prefix sums of a polynomial rolling hash."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    in_word = _IS_WORD_CHAR.take(code_points, mode="clip")
    before_start, end = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2).T
    prefix_sums = np.cumsum(
        code_points * np.full(len(code_points), _HASH_BASE, np.uint64).cumprod()
    )
    inv_powers = np.full(len(code_points), _HASH_BASE_INVERSE, np.uint64).cumprod()[
        before_start
    ]

    hashes = [(prefix_sums[end] - prefix_sums[before_start]) * inv_powers]
    for length in _STEM_LENGTHS:
        stems = (
            prefix_sums.take(before_start + length, mode="clip")
            - prefix_sums[before_start]
        ) * inv_powers
        hashes.append(~stems * (end - before_start > length))
    return (np.column_stack(hashes) >> (64 - ID_BITS)).astype(np.int32)


def count_passages(n_words: np.ndarray) -> np.ndarray:
    """Return the number of passages needed to cover each text. Empty text has one empty passage."""
    return np.maximum((n_words - 1) // STRIDE, 1)


class SparseTermMatrix(NamedTuple):
    """A sparse passage-term matrix in coordinate (COO) format."""

    row: np.ndarray
    column: np.ndarray
    value: np.ndarray
    n_rows: int


def build_term_matrix(
    rows: np.ndarray, columns: np.ndarray, n_rows: int
) -> SparseTermMatrix:
    """Build a sparse matrix from term occurrences, with BM25-style term frequency saturation."""
    entries, counts = np.unique(
        rows.astype(np.int64) << ID_BITS | columns, return_counts=True
    )
    values = counts * (1 + _SATURATION) / (counts + _SATURATION)
    return SparseTermMatrix(
        entries >> ID_BITS, entries & (1 << ID_BITS) - 1, values, n_rows
    )


class FactorizationMachine(NamedTuple):
    """Models log-odds as a bias plus per-term weights plus pairwise dot products of term factors.

    Terms outside the sorted `vocabulary` have zero weights and factors.
    """

    vocabulary: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # One row per factor and one column per term.

    def forward(
        self, passages: SparseTermMatrix
    ) -> tuple[np.ndarray, list[np.ndarray]]:
        """Return each passage's probability and per-factor sums, without enumerating term pairs."""

        def sum_by_passage(
            per_term: np.ndarray, values: np.ndarray = passages.value
        ) -> np.ndarray:
            return np.bincount(
                passages.row, per_term[passages.column] * values, passages.n_rows
            )

        factor_sums = [sum_by_passage(factor) for factor in self.factors]
        self_interactions = sum_by_passage(
            (self.factors**2).sum(axis=0), passages.value**2
        )
        interactions = (
            sum(factor_sum**2 for factor_sum in factor_sums) - self_interactions
        ) / 2
        log_odds = self.bias + sum_by_passage(self.weights) + interactions
        return np.exp(-np.logaddexp(0, -log_odds)), factor_sums

    def score(self, texts: pa.Array) -> pa.Array:
        """Return the maximum passage probability for each text in a batch."""
        return pa.array([probs.max() for _, probs in self._judged(texts)], pa.float64())

    def worst_passages(self, texts: pa.Array) -> pa.Array:
        """Return the term ids of the highest-scoring passage for each text in a batch."""

        def select_top_passage(words: np.ndarray, probs: np.ndarray) -> np.ndarray:
            # All passages tie before training, so break ties by hash to avoid position bias.
            tied = np.flatnonzero(probs == probs.max())
            terms = words[tied[words.sum() % len(tied)] * STRIDE :][: 2 * STRIDE]
            return terms[terms != NO_TERM]

        return pa.array(
            [select_top_passage(*scored) for scored in self._judged(texts)],
            pa.list_(pa.int32()),
        )

    def _judged(self, texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield each text's `hashed_words` and passage probabilities."""
        id_to_column = np.full(1 << ID_BITS, -1, np.int32)
        id_to_column[self.vocabulary] = np.arange(len(self.vocabulary))
        for batch in _iter_batches(map(hashed_words, iter_strings(texts))):
            n_words = np.array(list(map(len, batch)))
            n_passages = count_passages(n_words)
            columns = id_to_column[np.concatenate(batch)]
            word_idx, term_idx = np.nonzero(columns >= 0)
            text_idx = np.repeat(np.arange(len(batch)), n_words)[word_idx]
            passage_idx = (
                word_idx - (n_words.cumsum() - n_words)[text_idx]
            ) // STRIDE - [[0], [1]]
            window, entry = np.nonzero(
                (passage_idx >= 0) & (passage_idx < n_passages[text_idx])
            )
            rows = (n_passages.cumsum() - n_passages)[text_idx[entry]] + passage_idx[
                window, entry
            ]
            probs, _ = self.forward(
                build_term_matrix(
                    rows, columns[word_idx, term_idx][entry], n_passages.sum()
                )
            )
            yield from zip(batch, np.split(probs, n_passages.cumsum()))


def _iter_batches(hashed_texts: Iterable[np.ndarray]) -> Iterator[list[np.ndarray]]:
    batch, n_words = [], 0
    for words in hashed_texts:
        batch.append(words)
        if (n_words := n_words + len(words)) >= _WORDS_PER_BATCH:
            yield batch
            batch, n_words = [], 0
    if batch:
        yield batch
