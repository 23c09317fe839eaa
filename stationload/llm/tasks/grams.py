"""Hashed character n-gram features and a linear model for language identification."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stationload.llm.tasks.texts import Counts, iter_strings

UNDETERMINED = "und"
_ID_BITS = 18
N_IDS = 1 << _ID_BITS
_MAX_NGRAM_LENGTH = 3
_SPACE = ord(" ")
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def hashed_grams(text: str) -> Counts:
    """Return 1- to 3-gram ids and counts, collapsing each run of ASCII non-letters to a space."""
    code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), "<u4")
    is_sep = (code_points < 128) & ((code_points < ord("a")) | (code_points > ord("z")))
    code_points = np.where(is_sep, _SPACE, code_points)[
        np.append(True, ~(is_sep[1:] & is_sep[:-1]))
    ]
    hashes = np.zeros(len(code_points) + 1, np.uint32)
    ids = []
    for offset in range(_MAX_NGRAM_LENGTH):
        hashes = (hashes[:-1] + code_points[offset:]) * _HASH_MULTIPLIER
        ids.append(hashes >> (32 - _ID_BITS))
        hashes ^= hashes >> 15
    return np.unique(np.concatenate(ids), return_counts=True)


def count_texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compute n-gram document frequencies for a partition. Id `N_IDS` holds its document count."""
    doc_freq = np.zeros(N_IDS + 1, np.int64)
    for batch in batches:
        doc_freq[N_IDS] += len(batch)
        for text in iter_strings(batch["text"]):
            doc_freq[hashed_grams(text)[0]] += 1
    ids = np.flatnonzero(doc_freq)
    yield pa.record_batch({"id": ids, "n_texts": doc_freq[ids]})


def tf_idf(ngrams: Counts, idf: np.ndarray) -> np.ndarray:
    """Return L2-normalised TF-IDF values for a text's n-grams, using sublinear term frequency."""
    ids, counts = ngrams
    values = (1 + np.log(counts)) * idf[ids]
    return values / np.sqrt(values @ values)


def softmax(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities along the last axis."""
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)


class LanguageModel(NamedTuple):
    """Multinomial logistic regression. Only the n-grams in `ids` have a row in `weights`."""

    languages: list[str]
    idf: np.ndarray
    ids: np.ndarray
    weights: np.ndarray
    temperature: float

    def predict(self, texts: pa.Array) -> pa.StructArray:
        """Return the most likely language and its probability for each text in a batch."""
        id_to_row = np.full(N_IDS, len(self.ids))
        id_to_row[self.ids] = np.arange(len(self.ids))
        weights = (
            np.vstack([self.weights, np.zeros(len(self.languages))]) / self.temperature
        )

        def predict_language(text: str) -> tuple[str, float]:
            if not self.languages or not any(map(str.isalpha, text)):
                return UNDETERMINED, 0.0
            ngrams = hashed_grams(text)
            probs = softmax(tf_idf(ngrams, self.idf) @ weights[id_to_row[ngrams[0]]])
            return self.languages[probs.argmax()], probs.max()

        result_type = pa.struct([("lang_pred", pa.string()), ("score", pa.float64())])
        return pa.array(
            [predict_language(text) for text in iter_strings(texts)], result_type
        )
