"""Language identification using sparse logistic regression on TF-IDF character n-grams.

The weights are learned by follow-the-regularised-leader (FTRL) with an elastic-net penalty (McMahan
et al., "Ad Click Prediction: a View from the Trenches", 2013), which leaves most of them exactly
zero. Temperature scaling then turns the logits into calibrated probabilities (Guo et al., "On
Calibration of Modern Neural Networks", 2017).
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from stationload.llm.examples import SampleSize, balanced_sample
from stationload.llm.tasks import grams
from stationload.llm.tasks.grams import LanguageModel, hashed_grams
from stationload.llm.tasks.texts import COUNTS, iter_strings, pack_counts, unpack_counts

_TEMPERATURES = np.geomspace(0.05, 20, 241)


@dataclass(frozen=True)
class Parameters:
    """Training hyperparameters.

    N-gram IDF is computed over all labelled texts. The weights are trained on a `sample` of them,
    with `calibration_share` held out to fit the temperature. The sample is balanced by language,
    so rare languages are learned too and scores are not biased towards common ones.
    `alpha` and `beta` set the per-coordinate learning rate:
    alpha / (beta + sqrt(sum of squared gradients)).
    """

    sample: SampleSize = SampleSize(max_examples=6000, max_bytes=24 << 20)
    calibration_share: float = 0.2
    alpha: float = 1.0
    beta: float = 0.05
    l1: float = 0.05
    l2: float = 0.01
    epochs: int = 2
    seed: int = 42


class _Example(NamedTuple):
    rows: np.ndarray
    values: np.ndarray
    language: int


def fit_language(
    docs: DataFrame, parameters: Parameters = Parameters()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, ignoring rows with null `lang` or no letters."""
    labelled = docs.select("text", col("lang").alias("label"))
    labelled = labelled.filter(col("label").isNotNull() & col("text").rlike(r"\p{L}"))
    idf = _inverse_frequencies(labelled)

    count_ngrams = arrow_udf(
        lambda texts: pack_counts(map(hashed_grams, iter_strings(texts))), COUNTS
    )
    sample = balanced_sample(labelled, parameters.sample, parameters.seed)
    sample = sample.select("ticket", "label", count_ngrams("text").alias("grams"))
    sample = sample.toArrow().sort_by("ticket")
    labels = sample["label"].to_pylist()
    ngram_counts = sample["grams"].combine_chunks()
    languages = sorted(set(labels))
    ngram_ids = np.unique(ngram_counts.field("ids").flatten().to_numpy())
    examples = [
        _Example(
            np.searchsorted(ngram_ids, counts[0]),
            grams.tf_idf(counts, idf),
            languages.index(label),
        )
        for counts, label in zip(unpack_counts(ngram_counts), labels)
    ]

    n_train = len(examples) - int(parameters.calibration_share * len(examples))
    weights = _fit_ftrl(
        examples[:n_train], (len(ngram_ids), len(languages)), parameters
    )
    temperature = _fit_temperature(examples[n_train:], weights)
    nonzero_mask = weights.any(axis=1)
    return LanguageModel(
        languages, idf, ngram_ids[nonzero_mask], weights[nonzero_mask], temperature
    )


def identify_language(model: LanguageModel, text: Column | str = "text") -> Column:
    """Predict the full text's language as a struct of `lang_pred` and its probability, `score`.

    Ties are broken by language sort order. Null texts and texts without letters yield `und` with
    score 0, as does every text if the model had no training data.
    """
    return_type = "struct<lang_pred string, score double>"
    return arrow_udf(lambda texts: model.predict(texts), return_type)(text)


def _inverse_frequencies(docs: DataFrame) -> np.ndarray:
    """Compute the smoothed inverse document frequency of each id in the fixed n-gram id space."""
    partial_counts = docs.select("text").mapInArrow(
        grams.count_texts, "id bigint, n_texts bigint"
    )
    doc_frequencies = (
        partial_counts.groupBy("id").agg(F.sum("n_texts").alias("n_texts")).toArrow()
    )
    n_texts = np.zeros(grams.N_IDS + 1)
    n_texts[doc_frequencies["id"].to_numpy()] = doc_frequencies["n_texts"].to_numpy()
    return (1 + np.log((1 + n_texts[-1]) / (1 + n_texts[:-1]))).astype(np.float32)


def _fit_ftrl(
    examples: Sequence[_Example], shape: tuple[int, int], parameters: Parameters
) -> np.ndarray:
    """Train with FTRL-Proximal and return the weight matrix, indexed by n-gram and language."""
    z, sqrt_n = np.zeros(shape), np.zeros(shape)

    def compute_weights(z: np.ndarray, sqrt_n: np.ndarray) -> np.ndarray:
        soft_thresholded = z - np.clip(z, -parameters.l1, parameters.l1)
        return -soft_thresholded / (
            (parameters.beta + sqrt_n) / parameters.alpha + parameters.l2
        )

    for _ in range(parameters.epochs):
        for indices, values, language in examples:
            old_z, old_sqrt_n = z[indices], sqrt_n[indices]
            weights = compute_weights(old_z, old_sqrt_n)
            errors = grams.softmax(values @ weights)
            errors[language] -= 1
            gradient = np.outer(values, errors)
            sqrt_n[indices] = new_sqrt_n = np.sqrt(old_sqrt_n**2 + gradient**2)
            z[indices] = (
                old_z
                + gradient
                - (new_sqrt_n - old_sqrt_n) / parameters.alpha * weights
            )
    return compute_weights(z, sqrt_n)


def _fit_temperature(examples: Sequence[_Example], weights: np.ndarray) -> float:
    """Return the softmax temperature with the lowest log loss on held-out examples."""
    if not examples:
        return 1.0
    logits = np.array([example.values @ weights[example.rows] for example in examples])
    logits -= logits.max(axis=1, keepdims=True)
    # As in Platt scaling, allow for one wrong label to avoid overconfidence on an error-free sample.
    smoothing = 1 / (len(examples) + 1)
    targets = np.full(logits.shape, smoothing / logits.shape[1])
    targets[np.arange(len(examples)), [example.language for example in examples]] += (
        1 - smoothing
    )

    def log_loss(temperature: float) -> float:
        scaled = logits / temperature
        return np.log(np.exp(scaled).sum(axis=1)).sum() - (targets * scaled).sum()

    return float(min(_TEMPERATURES, key=log_loss))
