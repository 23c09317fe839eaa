"""Toxicity scoring with a factorization machine over hashed terms.

Each term has a linear weight and a few latent factors, and every pair of terms in a passage adds
the dot product of their factors (Rendle, "Factorization Machines", 2010). This lets the model learn
that an insult and a group name are toxic together even if each is harmless in other contexts.

The model scores overlapping passages that cover the whole text and takes the maximum, so benign
surrounding text cannot dilute an insult. Labels are per document, so training alternates between
selecting each text's highest-scoring passage and fitting the model to those passages
(Andrews et al., "Support Vector Machines for Multiple-Instance Learning", 2002).
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, xxhash64

from stationload.functions.names import unused_names
from stationload.llm.examples import SampleSize, bounded_sample
from stationload.llm.tasks.terms import (
    ID_BITS,
    FactorizationMachine,
    SparseTermMatrix,
    build_term_matrix,
)
from stationload.operators.lineage import materialize

# The sample size is bounded, so more tasks would make the partitions too small.
_MAX_TASKS = 32
_PRIOR_ODDS = 1 / 9
_INIT_NOISE_SCALE = 0.03


@dataclass(frozen=True)
class Parameters:
    """Training hyperparameters.

    Training runs `n_rounds` of `n_epochs` epochs each on a `sample` of the labelled texts. Every
    hashed term can have a weight and factors, but the two L1 penalties keep most of them at zero.
    """

    sample: SampleSize = SampleSize(max_examples=16_000, max_bytes=48 << 20)
    n_factors: int = 4
    weight_l1: float = 0.3
    factor_l1: float = 1.0
    weight_rate: float = 2.0
    factor_rate: float = 0.06
    n_rounds: int = 4
    n_epochs: int = 3
    batch_size: int = 32
    seed: int = 42


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, parameters: Parameters = Parameters()
) -> FactorizationMachine:
    """Train on the `text` of documents whose `doc_id` has a `toxic` value of 0 or 1 in `labels`.

    Other labels and null ids are ignored, and an id with both labels counts as toxic. Null text is
    treated as empty. With no training examples, the model scores every text 0.1.
    """
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    valid_labels = valid_labels.groupBy("doc_id").agg(
        F.max("toxic").cast("int").alias("label")
    )
    matched_labels = valid_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = matched_labels.orderBy(
        xxhash64(lit(parameters.seed), "doc_id"), "doc_id"
    )
    sampled_labels = broadcast(
        materialize(sampled_labels.limit(parameters.sample.max_examples))
    )
    examples = docs.select("doc_id", "text").join(sampled_labels, "doc_id")
    examples = bounded_sample(examples, parameters.sample, parameters.seed)
    n_partitions = min(docs.sparkSession.sparkContext.defaultParallelism, _MAX_TASKS)
    examples = materialize(examples.repartition(n_partitions, "ticket"))

    optimizer = DualAveragingOptimizer(parameters)
    for _ in range(parameters.n_rounds):
        passages = examples.select(
            "ticket", "label", _most_toxic_passage(optimizer.model()).alias("terms")
        )
        passages = passages.toArrow().sort_by("ticket")
        optimizer.learn(
            passages["terms"].combine_chunks(), passages["label"].to_numpy()
        )
    return optimizer.model()


def _most_toxic_passage(model: FactorizationMachine) -> Column:
    return arrow_udf(lambda texts: model.worst_passages(texts), "array<int>")("text")


def score_toxicity(
    model: FactorizationMachine, text_col: Column | str = "text"
) -> Column:
    """Score text of any length by its maximum passage probability, treating null as empty."""
    return arrow_udf(lambda texts: model.score(texts), "double")(text_col)


def drop_toxic(
    docs: DataFrame, model: FactorizationMachine, threshold: float
) -> DataFrame:
    """Keep rows whose `text` scores below `threshold`. Preserves duplicates and does not shuffle."""
    (score_col,) = unused_names(docs, wanted="score")
    return (
        docs.withColumn(score_col, score_toxicity(model))
        .filter(col(score_col) < threshold)
        .drop(score_col)
    )


class DualAveragingOptimizer:
    """Minimises the log loss by adaptive dual averaging (Duchi et al., 2011), over all term ids.

    Each parameter is derived from its accumulated gradient and stays zero while the L1 penalty
    exceeds its magnitude. All-zero factors have zero gradient, so they start with decaying noise.
    """

    def __init__(self, parameters: Parameters):
        self._parameters, self._n_passes = parameters, 0
        self._rng = np.random.default_rng(parameters.seed)
        group_sizes = [1, parameters.n_factors]
        self._penalties = np.repeat(
            [parameters.weight_l1, parameters.factor_l1], group_sizes
        )
        self._rates = np.repeat(
            [parameters.weight_rate, parameters.factor_rate], group_sizes
        )
        self._slopes, self._squares = np.zeros(
            (2, 1 << ID_BITS, sum(group_sizes)), np.float32
        )
        self._noise = self._rng.standard_normal(
            (1 << ID_BITS, parameters.n_factors), np.float32
        )
        self._bias_slope = self._bias_square = 0.0

    def learn(self, passages: pa.ListArray, labels: np.ndarray) -> None:
        """Train for `n_epochs` epochs on passages given as lists of term ids."""
        batch_size = self._parameters.batch_size
        for _ in range(self._parameters.n_epochs):
            self._n_passes += 1
            noise = _INIT_NOISE_SCALE * max(
                1 - self._n_passes / (2 * self._parameters.n_epochs + 1), 0
            )
            order = self._rng.permutation(len(labels))
            for batch in (
                order[i : i + batch_size] for i in range(0, len(order), batch_size)
            ):
                self._step(passages.take(batch), labels[batch], noise)

    def model(self) -> FactorizationMachine:
        """Return the current model, pruning terms whose weight and factors are all zero."""
        seen_ids = np.flatnonzero(self._squares[:, 0])
        return self._machine(seen_ids[self._values(seen_ids).any(axis=0)], noise=0)

    def _values(self, ids: np.ndarray) -> np.ndarray:
        """Return the given terms' weights (first row) and factors (remaining rows)."""
        grad_sums = self._slopes[ids]
        penalties = self._penalties * self._n_passes
        thresholded = np.clip(grad_sums, -penalties, penalties) - grad_sums
        values = (self._rates * thresholded / (1 + np.sqrt(self._squares[ids]))).T
        # Keep weights non-negative so that benign words cannot offset a nearby insult.
        values[0] = np.maximum(values[0], 0)
        return values

    def _machine(self, ids: np.ndarray, noise: float) -> FactorizationMachine:
        values = self._values(ids)
        bias = np.log(_PRIOR_ODDS) - self._bias_slope / (1 + np.sqrt(self._bias_square))
        return FactorizationMachine(
            ids, bias, values[0], values[1:] + noise * self._noise[ids].T
        )

    def _step(self, passages: pa.ListArray, labels: np.ndarray, noise: float) -> None:
        ids, columns = np.unique(passages.flatten().to_numpy(), return_inverse=True)
        matrix = build_term_matrix(
            passages.value_parent_indices().to_numpy(), columns, len(labels)
        )
        bias_grad, term_grads = compute_gradient(
            self._machine(ids, noise), matrix, labels
        )
        self._bias_slope += bias_grad
        self._bias_square += bias_grad**2
        self._slopes[ids] += term_grads
        self._squares[ids] += term_grads**2


def compute_gradient(
    model: FactorizationMachine, passages: SparseTermMatrix, labels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return gradients of the summed log loss for the bias and each term's weight and factors."""
    probs, factor_sums = model.forward(passages)
    errors = probs - labels
    weighted_errors = errors[passages.row] * passages.value

    def sum_by_term(per_entry: np.ndarray) -> np.ndarray:
        return np.bincount(passages.column, per_entry, len(model.vocabulary))

    self_interactions = sum_by_term(weighted_errors * passages.value)
    factor_grads = [
        sum_by_term(weighted_errors * factor_sum[passages.row])
        - factor * self_interactions
        for factor, factor_sum in zip(model.factors, factor_sums)
    ]
    return errors.sum(), np.column_stack([sum_by_term(weighted_errors), *factor_grads])
