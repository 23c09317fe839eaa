"""Tests for the toxicity factorization machine on held-out texts, using made-up insults and groups."""

import random
import re
import zlib
from dataclasses import replace
from itertools import batched, chain, combinations, cycle
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from stationload.functions.literals import constant_table
from stationload.llm import queries, toxicity
from stationload.llm.examples import SampleSize, bounded_sample
from stationload.llm.tasks.terms import (
    NO_TERM,
    FactorizationMachine,
    hashed_words,
    build_term_matrix,
)
from tests.compare import collect_sorted
from tests.llm.rows import (
    documents,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"
INSULTS = ("zork", "vexy", "quaz")
GROUPS = ("jovi", "wyxe", "yuzz")


def make_interaction_texts(first_id: int, n_rows: int) -> list[tuple]:
    """Return (doc_id, text, toxic) rows where only the insult-group pair predicts the label."""
    rng, rows = random.Random(first_id), []
    for i in range(first_id, first_id + n_rows):
        insult, group = rng.randrange(3), rng.randrange(3)
        text = f"{generate_text(i, 30)} {INSULTS[insult]} {generate_text(i + 10**6, 5)} {GROUPS[group]}"
        rows.append((i, text, int(insult == group)))
    return rows


def fit(spark, rows, **overrides) -> FactorizationMachine:
    docs_df = documents(spark, [row[:2] for row in rows])
    labels_df = constant_table(spark, [row[::2] for row in rows], LABELS_SCHEMA)
    return toxicity.fit_toxicity(
        docs_df, labels_df, replace(toxicity.Parameters(), **overrides)
    )


@pytest.fixture(scope="module")
def model(spark):
    return fit(spark, make_interaction_texts(1, 2000))


def test_learns_interactions_that_linear_model_misses(spark, model):
    _, texts, labels = zip(*make_interaction_texts(5001, 400))

    def compute_accuracy(model):
        return np.mean((model.score(pa.array(texts)).to_numpy() >= 0.5) == labels)

    assert compute_accuracy(model) > 0.99
    assert (
        compute_accuracy(fit(spark, make_interaction_texts(1, 2000), n_factors=0)) < 0.9
    )


def reference_terms(text: str) -> list[list[str | None]]:
    words = re.findall(r"[^\W_]+", text.lower())
    return [
        [word, *(f"{word[:n]}-" if len(word) > n else None for n in (4, 6))]
        for word in words
    ]


def test_terms_map_one_to_one_to_ids():
    text = (
        f"{generate_text(1, 200)} ÉCOLE, école_x2 \u201cécoles\u201d 語語語語語 {'y' * 150_000} "
        * 3
    )
    pairs = set(
        zip(chain(*reference_terms(text)), hashed_words(text).ravel(), strict=True)
    )
    assert len(pairs) == len(dict(pairs)) == len({term_id for _, term_id in pairs})
    assert (None, NO_TERM) in pairs


def test_score_matches_max_brute_force_passage_score():
    rng = np.random.default_rng(0)
    ids = {word: hashed_words(word)[0, 0] for word in "abcde"}
    words = sorted(ids, key=ids.get)
    weights = rng.normal(size=5)
    factors = rng.normal(scale=0.3, size=(2, 5))
    model = FactorizationMachine(np.sort(list(ids.values())), 0.3, weights, factors)

    def score_passage(passage: list[str]) -> float:
        features = [
            6 * passage.count(word) / (passage.count(word) + 5) for word in words
        ]
        log_odds = 0.3 + weights @ features
        for i, j in combinations(range(5), 2):
            log_odds += factors[:, i] @ factors[:, j] * features[i] * features[j]
        return 1 / (1 + np.exp(-log_odds))

    lengths = (0, 1, 128, 129, 256, 257, 384, 385, 1000, 120_000, 300)
    texts = [
        rng.choice([*words, "z"], n, p=[0.01] * 5 + [0.95]).tolist() + ["a"]
        for n in lengths
    ]
    expected = [
        max(
            score_passage(text[start : start + 256])
            for start in range(0, max(len(text) - 128, 1), 128)
        )
        for text in texts
    ]
    assert model.score(pa.array(map(" ".join, texts))).to_pylist() == pytest.approx(
        expected
    )


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    passages = build_term_matrix(*rng.integers(0, 6, (2, 30)), 6)
    labels = rng.integers(0, 2, 6)
    point, direction = rng.normal(scale=0.3, size=(2, 6, 3))

    def make_perturbed_model(step: float) -> FactorizationMachine:
        weights, *factors = (point + step * direction).T
        return FactorizationMachine(np.arange(6), step, weights, np.array(factors))

    def compute_loss(step: float) -> float:
        probabilities, _ = make_perturbed_model(step).forward(passages)
        return -np.log(np.where(labels, probabilities, 1 - probabilities)).sum()

    bias_gradient, term_gradients = toxicity.compute_gradient(
        make_perturbed_model(0), passages, labels
    )
    directional_derivative = bias_gradient + (term_gradients * direction).sum()
    assert directional_derivative == pytest.approx(
        (compute_loss(1e-6) - compute_loss(-1e-6)) / 2e-6
    )


def test_long_benign_text_neither_masks_nor_triggers_toxicity(spark, sample_dir):
    corpus_dir = str(Path(sample_dir).with_name("sf0.1"))
    model = queries.toxicity_model(spark, corpus_dir)
    texts_by_label = {0: [], 1: []}
    text_by_id = dict(read_rows(corpus_dir, "documents", "doc_id", "text"))
    for doc_id, toxic in read_rows(corpus_dir, "labels", "doc_id", "toxic"):
        if zlib.crc32(str(doc_id).encode()) % 4 == 2:
            texts_by_label[toxic].append(text_by_id[doc_id])
    benign_padding = [
        " ".join(words)
        for words in batched(" ".join(texts_by_label[0]).split(), 20_000)
    ][:-1]

    def compute_rejection_rate(texts) -> float:
        return np.mean(
            model.score(pa.array(texts)).to_numpy() >= queries.TOXICITY_THRESHOLD
        )

    assert (
        compute_rejection_rate(
            map(" ".join, zip(texts_by_label[1], cycle(benign_padding)))
        )
        > 0.9
    )
    assert (
        compute_rejection_rate(texts_by_label[0]) < 0.005
        and compute_rejection_rate(benign_padding) < 0.2
    )


def test_filter_preserves_edge_case_rows_and_all_columns(spark, model):
    benign_df = with_conflicting_columns(
        documents(spark, [*make_edge_case_rows(0), (90, "zork wyxe")])
    )
    toxic_df = with_conflicting_columns(
        documents(spark, [(91, "Zork, JOVI!"), (None, "vexy wyxe")])
    )
    assert collect_sorted(
        toxicity.drop_toxic(benign_df.union(toxic_df), model, 0.3)
    ) == collect_sorted(benign_df)


def test_empty_training_set_scores_all_texts_as_non_toxic(spark):
    scores = fit(spark, []).score(pa.array([None, "", "zork jovi"]))
    assert scores.to_pylist() == pytest.approx([0.1] * 3)


def test_query_is_accurate_without_leaking_held_out_labels(spark, sample_dir, tmp_path):
    scores = (
        queries.toxicity_scores(spark, sample_dir)
        .toPandas()
        .set_index("doc_id")
        .sort_index()
    )
    labels = read_rows(sample_dir, "labels", "doc_id", "quality", "toxic")
    outcomes = [
        (toxic, scores.predicted[i]) for i, _, toxic in labels if scores.held_out[i]
    ]
    assert (
        outcomes.count((1, 1)) > outcomes.count((1, 0)) and outcomes.count((0, 1)) <= 1
    )

    flipped_labels = [
        (i, quality, toxic ^ int(scores.held_out[i])) for i, quality, toxic in labels
    ]
    docs = read_rows(sample_dir, "documents", "doc_id", "text")[::-1]
    rescored_df = queries.toxicity_scores(
        spark, write_corpus(tmp_path, documents=docs, labels=flipped_labels)
    )
    assert collect_sorted(rescored_df, "doc_id", "score") == list(scores.score.items())


def test_bounded_sample_respects_row_and_size_limits(spark):
    examples_df = spark.range(3000).selectExpr(
        "lpad(id % 1000, 10, '0') AS text", "0 AS label"
    )
    assert bounded_sample(examples_df, SampleSize(50, 10**6), seed=1).count() == 50
    assert bounded_sample(examples_df, SampleSize(50, 95), seed=1).count() == 10
    assert bounded_sample(examples_df, SampleSize(5000, 10**6), seed=1).count() == 1000
