"""Test text signals against a brute-force reference and the label model against ground truth."""

import re
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from stationload.functions.literals import constant_table
from stationload.llm import quality, queries
from stationload.llm.corpus import Corpus
from stationload.llm.tasks.signals import signals
from tests.compare import collect_sorted
from tests.llm.brute_force import split_words
from tests.llm.rows import (
    documents,
    sort_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

TEXT_FRAGMENTS = ["a ", "a a a a ", "É", "🙂#", "\n", "\r", "\x0b", "\x1c", "\xa0"]


def reference_signals(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    counts = Counter(ngrams)
    repeated_positions = {
        i + k for i, ngram in enumerate(ngrams) if counts[ngram] > 1 for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    n_dup_lines = sum(line in lines[:i] for i, line in enumerate(lines))
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
    )


@given(st.lists(st.sampled_from(TEXT_FRAGMENTS)))
@settings(deadline=None, database=None)
def test_signals_match_reference(fragments):
    text = "".join(fragments) * 2
    assert tuple(signals(pa.array([text]))[0].as_py().values())[
        :5
    ] == reference_signals(text)


def test_signals_use_under_200_mb_for_20_mb_text():
    script = """
import resource, numpy as np, pyarrow as pa
from stationload.llm.tasks.signals import signals

half = np.random.default_rng(0).integers(97, 123, 10_000_002, np.uint8)
half[::6], half[::600] = 32, 10
texts = pa.array([half.tobytes() * 2])
signals(pa.array(["a a"]))
before = resource.getrusage(resource.RUSAGE_SELF).ru_maxrss
assert signals(texts)[0]["n_repeat_words"].as_py() == len(half) // 3
assert resource.getrusage(resource.RUSAGE_SELF).ru_maxrss - before < 180_000
"""
    subprocess.run(
        [sys.executable, "-c", script], cwd=Path(__file__).parents[2], check=True
    )


def test_query_counts_match_reference(spark, any_corpus):
    result = queries.quality_verdicts(spark, any_corpus)
    docs = read_rows(any_corpus, "documents", "doc_id", "text")
    counts = [(doc_id, *reference_signals(text)) for doc_id, text in docs]
    expected = [(*row, row[1] < 20 or 100 * row[5] > 30 * row[1]) for row in counts]
    assert collect_sorted(result.drop("kept", "quality")) == sort_rows(expected)
    assert result.where("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_predictions_agree_with_held_out_labels(spark, sample_dir):
    scored = queries.quality_verdicts(spark, sample_dir).where("NOT base_failed")
    predictions = dict(collect_sorted(scored, "doc_id", "kept"))
    labels = read_rows(sample_dir, "labels", "doc_id", "quality")
    confusion = Counter(
        (label, predictions[doc_id])
        for doc_id, label in labels
        if doc_id in predictions
    )
    assert confusion[1, True] > 50 * confusion[1, False]
    assert confusion[0, False] > 9 * confusion[0, True]


def test_label_model_recovers_accuracies_and_downweights_noisy_rule(spark):
    rng = np.random.default_rng(0)
    accuracies = np.array([0.95, 0.9, 0.85, 0.8, 0.55])
    labels = np.where(rng.random((20_000, 1)) < 0.7, 1, -1)
    vote_matrix = np.where(rng.random((20_000, 5)) < accuracies, labels, -labels)
    vote_matrix[rng.random((20_000, 5)) >= 0.8] = quality.ABSTAIN
    votes = constant_table(spark, zip(vote_matrix.tolist()), "votes array<int>")
    model = quality.fit_label_model(votes, [quality.Rule("any", "true", "true")] * 5)
    assert model.accuracies() == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    cases = ([1, 0, 0, 0, -1], [-1, 0, 0, 0, 1])
    high_posterior, low_posterior = (
        spark.range(1).select(*(model.posterior(lit(v)) for v in cases)).first()
    )
    assert high_posterior > 0.9 and low_posterior < 0.2


def test_clean_corpus_keeps_all_documents(spark):
    docs = documents(spark, [(i, generate_text(i, 25 + i)) for i in range(300)])
    scored, _ = quality.score_quality(with_conflicting_columns(docs))
    assert scored.where("quality >= 0.5").count() == 300


def test_document_is_not_rejected_when_all_rules_abstain(spark):
    patterns = [[1, 1]] * 900 + [[0, -1]] * 100 + [[0, 0]]
    votes = constant_table(spark, zip(patterns), "votes array<int>")
    model = quality.fit_label_model(votes, [quality.Rule("any", "true", "true")] * 2)
    assert spark.range(1).select(model.posterior(lit([0, 0]))).first()[0] > 0.8


def reference_posteriors(
    votes: list[list[int]], rules: list[quality.Rule]
) -> list[float]:
    """Compute posteriors by expectation-maximisation, looping over rules and vote patterns."""
    pattern_counts = Counter(map(tuple, votes))
    posteriors = {
        pattern: 0.1 if quality.BAD in pattern else 0.99 for pattern in pattern_counts
    }
    for _ in range(500):
        prior = (
            sum(n * posteriors[pattern] for pattern, n in pattern_counts.items()) + 3
        ) / (len(votes) + 4)
        odds = dict.fromkeys(pattern_counts, prior / (1 - prior))
        for i, rule in enumerate(rules):
            pseudocount = 1 if rule.good else 1e-9
            bad_counts = {-1: 1, 0: 1, 1: 0.1 * pseudocount}
            good_counts = {-1: 0.1, 0: 1, 1: pseudocount}
            for pattern, n in pattern_counts.items():
                bad_counts[pattern[i]] += n * (1 - posteriors[pattern])
                good_counts[pattern[i]] += n * posteriors[pattern]
            for pattern in pattern_counts:
                vote = pattern[i]
                ratio = (
                    good_counts[vote]
                    / sum(good_counts.values())
                    / bad_counts[vote]
                    * sum(bad_counts.values())
                )
                odds[pattern] *= min(ratio, 1) if vote == quality.BAD else max(ratio, 1)
        posteriors = {pattern: value / (1 + value) for pattern, value in odds.items()}
    return [posteriors[tuple(pattern)] for pattern in votes]


def test_scores_and_predictions_match_reference_em(spark, sample_dir):
    scored, model = quality.score_quality(Corpus(spark, sample_dir).read("documents"))
    votes = [pattern for _, pattern in collect_sorted(scored, "doc_id", "votes")]
    expected = np.array(reference_posteriors(votes, quality.RULES))
    actual = (
        queries.quality_verdicts(spark, sample_dir).toPandas().sort_values("doc_id")
    )
    assert model.converged and list(actual.quality) == pytest.approx(expected, abs=1e-4)
    assert list(actual.kept) == list(~actual.base_failed & (expected >= 0.5))


def test_distributed_fit_matches_local_fit_and_logs_non_convergence(spark, caplog):
    vote_matrix = np.random.default_rng(0).integers(-1, 2, (300, 20))
    votes = constant_table(spark, zip(vote_matrix.tolist()), "votes array<int>")
    rules = [quality.Rule("any", "true", "true")] * 20
    local_model, distributed_model = (
        quality.fit_label_model(votes, rules, 2, limit) for limit in (300, 299)
    )
    assert distributed_model.chances == pytest.approx(local_model.chances)
    assert not distributed_model.converged and "not settled in 2 rounds" in caplog.text
