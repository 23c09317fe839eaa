"""Test language identification on held-out texts. The two test languages are synthetic."""

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from stationload.functions.literals import constant_table
from stationload.llm import language, queries
from stationload.llm.examples import SampleSize, balanced_sample
from stationload.llm.tasks.grams import hashed_grams
from tests.compare import collect_sorted
from tests.llm.rows import (
    generate_text,
    read_rows,
    with_conflicting_columns,
    write_corpus,
)

ALPHABETS = {"north": "aeiklmnst", "south": "aeoblmrsé"}


def texts(seed: int, n: int) -> list[tuple[str, str]]:
    """Generate (text, language) pairs with texts short enough that some are ambiguous."""
    languages = random.Random(seed).choices(list(ALPHABETS), k=n)
    return [
        (generate_text(seed + i, 1 + i % 2, ALPHABETS[lang]), lang)
        for i, lang in enumerate(languages)
    ]


def fit(spark, rows, **overrides):
    docs = with_conflicting_columns(
        constant_table(spark, rows, "text string, lang string")
    )
    return language.fit_language(docs, language.Parameters(**overrides))


@pytest.fixture(scope="module")
def model(spark):
    return fit(
        spark, [*texts(0, 3000), (None, "none"), ("123", "digits"), ("abc", None)]
    )


def test_scores_are_calibrated(model):
    held_out, labels = zip(*texts(10_000, 3000))
    predictions = model.predict(pa.array(held_out))
    correct = np.array(predictions.field(0).to_pylist()) == labels
    scores = predictions.field(1).to_numpy()
    assert 0.9 < correct.mean() < 1 and scores.mean() == pytest.approx(
        correct.mean(), abs=0.015
    )


def test_idf_uses_all_texts_and_l1_penalty_zeroes_weights(spark, model):
    rows = texts(0, 3000)
    doc_freq = np.bincount(np.concatenate([hashed_grams(text)[0] for text, _ in rows]))
    assert model.idf[: len(doc_freq)] == pytest.approx(
        1 + np.log(3001 / (1 + doc_freq))
    )
    assert 0 < len(fit(spark, rows, l1=2.0).ids) < len(model.ids) / 5


def reference_ngram_counts(text: str) -> Counter:
    normalized = re.sub(r"[\x00-`{-\x7f]+", " ", f" {text.lower()} ")
    return Counter(
        normalized[i : i + n] for n in (1, 2, 3) for i in range(len(normalized) - n + 1)
    )


@pytest.mark.parametrize(
    "text", ["a", "Banana-bandana, 12 BANANAS!", "ÉCOLE école 語語語"]
)
def test_hashed_ngram_counts_match_reference(text):
    assert sorted(hashed_grams(text)[1]) == sorted(
        reference_ngram_counts(text).values()
    )


def test_ftrl_weights_match_reference():
    rng = np.random.default_rng(0)
    params = language.Parameters()
    examples = [
        (rng.permutation(6)[:3], rng.random(3), rng.integers(3)) for _ in range(30)
    ]
    z, grad_sq_sums = Counter(), Counter()

    def weight(key: tuple) -> float:
        thresholded = math.copysign(max(abs(z[key]) - params.l1, 0), z[key])
        return -thresholded / (
            (params.beta + math.sqrt(grad_sq_sums[key])) / params.alpha + params.l2
        )

    for features, values, label in examples * params.epochs:
        exp_logits = [
            math.exp(sum(weight((f, k)) * v for f, v in zip(features, values)))
            for k in range(3)
        ]
        for (feature, value), k in product(zip(features, values), range(3)):
            grad = (exp_logits[k] / sum(exp_logits) - (k == label)) * value
            prev_sq_sum = grad_sq_sums[feature, k]
            sigma = (
                math.sqrt(prev_sq_sum + grad**2) - math.sqrt(prev_sq_sum)
            ) / params.alpha
            z[feature, k] += grad - sigma * weight((feature, k))
            grad_sq_sums[feature, k] += grad**2
    expected = np.array(
        [[weight((feature, k)) for k in range(3)] for feature in range(6)]
    )
    assert language._fit_ftrl(examples, (6, 3), params) == pytest.approx(expected)


def test_temperature_scales_margin_to_empirical_log_odds():
    examples = [
        language._Example([0], np.ones(1), int(i % 5 == 0)) for i in range(1000)
    ]
    temperature = language._fit_temperature(examples, np.array([[3.0, 0.0]]))
    assert temperature == pytest.approx(3 / math.log(4), rel=0.02)


def test_ties_are_broken_by_language_sort_order(model):
    (prediction,) = (
        model._replace(weights=0 * model.weights).predict(pa.array(["é"])).to_pylist()
    )
    assert prediction == {"lang_pred": "north", "score": 0.5}


def test_texts_without_letters_are_undetermined(model):
    assert model.languages == list(ALPHABETS)
    predictions = model.predict(pa.array([None, "", " 12, ½ 🙂_"])).to_pylist()
    assert predictions == [{"lang_pred": "und", "score": 0.0}] * 3


def test_prediction_uses_full_text_and_handles_unseen_scripts(model):
    long_text = generate_text(1, 20, "aelms") * 5000 + generate_text(
        2, 500, ALPHABETS["south"]
    )
    long_pred, unseen_pred = model.predict(pa.array([long_text, "語"])).to_pylist()
    assert long_pred["lang_pred"] == "south" and unseen_pred["lang_pred"] in ALPHABETS


def test_query_is_accurate_without_label_leakage(spark, sample_dir, tmp_path):
    predictions = collect_sorted(queries.document_languages(spark, sample_dir))
    docs = sorted(read_rows(sample_dir, "documents", "doc_id", "text", "lang"))
    correct = [
        doc[2] == lang
        for doc, (_, held_out, lang, _) in zip(docs, predictions)
        if held_out
    ]
    assert len(correct) > 200 and np.mean(correct) > 0.98

    masked = [
        (*doc[:2], "xx" if row[1] else doc[2]) for doc, row in zip(docs, predictions)
    ]
    masked_predictions = queries.document_languages(
        spark, write_corpus(tmp_path, documents=masked[::-1])
    )
    assert collect_sorted(masked_predictions) == predictions


def test_learns_rare_language_despite_class_imbalance(spark):
    rare_rows = [(generate_text(i, 30, "qvwxyz"), "rare") for i in range(3)]
    model = fit(spark, [*texts(0, 5000), *rare_rows], sample=SampleSize(60, 1 << 20))
    assert model.predict(pa.array([generate_text(9, 30, "qvwxyz")])).field(
        0
    ).to_pylist() == ["rare"]


def test_sample_is_balanced_by_label_and_deduplicated(spark):
    class_sizes = {"common": 9000, "usual": 900, "rare": 4}
    rows = [(f"text {i}", label) for label, n in class_sizes.items() for i in range(n)]
    examples = constant_table(
        spark, rows + rows[-1:] * 5000, "text string, label string"
    )
    sample = balanced_sample(examples, SampleSize(404, 1 << 20), seed=1)
    counts = Counter(label for (label,) in collect_sorted(sample, "label"))
    assert (counts.total(), counts["rare"]) == (404, 4)
    assert counts["common"] == pytest.approx(200, abs=35)
    assert balanced_sample(
        examples.limit(0), SampleSize(404, 1 << 20), seed=1
    ).isEmpty()
