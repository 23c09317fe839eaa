"""Test the prefix-filtered join against a brute-force sliding-window search."""

import hashlib
import random
from collections import Counter

import pytest

from stationload.functions.literals import constant_table
from stationload.llm import decontamination, queries
from stationload.llm.decontamination import (
    Parameters,
    drop_contaminated,
    find_contamination,
)
from tests.compare import collect_sorted
from tests.llm.brute_force import find_overlaps
from tests.llm.rows import (
    documents,
    sort_rows,
    make_edge_case_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def test_query_matches_brute_force(spark, any_corpus):
    doc_ids, texts = zip(*read_rows(any_corpus, "documents", "doc_id", "text"))
    overlaps = find_overlaps(
        texts, read_rows(any_corpus, "benchmark", "item_id", "text")
    )
    expected = []
    for doc_id, (n_words, positions, item_ids) in zip(doc_ids, overlaps):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        is_contaminated = 20 * len(positions) >= n_words > 0
        expected.append(
            (doc_id, n_words, len(positions), len(item_ids), digest, is_contaminated)
        )
    assert any(row[-1] for row in expected)
    assert collect_sorted(queries.benchmark_overlap(spark, any_corpus)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("shingle_words", [1, 4, 20])
def test_near_misses_and_overlapping_windows(spark, no_broadcast, shingle_words):
    rng = random.Random(shingle_words)

    def random_text(n_words: int) -> str:
        return " ".join(rng.choices(["a", "B,", "é"], [5, 5, 1], k=n_words))

    items = [
        (i, random_text(rng.choice([3, 6, 8, 9, 9, 12, 15]))) for i in range(8, 28)
    ] + [(9, "é é")]
    texts = [random_text(rng.randint(0, 60)) for _ in range(150)] + [
        items[0][1],
        "a " * 500,
    ] * 3
    parameters = Parameters(window_words=9, shingle_words=shingle_words)
    actual = find_contamination(
        documents(spark, list(enumerate(texts))),
        constant_table(spark, items, ITEMS_SCHEMA),
        parameters,
    )
    expected = find_overlaps(texts, items, 9)
    for row, (n_words, positions, item_ids) in zip(
        sorted(actual.collect()), expected, strict=True
    ):
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(positions),
            item_ids,
        )
        assert [pos for span in row.spans for pos in range(*span)] == sorted(positions)
        assert len(row.spans) == sum(pos - 1 not in positions for pos in positions)


def test_small_vocabulary_yields_few_candidates(spark, monkeypatch):
    rng = random.Random(0)
    original_verify = decontamination._verified
    counts = []

    def verify_spy(candidates, shingles):
        counts.extend(
            [candidates.count(), original_verify(candidates, shingles).count()]
        )
        return original_verify(candidates, shingles)

    monkeypatch.setattr(decontamination, "_verified", verify_spy)
    texts = [" ".join(rng.choices("01", k=2000)) for _ in range(10)]
    items = [(i, " ".join(rng.choices("01", k=60 if i else 11))) for i in range(100)]
    docs = documents(spark, list(enumerate(texts)))
    actual = find_contamination(docs, constant_table(spark, items, ITEMS_SCHEMA))
    expected = [
        (i, len(positions), ids)
        for i, (_, positions, ids) in enumerate(find_overlaps(texts, items))
    ]
    assert collect_sorted(actual, "doc_id", "n_hit", "item_ids") == expected
    assert counts[0] <= 10 * counts[1]


def test_drops_documents_with_at_least_five_percent_overlap(spark, either_join):
    passage = generate_text(7, 13)
    clean_rows = [
        *make_edge_case_rows(0),
        (80, f"{generate_text(8, 248)} {passage}"),
        (81, passage.rpartition(" ")[0]),
    ]
    contaminated_rows = [
        (80, f"{generate_text(8, 247)} {passage}"),
        *[(None, passage.upper())] * 50,
    ]
    docs = with_conflicting_columns(documents(spark, clean_rows + contaminated_rows))
    actual = drop_contaminated(
        docs, constant_table(spark, [(1, passage)], ITEMS_SCHEMA)
    )
    assert actual.columns == docs.columns
    assert Counter(collect_sorted(actual)) == Counter(
        collect_sorted(with_conflicting_columns(documents(spark, clean_rows)))
    )


def test_benchmark_without_words_drops_no_documents(spark):
    docs = documents(spark, make_edge_case_rows(0))
    assert (
        drop_contaminated(docs, constant_table(spark, [(1, "?")], ITEMS_SCHEMA)).count()
        == docs.count()
    )
