"""Tests for SimHash fingerprints and clustering against a brute-force all-pairs reference."""

import random
from collections import Counter

import pyarrow as pa
import pytest

from stationload.functions.literals import constant_table
from stationload.llm import queries, simhash
from stationload.llm.tasks.fingerprints import compute_fingerprints
from tests.compare import collect_sorted
from tests.llm import brute_force
from tests.llm.rows import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    generate_text,
    read_rows,
    with_conflicting_columns,
)


def test_query_matches_brute_force(spark, any_corpus):
    docs = read_rows(any_corpus, "documents", "doc_id", "text")
    fingerprints = [(doc_id, brute_force.fingerprint(text)) for doc_id, text in docs]
    components = brute_force.find_connected_components(bits for _, bits in fingerprints)
    min_doc_ids = {}
    for doc_id, bits in sort_rows(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(components[bits], doc_id)
    expected = [
        (doc_id, f"{bits:016x}", min_doc_ids.get(components[bits]))
        for doc_id, bits in fingerprints
    ]
    assert collect_sorted(queries.near_duplicates(spark, any_corpus)) == sort_rows(
        expected
    )


@pytest.mark.parametrize("width", [1, 3, 5])
def test_chunked_fingerprinting_matches_brute_force(width):
    texts = [generate_text(1, 60_000 + width), "a b c d"]
    actual = compute_fingerprints(pa.array(texts), width, 42).to_pylist()
    assert [bits % 2**64 for bits in actual] == [
        brute_force.fingerprint(t, width) for t in texts
    ]


@pytest.mark.parametrize(
    ("distance", "max_subtree"), [(3, 2048), (3, 60), (1, 16), (0, 1)]
)
@pytest.mark.usefixtures("no_broadcast")
def test_components_match_brute_force_for_dense_clusters_and_chains(
    spark, configure, distance, max_subtree
):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "50")
    rng = random.Random(distance)

    def flip_random_bits(bits: int, n_flips: int) -> int:
        return bits ^ sum(1 << position for position in rng.sample(range(64), n_flips))

    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(200))]
    values += [flip_random_bits(values[3], rng.randint(0, 5)) for _ in range(600)]
    values += [
        flip_random_bits(bits, rng.randint(distance, distance + 1))
        for bits in values[:200]
    ]
    for _ in range(100):
        values.append(flip_random_bits(values[-1], distance))
    values = [bits - 2**63 for bits in values]

    fingerprints_df = constant_table(
        spark, zip(values, values), "fingerprint bigint, name bigint"
    )
    parameters = simhash.Parameters(max_distance=distance, max_subtree=max_subtree)
    component_min = brute_force.find_connected_components(values, distance)
    result_df = simhash.with_component_min(fingerprints_df, "name", parameters)
    assert collect_sorted(result_df, "name", "lowest") == sorted(
        (bits, component_min[bits]) for bits in values
    )


def test_deduplication_keeps_one_row_per_cluster(spark, either_join):
    long_text = generate_text(1, 5000)
    expected_rows = [
        (2, long_text),
        (5, generate_text(2, 40)),
        (5, generate_text(3, 40)),
        (7, None),
        (None, generate_text(4, 40)),
    ]
    duplicate_rows = [
        (3, long_text.upper() + " more"),
        (None, long_text),
        (8, " "),
        *expected_rows[1:3],
        expected_rows[4],
    ]
    duplicate_rows += [(100 + i, generate_text(2, 40)) for i in range(200)]
    docs_df = with_conflicting_columns(documents(spark, duplicate_rows + expected_rows))
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(collect_sorted(deduplicated_df)) == Counter(
        (*row, None, *CONFLICTING_COLUMNS) for row in expected_rows
    )
