"""Test that each pipeline stage is applied to the output of the previous stage."""

import random
from collections import Counter
from functools import partial
from pathlib import Path
from urllib.parse import urlsplit

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from stationload.llm import queries, stages
from stationload.llm.corpus import Corpus
from stationload.operators.lineage import materialize, stage
from stationload.sources.scratch import make_scratch_path
from tests.compare import collect_sorted
from tests.llm import brute_force
from tests.llm.rows import (
    CONFLICTING_COLUMNS,
    documents,
    read_rows,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def outputs(spark, sample_dir):
    """Run the pipeline on the sample corpus and return each stage's output by name.

    The "n_tables" entry lists the number of staged tables present at the start of each stage.
    """
    stage_inputs, n_tables = [], []
    staging_dir = Path(urlsplit(make_scratch_path(spark, "any")).path).parent
    existing_tables = set(staging_dir.glob("staged-*"))

    def stage_spy(stage_fn, spark, docs, corpus_dir):
        stage_inputs.append(materialize(docs))
        n_tables.append(len(set(staging_dir.glob("staged-*")) - existing_tables))
        return stage_fn(spark, docs, corpus_dir)

    with pytest.MonkeyPatch.context() as patch:
        wrapped = [
            (name, partial(stage_spy, stage_fn))
            for name, stage_fn in corpus_pipeline.STAGES
        ]
        patch.setattr(corpus_pipeline, "STAGES", wrapped)
        final_output = corpus_pipeline.run(spark, sample_dir)
    return dict(zip(dict(wrapped), [*stage_inputs[1:], final_output], strict=True)) | {
        "n_tables": n_tables
    }


def test_retains_only_latest_staged_table(outputs):
    assert outputs["n_tables"] == [0, 1, 1, 1, 1]


def test_drops_toxic_documents(spark, sample_dir, outputs):
    non_toxic = queries.toxicity_scores(spark, sample_dir).filter("predicted = 0")
    assert collect_sorted(outputs["toxicity"], "doc_id") == collect_sorted(
        non_toxic, "doc_id"
    )


def test_deduplication_keeps_first_document_per_component(outputs):
    docs = collect_sorted(outputs["toxicity"])
    fingerprints = [brute_force.fingerprint(doc[1]) for doc in docs]
    component_ids = brute_force.find_connected_components(fingerprints)
    first_docs = {}
    for doc, fingerprint in zip(docs, fingerprints):
        first_docs.setdefault(component_ids[fingerprint], doc)
    assert (
        collect_sorted(outputs["near_duplicates"]) == list(first_docs.values()) != docs
    )


def test_drops_contaminated_documents(sample_dir, outputs):
    docs = collect_sorted(outputs["near_duplicates"])
    items = read_rows(sample_dir, "benchmark", "item_id", "text")
    overlaps = brute_force.find_overlaps((doc[1] for doc in docs), items)
    clean = [
        doc
        for doc, (n_words, positions, _) in zip(docs, overlaps)
        if not 20 * len(positions) >= n_words > 0
    ]
    assert collect_sorted(outputs["decontamination"]) == clean != docs


def test_mixing_preserves_word_count_and_sharding_preserves_rows(outputs):
    docs = collect_sorted(outputs["decontamination"])
    mixed = collect_sorted(outputs["mixing"])
    assert set(mixed) < set(docs) and 1 < max(Counter(mixed).values()) <= 3
    words_before, words_after = (
        sum(len(doc[1].split()) for doc in rows) for rows in (docs, mixed)
    )
    assert words_after == pytest.approx(words_before, rel=0.02)
    assert collect_sorted(outputs["sharding"].drop("size", "shard", "slot")) == mixed
    assert outputs["sharding"].select("shard").distinct().count() == 16


def test_shards_follow_curriculum_order(spark, sample_dir, outputs):
    mixed = stages.mix_sources(spark, stage(outputs["decontamination"]), sample_dir)
    expected = mixed.select("doc_id").collect()
    for sharded in (
        outputs["sharding"],
        stages.deal_into_shards(spark, mixed, sample_dir),
    ):
        assert sharded.orderBy("shard", "slot").select("doc_id").collect() == expected


def test_sharding_preserves_order_for_arbitrary_file_names_and_checkpoints(
    spark, tmp_path
):
    ids = random.Random(0).sample(range(300), 300)
    for name, file_ids in {"a": ids[:20], "b": ids[20:200], "c": ids[200:]}.items():
        pq.write_table(
            pa.table({"doc_id": file_ids, "text": ["w"] * len(file_ids)}),
            tmp_path / name,
        )
    checkpointed = materialize(documents(spark, [(i, "w") for i in ids]))
    for docs in (spark.read.parquet(str(tmp_path)), checkpointed):
        sharded = stages.deal_into_shards(spark, docs, str(tmp_path))
        assert [
            doc_id for *_, doc_id in collect_sorted(sharded, "shard", "slot", "doc_id")
        ] == ids
        assert sharded.columns == [*docs.columns, "size", "shard", "slot"]


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, odd_corpus):
    docs = with_conflicting_columns(Corpus(spark, odd_corpus).read("documents"))
    columns = docs.columns
    for _, stage_fn in corpus_pipeline.STAGES[:-1]:
        docs = stage(stage_fn(spark, docs, odd_corpus))
        assert docs.columns == columns and {
            row[5:] for row in collect_sorted(docs)
        } == {CONFLICTING_COLUMNS}
    assert stages.deal_into_shards(spark, docs, odd_corpus).count() == docs.count()


def test_empty_corpus_produces_no_shards(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).isEmpty()
