"""Tests for histogram-sort sharding: balance, ordering, contiguous slots and a single shuffle."""

import random
import zlib
from itertools import accumulate, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from stationload.llm import queries
from stationload.llm.columns import storage_position
from stationload.llm.sharding import shard_by_bytes, write_shards
from stationload.operators.lineage import stage
from tests.compare import collect_sorted
from tests.llm.rows import (
    CONFLICTING_COLUMNS,
    documents,
    sort_rows,
    make_edge_case_rows,
    read_rows,
    with_conflicting_columns,
)


def assert_sorted_and_gapless(pdf):
    assert pdf.shard.is_monotonic_increasing
    assert list(pdf.slot) == list(pdf.groupby("shard").cumcount())


@pytest.fixture(scope="module")
def skewed(spark):
    """Documents with IDs skewed toward zero, plus both int64 bounds; a third share one text."""
    rng = random.Random(0)
    ids = {
        -(2**63),
        2**63 - 1,
        *range(3000),
        *(int(2 ** rng.uniform(12, 62)) for _ in range(3000)),
    }
    return documents(
        spark, [(i, "é" * rng.randint(0, 20) if i % 3 else "same") for i in ids]
    )


def test_query_assigns_each_document_to_one_shard(spark, any_corpus):
    result_df = queries.byte_balanced_shards(spark, any_corpus)
    expected = [
        (
            (i, 1, 0)
            if text is None
            else (i, len(text.encode()) + 1, zlib.crc32(text.encode()))
        )
        for i, text in read_rows(any_corpus, "documents", "doc_id", "text")
    ]
    assert collect_sorted(result_df, "doc_id", "size", "text_crc32") == sort_rows(
        expected
    )
    pdf = result_df.toPandas()
    assert_sorted_and_gapless(pdf)
    sizes = pdf.groupby("shard")["size"].sum().reindex(range(16), fill_value=0)
    assert (sizes - sizes.mean()).abs().max() <= pdf["size"].max()


@pytest.mark.parametrize("by_id", [False, True])
def test_shard_boundaries_are_within_tolerance_for_any_key_distribution(skewed, by_id):
    pdf = shard_by_bytes(skewed, 5, col("doc_id") if by_id else None, 0.002).toPandas()
    assert_sorted_and_gapless(pdf)
    assert pdf.doc_id.is_monotonic_increasing == by_id
    sizes = pdf.groupby("shard")["size"].sum()
    assert list(sizes.cumsum() / sizes.mean()) == pytest.approx(
        [1, 2, 3, 4, 5], abs=0.002
    )


def test_zero_tolerance_matches_global_sort(skewed):
    ids, texts = zip(*collect_sorted(skewed, "doc_id", "text"))
    offsets = list(accumulate((len(text.encode()) + 1 for text in texts), initial=0))
    targets = (offsets[-1] * shard / 7 for shard in range(8))
    boundaries = [
        min(range(len(offsets)), key=lambda i: abs(offsets[i] - target))
        for target in targets
    ]
    expected = [
        (doc_id, shard, slot)
        for shard, (start, end) in enumerate(pairwise(boundaries))
        for slot, doc_id in enumerate(ids[start:end])
    ]
    sharded_df = shard_by_bytes(skewed, 7, col("doc_id"), tolerance=0)
    assert collect_sorted(sharded_df, "doc_id", "shard", "slot") == expected


def test_single_shuffle_splits_each_shard_across_partitions(skewed, configure, capsys):
    expected = collect_sorted(shard_by_bytes(skewed.repartition(3), 2))
    configure("spark.sql.shuffle.partitions", "24")
    sharded_df = shard_by_bytes(skewed, 2)
    sharded_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert collect_sorted(sharded_df) == expected
    partitions = (
        sharded_df.withColumn("task", spark_partition_id()).toPandas().groupby("task")
    )
    assert (
        len(partitions) == 24
        and partitions.size().max() < 400
        and (partitions.shard.nunique() == 1).all()
    )


def assert_balanced_shards(sharded_df, n_shards):
    pdf = sharded_df.withColumn("task", spark_partition_id()).toPandas()
    assert_sorted_and_gapless(pdf)
    sizes = pdf.groupby("shard")["size"].sum()
    assert list(sizes / sizes.mean()) == pytest.approx([1] * n_shards, abs=0.01)
    assert pdf.groupby("task")["size"].sum().max() <= sizes.max()
    return pdf


@pytest.mark.parametrize("frequent", [-(2**63), 7, 2**63 - 1])
def test_hot_key_is_split_across_shards(skewed, frequent):
    docs_df = skewed.withColumn(
        "rank", expr(f"if(doc_id % 2 = 0, {frequent}L, doc_id)")
    )
    assert assert_balanced_shards(shard_by_bytes(docs_df, 8, col("rank")), 8)[
        "rank"
    ].is_monotonic_increasing


def test_duplicate_staged_rows_are_split_across_shards(spark):
    rows = [(i, f"text {i}") if i % 2 else (None, "same") for i in range(4000)]
    sharded_df = shard_by_bytes(stage(documents(spark, rows)), 8)
    assert_balanced_shards(sharded_df, 8)
    assert collect_sorted(sharded_df, "doc_id", "text") == sort_rows(rows)


def test_exact_sharding_by_storage_position_is_independent_of_file_layout(
    skewed, configure
):
    def shard_by_storage_position(n_partitions):
        docs_df = stage(
            skewed.repartitionByRange(n_partitions, "doc_id").sortWithinPartitions(
                "doc_id"
            )
        )
        return shard_by_bytes(docs_df, 4, storage_position(docs_df), tolerance=0)

    expected = collect_sorted(shard_by_storage_position(2))
    configure("spark.sql.files.maxRecordsPerFile", "300")
    sharded_df = shard_by_storage_position(7)
    assert assert_balanced_shards(sharded_df, 4).doc_id.is_monotonic_increasing
    assert collect_sorted(sharded_df) == expected


def test_preserves_user_column_that_shadows_file_metadata(spark):
    docs_df = stage(
        documents(spark, [(1, "same")] * 8).withColumn("_metadata", lit("own"))
    )
    assert set(assert_balanced_shards(shard_by_bytes(docs_df, 4), 4)["_metadata"]) == {
        "own"
    }


def test_handles_null_keys_and_preserves_other_columns(spark):
    docs_df = with_conflicting_columns(documents(spark, make_edge_case_rows(0)))
    pdf = shard_by_bytes(docs_df, 4, key=lit(None)).toPandas()
    assert_sorted_and_gapless(pdf)
    assert len(pdf) == docs_df.count() and pdf.shard.nunique() > 1
    assert list(pdf.columns) == [*docs_df.columns, "shard", "slot"]
    assert all(
        (pdf[name] == name).all() for name in CONFLICTING_COLUMNS if name != "size"
    )


def test_written_files_are_in_slot_order(skewed, tmp_path):
    write_shards(shard_by_bytes(skewed, 2), str(tmp_path / "out"))
    slots = [
        [
            slot
            for file in sorted(shard_dir.glob("*.parquet"))
            for slot in pq.read_table(file)["slot"]
        ]
        for shard_dir in (tmp_path / "out").glob("shard=*")
    ]
    assert sum(map(len, slots)) == skewed.count() and len(slots) == 2
    assert all(
        [slot.as_py() for slot in shard] == list(range(len(shard))) for shard in slots
    )
