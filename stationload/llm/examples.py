"""Bounded samples of labelled texts for fitting classifiers."""

from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from stationload.functions.literals import constant_table
from stationload.operators.joins import lookup_join
from stationload.operators.lineage import stage

_N_BYTES = "coalesce(octet_length(text), 0) AS n_bytes"


@dataclass(frozen=True)
class SampleSize:
    """Sample limits: stop at `max_examples` texts, or after the text that reaches `max_bytes`."""

    max_examples: int
    max_bytes: int


def bounded_sample(examples: DataFrame, size: SampleSize, seed: int) -> DataFrame:
    """Sample uniformly from the distinct (`text`, `label`) pairs, so duplicates count once.

    Each pair gets a seeded hash, `ticket`, and the lowest hashes are selected. This gives a random
    order that is independent of the storage layout. Only the selected texts are shuffled.
    """
    examples = _with_sample_hash(examples, seed)
    selected = _take_within_limit(
        examples.selectExpr("ticket", _N_BYTES).distinct().orderBy("ticket"), size
    )
    if not selected:
        return examples.limit(0)
    return examples.filter(col("ticket") <= selected[-1].ticket).distinct()


def balanced_sample(examples: DataFrame, size: SampleSize, seed: int) -> DataFrame:
    """Sample like `bounded_sample`, but with roughly equal counts per label, including rare ones.

    A label with fewer texts than its quota contributes all of them, and other labels fill the rest.
    Texts are selected by their expected rank within the label, which avoids a per-label sort.
    `ticket` is then rehashed so that sorting by it mixes the labels evenly.
    """
    examples = _with_sample_hash(examples, seed)
    candidates = stage(examples.selectExpr("ticket", "label", _N_BYTES).distinct())
    expected_rank = (col("ticket") / 2.0**64 + 0.5) * col("count")
    with_counts = lookup_join(
        candidates, candidates.groupBy("label").count(), ["label"], "inner"
    )
    hashes = [
        (row.ticket,)
        for row in _take_within_limit(
            with_counts.orderBy(expected_rank, "ticket"), size
        )
    ]
    sample_keys = broadcast(
        constant_table(examples.sparkSession, hashes, "ticket bigint")
    )
    sample = examples.join(sample_keys, "ticket", "left_semi").distinct()
    return sample.withColumn("ticket", xxhash64("ticket"))


def _with_sample_hash(examples: DataFrame, seed: int) -> DataFrame:
    sample_hash = xxhash64(lit(seed), "text", "label").alias("ticket")
    return examples.select(sample_hash, "text", "label")


def _take_within_limit(sorted_df: DataFrame, size: SampleSize) -> list[Row]:
    """Collect the leading rows of a sorted DataFrame with `n_bytes`, up to the sample limits."""
    rows = sorted_df.limit(size.max_examples).collect()
    cumulative_bytes = accumulate((row.n_bytes for row in rows), initial=0)
    return [
        row
        for row, bytes_before in zip(rows, cumulative_bytes)
        if bytes_before < size.max_bytes
    ]
