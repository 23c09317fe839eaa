"""Pipeline stages that turn raw documents into training shards, with the production settings.

Each stage takes a session, the previous stage's output and the corpus directory. All but the last
preserve the input columns, regardless of their names, and return no rows for empty input. See the
operator docstrings for how nulls, ties and duplicate rows are handled.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from stationload.functions.names import unused_names
from stationload.llm import (
    decontamination,
    mixing,
    queries,
    sharding,
    simhash,
    toxicity,
)
from stationload.llm.corpus import Corpus
from stationload.operators.lineage import stage_with_cleanup

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents of any length that contain a passage classified as toxic.

    The classifier is trained on the corpus labels. Null text is treated as empty.
    """
    return toxicity.drop_toxic(
        docs, queries.toxicity_model(spark, sf_dir), queries.TOXICITY_THRESHOLD
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one lowest-ID row per near-duplicate group. Texts with no words form one group."""
    return simhash.drop_near_duplicates(
        docs, simhash.Parameters(shingle_words=3, max_distance=3)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% benchmark overlap. Texts with no words are kept."""
    benchmark = Corpus(spark, sf_dir).read_as_stored("benchmark")
    return decontamination.drop_contaminated(docs, benchmark)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to three times per the curriculum. Texts with no words are dropped."""
    return mixing.mix_documents(
        docs, mixing.assign_schedules_round_robin(docs, queries.SCHEDULE_CYCLE)
    )


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add `size`, `shard` and `slot`, replacing any existing columns with those names.

    Shards preserve row order, whether the input is read from storage or passed in directly. Shard
    boundaries are exact, so they do not depend on how the rows are split across files.
    """
    (order_col,) = unused_names(docs, wanted="place")
    keyed = sharding.with_input_order_key(docs, order_col)
    return sharding.shard_by_bytes(
        keyed, queries.N_SHARDS, col(order_col), tolerance=0
    ).drop(order_col)


def run_stages(spark: SparkSession, sf_dir: str, stages: Sequence[Stage]) -> DataFrame:
    """Run the stages in order on the corpus documents, staging each result in the shared directory.

    Each result is deleted once the next is written, so at most two copies of the corpus exist at once.
    """
    if not stages:
        return Corpus(spark, sf_dir).read_spread("documents")
    *upstream_stages, final_stage = stages
    return stage_with_cleanup(
        spark,
        lambda: final_stage(spark, run_stages(spark, sf_dir, upstream_stages), sf_dir),
    )
