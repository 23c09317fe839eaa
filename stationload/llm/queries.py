"""Queries that run each operator on a full corpus table with the production settings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    crc32,
    expr,
    get,
    lit,
    lower,
    lpad,
    posexplode,
    sha2,
    size,
)

from stationload.functions.literals import constant, constant_table
from stationload.llm import (
    bpe,
    chat,
    decontamination,
    language,
    licenses,
    mixing,
    quality,
    sharding,
    simhash,
    toxicity,
    urls,
    whitening,
)
from stationload.llm.corpus import Corpus
from stationload.llm.license_signatures import SIGNATURES
from stationload.llm.tasks.terms import FactorizationMachine
from stationload.llm.vocabulary import Vocabulary

URL_RULES = (
    (urls.ALLOW, "com", "/"),
    (urls.BLOCK, "example.com", "/en/"),
    (urls.ALLOW, "www.example.com", "/en/"),
    (urls.BLOCK, "net", "/es/"),
    (urls.BLOCK, "net", "/fr/"),
)
N_SHARDS = 16
# Source weights at the start, middle and end of training (averaging 5, 2 and 1); the mix evens out.
SCHEDULE_CYCLE = ((6.0, 5.0, 4.0), (1.5, 2.5, 1.5), (0.5, 0.5, 2.5))
# Every match of these license names is reported, even inside the name of another license.
BASE_PHRASES = ("mit license", "apache license", "general public license")
TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5
EMBEDDING_STEPS = 256
N_COMPONENTS = 4
TOKENIZER_FILE = "byte_bpe_50k.json"


def is_held_out() -> Column:
    """Return whether `doc_id` is in the 25% classifier evaluation split; false for null."""
    return (crc32(col("doc_id").cast("string")) % 4).eqNullSafe(2)


def _training_rows(df: DataFrame) -> DataFrame:
    return df.filter(col("doc_id").isNotNull() & ~is_held_out())


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return Corpus(spark, data_dir).read_spread("documents")


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each page is allowed by its URL rule, falling back to its aliases' rules."""
    rules = constant_table(spark, URL_RULES, urls.RULE_SCHEMA)
    return urls.filter_urls(Corpus(spark, data_dir).read("pages"), rules)


def byte_balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum (0 for null text)."""
    checksum = crc32(coalesce("text", lit("")))
    docs = Corpus(spark, data_dir).read("documents").withColumn("text_crc32", checksum)
    return sharding.shard_by_bytes(docs, N_SHARDS).selectExpr(
        *("doc_id", "size", "text_crc32", "'bytes' AS law"),
        *("shard", "slot", "int(null) AS grown_shard"),
    )


def curriculum_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count and position range, ordered by first position."""
    docs = Corpus(spark, data_dir).read("documents")
    mix_plan = mixing.plan_by_id(
        docs, mixing.assign_schedules_round_robin(docs, SCHEDULE_CYCLE)
    )
    return mix_plan.selectExpr(
        *("doc_id", "size", "source_size", "target", "taken"),
        "array_min(positions) AS first_position",
        "array_max(positions) AS last_position",
    ).orderBy(asc_nulls_last("first_position"), "doc_id")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels and the position range of its `BASE_PHRASES` matches."""
    base_priorities = [
        i for i, signature in enumerate(SIGNATURES) if signature.pattern in BASE_PHRASES
    ]
    base_matches = F.filter(
        "matches", lambda match: match["priority"].isin(base_priorities)
    )
    scanned = licenses.scan_licenses(_read_documents(spark, data_dir)).withColumn(
        "base", base_matches
    )
    return scanned.selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(base)) AS n_base",
        "bigint(array_min(base.start)) AS first_word",
        "bigint(array_max(base.start)) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_union(base.label, labels)), ',') AS labels",
        "score",
    )


def toxicity_model(spark: SparkSession, data_dir: str) -> FactorizationMachine:
    """Train the toxicity model on the corpus's labelled documents, excluding the held-out split."""
    corpus = Corpus(spark, data_dir)
    return toxicity.fit_toxicity(
        corpus.read("documents"), _training_rows(corpus.read("labels"))
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    score = toxicity.score_toxicity(toxicity_model(spark, data_dir))
    scored = _read_documents(spark, data_dir).select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that meet the quality threshold and are neither too short nor too repetitive."""
    scored, _ = quality.score_quality(_read_documents(spark, data_dir))
    fails_heuristics = expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words")
    return scored.select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        fails_heuristics.alias("base_failed"),
        (~fails_heuristics & (col("quality") >= QUALITY_THRESHOLD)).alias("kept"),
        "quality",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the lowest ID in its near-duplicate group."""
    groups = simhash.find_near_duplicate_groups(_read_documents(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def maximal_chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format conversations as ChatML with training spans, dropping any contained in a longer one."""
    return chat.format_chats(Corpus(spark, data_dir).read("conversations"))


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark overlap in words and a digest of the matched item IDs."""
    benchmark = Corpus(spark, data_dir).read_as_stored("benchmark")
    return decontamination.find_contamination(
        _read_documents(spark, data_dir), benchmark
    ).selectExpr(
        *("doc_id", "n_words", "n_hit"),
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model fitted on the training split."""
    docs = _read_documents(spark, data_dir)
    prediction = language.identify_language(language.fit_language(_training_rows(docs)))
    classified = docs.select(
        "doc_id", is_held_out().alias("held_out"), prediction.alias("found")
    )
    return classified.select("doc_id", "held_out", "found.*")


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quantize and whiten finite embeddings, returning a row per vector and leading component."""
    embeddings = Corpus(spark, data_dir).read_as_stored("embeddings")
    embeddings = embeddings.filter(whitening.is_finite_vector(col("embedding"))).select(
        "vec_id",
        whitening.quantize_vector(col("embedding"), EMBEDDING_STEPS).alias("vector"),
    )
    vectors = whitening.VectorSet(embeddings, col("vector"))
    model = whitening.fit_whitening(vectors, N_COMPONENTS)
    embeddings = embeddings.withColumn(
        "deviation", vectors.exact_deviation(col("vector"))
    )
    components = posexplode(model.apply(col("vector"))).alias("place", "whitened")
    return embeddings.select("vec_id", "deviation", components).select(
        "vec_id",
        (col("place") + 1).alias("component"),
        lit(vectors.n_rows).cast("bigint").alias("n"),
        "deviation",
        "whitened",
        get(constant(model.explained.tolist(), "array<double>"), "place").alias(
            "explained"
        ),
        lit(vectors.identity_error(model)).alias("identity_error"),
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    vocabulary = Vocabulary(TOKENIZER_FILE)
    return bpe.encode_texts(_read_documents(spark, data_dir), vocabulary).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2("id_bytes", 256).alias("ids_sha256"),
        sha2(bpe.decode_ids("ids", vocabulary), 256).alias("decoded_sha256"),
    )
