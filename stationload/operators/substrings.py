"""Substring search of many terms across many texts, implemented as an equi-join.

Comparing every term with every text would require a cross join. Instead, each text is exploded
into n-grams of the term lengths, which are joined to the terms. The cost scales with the texts
alone, however similar they are. A small set of terms is applied as a filter instead of a join.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    contains,
    dense_rank,
    explode,
    expr,
    least,
    length,
    lit,
)

from stationload.functions.literals import constant
from stationload.operators.joins import Lookup, lookup_join, get_shuffle_partitions
from stationload.operators.ranking import first_per_key

# Longer terms are joined on a single n-gram of this length and then compared in full.
NGRAM_LENGTH = 48
_MAX_FILTER_TERMS = 64

_PruneFn = Callable[[DataFrame], DataFrame]


def find_all_matches(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Return each `term` with the other columns of each row whose `text` contains it, deduplicated.

    Terms must be distinct and non-empty. Matching is literal and case-sensitive.
    """
    return _find_matches(terms, texts, thin_out=None).distinct()


def find_top_matches(
    terms: DataFrame, texts: DataFrame, order_by: Sequence[str], k: int
) -> DataFrame:
    """Like `find_all_matches`, but return the top `k` matches per term by `order_by`, with `rank`.

    Rows that tie on `order_by` count as one match and may differ only in `text`.
    """

    def keep_top_k(matches: DataFrame) -> DataFrame:
        rank = dense_rank().over(Window.partitionBy("term").orderBy(*order_by))
        return matches.withColumn("rank", rank).filter(col("rank") <= k)

    return keep_top_k(
        _find_matches(terms, texts, lambda ngrams: keep_top_k(ngrams).drop("rank"))
    ).distinct()


def _find_matches(
    terms: DataFrame, texts: DataFrame, thin_out: _PruneFn | None
) -> DataFrame:
    """Return matches, possibly with duplicates. `thin_out` may prune rows before a shuffle."""
    capped_length = least(length("term"), lit(NGRAM_LENGTH + 1))
    term_lookup = Lookup(terms.select("term"), lengths=collect_set(capped_length))
    if term_lookup.is_small and term_lookup.n_rows <= _MAX_FILTER_TERMS:
        term_array = constant(
            [row.term for row in term_lookup.table.collect()], "array<string>"
        )
        matched_terms = F.filter(term_array, lambda term: contains("text", term))
        return texts.select(
            explode(matched_terms).alias("term"), *_payload_columns(texts)
        )

    # Each text explodes into hundreds of n-grams, so repartition even small inputs for parallelism.
    repartitioned = texts.repartition(
        get_shuffle_partitions(texts.sparkSession), *texts.columns
    )
    matches = _match_short_terms(term_lookup, repartitioned, thin_out)
    long_texts = texts.filter(length("text") > NGRAM_LENGTH)
    has_long_terms = NGRAM_LENGTH + 1 in term_lookup.metrics["lengths"]
    if not has_long_terms or long_texts.isEmpty():
        return matches
    long_terms = term_lookup.table.filter(length("term") > NGRAM_LENGTH)
    return matches.unionByName(_match_long_terms(long_terms, long_texts))


def _payload_columns(texts: DataFrame) -> list[str]:
    return [name for name in texts.columns if name != "text"]


def _explode_ngrams(df: DataFrame, shortest: int, column: str = "text") -> DataFrame:
    """Return one row per start position whose n-gram (`piece`) has length `shortest` or more."""
    start_positions = expr(f"sequence(1, length({column}) - {shortest} + 1)")
    return (
        df.filter(length(column) >= shortest)
        .withColumn("start", explode(start_positions))
        .withColumn("piece", expr(f"substring({column}, start, {NGRAM_LENGTH})"))
    )


def _match_short_terms(
    term_lookup: Lookup, texts: DataFrame, thin_out: _PruneFn | None
) -> DataFrame:
    """Match short terms by joining on every substring that has the length of one of them."""
    lengths = sorted(n for n in term_lookup.metrics["lengths"] if n <= NGRAM_LENGTH)
    ngrams = (
        _explode_ngrams(texts, shortest=1)
        .withColumn("available", length("piece"))
        .withColumn("length", explode(constant(lengths, "array<int>")))
        .filter("length <= available")
        .select(expr("substring(piece, 1, length) AS term"), *_payload_columns(texts))
    )
    if term_lookup.is_small or not thin_out:
        return term_lookup.join(ngrams, ["term"], "inner")
    # No term is frequent after pruning, so there is no need to scan the n-grams for hot keys.
    return term_lookup.join(
        thin_out(ngrams), ["term"], "inner", key_source=term_lookup.table
    )


def _match_long_terms(terms: DataFrame, texts: DataFrame) -> DataFrame:
    """Join each term on its n-gram that is rarest in the texts, then verify the full term."""
    text_ngrams = _explode_ngrams(texts, NGRAM_LENGTH).drop("start")
    term_ngrams = _explode_ngrams(terms, NGRAM_LENGTH, "term").filter(
        f"start % {NGRAM_LENGTH} = 1 OR start + {NGRAM_LENGTH} > length(term)"
    )
    ngram_counts = lookup_join(
        term_ngrams, text_ngrams.groupBy("piece").count(), ["piece"]
    ).fillna({"count": 0})
    rarest_ngrams = first_per_key(ngram_counts, ["term"], ["count", "start"]).select(
        "piece", "term"
    )
    candidates = lookup_join(text_ngrams, rarest_ngrams, ["piece"], "inner")
    return candidates.filter("contains(text, term)").select(
        "term", *_payload_columns(texts)
    )
