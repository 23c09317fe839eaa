"""Detect benchmark passages in documents using a prefix-filtered set join.

Each window of an item is a set of word shingles. A document can only contain the window if it has
all of them, so with shingles ordered by ascending corpus frequency, a one-shingle prefix is enough
to find every candidate (Chaudhuri et al., "A Primitive Operator for Similarity Joins", 2006). The
shingle's offset in the window determines the candidate's start position, where the words are then
verified. Only DataFrame functions are used, and each text is tokenized once.

In content such as numeric tables, even the rarest shingle is the prefix of many windows and occurs
at many positions. Such a hot key would produce a cross product, so its windows are instead joined
on their first shingle plus a hash of the words starting there, then verified in the same way.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    explode,
    expr,
    least,
    lit,
    posexplode_outer,
    sha2,
    shiftright,
    shiftrightunsigned,
    size,
    sort_array,
    split,
    unhex,
    when,
    xxhash64,
)

from stationload.functions.literals import constant
from stationload.functions.names import unused_names
from stationload.llm.columns import normalized_words
from stationload.operators.joins import Lookup, lookup_join
from stationload.operators.lineage import materialize, materialize_with_metrics, stage

# The Bloom filter has at most 2 ** 22 cells of 64 bits, regardless of benchmark size.
_CELL_BITS = 22
# A prefix is a hot key if both its window count and its occurrence count exceed this threshold.
_CROWD = 4


@dataclass(frozen=True)
class Parameters:
    """A document is contaminated if at least one word in `words_per_hit` is part of a match.

    `shingle_words` only trades candidate count against cost; it does not affect the result.
    """

    window_words: int = 13
    words_per_hit: int = 20
    shingle_words: int = 5


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, parameters: Parameters = Parameters()
) -> DataFrame:
    """Return `doc_id`, `n_words`, `n_hit`, `spans`, `item_ids` and `contaminated` for each row.

    A window is `window_words` consecutive `normalized_words` of an item's `text`, or the whole item
    if it is shorter. Words inside any matched window count as hits, and `spans` lists their ranges
    (zero-based, `start` inclusive, `end` exclusive). `item_ids` lists the matched items as sorted
    strings; an item with a null id produces hits but is not listed.

    Null and blank texts have no words and are never flagged; an empty benchmark flags nothing.
    Duplicate items count once, and duplicate documents each produce a row.
    """
    word_counts, hits = _search_corpus(docs, benchmark, parameters)
    return (
        Lookup(hits.drop("n_words"))
        .join(word_counts, ["text_key"], row_key=["doc_id"])
        .selectExpr(
            "doc_id",
            "n_words",
            "coalesce(n_hit, 0) AS n_hit",
            "coalesce(spans, array()) AS spans",
            "coalesce(item_ids, array()) AS item_ids",
            "coalesce(contaminated, false) AS contaminated",
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, parameters: Parameters = Parameters()
) -> DataFrame:
    """Return the rows not flagged by `find_contamination`, preserving duplicates."""
    (join_key,) = unused_names(docs, wanted="text_key")
    _, hits = _search_corpus(docs, benchmark, parameters)
    flagged_keys = hits.filter("contaminated").select("text_key").toDF(join_key)
    keyed = docs.withColumn(join_key, _text_key())
    return (
        Lookup(flagged_keys)
        .join(keyed, [join_key], "left_anti", row_key=["doc_id"])
        .drop(join_key)
    )


def _text_key() -> Column:
    """Hash the text so that duplicates share a key and are verified only once."""
    return unhex(sha2(coalesce("text", lit("")), 256)).alias("text_key")


def _search_corpus(
    docs: DataFrame, benchmark: DataFrame, parameters: Parameters
) -> tuple[DataFrame, DataFrame]:
    """Return word counts per document, and one row per distinct text that matches a window."""
    sizes = {f"{name}s": sort_array(collect_set(name)) for name in ("width", "length")}
    item_windows, sizes = materialize_with_metrics(
        _benchmark_windows(benchmark, parameters), **sizes
    )
    windows = item_windows.drop("item_id").distinct()
    window_shingles = windows.withColumn(
        "offset", expr("explode(sequence(0, length - width))")
    )
    window_shingles = window_shingles.withColumn("shingle", _shingle_at("offset"))
    scanned = stage(_scan_shingles(docs, window_shingles, **sizes))
    shingles = stage(
        scanned.filter("is_shared").drop("doc_id", "is_first", "is_shared").distinct()
    )
    matches = materialize(
        _verified(_find_candidates(shingles, window_shingles), shingles)
    )

    passages = matches.select("text_key", "passage").distinct()
    passages = lookup_join(
        passages, item_windows.select("passage", "item_id"), ["passage"], "inner"
    )
    items = passages.groupBy("text_key").agg(
        sort_array(collect_set("item_id")).alias("item_ids")
    )
    hits = _merge_spans(matches).join(items, "text_key", "left")
    is_contaminated = col("n_hit") * parameters.words_per_hit >= col("n_words")
    word_counts = scanned.filter("is_first").select("doc_id", "n_words", "text_key")
    return word_counts, hits.withColumn("contaminated", is_contaminated)


def _benchmark_windows(benchmark: DataFrame, parameters: Parameters) -> DataFrame:
    """Return each item's windows: the `passage`, its `length` in words and its shingle `width`."""
    words = normalized_words(col("text")).alias("words")
    return (
        benchmark.select(col("item_id").cast("string"), words)
        .withColumn("length", least(size("words"), lit(parameters.window_words)))
        .filter("length > 0")
        .withColumn("first", expr("explode(sequence(1, size(words) - length + 1))"))
        .withColumn("passage", expr("array_join(slice(words, first, length), ' ')"))
        .withColumn("width", least("length", lit(parameters.shingle_words)))
        .select("item_id", "passage", "length", "width")
        .distinct()
    )


def _shingle_at(offset: str) -> Column:
    return expr(f"array_join(slice(split(passage, ' '), {offset} + 1, width), ' ')")


def _bloom_position(words: Column) -> list[Column]:
    """Hash the words to a blocked Bloom filter `cell` and a mask of three `bits`."""
    hash_value = xxhash64(words)
    mask = lit(0).cast("bigint")
    for shift in (0, 6, 12):
        bit_index = shiftright(hash_value, shift).bitwiseAND(63).cast("int")
        mask = mask.bitwiseOR(
            call_function("shiftleft", lit(1).cast("bigint"), bit_index)
        )
    return [
        shiftrightunsigned(hash_value, 64 - _CELL_BITS).alias("cell"),
        mask.alias("bits"),
    ]


def _scan_shingles(
    docs: DataFrame, window_shingles: DataFrame, widths: list[int], lengths: list[int]
) -> DataFrame:
    """Return each text's first position (`place`) and any whose `shingle` may be in the benchmark.

    A Bloom filter discards the rest during the scan, which avoids shuffling corpus-only shingles.
    `hashes` holds a hash of the window of each length that starts at the position.
    """
    bloom_filter = window_shingles.select(
        _bloom_position(split("shingle", " "))
    ).groupBy("cell")
    bloom_filter = bloom_filter.agg(bit_or("bits")).toDF("known_cell", "known_bits")
    shingle_words = expr("slice(words, place + 1, width)")
    # Outer explodes stop the optimizer from tokenizing the text again to check for an empty array.
    shingles = (
        docs.select("doc_id", _text_key(), normalized_words(col("text")).alias("words"))
        .select("*", posexplode_outer("words").alias("place", "word"))
        .select(
            "*", posexplode_outer(constant(widths, "array<int>")).alias("nth", "width")
        )
        .select("*", *_bloom_position(shingle_words))
    )
    might_contain = expr("cell = known_cell AND (bits & known_bits) = bits")
    flags = (
        "known_cell IS NOT NULL AS is_shared",
        "nvl(place, 0) + nvl(nth, 0) = 0 AS is_first",
    )
    flagged = shingles.join(broadcast(bloom_filter), might_contain, "left").selectExpr(
        "*", *flags
    )
    hashes = (
        expr(f"xxhash64(slice(words, place + 1, {length}))") for length in lengths
    )
    return flagged.filter("is_shared OR is_first").select(
        *("doc_id", "text_key", "place", "is_shared", "is_first"),
        size("words").cast("bigint").alias("n_words"),
        when(col("is_shared"), array_join(shingle_words, " ")).alias("shingle"),
        when(col("is_shared"), array(*hashes).cast("array<bigint>")).alias("hashes"),
    )


def _find_candidates(shingles: DataFrame, window_shingles: DataFrame) -> DataFrame:
    """Find positions where a text has a window's rarest shingle and the window fits in bounds."""
    frequencies = lookup_join(
        window_shingles, shingles.groupBy("shingle").count(), ["shingle"]
    )
    rarest = expr("min(struct(coalesce(count, 0) AS count, offset, shingle)) AS rarest")
    prefixes = (
        frequencies.groupBy("passage", "length", "width")
        .agg(rarest)
        .filter("rarest.count > 0")
    )
    prefixes = materialize(prefixes.select("passage", "length", "width", "rarest.*"))
    hot_keys = prefixes.filter(col("count") > _CROWD).groupBy("shingle").count()
    hot_keys = Lookup(hot_keys.filter(col("count") > _CROWD).select("shingle"))

    def join_windows(
        windows: DataFrame, places: DataFrame, *join_keys: str
    ) -> DataFrame:
        joined = Lookup(windows).join(
            places, join_keys, "inner", row_key=["text_key", "place"]
        )
        output_columns = ("text_key", "n_words", "passage", "length", "width")
        return joined.selectExpr(*output_columns, "place - offset AS start")

    candidates = join_windows(
        hot_keys.join(prefixes, ["shingle"], "left_anti"), shingles, "shingle"
    )
    if hot_keys.n_rows:
        first_shingle = {"offset": lit(0), "shingle": _shingle_at("0")}
        hot_windows = hot_keys.join(prefixes, ["shingle"], "left_semi").withColumns(
            first_shingle
        )
        hot_windows = hot_windows.withColumn("hash", xxhash64(split("passage", " ")))
        hashed = shingles.withColumn("hash", explode(array_distinct("hashes"))).drop(
            "hashes"
        )
        candidates = candidates.union(
            join_windows(hot_windows, hashed, "shingle", "hash")
        )
    return candidates.filter(
        "length <= n_words AND start BETWEEN 0 AND n_words - length"
    )


def _verified(candidates: DataFrame, shingles: DataFrame) -> DataFrame:
    """Keep candidates where shingles covering the whole window all match at their positions."""
    offsets = expr(
        "array_union(sequence(0, length - width, width), array(length - width))"
    )
    expected = candidates.withColumns(
        {"n_tiles": size(offsets), "offset": explode(offsets)}
    )
    expected = expected.withColumn("place", expr("start + offset"))
    expected = expected.withColumn("shingle", _shingle_at("offset"))
    matched = expected.join(
        shingles.hint("merge"), ["text_key", "place", "shingle"], "left_semi"
    )
    candidate_keys = ("text_key", "n_words", "start", "length", "passage")
    match_counts = matched.groupBy(*candidate_keys, "n_tiles").count()
    return match_counts.filter("count = n_tiles").select(*candidate_keys)


def _merge_spans(places: DataFrame) -> DataFrame:
    """Merge each text's matches into contiguous spans. Its word window count bounds their number."""
    window = Window.partitionBy("text_key").orderBy("start")
    prev_max_end = F.max("end").over(window.rowsBetween(Window.unboundedPreceding, -1))
    return (
        places.groupBy("text_key", "n_words", "start")
        .agg(expr("start + max(length) AS end"))
        .withColumn("after_gap", col("start") > prev_max_end)
        .withColumn("run", count_if("after_gap").over(window))
        .groupBy("text_key", "n_words", "run")
        .agg(expr("struct(min(start) AS start, max(end) AS end) AS span"))
        .groupBy("text_key", "n_words")
        .agg(
            expr("sum(span.end - span.start) AS n_hit"),
            sort_array(collect_list("span")).alias("spans"),
        )
    )
