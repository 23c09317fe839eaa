"""Find near-duplicate groups by self-joining a binary trie of SimHash fingerprints.

The join traverses pairs of trie nodes, accumulates the Hamming distance between their paths, and
prunes a pair once it exceeds the maximum distance. Each task handles subtrees of bounded size.

A trie can index bits in any order, which allows a large one to be partitioned into subtrees. For a
maximum distance k, the unmasked bits are split into k + 1 blocks, and two matching fingerprints
must agree on at least one block. Each block gets its own trie with that block as the prefix, so
the join only compares equal prefixes, which takes a regular shuffle. Subtrees that are still too
large, such as those holding a huge near-duplicate group, are split recursively. No match is missed.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    element_at,
    explode,
    expr,
    lit,
    min_by,
    struct,
    to_json,
    xxhash64,
)

from stationload.functions.literals import constant
from stationload.functions.names import quoted, unused_names
from stationload.llm.tasks.fingerprints import compute_fingerprints, spanning_links
from stationload.operators.components import EDGE_SCHEMA, connected_components
from stationload.operators.joins import Lookup
from stationload.operators.lineage import materialize, stage
from stationload.operators.unions import union_all

_FINGERPRINT_BITS = 64


@dataclass(frozen=True)
class Parameters:
    """SimHash settings. Fingerprints match if their Hamming distance is at most `max_distance`.

    `max_subtree` limits how many fingerprints a task self-joins and does not affect the result.
    """

    shingle_words: int = 3
    max_distance: int = 3
    seed: int = 42
    max_subtree: int = 2048

    def __post_init__(self):
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "Shingles need a word, and the distance cannot be negative"
            )
        if self.max_subtree < 2**self.max_distance:
            raise ValueError(
                "A subtree must hold at least 2 ** max_distance fingerprints"
            )


def fingerprint(text: Column | str, parameters: Parameters = Parameters()) -> Column:
    """Compute a bigint SimHash whose bits are the strict majority of the shingles' XXH64 hashes.

    Shingles are space-joined word n-grams, including duplicates. Words are split on ASCII whitespace
    and A-Z is lowercased. Text with too few words forms one shingle. Null or blank text returns 0.
    """
    shingle_words = parameters.shingle_words
    seed = parameters.seed
    return arrow_udf(
        lambda texts: compute_fingerprints(texts, shingle_words, seed), "bigint"
    )(text)


def find_near_duplicate_groups(
    docs: DataFrame, parameters: Parameters = Parameters()
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's lowest ID).

    Duplicate rows are preserved, and rows are connected only by text, never by matching IDs.
    `component_id` is null only if every ID in the group is null. Empty input returns no rows.
    """
    fingerprinted = stage(
        docs.select("doc_id", fingerprint("text", parameters).alias("fingerprint"))
    )
    grouped = with_component_min(fingerprinted, "doc_id", parameters)
    return grouped.select("doc_id", "fingerprint", col("lowest").alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, parameters: Parameters = Parameters()
) -> DataFrame:
    """Keep exactly one row, with all its columns, per `find_near_duplicate_groups` group.

    The lowest `doc_id` is kept, with nulls last. Ties are broken by the text hash and then the full
    row hash, so the result is deterministic. Null and blank texts form one group.
    """
    (key_col,) = unused_names(docs, wanted="key")
    dedup_key = expr(
        "struct(doc_id IS NULL AS unnamed, doc_id, xxhash64(text) AS text_hash)"
    )
    keyed = docs.withColumn(key_col, dedup_key)
    fingerprinted = keyed.groupBy(
        key_col, fingerprint("text", parameters).alias("fingerprint")
    ).count()
    grouped = with_component_min(stage(fingerprinted), key_col, parameters)

    # Most documents have no duplicates, so the lookup only holds keys that need deduplication.
    duplicate_keys = grouped.select(
        key_col, "count", (col(key_col) == col("lowest")).alias("stays")
    )
    duplicate_keys = Lookup(
        duplicate_keys.filter("count > 1 OR NOT stays"), n_staying=count_if("stays")
    )
    unique_docs = duplicate_keys.join(
        keyed, [key_col], "left_anti", row_key=["doc_id"]
    ).drop(key_col)
    if not duplicate_keys.metrics["n_staying"]:
        return unique_docs

    retained_keys = Lookup(duplicate_keys.table.filter("stays").select(key_col))
    tied_docs = retained_keys.join(keyed, [key_col], "left_semi", row_key=["doc_id"])
    row = struct(*map(quoted, docs.columns))
    deduplicated = tied_docs.groupBy(key_col).agg(
        min_by(row, xxhash64(to_json(row))).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def with_component_min(
    df: DataFrame, value_col: str, parameters: Parameters
) -> DataFrame:
    """Add `lowest`, the minimum of `value_col` in each connected component of fingerprints."""
    nodes = df.groupBy("fingerprint").agg(
        F.min(value_col).alias("own"), count("*").alias("n")
    )
    nodes = materialize(nodes)
    roots = connected_components(_build_edges(nodes.select("fingerprint"), parameters))
    members = nodes.join(
        roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    members = materialize(members.withColumn("root", coalesce("root", "fingerprint")))

    components = members.groupBy("root").agg(
        F.min("own").alias("lowest"), F.sum("n").alias("n")
    )
    components = Lookup(components.filter("n > 1").drop("n"))
    min_by_fingerprint = components.join(
        members.select("root", "fingerprint"), ["root"], "inner"
    ).drop("root")
    joined = Lookup(min_by_fingerprint).join(df, ["fingerprint"], row_key=[value_col])
    return joined.withColumn("lowest", coalesce("lowest", value_col))


def _build_edges(fingerprints: DataFrame, parameters: Parameters) -> DataFrame:
    """Build edges giving the same components as all distinct fingerprint pairs within `max_distance`."""
    subtree_keys = ["mask", "prefix"]
    bounded_subtrees = []
    pending, masks = fingerprints.withColumn("mask", lit(0).cast("bigint")), [0]
    while masks:
        # Each split multiplies the mask count by the number of blocks, regardless of data size.
        child_masks = [_extend_mask(mask, parameters.max_distance) for mask in masks]
        mask_index = array_position(constant(masks, "array<bigint>"), col("mask")).cast(
            "int"
        )
        child_mask = explode(
            element_at(constant(child_masks, "array<array<bigint>>"), mask_index)
        )
        assigned = pending.select(child_mask.alias("mask"), "fingerprint")
        assigned = assigned.withColumn("prefix", expr("fingerprint & mask"))
        if bounded_subtrees:
            assigned = materialize(assigned.distinct())
        oversized = (
            assigned.groupBy(subtree_keys)
            .count()
            .filter(col("count") > parameters.max_subtree)
        )
        oversized = Lookup(oversized.select(subtree_keys), masks=collect_set("mask"))
        bounded_subtrees.append(oversized.join(assigned, subtree_keys, "left_anti"))
        pending, masks = (
            oversized.join(assigned, subtree_keys, "left_semi"),
            oversized.metrics["masks"],
        )

    partitioned = (
        union_all(*bounded_subtrees)
        .repartition(*subtree_keys)
        .sortWithinPartitions(subtree_keys)
    )
    return partitioned.mapInArrow(
        partial(spanning_links, budget=parameters.max_distance), EDGE_SCHEMA
    )


def _extend_mask(mask: int, budget: int) -> list[int]:
    """Return signed masks that each extend `mask` by one of `budget + 1` blocks of unmasked bits."""
    bits = [1 << position for position in range(_FINGERPRINT_BITS - 1)] + [
        -(1 << (_FINGERPRINT_BITS - 1))
    ]
    unmasked_bits = [bit for bit in bits if not mask & bit]
    return [
        mask + sum(unmasked_bits[block :: budget + 1]) for block in range(budget + 1)
    ]
