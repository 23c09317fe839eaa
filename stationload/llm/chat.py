"""Render chat logs as training texts, dropping conversations that are prefixes of longer ones.

A service that logs the full history on every request stores a snapshot of the conversation at each
length. Each turn gets a rolling hash of the conversation up to that point. A conversation whose
final hash also occurs inside another is such a snapshot, and an anti-join removes it before
rendering. Only DataFrame functions are used, and no task needs to hold an entire conversation.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    expr,
    isnull,
    length,
    lit,
    replace,
    sort_array,
    struct,
    when,
    xxhash64,
)

from stationload.llm.columns import preceding_sum
from stationload.llm.conversations import (
    conversation_key,
    split_by_length,
    with_positions,
)
from stationload.operators.lineage import stage

_PART_KEYS = ["conversation", "part"]
_SORT_COLUMNS = ["unnumbered", "turn", "digest"]


@dataclass(frozen=True)
class ChatTemplate:
    """Turn format: `opening`, role, `after_role`, text and `closing`. Defaults to ChatML.

    The text and closing of `trained_role` turns are the training targets. If a logged role or text
    contains an opening or closing marker, the marker's first character is replaced with `stand_in`
    to prevent forging turns through template injection.
    """

    opening: str = "<|im_start|>"
    after_role: str = "\n"
    closing: str = "<|im_end|>\n"
    trained_role: str = "assistant"
    stand_in: str = "\N{REPLACEMENT CHARACTER}"

    def defused(self, value: Column) -> Column:
        """Sanitize any template markers in a role or text."""
        for marker in filter(None, (self.opening.strip(), self.closing.strip())):
            value = replace(value, lit(marker), lit(self.stand_in + marker[1:]))
        return value


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = 4096,
) -> DataFrame:
    """Deduplicate and render conversations from rows of `conv_id`, `turn`, `role` and `text`.

    A conversation is dropped if its roles and texts are a prefix of a longer one, regardless of
    turn numbering. Among identical conversations the lowest id is kept, and `n_copies` counts them.

    A conversation of up to `turns_per_part` turns yields one row with `part` 0. Longer ones are
    split into parts of that many turns and are never truncated. Each row has `n_turns`, `text`,
    `trained_spans` (zero-based code point offsets, `end` exclusive) and `n_defused`, the number of
    turns that contained a template marker.

    Duplicate rows count once. Distinct rows sharing a turn number are all kept, ordered by content
    hash. Null turn numbers sort last. A null text becomes empty, a null role becomes `unknown`, and
    rows with a null id form one conversation. Empty input yields no rows.
    """
    turns = turns.select(
        conversation_key(turns).alias("conversation"),
        isnull("turn").alias("unnumbered"),
        "turn",
        coalesce("role", lit("unknown")).alias("role"),
        coalesce("text", lit("")).alias("text"),
    )
    turns = _with_parts(turns, turns_per_part)
    digest = _digest().alias("digest")
    digests = (
        turns.select(*_PART_KEYS, "unnumbered", "turn", digest)
        .repartition(*_PART_KEYS)
        .distinct()
    )
    # For ordinary parts, this join is the only shuffle of the text: later steps run within a part.
    retained_turns = turns.join(
        _maximal_conversations(digests).hint("merge"), _PART_KEYS
    )
    return _render(retained_turns.distinct().select("*", digest), template)


def _digest() -> Column:
    hashes = (
        xxhash64(lit(salt), "role", "text").alias(salt) for salt in ("high", "low")
    )
    return struct(*hashes)


def _with_parts(turns: DataFrame, part_size: int) -> DataFrame:
    """Add `part`: a row's position among its conversation's distinct rows, divided by `part_size`.

    Only long conversations need row numbers. They are deduplicated first.
    """
    short_turns, long_turns, _ = split_by_length(turns, part_size)
    unsplit = short_turns.withColumn("part", lit(0).cast("bigint"))
    if long_turns is None:
        return unsplit
    numbered = with_positions(long_turns.distinct(), ["unnumbered", "turn", _digest()])
    return unsplit.unionByName(
        numbered.withColumn("part", expr(f"place div {part_size}")).drop("place")
    )


def _with_preceding_sum(turns: DataFrame, value: Column, name: str) -> DataFrame:
    """Add an exclusive running sum per conversation, computed across parts and then within each."""
    offsets = turns.groupBy(_PART_KEYS).agg(F.sum(value).alias("total"))
    offsets = offsets.select(
        *_PART_KEYS, preceding_sum("total", ["conversation"], ["part"]).alias(name)
    )
    joined = turns.join(offsets.hint("merge"), _PART_KEYS)
    return joined.withColumn(
        name, col(name) + preceding_sum(value, _PART_KEYS, _SORT_COLUMNS)
    )


def _maximal_conversations(digests: DataFrame) -> DataFrame:
    """Return each `part` of every `conversation` that is not a prefix of another, with `n_copies`."""
    numbered = _with_preceding_sum(digests, lit(1), "place")
    # The rolling hash sums an 88-bit hash of each turn's position and content.
    high, low = (xxhash64(lit(salt), "place", "digest") for salt in ("high", "low"))
    turn_hash = high.cast("decimal(19, 0)") * (1 << 24) + low.bitwiseAND((1 << 24) - 1)
    numbered = numbered.withColumn("step", turn_hash.cast("decimal(27, 0)"))
    hashed = _with_preceding_sum(numbered, col("step"), "before")
    hashed = stage(hashed.select(*_PART_KEYS, "place", "step", "before"))

    full_hashes = hashed.groupBy("conversation").agg(
        count("*").alias("place"), F.sum("step").alias("before")
    )
    deduplicated = full_hashes.groupBy("place", "before").agg(
        F.min("conversation").alias("conversation"), count("*").alias("n_copies")
    )
    prefix_hashes = hashed.select("place", "before").filter("place > 0").distinct()
    maximal = deduplicated.join(
        prefix_hashes.hint("merge"), ["place", "before"], "left_anti"
    )
    copy_counts = maximal.select("conversation", "n_copies").hint("merge")
    return hashed.select(_PART_KEYS).distinct().join(copy_counts, "conversation")


def _render(turns: DataFrame, template: ChatTemplate) -> DataFrame:
    role, text = (template.defused(col(name)) for name in ("role", "text"))
    was_sanitized = (role != col("role")) | (text != col("text"))
    turns = turns.withColumns({"role": role, "text": text, "is_defused": was_sanitized})
    header = concat(lit(template.opening), "role", lit(template.after_role))
    turns = turns.withColumn("piece", concat(header, "text", lit(template.closing)))
    turns = turns.select(
        *_PART_KEYS, *_SORT_COLUMNS, "n_copies", "role", "piece", "is_defused"
    )
    offset = preceding_sum(length("piece"), _PART_KEYS, _SORT_COLUMNS)
    span = struct(
        (offset + length(header)).alias("start"),
        (offset + length("piece")).alias("end"),
    )
    is_trained_role = col("role") == template.trained_role
    turns = turns.withColumns({"at": offset, "span": when(is_trained_role, span)})
    rendered_turns = sort_array(collect_list(struct("at", "piece")))["piece"]
    parts = turns.groupBy(*_PART_KEYS, "n_copies").agg(
        count("*").alias("n_turns"),
        array_join(rendered_turns, "").alias("text"),
        sort_array(collect_list("span")).alias("trained_spans"),
        count_if("is_defused").alias("n_defused"),
    )
    output_columns = ("n_turns", "n_copies", "text", "trained_spans", "n_defused")
    return parts.select("conversation.conv_id", "part", *output_columns)
