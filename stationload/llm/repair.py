"""Repair logged conversations with minimum-cost edits so that their roles alternate.

A valid conversation is empty, or has an optional system turn followed by user/assistant pairs.
This pattern is a four-state machine. Forward and backward costs determine the optimal state at a
conversation's midpoint, and each half is then solved independently (Hirschberg, "A Linear Space
Algorithm for Computing Maximal Common Subsequences", 1975).

Long conversations are split into sections, each summarized by its cost between every pair of
states. Running the same search over the summaries gives the boundary states, so the sections can
be planned in parallel. The planner only receives roles and faults; the text stays in Spark.
"""

import math
from collections.abc import Callable
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    get,
    inline_outer,
    lit,
    posexplode_outer,
    row_number,
    rtrim,
    sha2,
    sort_array,
    struct,
    substring,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType, StructType

from stationload.llm.columns import storage_position
from stationload.llm.conversations import (
    conversation_key,
    split_by_length,
    with_positions,
)
from stationload.llm.tasks import edits as in_tasks
from stationload.llm.tasks.edits import (
    BLANK,
    DELETE,
    DUPLICATE,
    FAULTS,
    INSERT,
    KEEP,
    REROLE,
    START,
    TRUNCATED,
    EditCosts,
    EditPlanner,
)
from stationload.operators.lineage import materialize, stage

_SECTION_KEYS = ["conversation", "section"]
_SORT_COLUMNS = ["turn", "role", "text"]
_VALID_ROLE_TRANSITIONS = ("su", "ua", "au")
_SUMMARY_TYPE = "array<struct<before int, after int, cost bigint, rank int>>"
_ENDPOINTS_TYPE = "array<struct<first int, last int>>"
_EDITS_TYPE = "array<array<struct<step int, edit string, new_role string>>>"


def plan_repairs(
    turns: DataFrame, costs: EditCosts = EditCosts(), section_rows: int = 1024
) -> DataFrame:
    """Return one row per edit, given turns with `conv_id`, `turn`, `role` and `text` columns.

    Each input row gets `place`, its zero-based position in the conversation, and the first matching
    `fault`, if any: 'blank' (only ASCII whitespace), 'duplicate' (same role and text as an earlier
    row) or 'truncated' (does not end in one of `.!?`). Its `edit` is K (keep), R (assign `new_role`)
    or D (delete); blank and duplicate rows are always deleted. An inserted turn, I, has empty text
    and the `place` of an adjacent row. Edits are ordered by `place` and `step`, and each has a
    `cost`. Ties between equal-cost repairs are broken by the ASCII order of their edit codes.

    Roles are matched by first letter. Rows are ordered by `turn` (nulls first), role and text.
    Repeated rows count as duplicates. A null role or text is treated as empty, rows with a null ID
    form one conversation, and empty input returns no rows. `section_rows` limits how many rows of a
    conversation a task holds and does not affect the result.
    """
    if section_rows < 2 or min(costs.rerole, costs.delete, costs.insert) < 1:
        raise ValueError(
            "Sections need two rows or more, and every edit must cost something"
        )
    planner = EditPlanner(costs)
    turns = turns.select(
        conversation_key(turns).alias("conversation"),
        "turn",
        *(coalesce(name, lit("")).alias(name) for name in ("role", "text")),
    )
    short_conversations, long_conversations, max_length = split_by_length(
        turns, section_rows
    )
    numbered = _number_rows_by_window(short_conversations)
    edits = _compute_edits(
        numbered,
        _with_conversation_boundary_states(_aggregate_sections(numbered)),
        planner,
        section_rows,
    )
    if long_conversations is not None:
        numbered = stage(_number_rows_by_range(long_conversations, section_rows))
        sections = materialize(_aggregate_sections(numbered))
        summaries = sections.withColumn(
            "summary", _apply_row_udf(planner.summary, _SUMMARY_TYPE, "rows")
        )
        boundary_states = _compute_boundary_states(
            summaries, math.ceil(max_length / section_rows), planner, section_rows
        )
        edits = edits.union(
            _compute_edits(
                numbered,
                sections.join(boundary_states, _SECTION_KEYS),
                planner,
                section_rows,
            )
        )

    edit = col("edit")
    delete_or_insert_cost = when(edit == DELETE, costs.delete).when(
        edit == INSERT, costs.insert
    )
    retained_cost = when(edit == REROLE, costs.rerole).otherwise(0)
    retained_cost += when(col("fault") == TRUNCATED, costs.truncated).otherwise(0)
    return edits.withColumn(
        "cost", delete_or_insert_cost.otherwise(retained_cost).cast("bigint")
    )


def apply_repairs(edits: DataFrame) -> DataFrame:
    """Return the repaired conversations. New `turn` numbers are increasing but not consecutive."""
    turn_number = expr("5 * place + step + 2 AS turn")
    retained = edits.where(col("edit") != DELETE)
    return retained.select(
        "conv_id", turn_number, col("new_role").alias("role"), "text"
    )


def repair_report(edits: DataFrame) -> DataFrame:
    """Report pre-repair error counts and the total edit `cost` per `conv_id`.

    `gaps` counts missing turn numbers between the minimum and maximum, and `illegal` counts invalid
    role transitions between adjacent turns. Each fault type is counted in a column named after it.
    """
    keyed = edits.withColumns(
        {"conversation": conversation_key(edits), "initial": _role_initial()}
    )
    previous_turns = keyed.where("step = 0").selectExpr(
        "conversation", "place + 1 AS place", "step", "initial AS before"
    )
    transitions = keyed.join(
        previous_turns.hint("merge"), ["conversation", "place", "step"], "left"
    )
    turn_span = "CAST(max(turn) AS decimal(20, 0)) - min(turn) + 1"
    return transitions.groupBy("conv_id").agg(
        expr(
            f"try_cast(coalesce({turn_span} - count(DISTINCT turn), 0) AS bigint) AS gaps"
        ),
        *(count_if(col("fault") == fault).alias(fault) for fault in FAULTS),
        count_if(~concat("before", "initial").isin(*_VALID_ROLE_TRANSITIONS)).alias(
            "illegal"
        ),
        F.sum("cost").alias("cost"),
    )


def repair_digests(edits: DataFrame) -> DataFrame:
    """Return the concatenated edit codes (`audit`) and `repaired_sha256` per `conv_id`.

    The hash covers the repaired turns as `role:text` lines. Partial SHA-256 digests cannot be
    merged, so this is the only step where one task reads a whole conversation, and it streams it.
    """
    line = concat("new_role", lit(":"), "text").cast("binary")
    sorted_edits = edits.repartition("conv_id").sortWithinPartitions(
        "conv_id", "place", "step"
    )
    schema = StructType([edits.schema["conv_id"]]).add("audit", "string")
    schema = schema.add("repaired_sha256", "string")
    compute_digests = partial(in_tasks.digests, schema=to_arrow_schema(schema))
    return sorted_edits.select("conv_id", "edit", line.alias("line")).mapInArrow(
        compute_digests, schema
    )


def audit_conversations(turns: DataFrame, costs: EditCosts = EditCosts()) -> DataFrame:
    """Plan repairs and return each conversation's report joined with its digests."""
    edits = stage(plan_repairs(turns, costs))
    digests = repair_digests(edits).withColumnRenamed("conv_id", "digested")
    return (
        repair_report(edits)
        .join(digests, expr("conv_id <=> digested"))
        .drop("digested")
    )


def _role_initial() -> Column:
    return substring("role", 1, 1)


def _turn_error() -> Column:
    trimmed = rtrim("text", lit(" \t\n\v\f\r"))
    has_end_punctuation = (
        trimmed.endswith(".") | trimmed.endswith("!") | trimmed.endswith("?")
    )
    blank_or_duplicate = when(trimmed == "", BLANK).when(col("is_repeat"), DUPLICATE)
    return blank_or_duplicate.when(~has_end_punctuation, TRUNCATED)


def _number_rows_by_window(turns: DataFrame) -> DataFrame:
    """Add `section`, `place` and `fault` to conversations that each fit into one section."""
    duplicate_window = Window.partitionBy("conversation", "role", "text").orderBy(
        "turn"
    )
    position_window = Window.partitionBy("conversation").orderBy(
        *_SORT_COLUMNS, "is_repeat"
    )
    return (
        turns.repartition("conversation")
        .withColumn("is_repeat", row_number().over(duplicate_window) > 1)
        .withColumn("place", row_number().over(position_window).cast("bigint") - 1)
        .withColumns({"section": lit(0).cast("bigint"), "fault": _turn_error()})
    )


def _number_rows_by_range(turns: DataFrame, section_rows: int) -> DataFrame:
    """Add `section`, `place` and `fault` to conversations that span multiple sections.

    Storage position breaks ties, so even identical rows are distributed across tasks.
    """
    staged = stage(turns)
    numbered = with_positions(
        staged.withColumn("copy", storage_position(staged)), [*_SORT_COLUMNS, "copy"]
    )
    duplicate_groups = numbered.groupBy("conversation", "role", sha2("text", 256))
    first_occurrences = duplicate_groups.agg(F.min("place").alias("place")).hint(
        "merge"
    )
    first_occurrences = first_occurrences.selectExpr(
        "conversation", "place", "false AS is_repeat"
    )
    numbered = numbered.join(
        first_occurrences, ["conversation", "place"], "left"
    ).fillna({"is_repeat": True})
    return numbered.withColumns(
        {"section": expr(f"place div {section_rows}"), "fault": _turn_error()}
    )


def _collect_sorted(order_by: str, value: Column) -> Column:
    return sort_array(collect_list(struct(order_by, value.alias("value"))))["value"]


def _aggregate_sections(turns: DataFrame) -> DataFrame:
    """Collect each section's role initials and faults into an ordered `rows` array."""
    initial = when(_role_initial().isin("s", "u", "a"), _role_initial()).alias(
        "initial"
    )
    return turns.groupBy(_SECTION_KEYS).agg(
        _collect_sorted("place", struct(initial, "fault")).alias("rows")
    )


def _with_conversation_boundary_states(sections: DataFrame) -> DataFrame:
    """Add the `first` and `last` states to sections that each cover a whole conversation."""
    return sections.withColumns({"first": lit(START), "last": lit(None).cast("int")})


def _apply_row_udf(func: Callable, return_type: str, *columns: str) -> Column:
    """Apply a row-wise Python function to columns of small values as a batched Arrow UDF."""
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def apply_batch(*arrays):
        return pa.array(map(func, *(array.to_pylist() for array in arrays)), arrow_type)

    return arrow_udf(apply_batch, return_type)(*columns)


def _compute_boundary_states(
    summaries: DataFrame, max_sections: int, planner: EditPlanner, group_size: int
) -> DataFrame:
    """Compute each section's `first` and `last` state, with up to `max_sections` per conversation.

    Sections are grouped `group_size` at a time. If multiple groups remain, the function recurses,
    treating each group as a section.
    """
    groups = summaries.groupBy(
        "conversation", expr(f"section div {group_size} AS group")
    )
    groups = groups.agg(_collect_sorted("section", col("summary")).alias("summaries"))
    groups = groups.withColumnRenamed("group", "section")
    if max_sections > group_size:
        groups = materialize(groups)
        merged = groups.withColumn(
            "summary", _apply_row_udf(planner.merge, _SUMMARY_TYPE, "summaries")
        )
        groups = groups.join(
            _compute_boundary_states(
                merged, math.ceil(max_sections / group_size), planner, group_size
            ),
            _SECTION_KEYS,
        )
    else:
        groups = _with_conversation_boundary_states(groups)
    boundary_states = _apply_row_udf(
        planner.ends, _ENDPOINTS_TYPE, "summaries", "first", "last"
    )
    exploded = groups.select(
        *_SECTION_KEYS, posexplode_outer(boundary_states).alias("offset", "ends")
    )
    return exploded.selectExpr(
        "conversation", f"section * {group_size} + offset AS section", "ends.*"
    )


def _compute_edits(
    turns: DataFrame, sections: DataFrame, planner: EditPlanner, section_rows: int
) -> DataFrame:
    """Compute the edits for numbered turns, given each section's `first` and `last` state."""
    plan = _apply_row_udf(planner.edits, _EDITS_TYPE, "rows", "first", "last")
    plans = sections.select(*_SECTION_KEYS, plan.alias("plan"))
    row_edits = get("plan", (col("place") % section_rows).cast("int"))
    is_input_row = col("edit") != INSERT
    return (
        turns.join(plans.hint("merge"), _SECTION_KEYS, "left")
        .select("*", inline_outer(row_edits))
        .select(
            *("conversation.conv_id", "place", "step"),
            *(
                when(is_input_row, col(name)).alias(name)
                for name in ("turn", "role", "fault")
            ),
            when(is_input_row, col("text")).otherwise("").alias("text"),
            "edit",
            when(col("edit") == KEEP, col("role"))
            .otherwise(col("new_role"))
            .alias("new_role"),
        )
    )
