"""Test repair plans against an exhaustive search over edits. All chat turns are synthetic."""

import random
import re
from collections import defaultdict
from itertools import product

import pytest
from pyspark.sql.functions import spark_partition_id

from stationload.functions.literals import constant_table
from stationload.llm import repair
from stationload.llm.tasks.edits import START, EditCosts, EditPlanner
from stationload.operators.lineage import stage
from tests.compare import collect_sorted
from tests.llm.brute_force import find_min_cost_repair, audit_conversation
from tests.llm.rows import sort_rows, with_conflicting_columns
from tests.plans import UNSCALABLE_NODES, executed_plans

TURNS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"
ROLES = ["user", "assistant"] * 3 + ["system", "tool", "User", "unknown", "", None]


def random_turns(rng: random.Random, conv_id: int | None, n_turns: int) -> list[tuple]:
    def random_text() -> str | None:
        non_blank = (
            f"é {rng.randrange(n_turns)}{suffix}"
            for suffix in (".", "? \n", "!", "", ".\xa0")
        )
        return rng.choice([*non_blank, " \t", None])

    turn_numbers = [None, *range(-2, 2 * n_turns)]
    return [
        (conv_id, rng.choice(turn_numbers), rng.choice(ROLES), random_text())
        for _ in range(n_turns)
    ]


def reference_audits(turns: list[tuple]) -> list[tuple]:
    chats = {}
    for conv_id, turn, role, text in turns:
        chats.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return sort_rows(
        (conv_id, *audit_conversation(chat)) for conv_id, chat in chats.items()
    )


@pytest.mark.parametrize(
    "costs", [EditCosts(), EditCosts(1, 1, 1, 0), EditCosts(3, 9, 1, 2)]
)
def test_planner_minimizes_cost_and_breaks_ties_lexicographically(costs):
    planner = EditPlanner(costs)
    turn_types = [*product(("s", "u", "a", None), (None, "truncated")), ("u", "blank")]
    for sequence in (
        sequence
        for length in range(1, 5)
        for sequence in product(turn_types, repeat=length)
    ):
        rows = [
            {"initial": initial, "fault": violation} for initial, violation in sequence
        ]
        audit = "".join(
            edit[1] for row in planner.edits(rows, START, None) for edit in row
        )
        assert (
            audit
            == find_min_cost_repair([(0, i or "x", "", v) for i, v in sequence], costs)[
                1
            ]
        )


@pytest.mark.parametrize("section_rows", [1024, 4])
def test_repairs_match_brute_force_for_any_section_size(
    spark, no_broadcast, section_rows
):
    rng = random.Random(section_rows)
    lengths = {None: 9, -1: 70, -2: 64, **{i: 1 + i % 20 for i in range(150)}}
    turns = [
        turn for conv_id, n in lengths.items() for turn in random_turns(rng, conv_id, n)
    ]
    turns += rng.choices(turns, k=100)
    turns_df = with_conflicting_columns(
        constant_table(spark, rng.sample(turns, len(turns)), TURNS_SCHEMA)
    )
    with executed_plans(spark) as plans:
        edits = stage(repair.plan_repairs(turns_df, section_rows=section_rows))
    assert not [node for node in UNSCALABLE_NODES for plan in plans if node in plan]

    reports = collect_sorted(repair.repair_report(edits))
    digests = collect_sorted(repair.repair_digests(edits))
    assert [
        a + b[1:] for a, b in zip(reports, digests, strict=True)
    ] == reference_audits(turns)
    role_sequences = defaultdict(str)
    for conv_id, _, role, _ in collect_sorted(repair.apply_repairs(edits)):
        role_sequences[conv_id] += role[0]
    assert all(
        re.fullmatch("s?(ua)+", sequence) for sequence in role_sequences.values()
    )


def test_edits_match_hand_computed_example(spark):
    chat = [("system", "Be brief."), ("assistant", "x" * 2_000_000 + ".")]
    chat += [("user", ""), ("user", "Why?")]
    turns_df = constant_table(
        spark, [(1, 2 * n, *turn) for n, turn in enumerate(chat)], TURNS_SCHEMA
    )
    edits = repair.plan_repairs(turns_df, EditCosts(rerole=4, delete=4, insert=1))
    assert collect_sorted(
        edits, "place", "step", "turn", "fault", "edit", "new_role", "cost"
    ) == [
        (0, 0, 0, None, "K", "system", 0),
        (1, -1, None, None, "I", "user", 1),
        (1, 0, 2, None, "K", "assistant", 0),
        (2, 0, 4, "blank", "D", None, 4),
        (3, 0, 6, None, "K", "user", 0),
        (3, 1, None, None, "I", "assistant", 1),
    ]
    repaired = [row[2:] for row in collect_sorted(repair.apply_repairs(edits))]
    assert repaired == [chat[0], ("user", ""), chat[1], chat[3], ("assistant", "")]


def test_large_conversation_is_distributed_across_partitions(spark, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    role_expr = "if(id % 2 = 0, 'user', 'assistant') AS role"
    text_expr = "id || '.' AS text"
    valid_turns = spark.range(8000).selectExpr(
        "1L AS conv_id", "id AS turn", role_expr, text_expr
    )
    duplicate_turns = spark.range(4000).selectExpr("1L", "0L", "'user'", "'0.'")
    edits = repair.plan_repairs(valid_turns.union(duplicate_turns), section_rows=128)
    rows = (
        edits.withColumn("task", spark_partition_id()).toPandas().sort_values("place")
    )
    assert "".join(rows.edit) == "K" + "D" * 4000 + "K" * 7999
    assert rows.task.value_counts().max() < len(rows) / 4


def test_empty_table_produces_no_rows(spark):
    assert (
        repair.audit_conversations(constant_table(spark, [], TURNS_SCHEMA)).collect()
        == []
    )
