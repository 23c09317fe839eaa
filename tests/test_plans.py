"""Check query plans for column pruning, predicate pushdown and unnecessary shuffles."""

import re

import pytest

from stationload.demand.inputs import Inputs
from stationload.demand.sheets import explode_slots
from stationload.demand.stations import filter_hub_rows
from stationload.operators.lineage import materialize
from stationload.plans import calls, crowding, exploration
from tests.plans import UNSCALABLE_NODES, executed_plans


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def get_scanned_columns(plan: str) -> set[str]:
    return set(re.findall(r"(\w+):", "".join(re.findall(r"ReadSchema: (.*)", plan))))


def get_pushed_filters(plan: str) -> str:
    return "".join(re.findall(r"PushedFilters: (.*)", plan))


def test_block_balance_prunes_slot_columns(spark, odd_dir, plan_of):
    plan = plan_of(exploration.block_balance(spark, odd_dir))
    assert get_scanned_columns(plan) == {"survey_year", "day_type", "nlc", "total"}
    assert "In(survey_year" in get_pushed_filters(
        plan
    ) and "GreaterThan(total" in get_pushed_filters(plan)


def test_explode_slots_does_not_shuffle(spark, odd_dir, plan_of):
    assert "Exchange" not in plan_of(explode_slots(Inputs(spark, odd_dir).lines))


def test_crowding_map_pushes_down_day_type_filter(spark, odd_dir, plan_of):
    assert "EqualTo(day_type,TWT)" in get_pushed_filters(
        plan_of(crowding.crowding_map(spark, odd_dir))
    )


def test_daytime_quartiles_prunes_night_slot_columns(spark, odd_dir, plan_of):
    scanned_columns = get_scanned_columns(
        plan_of(crowding.daytime_quartiles(spark, odd_dir))
    )
    assert "q2345_0000" in scanned_columns and "q0000_0015" not in scanned_columns


def test_filter_hub_rows_pushes_down_hub_keys(spark, odd_dir, plan_of):
    inputs = Inputs(spark, odd_dir)
    plan = plan_of(
        filter_hub_rows(inputs.lines, inputs.catalogue, inputs.read("hub_names"))
    )
    assert "In(nlc, [502,503,507])" in get_pushed_filters(plan)


def test_validate_requests_shuffles_once_and_pushes_down_route_filter(
    spark, odd_dir, plan_of
):
    plan = plan_of(calls.validate_requests(spark, odd_dir))
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1
    assert "In(route, [now,query])" in get_pushed_filters(plan)


def test_executed_plans_captures_checkpointed_queries(spark):
    with executed_plans(spark) as plans:
        materialize(spark.range(2).toDF("a").join(spark.range(2))).collect()
    assert any(node in plan for plan in plans for node in UNSCALABLE_NODES)
