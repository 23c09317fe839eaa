"""Classify passenger counts into crowding levels using per-station quartiles."""

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, expr, get, lit, try_element_at, when

from stationload.domain import FALLBACK_CUTS, LEVELS, UNKNOWN_LEVEL
from stationload.functions.literals import constant

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def _first_matching_level(passengers: Column, conditions: list[Column]) -> Column:
    level = when(passengers.isNull(), lit(None))
    for name, condition in zip(LEVELS, conditions):
        level = level.when(condition, name)
    return level.otherwise(LEVELS[-1])


def quartile_level(
    passengers: Column, thresholds: list[Column] | None = None
) -> Column:
    """Assign a level using three inclusive upper bounds, by default p25, p50 and p75.

    A non-null count gets `UNKNOWN_LEVEL` if the first threshold is null.
    """
    thresholds = thresholds or [col(name) for name in QUARTILES]
    level = _first_matching_level(
        passengers, [passengers <= threshold for threshold in thresholds]
    )
    return when(
        thresholds[0].isNull() & passengers.isNotNull(), UNKNOWN_LEVEL
    ).otherwise(level)


def crowding_level(passengers: Column) -> Column:
    """Assign a level using p25, p50 and p75, or fixed exclusive thresholds if null or all 0."""
    has_quartiles = expr("p25 != 0 OR p50 != 0 OR p75 != 0")
    fallback = _first_matching_level(
        passengers, [passengers < threshold for threshold in FALLBACK_CUTS]
    )
    return when(has_quartiles, quartile_level(passengers)).otherwise(fallback)


def level_rank(level: Column) -> Column:
    """Return a level's rank, starting at 0 for the lowest. Unrecognized labels sort last."""
    ranks = constant(
        {name: rank for rank, name in enumerate(LEVELS)}, "map<string,int>"
    )
    return coalesce(try_element_at(ranks, level), lit(len(LEVELS)))


def level_from_rank(rank: Column) -> Column:
    """Return the level for a rank; the inverse of `level_rank`."""
    return get(constant(LEVELS, "array<string>"), rank)
