"""Daily station demand profiles, compared across day types and years."""

from collections.abc import Mapping
from functools import reduce
from operator import add, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    expr,
    get,
    inline_outer,
    lit,
    min_by,
    struct,
    try_divide,
    when,
)

from stationload import domain
from stationload.demand.sheets import SHEET_KEYS, is_measured, to_lines, explode_slots
from stationload.functions.clock import slot_label
from stationload.functions.slots import slot_sum
from stationload.operators.joins import lookup_join
from stationload.operators.ranking import first_per_key

# Output column -> block, where a block is a (year, day type) pair.
DAY_TYPE_BLOCKS = {day.lower(): (domain.TEST_YEAR, day) for day in domain.DAY_TYPES}
MIDWEEK_BLOCKS = {
    "y2017": (2017, "MTT"),
    "y2019": (2019, "MTT"),
    "y2023": (2023, "TWT"),
    "y2024": (2024, "TWT"),
}

# The last pre-pandemic year, and its day types mapped to current ones, weighted by number of days.
BASE_YEAR = 2019
_DAYS_OF_OLD_TYPE = {
    "MTT": {"MON": 1, "TWT": 3},
    "FRI": {"FRI": 1},
    "SAT": {"SAT": 1},
    "SUN": {"SUN": 1},
}


def profiles_by_name(sheets: DataFrame, names: DataFrame) -> DataFrame:
    """Return the 96 slots of each requested `station_name`, from its first row in each sheet."""
    lines = to_lines(sheets).select(*SHEET_KEYS, "station_name", "row_id", "slots")
    matched_lines = lookup_join(lines, names.distinct(), ["station_name"], "left_semi")
    first_lines = first_per_key(
        matched_lines, [*SHEET_KEYS, "station_name"], ["row_id"]
    )
    return explode_slots(first_lines).select(
        *SHEET_KEYS, "station_name", "slot_index", "slot", "passengers"
    )


def pivot_profiles(
    sheets: DataFrame, blocks: Mapping[str, tuple[int, str]]
) -> DataFrame:
    """Pivot each named station's 96 slots to one column per block, using its first row in each."""
    station_keys = ("network_id", "station_name")
    filtered = sheets.filter("nlc IS NOT NULL AND station_name IS NOT NULL")
    filtered = filtered.filter(
        reduce(or_, (_in_block(*block) for block in blocks.values()))
    )
    profile_aggs = (
        _first_in_block("slots", *block).alias(name) for name, block in blocks.items()
    )
    index = col("slot_index")
    return (
        to_lines(filtered)
        .groupBy(*station_keys)
        .agg(*profile_aggs)
        .withColumn(
            "slot_index", expr(f"explode(sequence(0, {domain.SLOTS_PER_DAY - 1}))")
        )
        .withColumns(
            {"slot": slot_label(index)} | {name: get(name, index) for name in blocks}
        )
        .select(*station_keys, "slot_index", "slot", *blocks)
    )


def recovery(sheets: DataFrame) -> DataFrame:
    """Compare each station's daily entries in the fact years to the base year, by legacy day type."""
    baseline_column = f"entries_{BASE_YEAR}"

    def weighted_mean_entries(year: int, day_weights: dict[str, int]) -> Column:
        weighted_entries = (
            weight * _first_in_block("entries", year, day)
            for day, weight in day_weights.items()
        )
        return (reduce(add, weighted_entries) / sum(day_weights.values())).alias(
            f"entries_{year}"
        )

    day_type_structs = (
        struct(
            lit(legacy_day_type).alias("day_type"),
            _first_in_block("entries", BASE_YEAR, legacy_day_type).alias(
                baseline_column
            ),
            *(weighted_mean_entries(year, day_weights) for year in domain.FACT_YEARS),
        )
        for legacy_day_type, day_weights in _DAYS_OF_OLD_TYPE.items()
    )
    ratios = {
        f"recovery_{y}": try_divide(f"entries_{y}", baseline_column)
        for y in domain.FACT_YEARS
    }
    filtered = sheets.filter(
        is_measured() & col("survey_year").isin(BASE_YEAR, *domain.FACT_YEARS)
    )
    return (
        to_lines(filtered)
        .withColumn("entries", slot_sum())
        .groupBy("nlc")
        .agg(array(*day_type_structs).alias("day_types"))
        .select("nlc", inline_outer("day_types"))
        .filter(col(baseline_column).isNotNull())
        .withColumns(ratios)
    )


def _in_block(year: int, day_type: str) -> Column:
    return (col("survey_year") == year) & (col("day_type") == day_type)


def _first_in_block(column: str, year: int, day_type: str) -> Column:
    """Build an aggregate that takes `column` from the first row of the given year and day type."""
    return min_by(column, when(_in_block(year, day_type), col("row_id")))
