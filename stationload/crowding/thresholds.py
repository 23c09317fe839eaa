"""Compute crowding thresholds from daytime quartiles and classify typical demand against them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode_outer,
    expr,
    lit,
    posexplode_outer,
)

from stationload import domain
from stationload.demand.sheets import has_slot_array, filter_by_year
from stationload.functions import slots
from stationload.functions.levels import QUARTILES, crowding_level, quartile_level
from stationload.operators.quantiles import exact_quantiles, grouped_quantiles

STATION_DAY_KEYS = ("nlc", "day_type")


def daytime_quartiles(lines: DataFrame) -> DataFrame:
    """Compute exact quartiles per station over its `n` non-null daytime slots, including zeros."""
    if not has_slot_array(lines):
        daytime_values = expr("array(if(is_night, NULL, passengers))")
        return grouped_quantiles(lines, ["nlc"], daytime_values, 1, QUARTILES)
    return grouped_quantiles(
        lines, ["nlc"], slots.daytime_slots(), domain.DAYTIME_SLOTS, QUARTILES
    )


def hourly_means(lines: DataFrame, year: int) -> DataFrame:
    """Average a year's passengers per slot into an `hourly` array per station and day type."""
    return (
        filter_by_year(lines, year)
        .groupBy(*STATION_DAY_KEYS)
        .agg(slots.hourly_means().alias("hourly"))
    )


def typical_day_profiles(lines: DataFrame, year: int = domain.TEST_YEAR) -> DataFrame:
    """Join `hourly_means` with station quartiles, giving the compact form of `typical_levels`."""
    return hourly_means(lines, year).join(daytime_quartiles(lines).drop("n"), "nlc")


def typical_levels(day_profiles: DataFrame) -> DataFrame:
    """Explode `typical_day_profiles` to one row per measured hour, with demand and both levels.

    `bundle_level` uses only the quartiles; `crowding_level` falls back to fixed thresholds.
    """
    exploded = day_profiles.select(
        "*", posexplode_outer("hourly").alias("hour", "typical")
    )
    typical = col("typical")
    levels = {
        "crowding_level": crowding_level(typical),
        "bundle_level": quartile_level(typical),
    }
    return (
        exploded.filter(typical.isNotNull())
        .withColumns(levels)
        .drop("hourly", *QUARTILES)
    )


def compare_with_global_levels(lines: DataFrame) -> DataFrame:
    """Cross-tabulate typical hourly crowding levels under per-station and global quartiles."""
    values = lines.select(explode_outer(slots.daytime_slots()).alias("passengers"))
    global_quartiles = exact_quantiles(values, [], "passengers", QUARTILES).first()
    thresholds = [lit(global_quartiles[name]).cast("double") for name in QUARTILES]
    pairs = typical_levels(typical_day_profiles(lines)).groupBy(
        quartile_level(col("typical"), thresholds).alias("global_level"),
        col("crowding_level").alias("station_level"),
    )
    return pairs.agg(
        count("*").alias("n_cells"), count_distinct("nlc").alias("n_stations")
    )
