"""Batch predictions for the test year's slots and for the station-by-hour grid."""

from itertools import groupby, product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, expr, inline, posexplode_outer

from stationload import domain
from stationload.crowding.thresholds import (
    STATION_DAY_KEYS,
    daytime_quartiles,
    hourly_means,
)
from stationload.demand.sheets import observed_slots, filter_by_year, slot_time_columns
from stationload.functions import clock
from stationload.functions.estimates import residual_columns
from stationload.functions.levels import QUARTILES, crowding_level
from stationload.functions.literals import constant
from stationload.model.bundle import ModelBundle, TimeFeatures, stored_prediction
from stationload.model.encoding import ENCODED_COLUMNS
from stationload.model.features import STATION_FEATURES
from stationload.operators.joins import lookup_join
from stationload.operators.lineage import materialize

RESIDUAL_COLUMNS = ("actual", "predicted", "residual", "abs_residual", "rel_residual")


def with_residuals(slots_df: DataFrame, predicted: Column) -> DataFrame:
    """Rename `passengers` to `actual`, and add `predicted` and the three residual columns."""
    scored_df = slots_df.withColumn("predicted", predicted).withColumnRenamed(
        "passengers", "actual"
    )
    return scored_df.withColumns(residual_columns(col("actual"), col("predicted")))


def last_year_residuals(demand_df: DataFrame) -> DataFrame:
    """Compute test-year slot residuals against each station's training-year hourly means.

    This is the baseline for all models. It predicts 0 where the training year has no value.
    """
    means_df = hourly_means(demand_df, domain.TRAIN_YEAR)
    slots_df = observed_slots(
        lookup_join(
            filter_by_year(demand_df, domain.TEST_YEAR), means_df, STATION_DAY_KEYS
        )
    )
    return with_residuals(slots_df, expr("coalesce(hourly[hour], 0D)")).drop("hourly")


def _slot_features(index: int) -> tuple[int, bool]:
    """Return a slot's hour and its working-day peak flag."""
    start_minute = (domain.FIRST_HOUR * 60 + index * domain.SLOT_MINUTES) % (24 * 60)
    return start_minute // 60, any(
        start <= start_minute < end for start, end in domain.PEAK_WINDOWS
    )


def slot_times() -> list[TimeFeatures]:
    """Return the distinct time features of all slots, about half of those a request can have."""
    slots = product(domain.DAY_TYPES, map(_slot_features, range(domain.SLOTS_PER_DAY)))
    working_days = domain.WORKING_DAY_TYPES
    return sorted(
        {
            TimeFeatures(day, hour, is_peak and day in working_days)
            for day, (hour, is_peak) in slots
        }
    )


def _slot_segments() -> list[dict[str, int]]:
    """Return segments of consecutive slots sharing an hour and peak flag, and thus all features."""
    segments = (
        list(group) for _, group in groupby(range(domain.SLOTS_PER_DAY), _slot_features)
    )
    return [{"first_slot": segment[0], "n_slots": len(segment)} for segment in segments]


def split_into_segments(
    demand_df: DataFrame, stations_df: DataFrame, *extra_cols: str
) -> DataFrame:
    """Split rows into slot segments with identical features, adding the station's `extra_cols`."""
    enriched_df = lookup_join(
        demand_df.select("row_id", "nlc", "day_type", "slots"),
        stations_df.select(
            "nlc", "unique_name", *STATION_FEATURES, *ENCODED_COLUMNS, *extra_cols
        ),
        ["nlc"],
    )
    segments = constant(_slot_segments(), "array<struct<first_slot int, n_slots int>>")
    sliced_slots = {"slots": expr("slice(slots, first_slot + 1, n_slots)")}
    segments_df = enriched_df.select("*", inline(segments))
    return segments_df.withColumns(sliced_slots | slot_time_columns(col("first_slot")))


def explode_observed_slots(segments_df: DataFrame) -> DataFrame:
    """Explode the output of `split_into_segments` into one row per observed slot."""
    index = col("first_slot") + col("offset")
    slots_df = segments_df.select(
        "*", posexplode_outer("slots").alias("offset", "passengers")
    )
    return slots_df.filter("passengers IS NOT NULL").withColumns(
        {
            "slot_index": index,
            "slot": clock.slot_label(index),
            "minute": clock.slot_minute(index),
        }
    )


def model_residuals(
    demand_df: DataFrame, stations_df: DataFrame, bundle: ModelBundle
) -> DataFrame:
    """Compute a bundle's residuals on the test year's observed slots, including station columns.

    The model is scored once per station and time. Demand or slot rows then look up the prediction.
    """
    stations_df = materialize(stations_df.drop(*ENCODED_COLUMNS))
    encoded_df = stations_df.join(
        bundle.stations.select("nlc", *ENCODED_COLUMNS), "nlc", "left"
    )
    predictions_df = stations_df.join(bundle.outputs(encoded_df, slot_times()), "nlc")
    test_df = filter_by_year(demand_df, domain.TEST_YEAR).drop(
        *set(stations_df.columns) - {"nlc"}
    )
    slots_df = observed_slots(lookup_join(test_df, predictions_df, ["nlc"]))
    return with_residuals(slots_df, stored_prediction(slot_times())).drop("outputs")


def with_historical_quartiles(
    stations_df: DataFrame, demand_df: DataFrame
) -> DataFrame:
    """Add the training year's daytime quartiles, which are null for new stations."""
    quartiles_df = daytime_quartiles(filter_by_year(demand_df, domain.TRAIN_YEAR))
    return stations_df.join(quartiles_df.drop("n"), "nlc", "left")


def expand_station_times(
    stations_df: DataFrame, day_types: list[str], hours: list[int]
) -> DataFrame:
    """Return one row per station, day type and hour, with `is_peak` as of the start of the hour."""
    return (
        stations_df.withColumn(
            "day_type", explode(constant(day_types, "array<string>"))
        )
        .withColumn("hour", explode(constant(hours, "array<int>")))
        .withColumn("is_peak", clock.is_peak(col("day_type"), col("hour")))
    )


def forecast_grid(bundle: ModelBundle) -> DataFrame:
    """Return a production bundle's prediction and crowding level per station, day type and hour."""
    grid_df = bundle.predict(
        expand_station_times(bundle.stations, list(domain.DAY_TYPES), list(range(24)))
    )
    level = crowding_level(col("predicted")).alias("crowding_level")
    return grid_df.select(
        "nlc", "day_type", "hour", "is_peak", *QUARTILES, "predicted", level
    )
