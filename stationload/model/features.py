"""Definitions of the model's twelve features, shared by training and serving."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from stationload.demand.sheets import observed_slots, filter_by_year
from stationload.domain import TRAIN_YEAR
from stationload.functions import clock
from stationload.functions.estimates import log_target
from stationload.operators.joins import lookup_join
from stationload.operators.ranking import add_global_row_number
from stationload.operators.sampling import ExactSample, sample_exact

CATEGORICAL_FEATURES = ("nlc", "day_type")
NUMERIC_FEATURES = (
    "hour",
    "num_lines",
    "num_modes",
    "has_mode",
    "inner_zone",
    "outer_zone",
    "latitude",
    "longitude",
    "is_peak",
    "is_night",
)
FEATURES = (*CATEGORICAL_FEATURES, *NUMERIC_FEATURES)
STATION_FEATURES = (
    "num_lines",
    "num_modes",
    "inner_zone",
    "outer_zone",
    "latitude",
    "longitude",
)
SLOT_KEY = ("row_id", "slot_index")


def feature_columns() -> list[Column]:
    """Build the feature columns from `nlc`, `day_type`, `hour`, `is_peak` and station attributes.

    Null attributes default to 0, and flags are cast to 1 or 0.
    """
    derived = {name: coalesce(name, lit(0)) for name in STATION_FEATURES} | {
        "has_mode": expr("int(coalesce(num_modes, 0) > 0)"),
        "is_peak": col("is_peak").cast("int"),
        "is_night": clock.is_night(col("hour")).cast("int"),
    }
    return [
        derived[name].alias(name) if name in derived else col(name) for name in FEATURES
    ]


def with_station_codes(stations_df: DataFrame) -> DataFrame:
    """Add `nlc_code`, a zero-based station index in numeric `nlc` order."""
    numbered_df, _ = add_global_row_number(stations_df, ["nlc"], "nlc_code")
    return numbered_df.withColumn("nlc_code", (col("nlc_code") - 1).cast("int"))


def build_feature_table(demand_df: DataFrame, stations_df: DataFrame) -> DataFrame:
    """Return one row per observed slot with its split, features, category codes and target."""
    indexed_stations_df = with_station_codes(
        stations_df.select("nlc", *STATION_FEATURES)
    )
    nlc, day_type, *numeric_cols = feature_columns()
    return observed_slots(lookup_join(demand_df, indexed_stations_df, ["nlc"])).select(
        "row_id",
        "slot",
        when(col("survey_year") == TRAIN_YEAR, "train")
        .otherwise("test")
        .alias("split"),
        nlc,
        "nlc_code",
        day_type,
        clock.day_code(day_type).alias("day_code"),
        *numeric_cols,
        "passengers",
        log_target(col("passengers")).alias("target"),
    )


def sample_holdout(
    demand_df: DataFrame, percent: int = 15, seed: int = 42
) -> ExactSample:
    """Sample exactly `percent` percent of the training year's observed slots, rounded down."""
    slots_df = observed_slots(filter_by_year(demand_df, TRAIN_YEAR))
    return sample_exact(
        slots_df, SLOT_KEY, lambda n_rows: percent * n_rows // 100, seed
    )


def holdout_split(demand_df: DataFrame, percent: int = 15, seed: int = 42) -> DataFrame:
    """Return the training year's observed slots with an `is_holdout` flag."""
    holdout = sample_holdout(demand_df, percent, seed)
    return observed_slots(filter_by_year(demand_df, TRAIN_YEAR)).select(
        *("row_id", "slot", "nlc", "day_type", "hour"),
        lit(holdout.size).cast("bigint").alias("n_holdout"),
        holdout.chosen.alias("is_holdout"),
    )
