"""Encode features as numeric inputs for the tree models.

Treating the station as a categorical feature would need one tree bin per station. Stations are
therefore target-encoded as *effects*: the offset of a station's log demand from the global mean,
both for the whole daytime and for each working-day and weekend hour, plus the offset of each day
type from the station's pooled working or weekend days. The global mean plus these effects is the
*expected* demand, which the trees then correct.

Effects are smoothed according to their slot count. A sparsely observed hour shrinks toward the
daytime effect. The other effects shrink toward 0, which is also the default for unseen stations.

Encoding is out-of-fold to prevent target leakage, which would make the trees overfit the effects.
The hours of the week are assigned to folds, and each training row uses effects computed from the
other folds. Rows scored at inference time use effects computed from all folds.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    lit,
    rint,
    sort_array,
    struct,
    when,
)

from stationload import domain
from stationload.functions import clock
from stationload.functions.estimates import log_target
from stationload.functions.literals import constant
from stationload.model.features import NUMERIC_FEATURES, feature_columns
from stationload.operators.joins import lookup_join
from stationload.tasks import effects as in_tasks

CELL_KEY = ("nlc", "day_type", "hour", "is_peak")
ENCODED_COLUMNS = ("daytime_effect", "hourly_effects", "day_type_effects")
# Model inputs in order, each mapped to the features it is derived from.
INPUT_SOURCES = {
    "expected": CELL_KEY,
    "expected_between": CELL_KEY,
    "hourly_effect": ("nlc", "day_type", "hour"),
    "day_type_effect": ("nlc", "day_type"),
    "daytime_effect": ("nlc",),
    **{name: (name,) for name in ("day_type", *NUMERIC_FEATURES)},
}
# Smoothing strength: the weight of each effect's prior, in slots.
PRIOR_SLOTS, DAY_TYPE_PRIOR_SLOTS = 0.25, 4
# Targets are quantized to this step so that sums are exact regardless of row order.
TARGET_STEP = 2.0**-24
# Effects are quantized to this step so that pure rounding error becomes exactly 0.
EFFECT_STEP = 2.0**-16

ALL_FOLDS = _N_DAY_TYPES = len(domain.DAY_TYPES)
_N_PERIODS = 48
_TIME_GRID_SHAPE = (_N_DAY_TYPES, 24, 2)
# Equal-frequency bins would merge the few busiest stations. A low-cardinality input gets one bin
# per value instead, so the expected demand is quantized onto two interleaved grids.
_EXPECTED_STEP = 1 / 8


class GlobalTargetMeans(NamedTuple):
    """Target means across stations: `overall`, by `time_index`, and by that plus quarter hour."""

    overall: float
    by_time: list[float]
    by_slot: list[float]


def quantize(value: Column, step: float) -> Column:
    """Round `value` to the nearest multiple of `step`."""
    return rint(value / step) * step


def time_index() -> Column:
    """Return an index in [0, 240) for the combination of day type, hour and peak flag."""
    day_code = clock.day_code(col("day_type"))
    return (day_code * 24 + col("hour")) * 2 + col("is_peak").cast("int")


def _slot_number() -> Column:
    return (
        time_index() * domain.SLOTS_PER_HOUR + col("slot_index") % domain.SLOTS_PER_HOUR
    )


def _quantized_target() -> Column:
    return quantize(log_target(col("passengers")), TARGET_STEP)


def _period_index(hour: Column) -> Column:
    """Return `hour` during the working week and `hour + 24` at the weekend."""
    return hour + when(clock.is_weekend(col("day_type"), hour), 24).otherwise(0)


def fold_index() -> Column:
    """Return the row's fold. A fold has one day type per hour and every fifth hour per day type."""
    return (clock.day_code(col("day_type")) + col("hour")) % ALL_FOLDS


def usual_demand(slots_df: DataFrame) -> GlobalTargetMeans:
    """Compute global target means. Unobserved times fall back to the hourly, then overall, mean."""
    counts, totals = np.zeros((2, *_TIME_GRID_SHAPE, domain.SLOTS_PER_HOUR))
    stats_df = slots_df.groupBy(_slot_number()).agg(
        count("*"), F.sum(_quantized_target())
    )
    for slot_number, *sums in stats_df.collect():
        counts.flat[slot_number], totals.flat[slot_number] = sums

    means = [np.zeros(1)]
    for axes in ((0, 1, 2, 3), (0, 2, 3), (2, 3), (3,), ()):
        n = counts.sum(axes, keepdims=True)
        total = totals.sum(axes, keepdims=True)
        mean = np.rint(total / np.maximum(n, 1) / TARGET_STEP) * TARGET_STEP
        means.append(np.where(n > 0, mean, means[-1]))
    return GlobalTargetMeans(
        means[1].item(), means[-2].ravel().tolist(), means[-1].ravel().tolist()
    )


def aggregate_demand_cells(
    slots_df: DataFrame, usual: GlobalTargetMeans, is_holdout: Column | bool = False
) -> DataFrame:
    """Aggregate slots with identical features into *cells*, so that each is scored only once.

    A cell holds its slots' `targets`, their count `n_slots`, and `above`, their summed offset from
    the global means. A station duplicated in a sheet gets separate cells per source row, identified
    by their minimum `row_id`, which bounds the cell size regardless of the number of duplicates.
    """
    join_keys = ["nlc", "day_type", "survey_year"]
    duplicates_df = (
        slots_df.groupBy(join_keys).count().filter(col("count") > domain.SLOTS_PER_DAY)
    )
    slots_df = lookup_join(slots_df, duplicates_df, join_keys)
    duplicate_row_id = expr("nvl2(count, row_id, NULL) AS apart")
    return slots_df.groupBy(
        *CELL_KEY, duplicate_row_id, lit(is_holdout).alias("is_holdout")
    ).agg(
        F.min("row_id").alias("row_id"),
        sort_array(collect_list(_quantized_target())).alias("targets"),
        count("*").alias("n_slots"),
        F.sum(
            _quantized_target()
            - constant(usual.by_slot, "array<double>")[_slot_number()]
        ).alias("above"),
    )


def compute_station_effects(cells_df: DataFrame, with_folds: bool = False) -> DataFrame:
    """Compute `ENCODED_COLUMNS` per station. `fold` is the fold excluded, or `ALL_FOLDS` if none."""
    sums = [F.sum(name).alias(name) for name in ("above", "n_slots")]
    day = clock.day_code(col("day_type"))
    period = _period_index(col("hour"))
    index_cols = day.alias("day"), period.alias("period"), fold_index().alias("fold")
    # This leaves at most 120 hourly rows per station, regardless of its source row count.
    hourly_df = (
        cells_df.groupBy("nlc", "day_type", "hour").agg(*sums).repartition("nlc")
    )
    hourly_stats = collect_list(struct(*index_cols, "above", "n_slots")).alias("hours")

    is_daytime = np.arange(_N_PERIODS) % 24 >= domain.FIRST_HOUR
    priors = PRIOR_SLOTS, DAY_TYPE_PRIOR_SLOTS
    config = in_tasks.EffectConfig(
        is_daytime, _N_DAY_TYPES, *priors, TARGET_STEP, EFFECT_STEP
    )
    excluded_folds = range(0 if with_folds else ALL_FOLDS, ALL_FOLDS + 1)
    schema = f"""nlc {dict(cells_df.dtypes)["nlc"]}, fold int, daytime_effect float,
        hourly_effects array<float>, day_type_effects array<float>"""
    encode = partial(in_tasks.by_fold, folds=excluded_folds, rules=config)
    return hourly_df.groupBy("nlc").agg(hourly_stats).mapInArrow(encode, schema)


def hourly_effect(hour: Column) -> Column:
    """Return the station's effect for `hour` on the row's day type, or 0 if missing."""
    return coalesce(get("hourly_effects", _period_index(hour)), lit(0.0))


def daytime_effect() -> Column:
    """Return the station's overall daytime effect, or 0 if missing."""
    return coalesce("daytime_effect", lit(0.0))


def day_type_effect() -> Column:
    """Return the station's daytime offset for the row's day type, or 0 if missing."""
    return coalesce(get("day_type_effects", clock.day_code(col("day_type"))), lit(0.0))


def whole_effect(hour: Column) -> Column:
    """Return the station's total offset from the global mean for `hour` on the row's day type."""
    return hourly_effect(hour) + when(clock.is_night(hour), 0.0).otherwise(
        day_type_effect()
    )


def inputs(means_by_time: list[float]) -> Column:
    """Build the model input array from a row's features and its station's `ENCODED_COLUMNS`."""
    _, day_type, *numeric_cols = feature_columns()
    hour = col("hour")
    half_step = _EXPECTED_STEP / 2
    expected = get(
        constant(means_by_time, "array<double>"), time_index()
    ) + whole_effect(hour)
    grids = (
        quantize(expected + shift, _EXPECTED_STEP) - shift for shift in (0, half_step)
    )
    effects = hourly_effect(hour), day_type_effect(), daytime_effect()
    values = (*grids, *effects, clock.day_code(day_type), *numeric_cols)
    return array(*(coalesce(value, lit(0)).cast("float") for value in values))
