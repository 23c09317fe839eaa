"""Prediction intervals based on conditional quantiles of passengers per slot.

MLlib's boosting has no quantile loss. Instead, boosted trees give a point estimate of log demand,
an additional tree groups cells by residual spread, and each group's residual quantiles are added
to the estimate, as in Meinshausen, "Quantile Regression Forests" (2006).
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    get,
    percentile_approx,
    sqrt,
    try_divide,
)

from stationload.domain import SLOTS_PER_HOUR
from stationload.functions.estimates import inverse_target, log_target, round_even
from stationload.model.boosting import min_weight_fraction
from stationload.model.bundle import ModelBundle, stored_output
from stationload.model.encoding import CELL_KEY
from stationload.model.forecasts import (
    split_into_segments,
    explode_observed_slots,
    slot_times,
)
from stationload.operators.lineage import materialize, materialize_with_metrics, stage

QUANTILE_LEVELS = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
_GROUP_KEYS = ("usual_spread", "is_night")
_SPREAD_TREE_DEPTH = 5
_MIN_SLOTS_PER_GROUP = 200
_SKETCH_ACCURACY = 1000
# Round so that log/exp round-trip error cannot shift a quantile off the observed value it equals.
_DIGITS = 10


def prediction_intervals(demand_df: DataFrame, bundle: ModelBundle) -> DataFrame:
    """Return per-cell `QUANTILE_LEVELS` with total and in-interval slot counts over both years.

    `bundle` must be the production bundle trained on `demand_df`.
    """
    # Score once per station and time, regardless of how many demand rows share them.
    keys_df = demand_df.select("nlc").distinct()
    stations_df = materialize(
        keys_df.join(bundle.stations.drop("outputs"), "nlc", "left")
    )
    stations_df = stations_df.join(bundle.outputs(stations_df, slot_times()), "nlc")
    segments_df = split_into_segments(demand_df, stations_df, "outputs")
    segments_df = segments_df.withColumn("prediction", stored_output(slot_times()))
    required_cols = (
        *CELL_KEY,
        "is_night",
        "prediction",
        "first_slot",
        "slots",
        bundle.inputs().alias("inputs"),
    )
    seed = bundle.properties["parameters"]["seed"]
    segments_df = _with_spread(stage(segments_df.select(*required_cols)), seed)

    residual = log_target(col("passengers")) - col("prediction")
    quantiles = percentile_approx(
        residual, list(QUANTILE_LEVELS.values()), _SKETCH_ACCURACY
    )
    margins_df = materialize(
        explode_observed_slots(segments_df)
        .groupBy(*_GROUP_KEYS)
        .agg(quantiles.alias("margins"))
    )
    bounds = {
        name: round_even(inverse_target(col("prediction") + get("margins", i)), _DIGITS)
        for i, name in enumerate(QUANTILE_LEVELS)
    }
    # Safe to broadcast: at most two groups per leaf of the shallow tree, or 64 rows in total.
    intervals_df = segments_df.join(
        broadcast(margins_df), list(_GROUP_KEYS)
    ).withColumns(bounds)
    return (
        _filter_observed(intervals_df)
        .groupBy(*CELL_KEY)
        .agg(
            _slot_sum("int({} IS NOT NULL)").alias("n"),
            *(F.min(name).alias(name) for name in QUANTILE_LEVELS),
            _slot_sum("int({} BETWEEN p10 AND p90)").alias("n_inside"),
        )
    )


def _filter_observed(segments_df: DataFrame) -> DataFrame:
    return segments_df.filter("array_max(slots) IS NOT NULL")


def _slot_sum(sql_template: str) -> Column:
    """Sum a SQL template over a group's slots, with `{}` as the passenger count. Nulls count as 0.

    A segment spans at most one hour, so its slots are summed inline without an explode.
    """
    terms = (
        f"nvl({sql_template.format(f'get(slots, {i})')}, 0)"
        for i in range(SLOTS_PER_HOUR)
    )
    return expr(f"nvl(sum({' + '.join(terms)}), 0)")


def _with_spread(segments_df: DataFrame, seed: int) -> DataFrame:
    """Add `usual_spread`, a shallow tree's estimate of each cell's RMSE in log space."""
    squared_error = _slot_sum("pow(log1p({}) - prediction, 2)")
    cells_df, metrics = materialize_with_metrics(
        _filter_observed(segments_df)
        .groupBy(*CELL_KEY, "inputs")
        .agg(
            _slot_sum("int({} IS NOT NULL)").alias("weight"),
            sqrt(try_divide(squared_error, _slot_sum("int({} > -1)"))).alias("label"),
        ),
        n_slots=F.sum("weight"),
    )
    regressor = DecisionTreeRegressor(
        predictionCol="usual_spread",
        weightCol="weight",
        maxDepth=_SPREAD_TREE_DEPTH,
        minWeightFractionPerNode=min_weight_fraction(
            _MIN_SLOTS_PER_GROUP, metrics["n_slots"]
        ),
        seed=seed,
    )
    features = {"features": array_to_vector(col("inputs"))}
    return regressor.fit(cells_df.withColumns(features)).transform(
        segments_df.withColumns(features)
    )
