"""A recurrent network over the 96 slots of a day, used as a challenger to the boosted trees.

It uses the same station encoding and early-stopping holdout as the trees. Each step uses the
full-batch gradient over all training days, so the result does not depend on partitioning.

Unlike the trees, the network has quarter-hour resolution. It is initialized as a lookup of the
slot's global mean plus the station effect, which is also evaluated to show the gain from training.
"""

import math
import pickle
from functools import partial

import numpy as np
from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, col, collect_list, expr, lit, transform

from stationload import domain
from stationload.demand.sheets import observed_slots, filter_by_year
from stationload.functions import clock
from stationload.functions.estimates import inverse_target, log_target
from stationload.model import encoding, evaluation
from stationload.model.blocks import sum_over_blocks
from stationload.model.bundle import ModelBundle
from stationload.model.features import sample_holdout
from stationload.model.forecasts import (
    last_year_residuals,
    model_residuals,
    with_residuals,
)
from stationload.model.training import Parameters
from stationload.operators.concurrency import run_concurrently
from stationload.operators.joins import lookup_join
from stationload.operators.lineage import materialize
from stationload.operators.unions import union_all
from stationload.tasks import recurrent


def compare_models(demand_df: DataFrame, trees: ModelBundle) -> DataFrame:
    """Compare test-year accuracy of the network, a validation bundle and the two baselines."""
    network = NetworkDataset(
        demand_df, trees.stations, Parameters(**trees.properties["parameters"])
    )
    residual_fns = {
        "recurrent_network": lambda: network.residuals(network.train()),
        "slot_lookup": lambda: network.residuals(network.untrained),
        "boosted_trees": lambda: model_residuals(demand_df, trees.stations, trees),
        "last_year": lambda: last_year_residuals(demand_df),
    }

    def evaluate(model_name: str) -> DataFrame:
        accuracy_df = evaluation.accuracy(residual_fns[model_name]())
        return materialize(accuracy_df.select(lit(model_name).alias("model"), "*"))

    return union_all(
        *run_concurrently(
            demand_df.sparkSession, *(partial(evaluate, name) for name in residual_fns)
        )
    )


class NetworkDataset:
    """Daily sequences for training and evaluating the network. `stations` must be encoded."""

    def __init__(
        self,
        demand_df: DataFrame,
        stations: DataFrame,
        parameters: Parameters,
        hidden_units: int = 12,
    ):
        self._days = _build_sequences(demand_df, stations)
        is_holdout = sample_holdout(
            demand_df, parameters.holdout_percent, parameters.seed
        ).chosen
        slots_df = observed_slots(filter_by_year(demand_df, domain.TRAIN_YEAR))
        self._usual = _mean_daily_profiles(slots_df.filter(~is_holdout))
        holdout = slots_df.filter(is_holdout).groupBy("row_id")
        holdout = holdout.agg(collect_list("slot_index").alias("held_out"))
        examples_df = lookup_join(
            filter_by_year(self._days, domain.TRAIN_YEAR), holdout, ["row_id"]
        )
        # Every step reads all sequences, so keep them packed in the format the tasks consume.
        packed_rdd = (
            materialize(examples_df).mapInArrow(recurrent.pack, "days binary").rdd
        )
        packed_rdd = packed_rdd.coalesce(
            demand_df.sparkSession.sparkContext.defaultParallelism
        )
        self._examples = packed_rdd.map(lambda row: pickle.loads(row.days))

        shape = recurrent.N_INPUTS + hidden_units, hidden_units + 1
        self.untrained = np.random.default_rng(parameters.seed).normal(
            scale=0.15, size=shape
        )
        # Initialize the output to the sum of the first two inputs: global mean and station effect.
        self.untrained[:, -1] = np.arange(len(self.untrained)) < 2

    def train(
        self, rate: float = 0.02, patience: int = 15, min_gain: float = 0.005
    ) -> np.ndarray:
        """Train with Adam and return the weights with the lowest holdout error.

        Training stops once `patience` steps fail to reduce that error by the fraction `min_gain`.
        """
        self._examples.persist(StorageLevel.MEMORY_AND_DISK_DESER)
        weights = self.untrained
        moment1 = 0.0
        moment2 = 0.0
        best_errors = [math.inf]
        while (
            len(best_errors) <= patience
            or best_errors[-1] < (1 - min_gain) * best_errors[-1 - patience]
        ):
            gradient, error = self._measure(weights)
            if error < best_errors[-1]:
                best_weights = weights
            step = len(best_errors)
            best_errors.append(min(error, best_errors[-1]))
            moment1 = 0.8 * moment1 + 0.2 * gradient
            moment2 = 0.95 * moment2 + 0.05 * gradient**2
            scale = np.sqrt(moment2 / (1 - 0.95**step)) + 1e-6
            weights = weights - rate * moment1 / (1 - 0.8**step) / scale
        self._examples.unpersist()
        return best_weights

    def _measure(self, weights: np.ndarray) -> tuple[np.ndarray, float]:
        """Return the gradient over all training slots and the absolute error over the holdout."""
        evaluate = partial(recurrent.assess, weights=weights, usual=self._usual)
        *gradient, error = sum_over_blocks(
            self._examples,
            lambda sequences: [next(evaluate(sequences))["share"].to_numpy()],
        )
        return np.reshape(gradient, weights.shape), error

    def residuals(self, weights: np.ndarray) -> DataFrame:
        """Compute the network's residuals on the test year's observed slots."""
        predictions_df = filter_by_year(self._days, domain.TEST_YEAR).mapInArrow(
            partial(recurrent.predict, weights=weights, usual=self._usual),
            "day_type string, slots array<double>, outputs array<double>",
        )
        predicted = inverse_target(expr("outputs[slot_index]"))
        return with_residuals(observed_slots(predictions_df), predicted)


def _build_sequences(demand_df: DataFrame, stations: DataFrame) -> DataFrame:
    """Build the network inputs for each demand row: two day features and two effects per slot."""
    day_type = col("day_type")

    def map_slot_hours(effect_fn):
        return transform("slots", lambda _, index: effect_fn(clock.slot_hour(index)))

    inputs = {
        "day_code": clock.day_code(day_type),
        "is_working_day": clock.is_working_day(day_type).cast("double"),
        "hourly": map_slot_hours(encoding.whole_effect),
        "daytime": map_slot_hours(lambda _: encoding.daytime_effect()),
    }
    encoded_df = lookup_join(
        demand_df, stations.select("nlc", *encoding.ENCODED_COLUMNS), ["nlc"]
    )
    return encoded_df.withColumns(inputs).select(
        "row_id", "survey_year", "day_type", "slots", *inputs
    )


def _mean_daily_profiles(slots_df: DataFrame) -> np.ndarray:
    """Return the mean log demand across stations, indexed by day code and slot."""
    profiles = np.zeros((len(domain.DAY_TYPES), domain.SLOTS_PER_DAY))
    grouped = slots_df.groupBy(clock.day_code(col("day_type")), "slot_index")
    for day, slot, mean in grouped.agg(avg(log_target(col("passengers")))).collect():
        profiles[day, slot] = mean
    return profiles
