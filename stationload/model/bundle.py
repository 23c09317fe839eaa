"""Model bundles: a trained model and its inference artifacts, saved and replaced atomically."""

from collections.abc import Sequence
from functools import cached_property
from itertools import product
from typing import NamedTuple

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    get,
    inline,
    sort_array,
    struct,
    xxhash64,
)

from stationload import domain
from stationload.demand.aliases import build_alias_table
from stationload.functions.estimates import inverse_target
from stationload.functions.literals import constant
from stationload.model import attribution, encoding, features
from stationload.model.forest import Forest
from stationload.operators.concurrency import run_concurrently
from stationload.operators.joins import Lookup, get_shuffle_partitions
from stationload.sources import store

VALIDATION = "v1_validacion"
PRODUCTION = "v1_produccion"

# The training configuration that a bundle must match to be compatible with this code.
SIGNATURE = {
    "features": list(features.FEATURES),
    "categorical_features": list(features.CATEGORICAL_FEATURES),
    "numeric_features": list(features.NUMERIC_FEATURES),
    "day_types": list(domain.DAY_TYPES),
    "target_transform": "log1p",
    "station_encoding": "shrunken hourly, daytime and day-type effects, and the expected demand",
}


class TimeFeatures(NamedTuple):
    """The time features, which are independent of the station."""

    day_type: str
    hour: int
    is_peak: bool


# Ordered by `time_index`.
ALL_TIMES = tuple(
    map(TimeFeatures._make, product(domain.DAY_TYPES, range(24), (False, True)))
)


class ModelBundle:
    """Boosted trees, a table with one row per known station, and training metadata.

    `stations` holds each station's record and encoding, plus its quartiles in a production bundle.
    """

    def __init__(self, trees: Forest, stations: DataFrame, properties: dict):
        self.trees = trees
        self.stations = stations
        self.properties = properties

    @property
    def version(self) -> str:
        """The model version, either `VALIDATION` or `PRODUCTION`."""
        return self.properties["model_version"]

    def inputs(self) -> Column:
        """Build the model input column from the feature and station encoding columns."""
        return encoding.inputs(self.properties["usual_demand"])

    def log_output(self, df: DataFrame) -> DataFrame:
        """Add a log-scale `prediction` column. Requires the features and the station encoding."""
        # Round to float precision, so that live and precomputed predictions match exactly.
        rounded = expr("double(float(prediction))")
        return self.trees.with_output(df, self.inputs()).withColumn(
            "prediction", rounded
        )

    def predict(self, df: DataFrame) -> DataFrame:
        """Score rows like `log_output`, but add a `predicted` column in passengers per slot."""
        predicted = inverse_target(col("prediction"))
        return self.log_output(df).withColumn("predicted", predicted).drop("prediction")

    def credits(self) -> attribution.Shares:
        """Return a validation bundle's shares of error reduction by input and source feature."""
        return attribution.attribute_gains(
            self.properties["input_gains"], self.properties["input_shares"]
        )

    def importances(self) -> dict[str, float]:
        """Return each feature's share of the total error reduction, in descending order."""
        attributions = self.credits().values()
        shares = {
            name: sum(by_feature.get(name, 0.0) for by_feature in attributions)
            for name in features.FEATURES
        }
        return dict(sorted(shares.items(), key=lambda item: -item[1]))

    def save(self, path: str, **properties) -> store.Snapshot:
        """Atomically overwrite the bundle at `path`. Readers see the old one until the commit.

        A production bundle also stores the station aliases, precomputed `outputs` for all times
        and the size of the station table, so that serving does not need to evaluate the trees.
        """
        spark = self.stations.sparkSession
        stations = self.stations
        tables = {}
        if self.version == PRODUCTION:
            lookup = Lookup(stations.join(self.outputs(stations), "nlc"))
            stations, properties["stations_size"] = lookup.table, lookup.metrics
            tables["aliases"] = build_alias_table(stations)
        tables["stations"] = features.with_station_codes(stations)
        transaction = store.begin_overwrite(spark, path)
        properties["start"], model = self.trees
        run_concurrently(
            spark,
            lambda: transaction.add_parts(tables),
            lambda: transaction.save("trees", model.save),
        )
        return transaction.commit(**SIGNATURE | self.properties | properties)

    def outputs(
        self, stations: DataFrame, times: Sequence[TimeFeatures] = ALL_TIMES
    ) -> DataFrame:
        """Compute each encoded station's log-scale `outputs` at `times`, sorted by `time_index`."""
        times = [time._asdict() for time in times]
        times = constant(
            times, "array<struct<day_type string, hour int, is_peak boolean>>"
        )
        # Repartition by a hash of `nlc`. After a join on `nlc`, Spark would optimize away a shuffle
        # on that key and, because the table is small, score all stations in a single task.
        hashed_df = stations.withColumn("lot", xxhash64("nlc"))
        partitioned_df = hashed_df.repartition(
            get_shuffle_partitions(stations.sparkSession), "lot"
        )
        scored_df = self.log_output(partitioned_df.select("*", inline(times)))
        sorted_predictions = sort_array(
            collect_list(struct(encoding.time_index(), "prediction"))
        )
        outputs = sorted_predictions["prediction"].cast("array<float>").alias("outputs")
        return scored_df.groupBy("lot", "nlc").agg(outputs).drop("lot")


class SavedModelBundle(ModelBundle):
    """A persisted bundle whose stations include `nlc_code`. Its trees are loaded lazily."""

    def __init__(self, snapshot: store.Snapshot):
        self.saved = snapshot
        self.stations = snapshot.read("stations")
        self.properties = snapshot.properties
        (self._trees_folder,) = snapshot.folders("trees")

    @cached_property
    def trees(self) -> Forest:
        """The boosted trees, loaded on first access."""
        return Forest(
            self.properties["start"], GBTRegressionModel.load(self._trees_folder)
        )


def stored_output(times: Sequence[TimeFeatures] = ALL_TIMES) -> Column:
    """Look up a row's `ModelBundle.log_output` value in the `outputs` precomputed for `times`."""
    index_by_time = {
        time: i for i, time in enumerate(sorted(times, key=ALL_TIMES.index))
    }
    output_index = get(
        constant(list(map(index_by_time.get, ALL_TIMES)), "array<int>"),
        encoding.time_index(),
    )
    return get("outputs", output_index).cast("double")


def stored_prediction(times: Sequence[TimeFeatures] = ALL_TIMES) -> Column:
    """Convert `stored_output` to passengers per slot, matching `ModelBundle.predict`."""
    return inverse_target(stored_output(times))


def load_bundle(spark: SparkSession, path: str, version: str) -> SavedModelBundle:
    """Load a saved bundle, raising an error if it is missing, incomplete or incompatible."""
    snapshot = store.require_snapshot(spark, path, "model bundle")
    for name, expected in (SIGNATURE | {"model_version": version}).items():
        if (actual := snapshot.properties.get(name)) != expected:
            raise ValueError(
                f"The bundle at {path} has {name} {actual}, not {expected}"
            )
    return SavedModelBundle(snapshot)
