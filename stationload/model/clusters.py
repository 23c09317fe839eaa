"""Cluster stations by their normalized daily demand profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, col, count, expr, get, lit, sqrt, zip_with

from stationload.demand.sheets import filter_by_year
from stationload.domain import TEST_YEAR
from stationload.functions.clock import slot_label
from stationload.functions.literals import constant
from stationload.functions.slots import has_traffic, slot_sum
from stationload.operators.lineage import materialize_with_metrics
from stationload.operators.ranking import first_per_key


def cluster_station_profiles(
    demand_df: DataFrame,
    k: int = 6,
    year: int = TEST_YEAR,
    day_type: str = "TWT",
    seed: int = 42,
) -> DataFrame:
    """Return each station's k-means cluster and the distance from its profile to the centroid.

    A profile is the fraction of daily entries in each slot, taken from the station's first row.
    """
    profiles_df, metrics = materialize_with_metrics(
        _build_daily_profiles(demand_df, year, day_type), n_stations=count("*")
    )
    profiles_df = profiles_df.withColumn("features", array_to_vector(col("shape")))
    if metrics["n_stations"] > 1:
        # The block solver fails when there are fewer than k distinct profiles.
        kmeans = KMeans(k=k, seed=seed, maxIter=100, tol=1e-5, solver="row")
        clustered_df = (
            kmeans.setPredictionCol("cluster_id")
            .fit(profiles_df)
            .transform(profiles_df)
        )
    else:
        clustered_df = profiles_df.withColumn("cluster_id", lit(0))
    distance = _distance_from_cluster_mean(clustered_df, k)
    return clustered_df.withColumn("distance", distance).drop("shape", "features")


def _build_daily_profiles(demand_df: DataFrame, year: int, day_type: str) -> DataFrame:
    days_df = filter_by_year(demand_df, year).filter(
        (col("day_type") == day_type) & has_traffic()
    )
    days_df = first_per_key(
        days_df.select("nlc", "row_id", "slots"), ["nlc"], ["row_id"]
    )
    peak_index = expr("int(array_position(slots, array_max(slots))) - 1")
    return days_df.withColumn("daily_entries", slot_sum()).select(
        "nlc",
        "daily_entries",
        slot_label(peak_index).alias("peak_slot"),
        expr("transform(slots, value -> coalesce(value, 0D) / daily_entries) AS shape"),
    )


def _distance_from_cluster_mean(clustered_df: DataFrame, k: int) -> Column:
    means = dict(
        clustered_df.groupBy("cluster_id")
        .agg(Summarizer.mean(col("features")))
        .collect()
    )
    centroids = [
        means[cluster].tolist() if cluster in means else None for cluster in range(k)
    ]
    centroid = get(constant(centroids, "array<array<double>>"), "cluster_id")
    squared_diffs = zip_with("shape", centroid, lambda x, mean: (x - mean) * (x - mean))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
