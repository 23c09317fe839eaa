"""Fact table statistics. Most functions take lines and explode them only when necessary."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_max,
    asc,
    avg,
    col,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    count_if,
    desc,
    every,
    expr,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    lit,
    posexplode,
    size,
    spark_partition_id,
    when,
)

from stationload import domain
from stationload.demand.sheets import observed_slots, filter_by_year, explode_slots
from stationload.functions import slots
from stationload.functions.clock import slot_hour, slot_minute
from stationload.functions.estimates import log_target
from stationload.functions.literals import constant
from stationload.operators import profiling
from stationload.operators.histograms import histograms
from stationload.operators.lineage import materialize
from stationload.operators.ranking import top
from stationload.operators.unions import union_all
from stationload.sources import schemas

DISTRIBUTION_QUANTILES = {
    "p25": 0.25,
    "p50": 0.5,
    "p75": 0.75,
    "p95": 0.95,
    "p99": 0.99,
    "p999": 0.999,
}
NUMERIC_ATTRIBUTES = (
    "inner_zone",
    "outer_zone",
    "num_lines",
    "num_modes",
    "latitude",
    "longitude",
)
_DEMAND_BINS = 80
_FEATURE_BINS = 30


def profile(fact: DataFrame) -> DataFrame:
    """Profile the nulls, distinct values and ranges of the fact columns. Expects slot rows."""
    time_columns = ["slot", "survey_year", "day_type", *schemas.SLOT_TIME_SCHEMA]
    station_columns = [*schemas.STATION_SCHEMA, *schemas.ATTRIBUTES_SCHEMA]
    return profiling.column_profile(
        fact, [time_columns, station_columns], measures=["passengers"]
    )


def shape(lines: DataFrame) -> DataFrame:
    """Count fact rows, stations and networks overall, per year and per day type."""
    station_counts = lines.groupBy(
        "survey_year", "day_type", "network_id", "nlc"
    ).count()
    stacked = station_counts.selectExpr(
        "*",
        "stack(3, 'all', 'all', 'survey_year', string(survey_year), 'day_type', day_type)"
        " AS (slice, label)",
    )
    return stacked.groupBy("slice", "label").agg(
        (F.sum("count") * domain.SLOTS_PER_DAY).alias("n_rows"),
        count_distinct("nlc").alias("n_stations"),
        count_distinct("network_id").alias("n_networks"),
    )


def block_balance(lines: DataFrame) -> DataFrame:
    """Count fact rows per year and day type, and flag whether all counts are equal."""
    day_counts = {
        day.lower(): count_if(col("day_type") == day) for day in domain.DAY_TYPES
    }
    counts = lines.groupBy("survey_year").agg(
        *(
            (n_lines * domain.SLOTS_PER_DAY).alias(day)
            for day, n_lines in day_counts.items()
        ),
        (count("*") * domain.SLOTS_PER_DAY).alias("n_rows"),
    )
    global_window = Window.partitionBy()
    min_count = F.min(least(*day_counts)).over(global_window)
    max_count = F.max(greatest(*day_counts)).over(global_window)
    return counts.withColumn("is_balanced", min_count == max_count)


def coverage_gaps(lines: DataFrame) -> DataFrame:
    """Find stations with a missing or duplicate (year, day type) block."""
    expected_blocks = [
        f"{year} {day}" for year in domain.FACT_YEARS for day in domain.DAY_TYPES
    ]
    missing_blocks = array_except(constant(expected_blocks, "array<string>"), "blocks")
    coverage = lines.groupBy("nlc").agg(
        collect_set(concat_ws(" ", "survey_year", "day_type")).alias("blocks"),
        count("*").alias("n_lines"),
        every(col("survey_year") != domain.TRAIN_YEAR).alias("unseen_in_training"),
    )
    return coverage.select(
        "nlc",
        size("blocks").alias("n_blocks"),
        array_join(missing_blocks, ", ").alias("missing_blocks"),
        (col("n_lines") - size("blocks")).alias("extra_rows"),
        "unseen_in_training",
    ).filter(f"n_blocks < {len(expected_blocks)} OR extra_rows > 0")


def zero_share(lines: DataFrame) -> DataFrame:
    """Return a single-row summary of fact rows with exactly 0 passengers, by night and by day."""
    counts = lines.select(
        slots.zero_count(slots.night_slots()).alias("by_night"),
        slots.zero_count(slots.daytime_slots()).alias("by_day"),
    )
    return counts.selectExpr(
        f"count(*) * {domain.SLOTS_PER_DAY} AS n_rows",
        "coalesce(sum(by_night + by_day), 0) AS zero_rows",
        "coalesce(sum(by_night), 0) AS night_zero_rows",
        "coalesce(sum(by_day), 0) AS day_zero_rows",
    ).selectExpr("*", "try_divide(100D * zero_rows, n_rows) AS zero_percent")


def line_and_mode_counts(stations: DataFrame) -> DataFrame:
    """Count stations for each value of `num_lines` and `num_modes`."""
    counts = profiling.value_counts(stations, ["num_lines", "num_modes"])
    return counts.withColumnRenamed("count", "n_stations")


def distribution(lines: DataFrame) -> DataFrame:
    """Return one row of exact summary statistics and tail quantiles of passengers per slot."""
    return profiling.describe(
        explode_slots(lines), "passengers", DISTRIBUTION_QUANTILES
    )


def approximate_quantiles(
    lines: DataFrame, sketch_size: int = 20_000, n_merge_buckets: int = 256
) -> DataFrame:
    """Estimate passenger quantiles per network and overall, using KLL sketches built in one scan.

    Rank error is within about 3 n / `sketch_size`. Partial sketches are first merged into
    `n_merge_buckets` buckets, which caps the number of sketches in each scope's final merge
    regardless of the fact table's size.
    """
    probabilities = list(DISTRIBUTION_QUANTILES.values())
    merge_aggs = F.sum("n").alias("n"), kll_merge_agg_double(
        "sketch", sketch_size
    ).alias("sketch")
    sketches = (
        observed_slots(lines)
        .withColumn("merger", spark_partition_id() % n_merge_buckets)
        .groupBy("network_id", "merger")
        .agg(count("*"), kll_sketch_agg_double("passengers", sketch_size))
        .toDF("network_id", "merger", "n", "sketch")
        .withColumn(
            "scope", expr("explode(array_compact(array(string(network_id), 'all')))")
        )
        .groupBy("scope", "merger")
        .agg(*merge_aggs)
        .groupBy("scope")
        .agg(*merge_aggs)
    )
    quantiles = kll_sketch_get_quantile_double("sketch", lit(probabilities))
    per_mille = get(
        constant([round(1000 * q) for q in probabilities], "array<int>"), "place"
    )
    quantile_rows = sketches.select(
        "scope", "n", posexplode(quantiles).alias("place", "passengers")
    )
    return quantile_rows.select(
        "scope", per_mille.alias("per_mille"), "n", "passengers"
    )


def fact_histograms(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute histograms of passengers, log passengers, slot times and numeric attributes.

    Times and attributes repeat, so each slot and station is binned once, weighted by its row count.
    """
    slot_rows = explode_slots(lines).withColumn(
        "log_passengers", log_target(col("passengers"))
    )
    demand_histograms = histograms(
        slot_rows, dict.fromkeys(("passengers", "log_passengers"), _DEMAND_BINS)
    )

    index = col("slot_index")
    time_features = (
        lines.agg(count("*").alias("weight"))
        .filter("weight > 0")
        .withColumn(
            "slot_index", expr(f"explode(sequence(0, {domain.SLOTS_PER_DAY - 1}))")
        )
        .select(
            slot_hour(index).alias("hour"), slot_minute(index).alias("minute"), "weight"
        )
    )
    station_features = (
        lines.groupBy("nlc")
        .agg((count("*") * domain.SLOTS_PER_DAY).alias("weight"))
        .join(dimension.select("nlc", *NUMERIC_ATTRIBUTES), "nlc")
    )
    bins = dict.fromkeys(("hour", "minute", *NUMERIC_ATTRIBUTES), _FEATURE_BINS)
    features = materialize(union_all(time_features, station_features))
    return demand_histograms.union(histograms(features, bins, col("weight")))


def log_box_stats(lines: DataFrame) -> DataFrame:
    """Compute box plot statistics of ln(1 + passengers) per day type."""
    return profiling.box_stats(
        explode_slots(lines), ["day_type"], log_target(col("passengers"))
    )


def correlations(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Compute the correlation of each numeric column with `passengers`.

    Attributes are joined to per-station aggregates to avoid shuffling the slot rows.
    """
    slot_rows = explode_slots(lines)
    by_time = profiling.summarize(
        slot_rows, ["survey_year", *schemas.SLOT_TIME_SCHEMA], "passengers"
    )
    by_station = profiling.summarize(slot_rows, ["nlc"], "passengers")
    by_station = by_station.join(
        dimension.select("nlc", *NUMERIC_ATTRIBUTES), "nlc"
    ).drop("nlc")
    return profiling.correlations("passengers", by_time, by_station)


def hourly_means(lines: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Compute mean passengers per slot for each clock hour, with one column per condition."""
    means = (
        avg(when(condition, col("passengers"))).alias(name)
        for name, condition in conditions.items()
    )
    return explode_slots(lines).groupBy("hour").agg(*means)


def hourly_by_day_type(lines: DataFrame, year: int = domain.TEST_YEAR) -> DataFrame:
    """Compute mean demand by hour for `year`, with one column per day type."""
    conditions = {day.lower(): col("day_type") == day for day in domain.DAY_TYPES}
    return hourly_means(filter_by_year(lines, year), conditions)


def hourly_by_year(lines: DataFrame, day_type: str = "TWT") -> DataFrame:
    """Compute mean demand by hour for `day_type`, with one column per year."""
    conditions = {
        f"mean_{year}": col("survey_year") == year for year in domain.FACT_YEARS
    }
    return hourly_means(lines.filter(col("day_type") == day_type), conditions)


def busiest_slots(lines: DataFrame, catalogue: DataFrame, k: int = 20) -> DataFrame:
    """Return the top `k` fact rows by passengers.

    Only the `k` lines with the highest peaks can contain these rows, so only they are exploded.
    """
    peaks = lines.select("row_id", "nlc", "survey_year", "day_type", "slots")
    peaks = peaks.withColumn("peak", array_max("slots")).orderBy(desc("peak"), "row_id")
    candidate_slots = observed_slots(peaks.limit(k))
    top_slots = top(candidate_slots, [desc("passengers"), "row_id", "slot_index"], k)
    return top_slots.join(catalogue, "nlc", "left").select(
        "rank",
        "row_id",
        "nlc",
        "unique_name",
        "survey_year",
        "day_type",
        "slot",
        "passengers",
    )


def volume_extremes(lines: DataFrame, catalogue: DataFrame, k: int = 15) -> DataFrame:
    """Return the top and bottom `k` canonical station names by passenger volume."""
    volumes = (
        lines.withColumn("volume", slots.slot_sum())
        .groupBy("nlc")
        .agg(F.sum("volume").alias("volume"))
        .join(catalogue.filter("unique_name IS NOT NULL"), "nlc")
        .groupBy("unique_name")
        .agg(F.sum("volume").alias("volume"))
    )
    rankings = (
        top(volumes, [order, "unique_name"], k).withColumn("side", lit(side))
        for side, order in (("top", desc("volume")), ("bottom", asc("volume")))
    )
    return union_all(*rankings).select("side", "rank", "unique_name", "volume")
