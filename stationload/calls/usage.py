"""API usage metrics: station text cardinality, unmatched texts, request counts and outcomes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    lower,
    xxhash64,
)

from stationload.calls.arrivals import request_date
from stationload.calls.resolution import StationIndex, count_station_texts
from stationload.functions.clock import parse_day_strict, hour_start, normalize_day
from stationload.operators.lineage import materialize_with_metrics

# 2^14 registers give a standard error of 0.8%.
_SKETCH_BITS = 14


def distinct_texts(requests: DataFrame) -> DataFrame:
    """Estimate distinct station texts per day, week and overall by merging daily HLL sketches."""
    # Hash first so that empty strings are counted; the sketch would otherwise ignore them.
    sketch = hll_sketch_agg(xxhash64(lower("station_text")), _SKETCH_BITS)
    requests_with_text = requests.filter("station_text IS NOT NULL")
    by_day = requests_with_text.groupBy(request_date().alias("day"))
    periods = by_day.agg(sketch.alias("sketch")).selectExpr(
        "*",
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'all', NULL) AS (grain, start)",
    )
    merged = periods.groupBy("grain", "start").agg(
        coalesce("start", F.min("day")).alias("period_start"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct_texts"),
    )
    return merged.drop("start")


def frequent_unmatched_texts(
    requests: DataFrame, index: StationIndex, min_share: float = 0.0015
) -> DataFrame:
    """Return the lowercased texts that account for at least `min_share` of unmatched requests.

    Matching already requires aggregating by text, so counts are exact and no sketch is used.
    """
    unmatched = index.strict(count_station_texts(requests)).filter("nlc IS NULL")
    counts = unmatched.groupBy(lower("station_text").alias("missed_text"))
    counts, metrics = materialize_with_metrics(
        counts.agg(F.sum("n_requests").alias("approx_count")),
        misses=F.sum("approx_count"),
    )
    counts = counts.withColumn("n_misses", lit(metrics["misses"]).cast("bigint"))
    return counts.filter(col("approx_count") >= min_share * col("n_misses"))


def count_day_spellings(requests: DataFrame) -> DataFrame:
    """Count requests per `day_text`, with its normalized form and whether it parses strictly."""
    text = col("day_text")
    by_text = requests.filter(text.isNotNull()).groupBy("day_text")
    return by_text.agg(
        count_distinct("request_id").alias("n_requests"),
        normalize_day(text).alias("normalized"),
        parse_day_strict(text).isNotNull().alias("is_accepted"),
    )


def hourly_station_requests(requests: DataFrame, index: StationIndex) -> DataFrame:
    """Count requests per station and hourly window, and how many were logged over an hour late."""
    by_station_hour = index.matched_calls(requests).groupBy(
        hour_start(col("requested_at")).alias("window_start"), "nlc"
    )
    return by_station_hour.agg(
        expr("count(*) AS n_requests"),
        expr("count_if(logged_at > requested_at + INTERVAL 1 HOUR) AS n_late"),
    )


def count_batch_outcomes(items: DataFrame, index: StationIndex) -> DataFrame:
    """Count validated items and request bodies per day and outcome ('ok' or the error code)."""
    outcomes = index.resolve_calls(items).groupBy(
        request_date().alias("request_date"),
        coalesce("error_code", lit("ok")).alias("outcome"),
    )
    return outcomes.agg(
        count("*").alias("n_items"), count_distinct("body_id").alias("n_bodies")
    )
