"""Exact, linearly interpolated quantiles for groups of any size.

Quantile q of n sorted values lies at zero-based position q * (n - 1). Spark's `percentile` gives
the same result but holds all of a group's distinct values in one task.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode_outer,
    expr,
    lit,
    log2,
    signum,
)

from stationload.operators.joins import Lookup

# Maximum number of values collected into one array for sorting.
SORT_LIMIT = 50_000
_BANDS_PER_DOUBLING = 256
_LOWEST_EXPONENT = -1075
_BINS_PER_RANGE = 4096


def _bounding_positions(levels: Mapping[str, float]) -> dict[str, str]:
    """Map column names to SQL for the floor and ceiling of each quantile's position."""
    return {
        f"{rounding}_{name}": f"{rounding}({q}D * (n - 1))"
        for name, q in levels.items()
        for rounding in ("floor", "ceil")
    }


def _interpolate(
    bounds: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Linearly interpolate each quantile between the values at its `_bounding_positions`."""
    quantiles = (
        f"floor_{name} + (ceil_{name} - floor_{name}) * ({q}D * (n - 1) % 1) AS {name}"
        for name, q in levels.items()
    )
    return bounds.selectExpr(*keys, "n", *quantiles)


def grouped_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    values: Column,
    values_per_row: int,
    levels: Mapping[str, float],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Compute quantiles for many mostly small groups. Returns the keys, `n` and a column per level.

    `values` is an array of at most `values_per_row` finite numbers or nulls. Keys must be non-null.
    Small groups are shuffled as arrays and sorted; larger groups use `exact_quantiles`.
    """
    df = df.select(*keys, values.alias("values"))
    sizes = df.groupBy(*keys).count()
    large_keys = Lookup(
        sizes.filter(col("count") * values_per_row > sort_limit).select(*keys)
    )
    if not large_keys.n_rows:
        return _sorted_quantiles(df, keys, levels)
    large_groups = large_keys.join(df, keys, "left_semi")
    large_groups = large_groups.select(*keys, explode_outer("values").alias("value"))
    return _sorted_quantiles(
        large_keys.join(df, keys, "left_anti"), keys, levels
    ).unionByName(exact_quantiles(large_groups, keys, "value", levels, sort_limit))


def _sorted_quantiles(
    df: DataFrame, keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    sorted_df = df.groupBy(*keys).agg(
        expr("sort_array(flatten(collect_list(values))) AS values")
    )
    # Nulls sort first, so the non-null values start at the position of the minimum.
    count_sql = (
        "coalesce(size(values) + 1 - array_position(values, array_min(values)), 0)"
    )
    bound_exprs = (
        f"get(values, int(size(values) - n + {position})) AS {name}"
        for name, position in _bounding_positions(levels).items()
    )
    bounds = sorted_df.selectExpr("*", f"{count_sql} AS n").selectExpr(
        *keys, "n", *bound_exprs
    )
    return _interpolate(bounds, keys, levels)


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    column: str,
    levels: Mapping[str, float],
    sort_limit: int = SORT_LIMIT,
) -> DataFrame:
    """Compute quantiles for very large groups, or over all rows if `keys` is empty.

    Returns the keys, `n` and a column per level. Values must be finite or null.

    To avoid a full shuffle, the first scan builds a histogram with narrow logarithmic bands to
    locate the target positions. Each further scan splits the matching ranges into 4,096 bins,
    until every range has one distinct value or is small enough to sort. Two scans suffice for tens
    of millions of values, and four for a hundred trillion.
    """
    values = df.select(*keys, col(column).cast("double").alias("value"))
    values = values.withColumn("band", _log_band_index(col("value")))
    bands = (
        values.groupBy(*keys, "band")
        .agg(*_range_aggregates())
        .withColumn("below", lit(0))
    )
    bands = bands.withColumn("n", F.sum("size").over(Window.partitionBy(*keys)))
    needs_split = (col("size") > sort_limit) & (col("low") < col("high"))

    def filter_to_ranges(ranges: Lookup, condition: Column) -> DataFrame:
        joined = ranges.join(values, [*keys, "band"], "inner")
        return joined.filter(condition & col("value").between(col("low"), col("high")))

    ranges = Lookup(
        _select_target_bins(bands, keys, levels), too_wide=count_if(needs_split)
    )
    while ranges.metrics["too_wide"]:
        bin_index = expr(
            f"floor((value - low) / (high - low) * {_BINS_PER_RANGE}) AS piece"
        )
        bins = filter_to_ranges(ranges, needs_split).groupBy(
            *keys, "band", "n", "below", bin_index
        )
        refined = _select_target_bins(
            bins.agg(*_range_aggregates()).drop("piece"), [*keys, "below"], levels
        )
        refined = ranges.table.filter(~needs_split).unionByName(refined)
        ranges = Lookup(refined, too_wide=count_if(needs_split))

    # A range with equal bounds has a single known value, so only collect values for the others.
    collected = filter_to_ranges(ranges, col("low") < col("high")).groupBy(
        *keys, "n", "below", "size"
    )
    collected = collected.agg(expr("sort_array(collect_list(value)) AS values"))
    resolved = ranges.table.filter("low <=> high").unionByName(
        collected, allowMissingColumns=True
    )
    bound_exprs = (
        expr(
            f"max(CASE WHEN {position} - below BETWEEN 0 AND size - 1"
            f" THEN coalesce(get(values, int({position} - below)), low) END) AS {name}"
        )
        for name, position in _bounding_positions(levels).items()
    )
    bounds = resolved.groupBy(*keys).agg(*bound_exprs, expr("coalesce(max(n), 0) AS n"))
    return _interpolate(bounds, keys, levels)


def _log_band_index(value: Column) -> Column:
    """Return a non-decreasing logarithmic band index. All doubles fit in about a million bands."""
    biased_exponent = coalesce(log2(F.abs(value)), lit(0)) - _LOWEST_EXPONENT
    return (signum(value) * biased_exponent * _BANDS_PER_DOUBLING).cast("bigint")


def _range_aggregates() -> list[Column]:
    """Return the count, minimum and maximum aggregates for a range."""
    value = col("value")
    return [
        count(value).alias("size"),
        F.min(value).alias("low"),
        F.max(value).alias("high"),
    ]


def _select_target_bins(
    bins: DataFrame, parent_keys: Sequence[str], levels: Mapping[str, float]
) -> DataFrame:
    """Select bins containing a target position, with `below` counting the preceding values."""
    cumulative_size = F.sum("size").over(
        Window.partitionBy(*parent_keys).orderBy("low")
    )
    positions = ", ".join(_bounding_positions(levels).values())
    return bins.withColumn(
        "below", col("below") + cumulative_size - col("size")
    ).filter(
        f"n = 0 OR exists(array({positions}), p -> p >= below AND p < below + size)"
    )
