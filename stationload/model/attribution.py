"""Attribute the importance of each model input to the features it is derived from.

For example, a station's hourly effect depends on both the station and the hour. Each feature gets
its Shapley value of the input's variance: its marginal contribution to the explained variance,
averaged over all feature orderings (Owen, "Sobol' Indices and Shapley Value", 2014).
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import permutations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, explode, floor, getbit, lit, when

from stationload.functions.literals import constant
from stationload.operators.joins import get_shuffle_partitions

Shares = dict[str, dict[str, float]]
_PART = 2**26


def variance_shares(
    rows: DataFrame,
    inputs: Column,
    sources: Mapping[str, Sequence[str]],
    weight: Column,
) -> Shares:
    """Split the variance of each entry of the `inputs` array among its columns in `sources`.

    Shares sum to 1, or are all 0 if the columns explain no variance. A constant column gets exactly
    0, unless it is an input's only source. Rows are grouped by every subset of the source columns,
    so only the first column should have high cardinality.
    """
    interactions = {name: i for i, name in enumerate(sources) if len(sources[name]) > 1}
    first_col, *other_cols = dict.fromkeys(
        column for name in interactions for column in sources[name]
    )
    weighted_inputs = {
        f"t{i}": weight * inputs[i].cast("double") for i in interactions.values()
    }
    sum_exprs = [F.sum(name).alias(name) for name in ("weight", *weighted_inputs)]
    base_df = (
        rows.withColumns(weighted_inputs | {"weight": weight})
        .groupBy(first_col, *other_cols)
        .agg(*sum_exprs)
    )
    # Grouping sets that include the first column need no further shuffle, and the rest are small.
    partitioned_df = base_df.repartition(
        get_shuffle_partitions(rows.sparkSession), first_col
    )

    def aggregate_subsets(df: DataFrame, *fixed_cols: str) -> DataFrame:
        """Aggregate by grouping set. `subset` is a column bitmask; bit 0 is the first column."""
        bitmasks = constant(
            list(range(len(fixed_cols), 2 << len(other_cols), 2)), "array<int>"
        )
        masked_cols = {
            name: when(getbit("subset", lit(bit)) == 1, col(name))
            for bit, name in enumerate(other_cols, 1)
        }
        exploded_df = df.withColumn("subset", explode(bitmasks)).withColumns(
            masked_cols
        )
        return (
            exploded_df.groupBy("subset", *fixed_cols, *other_cols)
            .agg(*sum_exprs)
            .drop(*fixed_cols)
        )

    groups_df = aggregate_subsets(partitioned_df, first_col).unionByName(
        aggregate_subsets(base_df.groupBy(*other_cols).agg(*sum_exprs))
    )
    sums_of_squares = (
        _fixed_point_sum(col(name) * col(name) / col("weight"))
        for name in weighted_inputs
    )
    sums_by_subset = {}
    for bitmask, *parts in groups_df.groupBy("subset").agg(*sums_of_squares).collect():
        subset_cols = frozenset(
            name
            for bit, name in enumerate([first_col, *other_cols])
            if bitmask >> bit & 1
        )
        sums_by_subset[subset_cols] = dict(
            zip(interactions, map(_fixed_point_to_fraction, parts))
        )
    return {
        name: (
            _shapley_shares(
                source_cols,
                {subset: sums[name] for subset, sums in sums_by_subset.items()},
            )
            if name in interactions
            else {source_cols[0]: 1.0}
        )
        for name, source_cols in sources.items()
    }


def _fixed_point_sum(value: Column) -> Column:
    """Sum a column in fixed point, as an integer part and two 26-bit fractional parts.

    Integer addition is order-independent, so identical groups explain exactly the same variance.
    """
    parts = []
    for _ in range(3):
        parts.append(floor(value))
        value = (value - parts[-1]) * _PART
    return array(*map(F.sum, parts))


def _fixed_point_to_fraction(parts: Sequence[int]) -> Fraction:
    return sum(Fraction(part, _PART**i) for i, part in enumerate(parts))


def _shapley_shares(
    features: Sequence[str], payoffs: dict[frozenset, Fraction]
) -> dict[str, float]:
    contributions = dict.fromkeys(features, 0.0)
    for order in permutations(features):
        for i, feature in enumerate(order):
            coalition = frozenset(order[:i])
            contributions[feature] += max(
                float(payoffs[coalition | {feature}] - payoffs[coalition]), 0.0
            )
    return {
        feature: value and value / sum(contributions.values())
        for feature, value in contributions.items()
    }


def attribute_gains(gains: Mapping[str, float], shares: Shares) -> Shares:
    """Return the fraction of total gain attributed to each feature through each input."""
    total = sum(
        gains[name] * sum(feature_shares.values())
        for name, feature_shares in shares.items()
    )
    return {
        name: {
            feature: total and gains[name] * share / total
            for feature, share in feature_shares.items()
        }
        for name, feature_shares in shares.items()
    }
