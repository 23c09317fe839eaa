"""Helpers for combining DataFrames row-wise or column-wise."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_summaries(*dfs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge summary columns into one row per key. Each input must have at most one row per key."""
    unioned = union_all(*dfs)
    value_columns = [name for name in unioned.columns if name not in keys]
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in value_columns)
    )
