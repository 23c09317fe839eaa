"""Deduplication, top-k selection and row numbering without sorting a whole group in one task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    shiftright,
)

from stationload.functions.literals import constant
from stationload.operators.lineage import materialize

Order = Sequence[Column | str]

# Number of low bits that `monotonically_increasing_id` uses for the position within a partition.
_POSITION_BITS = 33


def _extreme_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], agg_func: str
) -> DataFrame:
    sort_key = order_by[0] if len(order_by) == 1 else f"struct({', '.join(order_by)})"
    value_cols = [name for name in df.columns if name not in keys]
    agg_exprs = (
        expr(f"{agg_func}(`{name}`, {sort_key}) AS `{name}`") for name in value_cols
    )
    return df.groupBy(*keys).agg(*agg_exprs)


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key by `order_by`, using partial aggregation before the shuffle.

    Rows with the same key that tie on `order_by` must be exact duplicates.
    """
    return _extreme_per_key(df, keys, order_by, "min_by")


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row per key by `order_by`. See `first_per_key`."""
    return _extreme_per_key(df, keys, order_by, "max_by")


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group with their `rank`.

    Spark also applies the limit before the shuffle, so a skewed group emits only `k` rows per task.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def top(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the global top `k` rows with their `rank`. Only these rows are ranked in one task."""
    top_k = df.orderBy(*order_by).limit(k)
    return top_k.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)))


def add_global_row_number(
    df: DataFrame, order_by: Order, output_col: str
) -> tuple[DataFrame, int]:
    """Add a 1-based row number over a total order. Returns the DataFrame and its row count.

    Rows are numbered within each range partition, then offset by the sizes of the preceding
    partitions. Checkpointing fixes the range boundaries, which Spark determines by sampling.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = materialize(
        sorted_df.withColumn(output_col, monotonically_increasing_id())
    )
    partition_id = shiftright(output_col, _POSITION_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(p, 0) for p in range(max(sizes, default=0))), initial=1
    )
    local_index = col(output_col).bitwiseAND((1 << _POSITION_BITS) - 1)
    row_number = (
        get(constant(list(offsets), "array<bigint>"), partition_id) + local_index
    )
    return sorted_df.withColumn(output_col, row_number), sum(sizes.values())


def with_row_number_and_total(
    df: DataFrame, order_by: Order, row_number_col: str, total_col: str
) -> DataFrame:
    """Add columns for the 1-based global row number and the total row count."""
    numbered, n_rows = add_global_row_number(df, order_by, row_number_col)
    return numbered.withColumn(total_col, lit(n_rows).cast("bigint"))
