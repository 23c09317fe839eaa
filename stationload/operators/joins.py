"""Skew-aware joins against lookup tables of any size."""

import math
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    StructType,
)

from stationload.functions.literals import constant_table
from stationload.functions.names import quoted, unused_names
from stationload.operators.lineage import materialize_with_metrics

_MAX_IN_LIST_VALUES = 1000
_BUCKETS_PER_PARTITION = 64


def _estimated_size_sql(expr: str, data_type: DataType) -> str:
    """Build SQL that estimates a value's size in bytes in Spark's row format."""
    if isinstance(data_type, StringType | BinaryType):
        return f"16L + coalesce(octet_length({expr}), 0)"
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimated_size_sql(f"{expr}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType):
        if isinstance(data_type.elementType, NumericType):
            width = 4 if isinstance(data_type.elementType, FloatType) else 8
            return f"24L + {width}L * coalesce(array_size({expr}), 0)"
        item_size = _estimated_size_sql("item", data_type.elementType)
        return f"24L + coalesce(aggregate({expr}, 0L, (size, item) -> size + {item_size}), 0)"
    return "8L"


def get_broadcast_threshold(spark: SparkSession) -> int:
    """The session's `spark.sql.autoBroadcastJoinThreshold` in bytes; negative if switched off."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


class Lookup:
    """A materialized lookup table with few rows per key and a measured size.

    The table is broadcast only if its size is within the session's broadcast threshold.
    Otherwise both sides are shuffled and skewed keys are salted.
    Additional aggregates can be computed during materialization and read from `metrics`.
    """

    def __init__(self, table: DataFrame, **metrics: Column):
        row_bytes = " + ".join(
            _estimated_size_sql(f"`{f.name}`", f.dataType) for f in table.schema
        )
        self.table, self.metrics = materialize_with_metrics(
            table,
            n_rows=count("*"),
            n_bytes=F.expr(f"coalesce(sum({row_bytes}), 0)"),
            **metrics,
        )

    @classmethod
    def of_stored(cls, table: DataFrame, metrics: dict) -> "Lookup":
        """Create a lookup from a stored table and the `metrics` recorded when it was written."""
        lookup = cls.__new__(cls)
        lookup.table, lookup.metrics = table, metrics
        return lookup

    @property
    def n_rows(self) -> int:
        """The table's row count."""
        return self.metrics["n_rows"]

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.metrics["n_bytes"] <= max(
            get_broadcast_threshold(self.table.sparkSession), 0
        )

    def join(
        self,
        df: DataFrame,
        keys: Sequence[str],
        how: str = "left",
        key_source: DataFrame | None = None,
        row_key: Sequence[str] | None = None,
    ) -> DataFrame:
        """Join `df` to the lookup table. `how` is left, inner, left_semi or left_anti.

        Hot keys are detected in `key_source`, which defaults to `df`. Pass a cheaper DataFrame
        with a similar key distribution when `df` is expensive to recompute. Rows with a hot key
        are salted by hashing `row_key`, which defaults to all integer and string columns.
        """
        if self.is_small:
            return df.join(broadcast(self.table), list(keys), how)
        # The merge hints stop Spark from broadcasting the table based on its own size estimate.
        salt_counts = compute_salt_counts(
            df if key_source is None else key_source, keys
        )
        if not salt_counts:
            return df.join(self.table.hint("merge"), list(keys), how)
        if row_key is None:
            exact_types = IntegralType | StringType
            row_key = [
                field.name
                for field in df.schema
                if isinstance(field.dataType, exact_types)
            ]
        return _salted_join(df, self.table, keys, how, salt_counts, row_key)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Join `df` to a single-use lookup table. See `Lookup`."""
    return Lookup(lookup_df).join(df, keys, how, key_source)


def build_pushdown_filter(df: DataFrame, column: str) -> Column:
    """Build an IN predicate from a column's distinct values, or TRUE if there are too many.

    Apply it before joining to `df` so that scans can skip non-matching data.
    """
    distinct_rows = (
        df.select(column).distinct().limit(_MAX_IN_LIST_VALUES + 1).collect()
    )
    if len(distinct_rows) > _MAX_IN_LIST_VALUES:
        return lit(True)
    return col(column).isin([value for (value,) in distinct_rows])


def _bucket(spark: SparkSession, keys: Sequence[str]) -> Column:
    """Hash keys into buckets for salting, which keeps counting cheap at high cardinality."""
    return pmod(
        xxhash64(*keys), lit(_BUCKETS_PER_PARTITION * get_shuffle_partitions(spark))
    )


def compute_salt_counts(df: DataFrame, keys: Sequence[str]) -> dict[int, int]:
    """Return the number of salt values for each hot key bucket.

    A bucket is hot if it has more than half the rows of an average shuffle partition, so the
    number of hot buckets is less than twice the partition count.
    """
    spark = df.sparkSession
    n_splits = 2 * get_shuffle_partitions(spark)
    counts = df.select(_bucket(spark, keys).alias("bucket")).rollup("bucket").count()
    top_counts = dict(counts.orderBy(desc("count")).limit(n_splits + 1).collect())
    threshold = math.ceil(top_counts.pop(None, 0) / n_splits)
    return {
        bucket: math.ceil(n / threshold)
        for bucket, n in top_counts.items()
        if n > threshold
    }


def _salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str,
    salt_counts: dict[int, int],
    row_key: Sequence[str],
) -> DataFrame:
    # Key types must match for equal keys to have the same hash on both sides.
    if any(dict(df.dtypes)[key] != dict(lookup_df.dtypes)[key] for key in keys):
        raise TypeError(
            f"The join keys {list(keys)} must have the same types on both sides"
        )
    spark = df.sparkSession
    bucket_col, count_col, salt_col = unused_names(
        df, lookup_df, wanted="bucket pieces salt"
    )
    hot_buckets = constant_table(
        spark, salt_counts.items(), f"{bucket_col} bigint, {count_col} int"
    )
    n_salts = coalesce(count_col, lit(1))

    def add_salt(input_df: DataFrame, salt: Column) -> DataFrame:
        bucketed = input_df.withColumn(bucket_col, _bucket(spark, keys))
        bucketed = bucketed.join(broadcast(hot_buckets), bucket_col, "left")
        return bucketed.withColumn(salt_col, salt).drop(bucket_col, count_col)

    # The row key distributes rows within a partition, and the partition ID distributes duplicate
    # rows. Unlike a random salt, both are deterministic across task retries.
    salted = add_salt(
        df, pmod(F.hash(spark_partition_id(), *map(quoted, row_key)), n_salts)
    )
    replicated = add_salt(lookup_df, explode(sequence(lit(0), n_salts - 1)))
    return salted.join(replicated.hint("merge"), [*keys, salt_col], how).drop(salt_col)
