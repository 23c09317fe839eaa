"""Turn numbering for conversations of any length, shared by the chat log operators."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, struct

from stationload.operators.joins import Lookup
from stationload.operators.ranking import Order, add_global_row_number


def conversation_key(turns: DataFrame) -> Column:
    """Build a null-safe join key from `conv_id`."""
    key = struct(isnull("conv_id").alias("unnamed"), "conv_id")
    # Fields read back from Parquet are nullable. Matching that type exactly avoids a cast at join
    # time, which would hide the key's partitioning from Spark.
    return key.cast(f"struct<unnamed boolean, conv_id {dict(turns.dtypes)['conv_id']}>")


class LengthSplit(NamedTuple):
    """Rows of `short` conversations and, if any exist, of `long` ones with their maximum length."""

    short: DataFrame
    long: DataFrame | None
    longest: int | None


def split_by_length(turns: DataFrame, max_turns: int) -> LengthSplit:
    """Split off conversations with more than `max_turns` rows, which are too large for one task."""
    sizes = turns.groupBy("conversation").count().filter(col("count") > max_turns)
    sizes = Lookup(sizes, longest=F.max("count"))
    if not sizes.n_rows:
        return LengthSplit(turns, None, None)
    short, long = (
        sizes.join(turns, ["conversation"], how) for how in ("left_anti", "left_semi")
    )
    return LengthSplit(short, long, sizes.metrics["longest"])


def with_positions(turns: DataFrame, order_by: Order) -> DataFrame:
    """Add `place`, a zero-based row number per `conversation`, spreading long ones across tasks."""
    numbered, _ = add_global_row_number(turns, ["conversation", *order_by], "place")
    offsets = Lookup(
        numbered.groupBy("conversation").agg(F.min("place").alias("start"))
    )
    joined = offsets.join(numbered, ["conversation"], "inner", row_key=["place"])
    return joined.withColumn("place", col("place") - col("start")).drop("start")
