"""Column expressions shared by several operators."""

import string
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    shiftleft,
    transform,
    translate,
    when,
)

# Matches runs of characters other than ASCII whitespace.
_WHITESPACE_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# Matches runs of ASCII digits, lowercase ASCII letters and non-ASCII characters.
_NORMALIZED_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def ascii_lower(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    # `lower` is many times faster than `translate`, but is only correct here for pure ASCII text.
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def normalized_words(text: Column) -> Column:
    """Extract ASCII-lowercased words without ASCII punctuation. Null yields an empty array."""
    return regexp_extract_all(
        ascii_lower(coalesce(text, lit(""))), lit(_NORMALIZED_WORD_PATTERN), 0
    )


def count_whitespace_words(text: Column) -> Column:
    """Count words delimited by ASCII whitespace. Null yields 0."""
    return regexp_count(coalesce(text, lit("")), lit(_WHITESPACE_WORD_PATTERN)).cast(
        "bigint"
    )


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once regardless of optimizer rewrites.

    Otherwise, an expensive expression inside an array function may be recomputed for each element.
    """
    return transform(array(value), lambda x: func(x))[0]


def preceding_sum(
    value: Column | str, partition_by: Sequence[str], order_by: Sequence
) -> Column:
    """Sum `value` over the preceding rows of a window partition, which must be bounded in size."""
    window = (
        Window.partitionBy(*partition_by)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(value).over(window), lit(0))


def parquet_origin(docs: DataFrame) -> Column | None:
    """Return the file metadata struct with `row_index`, or None if the source is not Parquet."""
    try:
        metadata = docs.metadataColumn("_metadata")
        docs.select(metadata["row_index"])
    except AnalysisException:
        return None
    return metadata


def storage_position(docs: DataFrame) -> Column:
    """Return each row's position in Spark-written Parquet files, to distinguish duplicate rows.

    Files with other names are all treated as the first file. Rows not read from Parquet get 0.
    """
    if (metadata := parquet_origin(docs)) is None:
        return lit(0).cast("bigint")

    def extract_number(pattern: str) -> Column:
        digits = regexp_extract(metadata["file_name"], pattern, 1)
        return concat(lit("0"), digits).cast("bigint")

    task_id = extract_number(r"^part-(\d{1,7})\b")
    file_index = extract_number(r"[-.]c(\d{3})\.")
    return shiftleft(task_id * 1000 + file_index, 29) + metadata["row_index"]
