"""String expressions for blank checks, integer parsing and display names."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, expr, lit, when

WHITE_SPACE = " \t\r\n"


def strip(text: Column) -> Column:
    """Remove surrounding spaces, tabs and line breaks; Spark's default `trim` only removes spaces."""
    return btrim(text, lit(WHITE_SPACE))


def is_blank(text: Column) -> Column:
    """Check whether a string is null, empty or only whitespace. Never returns null."""
    return text.isNull() | (strip(text) == "")


def is_integer(text: Column, signed: bool = True) -> Column:
    """Check whether a string is one or more ASCII digits, with an optional sign if `signed`."""
    return text.rlike(r"\A[+-]?[0-9]+\z" if signed else r"\A[0-9]+\z")


def to_integer(text: Column, signed: bool = True) -> Column:
    """Cast a string to bigint; null if it fails `is_integer` or overflows 64 bits."""
    return when(is_integer(text, signed), text.try_cast("bigint"))


def display_name() -> Column:
    """Return a station's canonical name, falling back to its sheet name and then its `nlc`."""
    return expr(
        "coalesce(nullif(unique_name, ''), nullif(station_name, ''), string(nlc))"
    )
