"""Convert between sheet rows (wide format), lines (a `slots` array) and slot rows (long format)."""

import logging
import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    expr,
    posexplode_outer,
    sort_array,
    struct,
)

from stationload import domain
from stationload.functions import clock
from stationload.sources import schemas

SHEET_KEYS = tuple(schemas.SHEET_KEY_SCHEMA)
_SLOT_COLUMN = re.compile(r"q[0-9]{4}_[0-9]{4}")
_log = logging.getLogger(__name__)


class LayoutError(ValueError):
    """Raised when a sheet does not have the expected slot columns."""


def slot_columns(sheets: DataFrame) -> list[str]:
    """Validate that the slot columns are the expected 96 and return them in service-day order."""
    found = [name for name in sheets.columns if _SLOT_COLUMN.fullmatch(name)]
    _log.info("Found %d slot columns", len(found))
    if sorted(found) != sorted(domain.SLOT_COLUMNS):
        mismatched = sorted(set(found) ^ set(domain.SLOT_COLUMNS))
        raise LayoutError(
            f"Expected the 96 slot columns but found {len(found)}; check {mismatched}"
        )
    return list(domain.SLOT_COLUMNS)


def to_lines(sheets: DataFrame) -> DataFrame:
    """Combine each row's slot columns into a single `slots` array."""
    slot_names = slot_columns(sheets)
    other_columns = [f"`{name}`" for name in sheets.columns if name not in slot_names]
    return sheets.selectExpr(
        *other_columns,
        f"CAST(array({', '.join(slot_names)}) AS array<double>) AS slots",
    )


def is_measured() -> Column:
    """Check whether a row has a station key and a positive published total. Never null."""
    return expr("nlc IS NOT NULL AND total IS NOT NULL AND total > 0")


def in_fact_period() -> Column:
    """Check whether the fact table covers a row's year and day type."""
    return col("survey_year").isin(*domain.FACT_YEARS) & col("day_type").isin(
        *domain.DAY_TYPES
    )


def measured_lines(sheets: DataFrame) -> DataFrame:
    """Return the lines that feed the fact table. Stations are not deduplicated within a sheet."""
    return to_lines(sheets.filter(in_fact_period() & is_measured())).drop(
        *schemas.SUBTOTALS
    )


def filter_by_year(df: DataFrame, year: int) -> DataFrame:
    """Keep the rows for the given survey year."""
    return df.filter(col("survey_year") == year)


def row_counts(sheets: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Count the kept (measured) and dropped (unmeasured) rows per sheet in the fact period."""
    kept_count = count_if(is_measured()).alias("kept_rows")
    dropped_count = count_if(~is_measured()).alias("dropped_rows")
    return (
        sheets.filter(in_fact_period())
        .groupBy(*SHEET_KEYS)
        .agg(kept_count, dropped_count, *extra_aggs)
    )


def slot_time_columns(index: Column) -> dict[str, Column]:
    """Derive a slot's label, clock time and flags from its index in the service day."""
    hour = clock.slot_hour(index)
    minute = clock.slot_minute(index)
    return {"slot": clock.slot_label(index), **time_columns(hour, minute)}


def time_columns(hour: Column, minute: Column) -> dict[str, Column]:
    """Derive the fact table's four time columns from a slot's start time and the row's day type."""
    return {
        "hour": hour,
        "minute": minute,
        "is_peak": clock.is_peak(col("day_type"), hour, minute),
        "is_night": clock.is_night(hour),
    }


def explode_slots(lines: DataFrame) -> DataFrame:
    """Explode each line into 96 rows with `slot_index`, `passengers` (nulls kept) and slot times."""
    # posexplode_outer stops Spark from building each array a second time to check if it is empty.
    slot_rows = lines.select(
        "*", posexplode_outer("slots").alias("slot_index", "passengers")
    )
    return slot_rows.drop("slots").withColumns(slot_time_columns(col("slot_index")))


def has_slot_array(df: DataFrame) -> bool:
    """Check whether `df` holds lines with a `slots` array rather than slot rows."""
    return "slots" in df.columns


def observed_slots(df: DataFrame) -> DataFrame:
    """Return slots with non-null `passengers` for training and evaluation, from lines or slot rows."""
    return (explode_slots(df) if has_slot_array(df) else df).filter(
        "passengers IS NOT NULL"
    )


def collect_slots(fact: DataFrame) -> DataFrame:
    """Invert `explode_slots`. A line's 96 rows are co-located, so one row per line is shuffled."""
    per_slot_columns = {"slot", "slot_index", "passengers", *schemas.SLOT_TIME_SCHEMA}
    slot_struct = struct(clock.slot_index(col("hour"), col("minute")), "passengers")
    grouped = fact.groupBy(
        *(name for name in fact.columns if name not in per_slot_columns)
    )
    return grouped.agg(
        sort_array(collect_list(slot_struct))["passengers"].alias("slots")
    )
