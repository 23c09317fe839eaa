"""Data quality checks and profiling of the raw, unfiltered sheets for all years."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    desc,
    expr,
    isnull,
    lower,
    median,
    posexplode,
    when,
)

from stationload.demand.sheets import SHEET_KEYS, to_lines
from stationload.domain import SLOTS_PER_DAY
from stationload.functions import slots
from stationload.functions.clock import slot_label
from stationload.operators.joins import lookup_join
from stationload.operators.lineage import materialize
from stationload.operators.profiling import null_profile
from stationload.operators.ranking import top_per_group
from stationload.operators.substrings import find_all_matches
from stationload.sources import schemas

_YEAR_DAY_KEYS = ("survey_year", "day_type")
# Smaller differences between the slot sum and the published total are floating-point noise.
_TOTAL_TOLERANCE = 1e-6


def _zero_slot_count() -> Column:
    """Count a line's zero-valued slots, or return null if the line has no traffic."""
    return when(slots.has_traffic(), slots.zero_count(col("slots"))).alias("zero_slots")


def sheet_report(sheets: DataFrame) -> DataFrame:
    """Report each sheet's size, nulls, zero rows, zero slots and deviations from published totals."""
    lines = to_lines(sheets)
    non_slot_null_sql = " OR ".join(
        f"`{name}` IS NULL" for name in lines.columns if name != "slots"
    )
    row_metrics = lines.select(
        *SHEET_KEYS,
        (expr(non_slot_null_sql) | slots.has_null_slot()).alias("has_null"),
        _zero_slot_count(),
        F.abs(slots.slot_sum() - col("total")).alias("gap"),
    )
    gap = when(col("gap") < _TOTAL_TOLERANCE, 0.0).otherwise(col("gap"))
    sheet_metrics = row_metrics.groupBy(*SHEET_KEYS).agg(
        count_if("has_null").alias("rows_with_null"),
        count_if(isnull("zero_slots")).alias("all_zero_rows"),
        count("zero_slots").alias("valid_rows"),
        avg("zero_slots").alias("zero_slots_mean"),
        # Spark's exact median keeps one counter per distinct value, here at most 97.
        median("zero_slots").alias("zero_slots_median"),
        F.min("zero_slots").alias("zero_slots_min"),
        F.max("zero_slots").alias("zero_slots_max"),
        F.max(gap).alias("max_total_gap"),
        avg(gap).alias("mean_total_gap"),
    )
    sheet_counts = sheets.groupBy(*SHEET_KEYS).agg(
        count("*").alias("n_rows"), count_distinct("station_name").alias("n_names")
    )
    return sheet_counts.join(sheet_metrics, list(SHEET_KEYS))


def count_nulls_per_column(sheets: DataFrame) -> DataFrame:
    """Count the nulls in each source column, highest count first."""
    return null_profile(sheets, sheets.drop("row_id", *SHEET_KEYS).columns)


def rows_without_traffic(sheets: DataFrame) -> DataFrame:
    """Return rows whose slots sum to 0, flagging those with a positive published total."""
    return (
        to_lines(sheets)
        .filter(~slots.has_traffic())
        .select("row_id", *SHEET_KEYS, *schemas.STATION_SCHEMA, "total")
        .withColumn("total_is_positive", expr("coalesce(total > 0, false)"))
    )


def zero_slots_per_row(sheets: DataFrame) -> DataFrame:
    """Count zero slots per row with traffic and add the quartiles for its year and day type."""
    zero_counts = materialize(
        to_lines(sheets).select("row_id", *_YEAR_DAY_KEYS, "nlc", _zero_slot_count())
    )
    zero_counts = zero_counts.filter("zero_slots IS NOT NULL")
    quartiles = (
        zero_counts.groupBy(*_YEAR_DAY_KEYS)
        .agg(expr("percentile(zero_slots, array(0.25, 0.5, 0.75)) AS q"))
        .selectExpr(
            *_YEAR_DAY_KEYS,
            "q[0] AS usual_p25",
            "q[1] AS usual_p50",
            "q[2] AS usual_p75",
        )
    )
    return lookup_join(zero_counts, quartiles, _YEAR_DAY_KEYS).select(
        *zero_counts.columns, *quartiles.columns[2:]
    )


def zero_rows_per_slot(sheets: DataFrame, k: int = 10) -> DataFrame:
    """Count zeros per year, day type and slot in rows with traffic. Label the top and bottom `k`."""
    exploded_slots = posexplode(when(slots.has_traffic(), col("slots")))
    counts = (
        to_lines(sheets)
        .select(*_YEAR_DAY_KEYS, exploded_slots.alias("slot_index", "passengers"))
        .groupBy(*_YEAR_DAY_KEYS, "slot_index")
        .agg(
            count("*").alias("n_valid"),
            count_if(col("passengers") == 0).alias("n_zero"),
        )
    )
    band = when(col("rank") <= k, "most").when(
        col("rank") > SLOTS_PER_DAY - k, "fewest"
    )
    slot = slot_label(col("slot_index")).alias("slot")
    ranked = top_per_group(
        counts, _YEAR_DAY_KEYS, [desc("n_zero"), "slot_index"], SLOTS_PER_DAY
    )
    return ranked.select(
        *_YEAR_DAY_KEYS, slot, "n_valid", "n_zero", "rank", band.alias("band")
    )


def busiest_rows(sheets: DataFrame, k: int = 20) -> DataFrame:
    """Return each sheet's top `k` station rows by daily entries."""
    station_columns = ("row_id", "nlc", "station_name")
    lines = to_lines(sheets.filter("nlc IS NOT NULL"))
    daily_totals = lines.select(
        *SHEET_KEYS, *station_columns, slots.slot_sum().alias("daily_entries")
    )
    ranked = top_per_group(
        daily_totals, SHEET_KEYS, [desc("daily_entries"), "row_id"], k
    )
    return ranked.select(*SHEET_KEYS, "rank", *station_columns, "daily_entries")


def first_names(sheets: DataFrame, k: int = 15) -> DataFrame:
    """Return each sheet's first `k` distinct station names in source order."""
    grouped = sheets.filter("station_name IS NOT NULL").groupBy(
        *SHEET_KEYS, "station_name"
    )
    names = grouped.agg(F.min("row_id").alias("first_row_id"))
    ranked = top_per_group(names, SHEET_KEYS, ["first_row_id"], k)
    return ranked.select(*SHEET_KEYS, "rank", "station_name", "first_row_id")


def search_names(sheets: DataFrame, terms: DataFrame) -> DataFrame:
    """Find the distinct station names that contain each `term`, ignoring case."""
    distinct_names = sheets.groupBy("station_name").agg(
        count("*").alias("n_rows"), F.min("row_id").alias("first_row_id")
    )
    normalized_terms = (
        terms.select(lower("term").alias("term")).filter("term != ''").distinct()
    )
    return find_all_matches(
        normalized_terms, distinct_names.withColumn("text", lower("station_name"))
    )
