"""The demand fact table: one row per measured sheet line and slot, with station attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from stationload.demand.sheets import explode_slots
from stationload.domain import SLOTS_PER_DAY
from stationload.functions.clock import day_code
from stationload.operators.joins import lookup_join
from stationload.operators.ranking import top_per_group
from stationload.sources import schemas


def with_attributes(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Left join lines to the station dimension. Unmatched lines get null attributes."""
    return lookup_join(lines, dimension, ["nlc"])


def to_fact_rows(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Explode lines enriched with station attributes and cast them to the fact schema."""
    slot_rows = explode_slots(lines)
    return slot_rows.selectExpr(
        *schemas.build_cast_exprs(schemas.FACT_SCHEMA, slot_rows.columns),
        *extra_columns
    )


def preview(lines: DataFrame, dimension: DataFrame, k: int = 5) -> DataFrame:
    """Return each network's first `k` fact rows, ordered by sheet, slot and `row_id`."""
    sheet_order = ["survey_year", day_code(col("day_type"))]
    first_lines = top_per_group(lines, ["network_id"], [*sheet_order, "row_id"], k)
    fact_rows = to_fact_rows(with_attributes(first_lines, dimension), "slot_index")
    ranked = top_per_group(
        fact_rows, ["network_id"], [*sheet_order, "slot_index", "row_id"], k
    )
    return ranked.drop("slot_index")


def join_audit(lines: DataFrame, dimension: DataFrame) -> DataFrame:
    """Count each network's fact rows before and after the dimension join, and the unmatched ones."""
    station_counts = lines.groupBy("network_id", "nlc").agg(
        (count("*") * SLOTS_PER_DAY).alias("n")
    )
    before_join = station_counts.groupBy("network_id").agg(
        F.sum("n").alias("rows_before"), count("*").alias("n_stations")
    )
    completeness_flags = dimension.selectExpr(
        "nlc",
        "unique_name IS NOT NULL AS named",
        "num_lines + num_modes IS NOT NULL AS counted",
    )
    after_join = (
        with_attributes(station_counts, completeness_flags)
        .groupBy("network_id")
        .agg(
            expr("sum(n) AS rows_after"),
            expr("count_if(named IS NULL) AS unmatched_stations"),
            expr("sum(if(named IS NULL, n, 0)) AS unmatched_rows"),
            expr("sum(if(named, 0, n)) AS unnamed_rows"),
            expr("sum(if(counted, 0, n)) AS uncounted_rows"),
        )
    )
    return before_join.join(after_join, "network_id").select(
        "network_id", "rows_before", "rows_after", "n_stations", *after_join.columns[2:]
    )
