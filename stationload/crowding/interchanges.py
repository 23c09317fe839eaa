"""Transfer complexes: groups of stations that function as a single interchange."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, min_by

from stationload.crowding.thresholds import typical_levels
from stationload.demand.sheets import filter_by_year
from stationload.domain import TEST_YEAR
from stationload.functions.levels import level_from_rank, level_rank
from stationload.operators.components import connected_components
from stationload.operators.joins import Lookup, lookup_join
from stationload.operators.lineage import materialize


def _valid_members(interchanges: DataFrame) -> DataFrame:
    return interchanges.filter("complex_id IS NOT NULL AND nlc IS NOT NULL")


def complex_crowding(interchanges: DataFrame, day_profiles: DataFrame) -> DataFrame:
    """Aggregate `typical_day_profiles` to hourly total demand and worst level per complex."""
    members = _valid_members(interchanges).distinct()
    member_counts = members.groupBy("complex_id").agg(count("*").alias("n_members"))
    member_profiles = day_profiles.join(
        members.select("nlc").distinct(), "nlc", "left_semi"
    )
    hourly_levels = typical_levels(
        lookup_join(members, member_profiles, ["nlc"], "inner")
    )
    totals = hourly_levels.groupBy("complex_id", "day_type", "hour").agg(
        count("*").alias("n_measured"),
        F.sum("typical").alias("typical"),
        level_from_rank(F.max(level_rank(col("crowding_level")))).alias("worst_level"),
    )
    return totals.join(member_counts, "complex_id").select(
        "complex_id",
        "day_type",
        "hour",
        "n_members",
        "n_measured",
        "typical",
        "worst_level",
    )


def merge_overlapping_complexes(
    interchanges: DataFrame,
    lines: DataFrame,
    year: int = TEST_YEAR,
    day_type: str = "TWT",
) -> DataFrame:
    """Assign each member station to its connected component of overlapping complexes.

    `group_entries` sums the published totals for one day, counting each station once.
    """
    members = _valid_members(interchanges)
    # Link each member to its complex's anchor (minimum NLC), so there is only one edge per member.
    anchors = Lookup(members.groupBy("complex_id").agg(F.min("nlc").alias("anchor")))
    components = connected_components(
        anchors.join(members, ["complex_id"]).select("nlc", "anchor")
    )
    # Count each complex only at its anchor to avoid double counting when summing per group.
    complex_counts = anchors.table.groupBy(col("anchor").alias("nlc")).count()
    day_lines = filter_by_year(lines, year).filter(col("day_type") == day_type)
    stations = materialize(
        members.select("nlc")
        .distinct()
        .join(components.withColumnRenamed("node", "nlc"), "nlc", "left")
        .join(complex_counts, "nlc", "left")
        .join(
            day_lines.groupBy("nlc").agg(min_by("total", "row_id").alias("total")),
            "nlc",
            "left",
        )
        .selectExpr("nlc", "coalesce(root, nlc) AS group_id", "count", "total")
    )
    groups = stations.groupBy("group_id").agg(
        count("*").alias("n_stations"),
        F.sum("count").alias("n_complexes"),
        expr("coalesce(sum(total), 0D) AS group_entries"),
    )
    return lookup_join(stations, groups, ["group_id"]).select("nlc", *groups.columns)
