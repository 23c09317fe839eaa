"""Geospatial queries: crowding maps and less crowded stations within walking distance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, get

from stationload.crowding.thresholds import typical_levels
from stationload.demand.stations import filter_geolocated
from stationload.domain import LEVELS
from stationload.functions.levels import crowding_level
from stationload.functions.text import display_name
from stationload.operators.lineage import materialize
from stationload.operators.nearest import nearest_within

WALKING_DISTANCE_M = 1000


def station_map(
    stations: DataFrame, day_profiles: DataFrame, day_type: str = "TWT", hour: int = 18
) -> DataFrame:
    """Return geolocated stations with one hour's demand and level from `typical_day_profiles`."""
    typical = get("hourly", hour)
    crowding_at_hour = day_profiles.filter(col("day_type") == day_type).select(
        "nlc", typical.alias("typical"), crowding_level(typical).alias("crowding_level")
    )
    locations = filter_geolocated(stations).select(
        "nlc",
        display_name().alias("display_name"),
        "latitude",
        "longitude",
        "num_lines",
    )
    return locations.join(crowding_at_hour, "nlc", "left")


def find_less_crowded_neighbours(
    stations: DataFrame, day_profiles: DataFrame, radius_m: float = WALKING_DISTANCE_M
) -> DataFrame:
    """Find the nearest open, less crowded neighbour per geolocated station and saturated hour."""
    locations = filter_geolocated(stations).select("nlc", "latitude", "longitude")
    levels = typical_levels(
        materialize(day_profiles.join(locations, "nlc"))
    ).withColumnRenamed("nlc", "id")
    is_saturated = col("crowding_level") == LEVELS[-1]
    candidates = levels.filter(~is_saturated & (col("typical") > 0)).drop(
        "typical", "bundle_level"
    )
    nearest = nearest_within(
        levels.filter(is_saturated), candidates, ["day_type", "hour"], radius_m
    )
    return nearest.selectExpr(
        "id AS nlc",
        "day_type",
        "hour",
        "nearest.id AS other_nlc",
        "distance_m",
        "nearest.crowding_level AS other_level",
    )
