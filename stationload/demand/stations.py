"""The table of measured stations and the listings derived from it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collate

from stationload.functions.text import display_name
from stationload.operators.joins import Lookup, lookup_join, build_pushdown_filter
from stationload.operators.ranking import (
    first_per_key,
    add_global_row_number,
    with_row_number_and_total,
)
from stationload.sources import schemas

_STATION_ATTRIBUTES = (
    "asc_code",
    "fare_zone",
    "inner_zone",
    "num_lines",
    "num_modes",
    "latitude",
    "longitude",
)


def build_station_table(
    lines: DataFrame, dimension: DataFrame | None = None
) -> DataFrame:
    """Build one record per station from its first line. `first_row_id` defines the list order.

    Attributes come from `dimension` if provided, otherwise from `lines`.
    """
    columns = [
        name
        for name in (*schemas.STATION_SCHEMA, *schemas.ATTRIBUTES_SCHEMA)
        if name in lines.columns
    ]
    station_rows = lines.select(col("row_id").alias("first_row_id"), *columns)
    stations = first_per_key(station_rows, ["nlc"], ["first_row_id"])
    return stations if dimension is None else stations.join(dimension, "nlc", "left")


def build_station_directory(stations: DataFrame) -> DataFrame:
    """Build the station directory, numbered both in list order and by name in code-point order."""
    directory = stations.select(
        "nlc",
        display_name().alias("display_name"),
        *_STATION_ATTRIBUTES,
        "first_row_id"
    )
    directory, _ = add_global_row_number(directory, ["first_row_id"], "list_pos")
    directory = with_row_number_and_total(
        directory, ["display_name", "first_row_id"], "name_pos", "n_stations"
    )
    return directory.fillna(0, ["num_lines", "num_modes"]).drop("first_row_id")


def rank_by_collation(stations: DataFrame, collation: str = "UNICODE") -> DataFrame:
    """Rank stations by name using `collation`. By default, 'Ébro' and 'ebro' sort before 'Zara'."""
    station_names = stations.select(
        "nlc", display_name().alias("display_name"), "first_row_id"
    )
    sort_keys = [collate("display_name", collation), "first_row_id"]
    return with_row_number_and_total(
        station_names, sort_keys, "picker_pos", "n_stations"
    ).drop("first_row_id")


def without_mode(stations: DataFrame) -> DataFrame:
    """Return the stations whose `num_modes` is 0 (excluding nulls), numbered in list order."""
    filtered = stations.filter("num_modes = 0").select(
        "nlc", "unique_name", "inner_zone", "num_lines", "first_row_id"
    )
    return with_row_number_and_total(
        filtered, ["first_row_id"], "list_pos", "n_stations"
    ).drop("first_row_id")


def filter_geolocated(stations: DataFrame) -> DataFrame:
    """Keep the stations that have both a latitude and a longitude."""
    return stations.filter("latitude IS NOT NULL AND longitude IS NOT NULL")


def with_hub_name(df: DataFrame, hubs: DataFrame) -> DataFrame:
    """Add `hub_name`, which is null unless `unique_name` exactly matches a name in `hubs`."""
    hub_names = hubs.selectExpr("hub_name AS unique_name", "hub_name").distinct()
    return lookup_join(df, hub_names, ["unique_name"])


def filter_hub_rows(df: DataFrame, catalogue: DataFrame, hubs: DataFrame) -> DataFrame:
    """Keep the rows whose `nlc` belongs to a hub station and add its `hub_name`."""
    station_hubs = with_hub_name(catalogue.select("nlc", "unique_name"), hubs)
    hub_lookup = Lookup(station_hubs.select("nlc", "hub_name").dropna())
    return hub_lookup.join(
        df.filter(build_pushdown_filter(hub_lookup.table, "nlc")), ["nlc"], "inner"
    )
