"""Base DataFrames shared by most jobs, derived from a directory of input tables."""

from functools import cached_property

from pyspark.sql import DataFrame

from stationload.demand.definitions import catalogue, build_station_dimension
from stationload.demand.sheets import measured_lines
from stationload.demand.stations import build_station_table
from stationload.sources.tables import TableReader

DEFINITION_TABLES = ("station_master", "station_lines", "station_modes")


class Inputs(TableReader):
    """Lazy DataFrames over the input tables. No data is computed or persisted here."""

    @cached_property
    def sheets(self) -> DataFrame:
        """Raw sheet rows for all years."""
        return self.read_as_stored("station_entries")

    @cached_property
    def lines(self) -> DataFrame:
        """The sheet lines that feed the fact table, without station attributes."""
        return measured_lines(self.sheets)

    @cached_property
    def spread_lines(self) -> DataFrame:
        """`lines` distributed across partitions, for jobs with expensive per-slot processing."""
        return self.spread(self.lines, "station_entries")

    @cached_property
    def catalogue(self) -> DataFrame:
        """The station dimension without line and mode counts."""
        return catalogue(self.read("station_master"))

    @cached_property
    def dimension(self) -> DataFrame:
        """One record per catalogued station."""
        return build_station_dimension(*map(self.read, DEFINITION_TABLES))

    @cached_property
    def stations(self) -> DataFrame:
        """One record per measured station."""
        return build_station_table(self.lines, self.dimension)

    @cached_property
    def named_stations(self) -> DataFrame:
        """`stations` without line and mode counts, sufficient for name and location lookups."""
        return build_station_table(self.lines, self.catalogue)

    def definitions(self) -> dict[str, DataFrame]:
        """Return the three definition tables with all their columns, keyed by table name."""
        return {name: self.read_as_stored(name) for name in DEFINITION_TABLES}
