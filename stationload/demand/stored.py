"""Write, read and merge revisions into the stored fact table.

The table is stored in long format, one section per year. Revisions are merge-on-read: they are
stored alongside the base rows and override the matching lines at read time. `compact` rewrites
the base rows with the revisions applied.
"""

from dataclasses import dataclass
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from stationload import domain
from stationload.demand import revisions as revising
from stationload.demand.fact import to_fact_rows, with_attributes
from stationload.demand.revisions import LINE_KEYS, RECENCY_COLUMNS
from stationload.demand.sheets import filter_by_year, collect_slots
from stationload.demand.stations import build_station_table
from stationload.functions.clock import slot_index
from stationload.operators.concurrency import run_concurrently
from stationload.operators.joins import Lookup, build_pushdown_filter
from stationload.operators.lineage import materialize, materialize_with_metrics
from stationload.operators.unions import union_all
from stationload.sources import schemas, store

# Auxiliary parts: revised lines awaiting compaction, and a log of all applied revisions.
_PENDING = "pending"
_APPLIED = "applied"
_DESCRIPTIVE_COLUMNS = (
    "asc_code",
    "station_name",
    "fare_zone",
    *schemas.ATTRIBUTES_SCHEMA,
)


def write_rows(draft: store.Draft, lines: DataFrame, *extra_columns: str) -> None:
    """Write lines enriched with station attributes to a draft version as fact rows."""
    # One write per year, because `partitionBy` would sort all the exploded rows first.
    writes = (
        partial(
            draft.add,
            to_fact_rows(filter_by_year(lines, year), *extra_columns),
            section=str(year),
        )
        for year in domain.FACT_YEARS
    )
    run_concurrently(draft.spark, *writes)


def open_fact(spark: SparkSession, path: str) -> "StoredFact":
    """Open the current version of the fact table, raising a descriptive error if none exists."""
    return StoredFact(store.require_snapshot(spark, path, "demand fact"))


@dataclass(frozen=True)
class StoredFact:
    """A snapshot of the fact table that remains readable after later versions are written."""

    snapshot: store.Snapshot

    def rows(self) -> DataFrame:
        """Return the fact rows with `revision_id`, which is null for original sheet rows."""
        if not self._has_pending:
            return self._stored_rows()
        if not self._revised_keys.is_small:
            # The join requires a shuffle, so shuffle lines rather than exploded slot rows.
            return to_fact_rows(self.lines(), "revision_id")
        revised_rows = to_fact_rows(self._revised_lines(), "revision_id")
        return revised_rows.unionByName(self._unrevised(self._stored_rows()))

    def slots(self) -> DataFrame:
        """Return `rows` with `slot_index`, for jobs that aggregate directly from the files."""
        return self.rows().withColumn(
            "slot_index", slot_index(col("hour"), col("minute"))
        )

    def lines(self, described: bool = True) -> DataFrame:
        """Return the fact table as lines. Names and attributes are read only if `described`."""
        excluded_columns = () if described else _DESCRIPTIVE_COLUMNS
        lines = collect_slots(self._stored_rows().drop(*excluded_columns))
        if not self._has_pending:
            return lines
        return self._unrevised(lines).unionByName(
            self._revised_lines().drop(*excluded_columns)
        )

    def stations(self) -> DataFrame:
        """Return one record per station in the fact table."""
        lines = self._first_slots()
        if self._has_pending:
            lines = union_all(self._unrevised(lines), self._revised_lines())
        return build_station_table(lines)

    def merge(
        self, revisions: DataFrame, dimension: DataFrame
    ) -> tuple["StoredFact", dict]:
        """Merge revisions and return the resulting version with line counts by change type.

        Revisions no newer than their line's current state are ignored, so the merge is idempotent
        and revisions can arrive out of order and in arbitrary batches.
        """
        states = self._line_states().filter(
            build_pushdown_filter(revisions, "network_id")
        )
        changes, metrics = materialize_with_metrics(
            revising.filter_newer_revisions(
                revising.latest_revisions(revisions), states
            ),
            applied=count("*"),
            replaced=expr("count_if(is_live AND was_live)"),
            inserted=expr("count_if(is_live AND NOT was_live)"),
            deleted=expr("count_if(was_live AND NOT is_live)"),
        )
        if not metrics["applied"]:
            return self, metrics
        draft = self.snapshot.amend()
        pending = with_attributes(changes.drop("was_live"), dimension)
        applied = changes.select(*LINE_KEYS, *RECENCY_COLUMNS, "row_id", "is_live")
        draft.add_parts({_PENDING: pending, _APPLIED: applied})
        draft.compact(_PENDING)
        draft.compact(_APPLIED)
        return StoredFact(draft.commit()), metrics

    def compact(self) -> "StoredFact":
        """Rewrite the base rows with all revisions applied, so that reads are plain scans again."""
        if not self._has_pending:
            return self
        draft = self.snapshot.amend()
        draft.drop()
        draft.drop(_PENDING)
        write_rows(draft, materialize(self.lines()), "revision_id")
        return StoredFact(draft.commit())

    def _stored_rows(self) -> DataFrame:
        schema = schemas.to_ddl({**schemas.FACT_SCHEMA, "revision_id": "bigint"})
        return self.snapshot.spark.read.schema(schema).parquet(*self.snapshot.folders())

    def _first_slots(self) -> DataFrame:
        """Return one stored row per line by selecting its first slot."""
        return self._stored_rows().filter(col("slot") == domain.SLOT_LABELS[0])

    def _line_states(self) -> DataFrame:
        """Return applied revisions plus original sheet lines as live states that predate them."""
        original_lines = self._first_slots().filter("revision_id IS NULL")
        null_published_at = "CAST(NULL AS timestamp_ntz) AS published_at"
        states = original_lines.selectExpr(
            *LINE_KEYS, null_published_at, "revision_id", "row_id", "true AS is_live"
        )
        if not self.snapshot.sections(_APPLIED):
            return states
        return states.unionByName(self.snapshot.read(_APPLIED))

    @property
    def _has_pending(self) -> bool:
        return bool(self.snapshot.sections(_PENDING))

    @cached_property
    def _revised_keys(self) -> Lookup:
        return Lookup(self.snapshot.read(_PENDING).select(*LINE_KEYS).distinct())

    def _revised_lines(self) -> DataFrame:
        return revising.upserted_lines(
            revising.latest_per_line(self.snapshot.read(_PENDING))
        )

    def _unrevised(self, df: DataFrame) -> DataFrame:
        return self._revised_keys.join(
            df, LINE_KEYS, "left_anti", key_source=self._first_slots()
        )
