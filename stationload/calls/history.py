"""Persistent history of crowding requests with a 30-day retention period."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from stationload.calls.arrivals import request_date, unseen
from stationload.calls.validation import CROWDING_ROUTES
from stationload.operators.unions import merge_summaries
from stationload.sources import files, store

RETENTION = timedelta(days=30)


def _filter_crowding_requests(requests: DataFrame) -> DataFrame:
    return requests.filter(col("route").isin(*CROWDING_ROUTES))


def _is_retained(cutoff: str) -> Column:
    return col("requested_at") >= lit(cutoff).cast("timestamp_ntz")


def _latest_request_time(requests: DataFrame) -> datetime | None:
    return requests.agg(F.max("requested_at").cast("timestamp_ntz")).first()[0]


class RequestHistory:
    """Manages the request history at a path and tracks the folders written by this run."""

    def __init__(
        self, spark: SparkSession, path: str, retention: timedelta = RETENTION
    ):
        self.spark = spark
        self.path = path
        self.retention = retention
        self._written: set[str] = set()

    def load(self, requests: DataFrame) -> store.Snapshot:
        """Append new requests to the history and expire old ones in a single commit.

        The cutoff is relative to the latest request ever loaded, so loading an old log never
        restores expired rows. Fully expired date partitions are dropped without being read; only
        the partition containing the cutoff is rewritten.
        """
        history = store.latest(self.spark, self.path)
        previous_cutoff = history.properties.get("cutoff", str(datetime.min))
        max_ts = _latest_request_time(requests)
        cutoff = (
            max(previous_cutoff, str(max_ts - self.retention))
            if max_ts
            else previous_cutoff
        )
        cutoff_date = cutoff.split()[0]

        draft = history.amend()
        draft.drop(sections=[date for date in history.sections() if date < cutoff_date])
        if cutoff != previous_cutoff and cutoff_date in history.sections():
            draft.drop(sections=[cutoff_date])
            draft.add(
                history.read(sections=[cutoff_date]).filter(_is_retained(cutoff)),
                section=cutoff_date,
            )
        recent = _filter_crowding_requests(requests).filter(_is_retained(cutoff))
        draft.add_by_section(
            unseen(recent, "request_id", history, store.ROWS_PART), request_date()
        )
        draft.compact()
        self._written.update(draft.written)
        return draft.commit(cutoff=cutoff)

    def purge(self) -> list[str]:
        """Delete folders written by this run that the latest snapshot no longer references.

        Returns the superseded folders from earlier runs, which are left for their owner to delete.
        """
        history = store.latest(self.spark, self.path)
        for folder in self._written.difference(history.contents()):
            files.remove_own(self.spark, f"{self.path}/{folder}")
            self._written.remove(folder)
        return history.superseded()

    def replay(
        self, requests: DataFrame, last_batch_duration: timedelta
    ) -> store.Snapshot:
        """Load the log without its final `last_batch_duration`, then the full log, and purge."""
        if max_ts := _latest_request_time(requests):
            self.load(requests.filter(~_is_retained(str(max_ts - last_batch_duration))))
        history = self.load(requests)
        self.purge()
        return history


def retention_report(requests: DataFrame, history: store.Snapshot) -> DataFrame:
    """Count retained requests in `history` and expired ones in `requests`, by date and route."""
    keys = [request_date().alias("request_date"), "route"]
    retained_counts = history.read().groupBy(*keys).agg(count("*").alias("n_kept"))
    expired = _filter_crowding_requests(requests).filter(
        ~_is_retained(history.properties["cutoff"])
    )
    expired_counts = expired.groupBy(*keys).agg(
        count_distinct("request_id").alias("n_expired")
    )
    return merge_summaries(
        retained_counts, expired_counts, keys=["request_date", "route"]
    ).fillna(0)
