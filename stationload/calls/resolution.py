"""Resolve free-text user input to stations.

Texts are deduplicated before matching, so each is matched once regardless of request volume.
Ties are broken by station list order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    concat,
    count_distinct,
    explode,
    expr,
    isnull,
    lit,
    lower,
    sort_array,
    struct,
    when,
)

from stationload.calls.validation import MISSING_STATION, STATION_NOT_FOUND
from stationload.demand.aliases import DETAIL, LOOSE, STRICT, build_alias_table
from stationload.functions.text import display_name, is_blank, strip, to_integer
from stationload.operators.joins import Lookup, lookup_join
from stationload.operators.lineage import materialize
from stationload.operators.substrings import find_top_matches
from stationload.operators.unions import union_all

MAX_SUGGESTIONS = 5


def distinct_station_texts(requests: DataFrame) -> DataFrame:
    """Return the distinct non-blank values of `station_text`."""
    return (
        requests.select("station_text")
        .distinct()
        .filter(~is_blank(col("station_text")))
    )


def count_station_texts(requests: DataFrame) -> DataFrame:
    """Count distinct requests per non-blank `station_text` as `n_requests`."""
    by_text = requests.filter(~is_blank(col("station_text"))).groupBy("station_text")
    return by_text.agg(count_distinct("request_id").alias("n_requests"))


def _nlc_lookup_key(nlc: Column) -> Column:
    return concat(lit("#"), nlc.cast("string"))


def _name_lookup_key(text: Column) -> Column:
    return concat(lit("="), lower(text))


def _flag_station_not_found(requests: DataFrame, not_found: Column) -> DataFrame:
    updates = {"error_code": lit(STATION_NOT_FOUND), "received": col("station_text")}
    return requests.withColumns(
        {
            name: when(not_found, value).otherwise(col(name))
            for name, value in updates.items()
        }
    )


class StationIndex:
    """Matches input texts against a station table that is computed once.

    The matching methods take distinct texts and add `nlc` and `matched_by` (null if unmatched).
    To reuse a persisted station table, pass it as a `Lookup`, optionally with its persisted
    `build_alias_table` output.
    """

    def __init__(self, stations: DataFrame | Lookup, aliases: DataFrame | None = None):
        self._lookup = stations if isinstance(stations, Lookup) else Lookup(stations)
        self.stations = self._lookup.table
        self._aliases = aliases

    def _by_alias(
        self, texts: DataFrame, lookup_keys: Sequence[Column], rule: str
    ) -> DataFrame:
        """Join texts to the alias table on each lookup key and keep the best match per text."""
        aliases = (
            build_alias_table(self.stations, rule)
            if self._aliases is None
            else self._aliases
        )
        rule_aliases = aliases.filter(col("rule") == rule).drop("rule")
        return (
            texts.withColumn("alias", explode(array(*lookup_keys)))
            .filter("alias IS NOT NULL")
            .join(rule_aliases, "alias", "left")
            .groupBy(*texts.columns)
            .agg(F.min("claim").alias("claim"))
            .select(*texts.columns, "claim.nlc", "claim.matched_by")
        )

    def strict(self, texts: DataFrame) -> DataFrame:
        """Match by NLC (leading zeros allowed), then case-insensitively by either name or code."""
        text = col("station_text")
        lookup_keys = [
            _nlc_lookup_key(to_integer(text, signed=False)),
            _name_lookup_key(text),
        ]
        return self._by_alias(texts, lookup_keys, STRICT)

    def by_key_or_name(self, texts: DataFrame) -> DataFrame:
        """Match by exact NLC string or case-insensitively by either name, but not by code."""
        return self._by_alias(texts, [_name_lookup_key(col("station_text"))], DETAIL)

    def loose(self, texts: DataFrame) -> DataFrame:
        """Match trimmed text by NLC, canonical name or code, else the shortest containing name."""
        text = strip(col("station_text"))
        lookup_keys = [_nlc_lookup_key(to_integer(text)), _name_lookup_key(text)]
        matches = materialize(self._by_alias(texts, lookup_keys, LOOSE))
        unmatched = matches.filter("nlc IS NULL").select(
            *texts.columns, lower(text).alias("term")
        )
        names = self.stations.selectExpr(
            "lower(unique_name) AS text",
            "length(unique_name) AS size",
            "first_row_id",
            "nlc",
        )
        terms = unmatched.select("term").distinct()
        shortest_matches = find_top_matches(terms, names, ["size", "first_row_id"], k=1)
        partial_matches = shortest_matches.selectExpr(
            "term", "nlc", "'partial' AS matched_by"
        )
        fallback_matches = lookup_join(unmatched, partial_matches, ["term"]).drop(
            "term"
        )
        return matches.filter("nlc IS NOT NULL").unionByName(fallback_matches)

    def suggestions(self, texts: DataFrame, k: int = MAX_SUGGESTIONS) -> DataFrame:
        """Return the first `k` stations whose name contains each text, with their `rank`."""
        terms = texts.selectExpr("station_text", "lower(station_text) AS term")
        names = self.stations.select(
            expr(
                "explode(array_distinct(array(lower(unique_name), lower(station_name)))) text"
            ),
            *("first_row_id", "nlc", display_name().alias("display_name")),
        )
        matches = find_top_matches(
            terms.select("term").distinct(), names, ["first_row_id"], k
        )
        suggested = lookup_join(terms, matches, ["term"], "inner")
        return suggested.select("station_text", "rank", "nlc", "display_name")

    def records(self, matches: DataFrame, columns: Sequence[str]) -> DataFrame:
        """Return the matched texts with `nlc` and the requested station `columns`."""
        matched = matches.filter("nlc IS NOT NULL").select("station_text", "nlc")
        if not columns:
            return matched
        return self._lookup.join(matched, ["nlc"], "inner").select(
            "station_text", "nlc", *columns
        )

    def matched_calls(
        self, requests: DataFrame, raw_log: DataFrame | None = None
    ) -> DataFrame:
        """Return strictly matched requests with their `nlc`, even if other fields are invalid.

        Pass the same requests before deduplication as `raw_log` if it is cheaper to scan for texts.
        """
        raw_log = requests if raw_log is None else raw_log
        matches = self.records(self.strict(distinct_station_texts(raw_log)), ())
        return lookup_join(
            requests, matches, ["station_text"], "inner", key_source=raw_log
        )

    def resolve_calls(
        self,
        requests: DataFrame,
        columns: Sequence[str] = (),
        suggest: bool = False,
        raw_log: DataFrame | None = None,
    ) -> DataFrame:
        """Enrich validated requests with station `columns` using strict matching.

        Unmatched requests with no other error are flagged 'station_not_found'. With `suggest`,
        they also get `suggestions`, a comma-separated string of station names.
        """
        raw_log = requests if raw_log is None else raw_log
        matches = self.strict(distinct_station_texts(raw_log))
        if suggest:
            matches = materialize(matches)
            lookup = union_all(
                self.records(matches, columns), self._suggestion_lists(matches)
            )
        else:
            lookup = self.records(matches, columns)
        resolved = lookup_join(requests, lookup, ["station_text"], key_source=raw_log)
        if suggest:
            suggestions_if_valid = when(isnull("error_code"), col("suggestions"))
            resolved = resolved.withColumn("suggestions", suggestions_if_valid)
        return _flag_station_not_found(resolved, isnull("nlc") & isnull("error_code"))

    def _suggestion_lists(self, matches: DataFrame) -> DataFrame:
        names = sort_array(collect_list(struct("rank", "display_name")))["display_name"]
        by_text = self.suggestions(matches.filter("nlc IS NULL")).groupBy(
            "station_text"
        )
        return by_text.agg(array_join(names, ", ").alias("suggestions"))

    def resolve_calls_loosely(
        self,
        requests: DataFrame,
        columns: Sequence[str] = (),
        raw_log: DataFrame | None = None,
    ) -> DataFrame:
        """Like `resolve_calls` with loose matching. 'station_not_found' overrides time errors."""
        raw_log = requests if raw_log is None else raw_log
        lookup = self.records(self.loose(distinct_station_texts(raw_log)), columns)
        not_found = isnull("nlc") & ~col("error_code").eqNullSafe(MISSING_STATION)
        resolved = lookup_join(requests, lookup, ["station_text"], key_source=raw_log)
        return _flag_station_not_found(resolved, not_found)
