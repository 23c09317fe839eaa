"""License scanning with ordered signature rules.

A signature is a regular expression over a text's `normalized_words`, joined by single spaces, so
matching ignores case, punctuation and line breaks. Signatures are indexed by their first word, the
keyword, and are only evaluated where it occurs. A text with no keywords costs one set lookup per
word. Everything runs in the scan stage using DataFrame functions, with no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_remove,
    call_function,
    col,
    element_at,
    exists,
    expr,
    flatten,
    get,
    greatest,
    lit,
    regexp_replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from stationload.functions.literals import constant
from stationload.llm.columns import bind, normalized_words
from stationload.llm.license_signatures import SIGNATURES, Signature

_TYPOGRAPHY = r"[\xA0\xAB\xBB\u2000-\u206F]"
_ALL_WORDS = 1 << 29
_KEYWORD_INDEX_TYPE = "map<string, array<struct<priority int, label string, confidence double, pattern string>>>"


def scan_licenses(
    docs: DataFrame, signatures: Sequence[Signature] = SIGNATURES
) -> DataFrame:
    """Return `doc_id`, `n_words`, `matches`, `detections`, `labels` and `score` for each row.

    `matches` lists every signature match with its zero-based word offsets `start` (inclusive) and
    `end` (exclusive), and the signature's `label`, `confidence` and `priority`. The priority is its
    index in `signatures`; lower values take precedence. Texts and signatures may be of any length.

    `detections` are the matches left after resolving overlaps. Matches contained in a longer one
    are dropped first: "GNU Lesser General Public License", for example, contains the name of
    another license. Of the rest, any that overlap a match of higher precedence are dropped.
    `labels` holds the sorted distinct labels of the detections, and `score` their maximum
    confidence. For these three columns, typographic spaces, quotes and dashes also separate words,
    and detection offsets refer to that tokenization.

    Null and blank texts have no matches and score 0. Duplicate rows are preserved, and empty input
    returns no rows.
    """
    max_words = max(map(reach_of, signatures))

    def scan(words: Column) -> Column:
        def build_result(matches: Column) -> Column:
            retokenized = normalized_words(regexp_replace("text", _TYPOGRAPHY, " "))
            rescanned = bind(
                retokenized, lambda tokens: _find_matches(tokens, signatures, max_words)
            )
            candidates = when(col("text").rlike(_TYPOGRAPHY), rescanned).otherwise(
                matches
            )
            return struct(
                size(words).cast("bigint").alias("n_words"),
                matches.alias("matches"),
                _resolve_overlaps(candidates, max_words).alias("detections"),
            )

        return bind(_find_matches(words, signatures, max_words), build_result)

    scanned = docs.select(
        "doc_id", bind(normalized_words(col("text")), scan).alias("scan")
    )
    return scanned.select("doc_id", "scan.*").withColumns(
        {
            "labels": expr("array_sort(array_distinct(detections.label))"),
            "score": expr("coalesce(array_max(detections.confidence), 0D)"),
        }
    )


def leading_keyword(signature: Signature) -> str:
    """Return the literal word that starts every match of the signature."""
    if match := re.match(r"[a-z0-9\x80-\uffff]+(?= (?![?*{])|\Z)", signature.pattern):
        return match[0]
    raise ValueError(
        f"The signature {signature.pattern!r} must begin with a plain word"
    )


def reach_of(signature: Signature) -> int:
    """Return an upper bound on the number of words the signature can match.

    Each space, wildcard, character class and escape matches at most one space. Patterns with
    repetition or backreferences are matched against the rest of the text, which is slower.
    """
    if re.search(r"[*+{]|\\[0-9k]", signature.pattern):
        return _ALL_WORDS
    return 1 + sum(map(signature.pattern.count, " .[\\"))


def _find_matches(
    words: Column, signatures: Sequence[Signature], max_words: int
) -> Column:
    """Return all matches, ordered by `start` and `priority`."""
    by_keyword = defaultdict(list)
    for priority, signature in enumerate(signatures):
        anchored = {
            "pattern": rf"\A(?:{signature.pattern})(?= |\z)",
            "priority": priority,
        }
        by_keyword[leading_keyword(signature)].append(signature._asdict() | anchored)
    keywords = list(by_keyword)
    keyword_index = constant(by_keyword, _KEYWORD_INDEX_TYPE)

    def find_matches_at(start: Column) -> Column:
        def try_match(signature: Column, snippet: Column) -> Column:
            matched = call_function(
                "regexp_extract", snippet, signature["pattern"], lit(0)
            )
            end = start + size(array_remove(split(matched, " "), ""))
            fields = (
                signature[name].alias(name)
                for name in ("priority", "label", "confidence")
            )
            return struct(start.alias("start"), end.alias("end"), *fields)

        candidates = element_at(keyword_index, get(words, start))
        attempts = bind(
            array_join(F.slice(words, start + 1, max_words), " "),
            lambda snippet: transform(
                candidates, lambda signature: try_match(signature, snippet)
            ),
        )
        return F.filter(attempts, lambda match: match["end"] > start)

    starts = array_compact(
        transform(words, lambda word, i: when(word.isin(keywords), i))
    )
    return flatten(transform(starts, find_matches_at))


def _resolve_overlaps(matches: Column, max_words: int) -> Column:
    """Resolve overlaps by containment, then priority, in time linear in the number of matches."""

    def contains(other: Column, match: Column) -> Column:
        return (other["start"] < match["start"]) & (other["end"] >= match["end"])

    def outranks(other: Column, match: Column) -> Column:
        overlaps = (other["start"] < match["end"]) & (other["end"] > match["start"])
        return overlaps & (other["priority"] < match["priority"])

    def keep_first_per_start(ranked: Column) -> Column:
        return F.filter(
            ranked,
            lambda match, i: ~match["start"].eqNullSafe(get(ranked, i - 1)["start"]),
        )

    def add_sort_key(match: Column) -> Column:
        sort_key = match["start"], -match["end"], match["priority"]
        return struct(array(*sort_key).alias("order"), match.alias("match"))

    longest = bind(
        sort_array(transform(matches, add_sort_key))["match"], keep_first_per_start
    )
    return _drop_suppressed(
        _drop_suppressed(longest, contains, max_words), outranks, max_words
    )


def _drop_suppressed(
    matches: Column, suppresses: Callable[[Column, Column], Column], max_words: int
) -> Column:
    """Drop matches that are suppressed by a neighbouring match.

    Start offsets strictly increase, so overlapping matches are at most `max_words` entries apart.
    """

    def filter_matches(candidates: Column) -> Column:
        def should_keep(match: Column, i: Column) -> Column:
            nearby = F.slice(
                candidates, greatest(i - max_words, lit(0)) + 1, 2 * max_words + 1
            )
            return ~exists(nearby, lambda other: suppresses(other, match))

        return F.filter(candidates, should_keep)

    return bind(matches, filter_matches)
