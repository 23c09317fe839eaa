"""Rule-based URL filtering that propagates blocks to URL aliases.

Redirects and canonical links indicate that two URLs serve the same page. The connected components
of these links form alias groups. If a rule blocks any URL in a group, the whole group is blocked,
except for URLs that a rule explicitly allows.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrow_udf,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    isnull,
    left,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from stationload.functions.literals import constant
from stationload.llm.columns import ascii_lower
from stationload.llm.tasks.urls import resolve
from stationload.operators.components import connected_components
from stationload.operators.joins import Lookup, lookup_join
from stationload.operators.lineage import materialize, stage

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = "verdict string, host string, path string"

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
# Comments, scripts and styles are matched only to be skipped; group 1 is a link or meta tag.
_TAGS = (
    r"(?is)<!--.*?(?:-->|\z)|<script\b.*?(?:</script|\z)|<style\b.*?(?:</style|\z)"
    r"|(<(?:link|meta)\s[^<>]*+>)"
)
_IS_CANONICAL = r"""(?i)^<link\b[^>]*\srel\s*=\s*["']?\s*canonical\b"""
_IS_REFRESH = r"""(?i)^<meta\b[^>]*\shttp-equiv\s*=\s*["']?\s*refresh\b"""
_HREF = r"""(?i)\shref\s*=\s*(?:["']\s*)?+([^"'\s>]+)"""
_REFRESH_TARGET = (
    r"""(?i)\scontent\s*=\s*["']?[\d.\s]*[;,]\s*(?:url\s*=\s*["']?)?+([^"'\s>]+)"""
)


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Assign an allow or block verdict to each row of `pages` (`page_id`, `url`, `html`).

    `rules` has `verdict`, `host` and `path` columns. A rule matches its host and all subdomains by
    path prefix. The longest matching rule wins, and allow wins ties. Links come from
    `extract_page_links` and from crawler-observed `redirects` (`url`, `target`). Linked URLs are
    evaluated even if they do not appear in `pages`.

    The result has `page_id`, `host`, `path`, the winning `rule` and the `verdict`. A page with no
    matching rule is allowed unless it has a blocked alias, in which case `blocked_alias` holds the
    lexicographically smallest one.

    A URL that is null or lacks `://` has an empty host and path and no aliases. Null HTML has no
    links. Rules with no host or an unknown verdict are ignored, and a null path is treated as empty.
    Duplicate rows are preserved, and empty input produces no rows.
    """
    links = extract_page_links(pages)
    if redirects is not None:
        links = links.union(redirects.select("url", "target"))
    links = materialize(links)
    edges = links.select(
        _hash_normalized_url("url").alias("a"),
        _hash_normalized_url("target").alias("b"),
    )
    components = connected_components(edges.dropna())

    linked_urls = links.selectExpr("stack(2, url, target) AS url").distinct()
    urls = pages.select("page_id", "url", lit(True).alias("is_page"))
    urls = urls.unionByName(linked_urls, allowMissingColumns=True).withColumns(
        {
            "host": ascii_lower(_extract_url_part("url", 1)),
            "path": _extract_url_part("url", 2),
            "node": _hash_normalized_url("url"),
        }
    )
    join_keys = ["host", "path"]
    with_rules = lookup_join(
        urls, _find_best_matching_rules(urls.select(join_keys), rules), join_keys
    )
    with_roots = lookup_join(with_rules, components, ["node"], key_source=urls)
    with_roots = stage(with_roots.withColumn("root", coalesce("root", "node")))

    blocked = with_roots.filter(col("verdict") == BLOCK).groupBy("root")
    blocked = blocked.agg(F.min("url").alias("alias"))
    with_aliases = Lookup(blocked).join(
        with_roots.filter("is_page"), ["root"], row_key=["page_id", "url"]
    )
    blocked_alias = when(isnull("rule"), col("alias"))
    verdict = coalesce("verdict", when(blocked_alias.isNull(), ALLOW).otherwise(BLOCK))
    return with_aliases.select(
        "page_id",
        *join_keys,
        "rule",
        verdict.alias("verdict"),
        blocked_alias.alias("blocked_alias")
    )


def extract_page_links(pages: DataFrame) -> DataFrame:
    """Return the page `url` and absolute `target` of each canonical link and meta refresh redirect."""

    def extract_reference(tag: Column) -> Column:
        canonical = when(tag.rlike(_IS_CANONICAL), regexp_extract(tag, _HREF, 1))
        return canonical.when(
            tag.rlike(_IS_REFRESH), regexp_extract(tag, _REFRESH_TARGET, 1)
        )

    tags = array_remove(regexp_extract_all("html", lit(_TAGS), 1), "")
    references = pages.select(
        "url", explode(transform(tags, extract_reference)).alias("reference")
    )
    target = arrow_udf(resolve, "string")("url", "reference")
    return references.filter("reference != ''").select("url", target.alias("target"))


def _extract_url_part(url_col: str, group_idx: int) -> Column:
    """Extract the host (1), path (2) or query (3) of a URL without normalizing it."""
    return coalesce(regexp_extract(url_col, _URL_PARTS, group_idx), lit(""))


def _hash_normalized_url(url_col: str) -> Column:
    """Hash a URL to 64 bits, ignoring scheme, userinfo, default port and fragment; null if no host."""
    host = regexp_replace(
        ascii_lower(_extract_url_part(url_col, 1)), r"^.*@|\.?(?::80|:443)?\z", ""
    )
    path = coalesce(nullif(_extract_url_part(url_col, 2), lit("")), lit("/"))
    return when(host != "", xxhash64(host, path, _extract_url_part(url_col, 3)))


def _find_best_matching_rules(host_paths: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best `rule` and its `verdict` for each `host` and `path` that matches a rule.

    Hosts and paths are truncated to the rules' lengths, so one equi-join handles any number of rules.
    """
    rules = rules.filter(
        col("verdict").isin(ALLOW, BLOCK) & (col("host") != "")
    ).select(
        "verdict",
        ascii_lower(col("host")).alias("domain"),
        coalesce("path", lit("")).alias("folder"),
    )
    rules = Lookup(
        rules.distinct(),
        depths=collect_set(size(split("domain", r"\."))),
        lengths=collect_set(length("folder")),
    )
    depths = constant(rules.metrics["depths"], "array<int>")
    lengths = constant(rules.metrics["lengths"], "array<int>")
    host = col("host")
    path = col("path")
    dot = lit(".")
    host_suffixes = transform(
        depths, lambda n: call_function("substring_index", host, dot, -n)
    )
    path_prefixes = transform(lengths, lambda n: left(path, n))
    candidates = host_paths.withColumn("domain", explode(array_distinct(host_suffixes)))
    candidates = candidates.withColumn("folder", explode(array_distinct(path_prefixes)))

    rule = concat("domain", "folder")
    priority = struct(
        length(rule), col("verdict") == ALLOW, rule.alias("rule"), "verdict"
    )
    matches = rules.join(candidates, ["domain", "folder"], "inner")
    best_matches = matches.groupBy("host", "path").agg(F.max(priority).alias("best"))
    return best_matches.select("host", "path", "best.rule", "best.verdict")
