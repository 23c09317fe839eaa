"""Tests for URL rule matching and block propagation to aliases. All URLs and pages are synthetic."""

import random
import re

from stationload.functions.literals import constant_table
from stationload.llm import queries, urls
from tests.compare import collect_sorted
from tests.llm.brute_force import ascii_lower
from tests.llm.rows import sort_rows, read_rows, with_conflicting_columns

PAGES_SCHEMA = "page_id bigint, url string, html string"


def reference_rule_match(url: str | None) -> tuple:
    url_match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (ascii_lower(url_match[1]), url_match[2]) if url_match else ("", "")
    matching_rules = [
        (domain + path_prefix, verdict)
        for verdict, domain, path_prefix in queries.URL_RULES
        if f".{host}".endswith(f".{domain}") and path.startswith(path_prefix)
    ]
    return (
        host,
        path,
        *max(matching_rules, key=lambda rule: len(rule[0]), default=(None, "allow")),
    )


def make_canonical_html(target: str) -> str:
    return f'<head><link rel="canonical" href="{target}"></head>'


def run_url_filter(spark, pages, rules=queries.URL_RULES, redirects=()):
    return urls.filter_urls(
        with_conflicting_columns(constant_table(spark, pages, PAGES_SCHEMA)),
        constant_table(spark, rules, urls.RULE_SCHEMA),
        constant_table(spark, redirects, "url string, target string"),
    )


def test_query_applies_url_rules(spark, any_corpus):
    pages = read_rows(any_corpus, "pages", "page_id", "url")
    verdicts_df = queries.url_verdicts(spark, any_corpus).drop("blocked_alias")
    assert collect_sorted(verdicts_df) == sort_rows(
        (page_id, *reference_rule_match(url)) for page_id, url in pages
    )


def test_edge_case_urls_match_reference(spark):
    edge_case_urls = [
        *(
            None,
            "",
            "example.com/en/",
            "://",
            "http://com",
            "http://com/",
            "x://.com/?a://b",
        ),
        *(
            "HTTP://WWW.Example.COM/en/x",
            "http://awww.example.com/en/",
            "http://example.com/EN/",
        ),
        *("http://notexample.com/en/", "http://a.net?/es/", "http://a.net/es#/"),
        "http://É.NET/fr/",
        *("http://a.net/es/\n", "http://" + "a." * 50_000 + "net/es/" + "x" * 100_000),
    ]
    verdicts_df = run_url_filter(
        spark, [(i, url, None) for i, url in enumerate(edge_case_urls)]
    ).drop("blocked_alias")
    assert collect_sorted(verdicts_df) == [
        (i, *reference_rule_match(url)) for i, url in enumerate(edge_case_urls)
    ]


def test_block_propagates_to_aliases_unless_explicitly_allowed(spark, either_join):
    blocked_url = "https://a.net/es/1"
    pages = [
        (1, "http://mirror.org/1", make_canonical_html(blocked_url)),
        (
            2,
            "http://hop.org/",
            '<meta http-equiv="Refresh" content="0; URL=//MIRROR.org/1#top">',
        ),
        (3, "http://shop.com/1", make_canonical_html(blocked_url)),
        (4, "http://behind.org/", make_canonical_html("https://shop.com:443/1")),
        (5, "http://mirror.org/1?other", None),
        (6, "http://clean.org/", make_canonical_html("http://shop.com/2")),
        (7, "http://chain.org/0", None),
        (8, "http://a.net:80/es/1", None),
        (9, None, make_canonical_html(blocked_url)),
    ]
    redirects = [
        (f"http://chain.org/{i}", f"http://chain.org/{i + 1}") for i in range(300)
    ]
    redirects += [
        ("http://b.net/fr/", "http://chain.org/300"),
        (None, blocked_url),
        (blocked_url, blocked_url),
    ]
    verdicts_df = run_url_filter(spark, pages, redirects=redirects)
    assert collect_sorted(verdicts_df, "page_id", "verdict", "blocked_alias") == [
        (1, "block", blocked_url),
        (2, "block", blocked_url),
        (3, "allow", None),
        (4, "block", blocked_url),
        (5, "allow", None),
        (6, "allow", None),
        (7, "block", "http://b.net/fr/"),
        (8, "block", blocked_url),
        (9, "allow", None),
    ]


def test_allow_wins_ties_and_invalid_rules_are_ignored(spark):
    rules = [("block", "A.org", None), ("allow", "a.org", "")]
    rules += [("block", None, "/"), ("?", "org", "/x")]
    verdicts_df = run_url_filter(
        spark, [(1, "http://a.org/x", None), (2, "http://b.org/x", None)], rules * 2
    )
    expected = [(1, "a.org", "allow"), (2, None, "allow")]
    assert collect_sorted(verdicts_df, "page_id", "rule", "verdict") == expected


def test_extracts_links_only_from_valid_canonical_and_refresh_tags(spark):
    base_url = "http://a.org/x/y"
    ignored_html = make_canonical_html("/ignored")
    cases = {
        "<LINK href='../b?c=1&amp;d&copy=2' REL=canonical>": "http://a.org/b?c=1&d&copy=2",
        "<meta content=\"5;url='z'\" http-equiv=refresh>": "http://a.org/x/z",
        f"<!-- {ignored_html} --><script>'{ignored_html}'</script>{make_canonical_html('/real')}": "http://a.org/real",
        make_canonical_html("http://[broken"): None,
    }
    no_link_cases = [
        '<link rel="stylesheet" href="a.css">',
        '<meta http-equiv="refresh" content="30">',
    ]
    no_link_cases += [make_canonical_html(""), "<link " * 50_000, "<!--" * 50_000]
    pages_df = constant_table(
        spark, [(1, base_url, html) for html in [*cases, *no_link_cases]], PAGES_SCHEMA
    )
    assert collect_sorted(urls.extract_page_links(pages_df), "target") == sort_rows(
        zip(cases.values())
    )


def test_block_propagation_matches_bfs_on_random_graph(spark):
    rng = random.Random(5)
    sites = ("http://a.org/", "http://a.com/", "http://a.net/es/")
    all_urls = [
        f"{site}{i}" for i, site in enumerate(rng.choices(sites, (90, 6, 4), k=600))
    ]
    links = [tuple(rng.choices(all_urls, k=2)) for _ in range(330)]
    visited = {url for url in all_urls if reference_rule_match(url)[-1] == "block"}
    while (
        frontier := {url for link in links if visited & set(link) for url in link}
        - visited
    ):
        visited |= frontier

    def get_expected_verdict(url: str) -> str:
        *_, rule, direct_verdict = reference_rule_match(url)
        return "block" if url in visited and not rule else direct_verdict

    pages = [(i, url, None) for i, url in enumerate(all_urls[:500])]
    expected = [(i, get_expected_verdict(url)) for i, url, _ in pages]
    assert 100 < sum(verdict == "block" for _, verdict in expected) < 400
    assert (
        collect_sorted(
            run_url_filter(spark, pages, redirects=links), "page_id", "verdict"
        )
        == expected
    )
