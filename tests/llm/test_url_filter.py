"""Tests for URL filter rules and alias resolution, using synthetic URLs."""

from collections import Counter

import pytest

from faresift.llm.queries import URL_RULES, url_verdicts
from faresift.llm.url_filter import extract_alias_links, judge_urls
from tests.llm.support import with_conflicting_columns


def make_pages_df(spark, rows):
    return spark.createDataFrame(
        rows, "page_id long, url string, html string"
    ).coalesce(2)


def make_canonical_link(target):
    return f'<head><link href="{target}" rel="canonical"></head>'


def refresh(target):
    return f"<META HTTP-EQUIV=refresh content=\"0; URL='{target}'\">"


@pytest.fixture
def rules(spark):
    invalid_rules = [(None, "/", "block"), ("com", "/", None)]
    conflicting_rules = [("Tie.test", None, "block"), ("tie.test", "", "allow")]
    schema = "host string, path string, action string"
    return spark.createDataFrame(
        URL_RULES + invalid_rules + conflicting_rules, schema
    ).coalesce(1)


def test_longest_matching_rule_takes_precedence(spark, tmp_path):
    cases = {
        "http://A.Example.NET/en/1?x=/de/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "x://net/#a://b": ("net", "/", "net/", "block"),
        "https://example.com/de/#top": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "https://example.com/de": ("example.com", "/de", None, "allow"),
        "https://É.org/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", "allow"),
        "http://bare.net?q=/": ("bare.net", "", None, "allow"),
        "http://port.net:8080/": ("port.net:8080", "/", None, "allow"),
        "example.net/a": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(page_id, url, None) for page_id, url in enumerate(cases)]
    make_pages_df(spark, rows).write.parquet(f"{tmp_path}/pages.parquet")
    verdicts = url_verdicts(spark, str(tmp_path)).orderBy("page_id").collect()
    assert [tuple(row)[1:5] for row in verdicts] == list(cases.values())


def test_extracts_alias_links_from_tags_as_absolute_urls(spark):
    html_snippets = [
        make_canonical_link("../b?x=1&amp;y=2") + refresh("//other.test/c"),
        f"<!-- {make_canonical_link('/comment')} --><script>'{make_canonical_link('/script')}'</script>",
        '<link rel="stylesheet" href="/canonical.css"><meta http-equiv="refresh" content="30">',
        "<link " * 100_000,
        None,
    ]
    pages_df = make_pages_df(
        spark, [(0, "https://site.test/a/page", html) for html in html_snippets]
    )
    assert [row["target"] for row in extract_alias_links(pages_df).collect()] == [
        "https://site.test/b?x=1&y=2",
        "https://other.test/c",
    ]


def test_blocks_propagate_to_aliases_unless_one_is_allowed(spark, rules):
    redirect_chain = [
        (f"http://hop.test/{i}", refresh(f"/{i + 1}"), "block") for i in range(12)
    ]
    cases = [
        *redirect_chain,
        (
            "https://hop.test/12?utm_source=x#top",
            make_canonical_link("http://uncrawled.net/a"),
            "block",
        ),
        ("http://www.hop.test:80/3", None, "block"),
        ("http://hop.test/3?page=2", None, "allow"),
        ("http://logged.test/", None, "block"),
        ("http://loop.test/a", make_canonical_link("/b"), "allow"),
        ("http://loop.test/b", make_canonical_link("/a"), "allow"),
        (
            "http://spam.net/copy",
            make_canonical_link("http://example.net/en/real"),
            "block",
        ),
        ("http://example.net/en/real", None, "allow"),
        ("http://short.test/s", refresh("http://spam.net/copy"), "allow"),
    ]
    pages_df = make_pages_df(
        spark, [(page_id, url, html) for page_id, (url, html, _) in enumerate(cases)]
    )
    redirect_log = [
        ("http://logged.test", "http://hop.test/0"),
        ("http://loop.test/a", None),
    ]
    links_df = extract_alias_links(pages_df).union(
        spark.createDataFrame(redirect_log, "url string, target string")
    )
    verdicts = judge_urls(pages_df, rules, links_df).orderBy("page_id").collect()
    assert [row["verdict"] for row in verdicts] == [verdict for _, _, verdict in cases]
    assert (verdicts[0]["rule"], verdicts[0]["alias_rule"]) == (None, "net/")
    assert verdicts[-1]["alias_rule"] == "example.net/en/"


def test_handles_edge_case_rows(spark, rules):
    duplicate_row = (1, "http://a.net/", make_canonical_link("http://["))
    long_url = f"http://{'a.' * 10**5}net/"
    rows = [
        duplicate_row,
        duplicate_row,
        (None, "http://tie.test", ""),
        (2, long_url, None),
    ]
    rows.append((3, None, make_canonical_link("/")))
    pages_df = with_conflicting_columns(
        make_pages_df(spark, rows), "host", "rule", "verdict", "tag"
    )
    verdicts_df = judge_urls(pages_df, rules, extract_alias_links(pages_df)).select(
        "page_id", "rule", "verdict"
    )
    assert Counter(verdicts_df.collect()) == {
        (1, "net/", "block"): 2,
        (None, "tie.test", "allow"): 1,
        (2, "net/", "block"): 1,
        (3, None, "allow"): 1,
    }
    empty_df = pages_df.limit(0)
    assert (
        judge_urls(empty_df, rules.limit(0), extract_alias_links(empty_df)).collect()
        == []
    )
