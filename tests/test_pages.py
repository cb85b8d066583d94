"""Test selector-based parsing of saved pages. The malformed markup here is synthetic."""

import time
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from faresift.plans import pages
from faresift.sources import markup
from faresift.sources import pages as page_source
from faresift.sources.markup import make_element_matcher, make_page_parser
from faresift.sources.pages import Selector
from faresift.sources.stored import StoredTable
from tests.support.compare import assert_rows, get_physical_plan, read_table_rows
from tests.support.plain_pages import read_all


def extract_texts(selector, html):
    elements, text_fragments = make_page_parser()(html)
    [matches] = make_element_matcher([selector])(elements)
    return ["".join(text_fragments[start:end]) for _, _, start, end in matches]


@pytest.mark.parametrize(
    ("selector", "html", "expected"),
    [
        (
            ".a.b",
            '<p class="b\tc a">1</p><p class="a">2</p><p class="a-b A B">3</p>',
            ["1"],
        ),
        ("P", "<p>1</p><P>2</P><pre>3</pre>", ["1", "2"]),
        (
            ".a .a",
            '<p class="a">1<b><i class="a">2</i></b></p><p class="a">3</p>',
            ["2"],
        ),
        ("a b i", "<b><a><i>1</i></a></b><a><u><b><i>2</i></b></u></a>", ["2"]),
        (
            '[x="a b"]',
            '<p x="a b">1</p><p data-x="a b">2</p><p y=" x=&quot;a b">3</p>',
            ["1"],
        ),
        ('p[x*="&"]', '<p x="a&amp;b">1</p><p x="amp">2</p>', ["1"]),
        ('[x=""]', '<p x>1</p><p x="">2</p><p>3</p>', ["1", "2"]),
        (
            "p",
            '<p title="<!-- a>b">1<br>&yen;&#x32;&amp;lt; 3 < 4</p>',
            ["1\n¥2&lt; 3 < 4"],
        ),
        (
            "p",
            "<p>1<!-- <p>no</p> --><script>'</p>'</script><style>p{}</style>2</p>",
            ["12"],
        ),
        ("img", '<img src="a">after<br/>', [""]),
        (
            "p",
            "<div><p>never closed</div></b>after<p>cut off",
            ["never closed", "cut off"],
        ),
        ("p", f"<p>&#{'9' * 5000};</p>", [f"&#{'9' * 5000};"]),
    ],
    ids=range(12),
)
def test_selector_matching(selector, html, expected):
    assert extract_texts(selector, html) == expected


@pytest.mark.parametrize(
    "selector",
    ["", "*", "#a", "div > p", "p, div", "p:first-child", "[id]", "[id=a]", '[id*=""]'],
)
def test_unsupported_selectors_match_nothing(selector):
    assert extract_texts(selector, '<div><p id="a">1</p></div>') == []


@pytest.mark.parametrize(
    "damage", ["a<b ", '<b "', '"<b" ', "<! ", "<script ", "<i></b>"]
)
def test_large_malformed_page_is_fully_parsed_within_time_limit(damage):
    start_time = time.process_time()
    assert extract_texts("p", f"<p>first</p>{damage * 250_000}<p>last</p>") == [
        "first",
        "last",
    ]
    assert time.process_time() - start_time < 10


def test_match_cache_ignores_attributes_unused_by_selectors(monkeypatch):
    calls, original_holds = [], markup._holds
    monkeypatch.setattr(
        markup, "_holds", lambda *args: calls.append(args) or original_holds(*args)
    )
    links = "".join(f'<a class="x" ROLE="y" href="/{n}">{n}</a>' for n in range(3))
    assert extract_texts('.x[Role="y"]', links) == ["0", "1", "2"]
    assert len(calls) == 2


def test_fallback_selectors_are_evaluated_only_when_needed(spark):
    last_items = [
        "<b>3</b><i>4</i>",
        "<b>\u3000</b><i>4</i>",
        "<b></b><i>4</i>",
        "<i>4</i>",
        "",
    ]
    html_pages = [
        f"<ul><li><b>1</b><i>2</i></li><li>{item}</li></ul>" for item in last_items
    ]
    pages_df = spark.createDataFrame(
        enumerate([*html_pages, "<ul>", "", None]), "page_id int, html string"
    )
    selectors = [Selector("list", 1, "ul"), Selector("item", 1, "li")]
    selectors += [Selector("price", 2, "i"), Selector("price", 1, "b")]
    first_page = (
        page_source.scan_pages(pages_df, selectors).filter("page_id = 0").first()
    )
    assert first_page["found"] == [[None, None, None, "1"], [None, None, None, "3"]]
    texts_df = (
        pages.item_texts(pages_df, selectors)
        .filter("item_no = 2")
        .select("page_id", "price_text")
    )
    assert dict(texts_df.collect()) == {0: "3", 1: "4", 2: "4", 3: "4", 4: None}


def test_page_outcomes(spark, data_dir):
    expected = []
    for page in read_all(data_dir):
        matched_selectors = {
            field: rule["selector"] for field, rule in page["cases"] if rule
        }
        expected.append(
            {
                "page_id": page["page_id"],
                "outcome": page["outcome"],
                "list_selector": matched_selectors.get("list"),
                "item_selector": matched_selectors.get("item"),
                "n_items": len(page["items"]),
            }
        )
    assert_rows(pages.page_outcomes(spark, data_dir), expected)


def test_page_field_texts(spark, data_dir):
    expected = [
        {"page_id": page["page_id"], **item}
        for page in read_all(data_dir)
        for item in page["items"]
    ]
    assert_rows(pages.page_field_texts(spark, data_dir), expected)


def test_selector_hit_report(spark, data_dir):
    attempt_counts, hit_counts = Counter(), Counter()
    for page in read_all(data_dir):
        week = page["fetched_at"].date() - timedelta(page["fetched_at"].weekday())
        attempt_counts.update((week, field) for field, _ in page["cases"])
        hit_counts.update(
            (week, field, rule["try_order"]) for field, rule in page["cases"] if rule
        )
    expected = [
        {
            "week_start": week,
            **rule,
            "n_chances": attempt_counts[week, rule["field_name"]],
            "n_used": hit_counts[week, rule["field_name"], rule["try_order"]],
        }
        for week in {week for week, _ in attempt_counts}
        for rule in read_table_rows(data_dir, "page_selectors")
    ]
    assert_rows(pages.selector_hit_report(spark, data_dir), expected)


def test_search_retry_report(spark, data_dir):
    key_columns = ("plan_id", "origin", "destination", "flight_date")
    loads_by_search = defaultdict(list)
    for page in read_all(data_dir):
        loads_by_search[tuple(page[column] for column in key_columns)].append(page)
    expected = []
    for search_key, loads in loads_by_search.items():
        row = dict(
            zip(key_columns, search_key), n_loads=len(loads), n_failed=len(loads)
        )
        row.update(
            status="given_up" if len(loads) >= 3 else "open",
            page_id=None,
            seconds_lost=None,
        )
        if first_usable := next((load for load in loads if load["usable"]), None):
            row.update(
                n_failed=loads.index(first_usable),
                status="first_try" if first_usable is loads[0] else "recovered",
                page_id=first_usable["page_id"],
                seconds_lost=(first_usable["fetched_at"] - loads[0]["fetched_at"])
                // timedelta(seconds=1),
            )
        expected.append(row)
    assert_rows(pages.search_retry_report(spark, data_dir), expected)


def test_failed_pages_are_quarantined(spark, tmp_path):
    pages_df = spark.createDataFrame(
        [(1, None), (2, "<p>busy</p>"), (3, "<ul></ul>")], "page_id bigint, html string"
    )
    pages.classify_pages(pages_df, [Selector("list", 1, "ul")], str(tmp_path))
    quarantine_df = StoredTable(spark, f"{tmp_path}/quarantine").read()
    assert sorted(quarantine_df.collect()) == [(1, "not_loaded"), (2, "unrecognised")]


def test_item_texts_tolerates_invalid_utf8_and_avoids_shuffle(spark):
    pages_df = spark.range(1).selectExpr(
        "id AS page_id",
        "'<ul><li><b>' || CAST(X'FF' AS STRING) || '</b></li><li><b>7' AS html",
    )
    selectors = [
        Selector("list", 1, "ul"),
        Selector("item", 1, "li"),
        Selector("price", 1, "b"),
    ]
    texts_df = pages.item_texts(pages_df, selectors)
    assert [row["price_text"] for row in texts_df.collect()] == [
        "\N{REPLACEMENT CHARACTER}",
        "7",
    ]
    assert "Exchange" not in get_physical_plan(texts_df)


def test_oversized_selector_table_is_rejected(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(page_source, "MAX_SELECTORS", 5)
    with pytest.raises(ValueError, match="at most 5"):
        page_source.read_selectors(spark, awkward_dir)
