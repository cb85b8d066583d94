"""Test duplicate offer detection in the quality report."""

import re
from datetime import date

from faresift.plans import quality
from faresift.plans.quality_sql import DAILY_QUALITY_ISSUES_SQL
from faresift.schema import OFFER_COLUMNS
from tests.support.compare import assert_matches_sql, get_physical_plan
from tests.support.made_up import make_offer, make_offers_df, write_tables


def test_full_row_comparison_is_limited_to_duplicate_candidates(spark, awkward_dir):
    plan = get_physical_plan(quality.offer_quality_report(spark, awkward_dir))
    assert not re.search(r"keys=\[[^]]*departure_airport", plan)
    assert not re.search("Sort|Broadcast", plan)
    flagged_df = quality._flag_duplicate_candidates(
        make_offers_df(spark, {}, {"price": "1"}, {})
    )
    assert {row.offer_id for row in flagged_df.filter("may_repeat").collect()} == {1, 3}


def test_duplicates_must_match_on_all_offer_columns(spark, tmp_path):
    all_nulls = dict.fromkeys(OFFER_COLUMNS)
    # Hashing skips nulls, so the last two distinct offers have a hash collision.
    distinct_cases = [
        {},
        all_nulls,
        {"duration": ""},
        {"duration": " "},
        {"arrival_next_day": False},
    ]
    distinct_cases += [
        {"departure_city": None},
        {"departure_city": "乙城", "arrival_city": None},
    ]
    duplicate_cases = [
        {},
        all_nulls,
        {"source_file": "c2/a.csv", "date_folder": "2026-04-02"},
    ]
    offers = [
        make_offer(1, **overrides) for overrides in distinct_cases + duplicate_cases
    ]
    report = quality.offer_quality_report(
        spark, write_tables(tmp_path, flight_offers=offers)
    )
    counts = report.select("fetch_day", "n_offers", "n_date_mismatch", "n_repeats")
    assert set(counts.collect()) == {(date(2026, 3, 20), 8, 1, 2), (None, 2, 0, 1)}


def test_hash_collisions_do_not_affect_result(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(quality, "_TELLING_COLUMNS", ["arrival_next_day"])
    assert_matches_sql(
        spark, awkward_dir, quality.offer_quality_report, DAILY_QUALITY_ISSUES_SQL
    )


def test_tables_without_duplicates(spark, empty_dir):
    assert quality.offer_quality_report(spark, empty_dir).collect() == []
    report = quality.count_daily_quality_issues(
        make_offers_df(spark, {}, {"price": None})
    )
    assert report.select("n_offers", "n_no_price", "n_repeats").collect() == [(2, 1, 0)]


def test_heavily_duplicated_offer_is_salted_across_tasks(spark, tiny_parts):
    report = quality.count_daily_quality_issues(
        make_offers_df(spark, *[{}] * 20, {"price": "1"})
    )
    assert re.search(r"ShuffledHashJoin \[_hash#\w+, _part#", get_physical_plan(report))
    assert report.select("n_offers", "n_repeats").collect() == [(21, 19)]
