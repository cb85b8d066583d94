"""Test each query's ties, nulls and boundaries on synthetic rows with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from faresift.plans import (
    capture_checks,
    cities,
    fares,
    gaps,
    history,
    items,
    itineraries,
    quality,
    ranking,
    recommendations,
    stores,
    worklist,
)
from faresift.sources.stored import StoredTable
from tests.support.made_up import CITY_CODES, make_df, make_offer, write_tables

DIRECT = "直飞"
VIA_HUB = "上海中转"
VIA_OTHER = "其他中转"


def march(day):
    return date(2026, 3, day)


def april(day):
    return date(2026, 4, day)


def noon(day):
    return datetime(2026, 3, 1, 12) + timedelta(day - 1)


def fare(price, fetched=20, flies=1, **overrides):
    """Build overrides for the default offer, with a March fetch day and an April flight day."""
    date_fields = {"data_get_time": noon(fetched), "flight_date": april(flies)}
    return {"price": None if price is None else str(price), **date_fields, **overrides}


def search(search_id, fetched=20, **overrides):
    route = {"origin": "甲城", "destination": "乙城", "flight_date": april(1)}
    return {
        "search_id": search_id,
        "plan_id": 1,
        "fetched_at": noon(fetched),
        **route,
        **overrides,
    }


def item(search_id, item_no, price="¥100", note=None, **overrides):
    texts = {"flight_no_text": "X1", "price_text": price, "transfer_text": note}
    return {
        "search_id": search_id,
        "item_no": item_no,
        "read_at": noon(20),
        **texts,
        **overrides,
    }


def plan(plan_id, **overrides):
    routes = {"origins": ["甲城"], "destinations": ["乙城"], "hub_city": "上海"}
    schedule = {
        "run_date": march(20),
        "crawl_days": 1,
        "days_interval": 1,
        "start_interval": 12,
    }
    return {"plan_id": plan_id, **routes, **schedule, **overrides}


@pytest.fixture
def run(spark, tmp_path):
    """Run a query on offers (IDs from 1) and other tables; return the projected rows as a set."""

    def run_query(query, columns, *offer_overrides, **tables):
        offers = [
            make_offer(offer_id, **fields)
            for offer_id, fields in enumerate(offer_overrides, 1)
        ]
        codes = [{"city": city, "code": code} for city, code in CITY_CODES.items()]
        data_dir = write_tables(
            tmp_path, flight_offers=offers, city_codes=codes, **tables
        )
        rows = query(spark, data_dir).select(columns.split()).collect()
        assert len(set(rows)) == len(rows)
        return set(map(tuple, rows))

    return run_query


COMPETING_OFFERS = [
    fare(900),
    fare(100, transit_city=" 上海"),
    fare("¥1,240.50", departure_time="115:305", transit_city="\u3000"),
    fare(0, departure_time="9:05"),
    fare(None, departure_time="09:05", transit_city="丙城"),
    fare("９００", fetched=21),
    fare("1" * 19, departure_time=None, arrival_city="上海 ", transit_city="丙城"),
]


def test_rank_features(run):
    columns = "offer_id flight_type depart_hhmm in_window price_num"
    assert run(ranking.offer_rank_features, columns, *COMPETING_OFFERS) == {
        (1, DIRECT, "15:00", True, 900),
        (2, VIA_HUB, "15:00", True, 100),
        (3, DIRECT, "15:30", True, 124050),
        (4, DIRECT, "09:05", False, 0),
        (5, VIA_OTHER, "09:05", False, 999999),
        (6, DIRECT, "15:00", True, 900),
        (7, DIRECT, None, False, 999999),
    }


@pytest.mark.parametrize(
    ("query", "offer_ids"),
    [
        (ranking.offers_full_ranking, [1, 6, 3, 4, 8, 7, 2, 5]),
        (recommendations.rank_offers_top_ten, [1, 3, 4, 8, 7, 5]),
        (recommendations.rank_priced_top_ten, [1, 3, 8, 4, 7, 5]),
        (recommendations.strict_hub_top_ten, [2]),
    ],
)
def test_ranking_order(run, query, offer_ids):
    late_offer = fare(50, departure_time="18:00")
    assert run(query, "place offer_id", *COMPETING_OFFERS, late_offer) == set(
        enumerate(offer_ids, 1)
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (
            ranking.best_offer_per_departure,
            {(1, 3), (3, 1), (4, 1), (5, 1), (7, 1), (8, 1)},
        ),
        (ranking.best_offer_normalized, {(8, 4), (3, 1), (4, 2)}),
        (ranking.cheapest_per_route_date, {(4, 6), (7, 1), (8, 1)}),
    ],
)
def test_deduplication_keys(run, query, expected):
    variant_offer = fare(800, departure_city=" aaa", date_folder="2026-04-01_bak")
    assert run(query, "offer_id n_offers", *COMPETING_OFFERS, variant_offer) == expected


def test_limits_each_route_to_ten_offers(run):
    offers = [fare(500 - n, departure_time=f"15:{n:02d}") for n in range(12)]
    actual = run(
        recommendations.top_ten_per_route,
        "place offer_id",
        *offers,
        {"arrival_city": None},
    )
    assert actual == {*enumerate(range(12, 2, -1), 1), (1, 13)}


def test_top_ten_per_plan_filters_by_plan_dates_and_includes_hub(run):
    offers = [
        fare(100, flies=1),
        fare(300, flies=2),
        fare(200, flies=3, arrival_city="上海"),
        fare(1, flight_date=None),
    ]
    plans = [
        plan(1, begin_date="2026-04-02", end_date="2026-04-02"),
        plan(2, end_date="soon"),
    ]
    columns = "plan_id place offer_id"
    actual = run(recommendations.top_ten_per_plan, columns, *offers, crawl_plans=plans)
    assert actual == {(1, 1, 2), (2, 1, 1), (2, 2, 3)}


def test_current_top_ten_uses_only_latest_capture(run):
    offers = [
        fare(100, 24),
        fare(300, 25),
        fare(50, 26),
        fare(70, 24, 2),
        fare(0, 25, 2),
    ]
    departed = fare(10, flight_date=march(25))
    assert run(recommendations.current_top_ten, "offer_id fare", *offers, departed) == {
        (2, 300)
    }


def test_counts_by_flight_type(run):
    columns = "flight_type n_offers n_in_window n_kept n_removed"
    assert run(quality.analysis_run_counts, columns, *COMPETING_OFFERS) == {
        (DIRECT, 5, 3, 4, 1),
        (VIA_HUB, 1, 1, 0, 1),
        (VIA_OTHER, 1, 0, 1, 0),
    }


def test_value_counts_sort_nulls_last_on_ties(run):
    offers = [{"transit_city": city} for city in (None, "", "b", "a", "b")]
    actual = run(quality.transit_value_counts, "place transit_city share", *offers)
    assert actual == {(1, "b", 0.4), (2, "", 0.2), (3, "a", 0.2), (4, None, 0.2)}


def test_quality_report_counts_issues_per_day(run):
    invalid = fare("00", flies=2, departure_time="23:60", departure_city=None)
    offers = [
        invalid,
        invalid,
        fare("¥5", departure_time="23:59"),
        fare(None, departure_time="待定"),
    ]
    columns = """fetch_day n_offers n_no_price n_zero_price n_text_price n_no_time n_bad_time
        n_no_city n_date_mismatch n_repeats"""
    assert run(
        quality.offer_quality_report, columns, *offers, {"data_get_time": None}
    ) == {
        (march(20), 4, 1, 2, 1, 1, 2, 2, 2, 1),
        (None, 1, 0, 0, 0, 0, 0, 0, 0, 0),
    }


def test_imputation_requires_majority_value_within_trip(run):
    trips = {
        "X1": ["上海", "上海", "上海", None, ""],
        "X2": ["上海", None],
        None: ["a", "a", None],
    }
    offers = [
        {"flight_no": flight_no, "duration": "5分", "transit_city": city}
        | {"arrival_next_day": False if city else None}
        for flight_no, transit_cities in trips.items()
        for city in transit_cities
    ]
    columns = "offer_id transit_city arrival_next_day n_filled type_before type_after"
    assert run(gaps.fill_offer_gaps, columns, *offers) > {
        (4, "上海", False, 2, DIRECT, VIA_HUB),
        (5, "", False, 1, DIRECT, DIRECT),
        (7, None, None, 0, DIRECT, DIRECT),
        (10, None, None, 0, DIRECT, DIRECT),
    }


def test_city_code_lookup(run):
    offers = [{"departure_city": city} for city in ("丙三城", "乙城", "Lima", None)]
    assert run(
        cities.city_code_lookup, "city code rule n_departures n_arrivals", *offers
    ) == {
        ("丙三城", "丙三城", "three_characters", 1, 0),
        ("乙城", "BBB", "listed", 1, 4),
        ("Lima", "LIMA", "unlisted", 1, 0),
    }


def test_route_share_counts_a_win_for_each_tied_airline(run):
    first = [fare(100, airline_name=name) for name in ("a", " a", "", None)]
    second = [
        fare(price, airline_name=name, source_file="x")
        for name, price in zip("aA", (9, 80))
    ]
    actual = run(
        fares.airline_route_share,
        "airline n_searches n_wins win_share",
        *first,
        *second,
    )
    assert actual == {("a", 2, 2, 1.0), (None, 1, 1, 0.5), ("A", 1, 0, 0.0)}


def test_fares_at_thresholds_are_not_outliers(run):
    offers = [fare(price) for price in [99, 100, 900, 901, *[299] * 8, *[301] * 8]]
    small_sample = [fare(price, arrival_city="x") for price in [1, *[300] * 18]]
    actual = run(fares.fare_outliers, "fare median_fare side", *offers, *small_sample)
    assert actual == {(99, 300.0, "low"), (901, 300.0, "high")}


def test_through_fare_can_be_lower_than_hub_fare(run):
    hub_offer = fare(500, arrival_city=" 上海", transit_city="上海")
    through_offers = [fare(400, transit_city="上海"), fare(1, transit_city="上海直飞")]
    columns = "flight_date hub_offer_id through_offer_id extra_cost"
    offers = [
        hub_offer,
        hub_offer,
        *through_offers,
        fare(7, flies=2, transit_city="上海"),
    ]
    actual = run(fares.hub_fare_vs_through_fare, columns, *offers)
    assert actual == {(april(1), 1, 3, -100), (april(2), None, 5, None)}


def test_price_duration_pareto_frontier(run):
    trips = [
        (100, "2小时"),
        (100, "2h 0m"),
        (100, "1天"),
        (200, "120分"),
        (300, "55分"),
        (1, "2h"),
    ]
    offers = [fare(price, duration=duration) for price, duration in trips]
    actual = run(
        fares.price_duration_frontier, "fare minutes offer_id n_offers", *offers
    )
    assert actual == {(100, 120, 1, 2), (300, 55, 5, 1)}


def test_premium_uses_only_dates_with_both_flight_types(run):
    direct = [fare(500, flies=1), fare(300, flies=2), fare(100, flies=3)]
    via_hub = [
        fare(400, flies=1, transit_city="上海"),
        fare(351, flies=2, transit_city="上海"),
    ]
    columns = "direct_low hub_low other_low n_dates mean_premium"
    assert run(fares.route_type_premium, columns, *direct, *via_hub) == {
        (100, 351, None, 2, 24.5)
    }


def test_booking_curve_groups_by_lead_week(run):
    offers = [fare(100, 25), fare(200, 26), fare(999, 26), fare(500, 32), fare(1, 33)]
    actual = run(
        history.booking_curve, "lead_week n_lows median_low mean_markup", *offers
    )
    assert actual == {(1, 1, 100.0, 1.0), (0, 2, 350.0, 3.5)}


def test_calendar_fills_gaps_and_breaks_ties_by_nearest_then_earliest_date(run):
    offers = [fare(50, 19, 1), fare(100, 20, 1), fare(100, 20, 3), fare(900, 20, 11)]
    actual = run(
        history.fare_calendar, "flight_date low_fare flex_fare flex_date", *offers
    )
    assert len(actual) == 11 and actual > {
        (april(1), 100, 100, april(1)),
        (april(2), None, 100, april(1)),
        (april(4), None, 100, april(3)),
        (april(6), None, 100, april(3)),
        (april(7), None, None, None),
        (april(8), None, 900, april(11)),
    }


def test_reverted_fare_starts_new_period(run):
    offers = [fare(100, 1), fare(100, 5), fare(150, 6), fare(100, 7)]
    columns = "valid_from valid_to low_fare fare_change n_fetch_days"
    assert run(history.fare_change_periods, columns, *offers) == {
        (march(1), march(6), 100, None, 2),
        (march(6), march(7), 150, 50, 1),
        (march(7), None, 100, -50, 1),
    }


def test_changes_between_snapshots(run):
    before = [
        fare(100, 1, flight_no=flight_no) for flight_no in ("gone", "down", "up", None)
    ]
    prices = [("new", 5), ("down", 99), ("down", 500), ("up", 101), (None, 100)]
    after = [fare(price, 9, flight_no=flight_no) for flight_no, price in prices]
    columns = "fetch_day previous_day n_new n_gone n_cheaper n_dearer n_same"
    actual = run(history.offer_snapshot_diff, columns, *before, *after)
    assert actual == {(march(9), march(1), 1, 1, 1, 1, 1)}


def test_last_known_fare_is_from_an_earlier_day(run):
    actual = run(
        history.search_fare_vs_last_known,
        "search_id search_fare known_day known_fare fare_change",
        *[fare(50, 1), fare(300, 5), fare(70, 20)],
        searches=[search(1), search(2, fetched=1)],
        item_texts=[
            item(1, 1, "¥1, 250"),
            item(1, 2, "0"),
            item(1, 3, "1", flight_no_text=" "),
        ],
    )
    assert actual == {(1, 1250, march(5), 300, 950), (2, None, None, None, None)}


def test_self_transfer_requires_layover_of_2_to_24_hours(run):
    def make_onward_offer(city, day, time):
        times = {"departure_time": time, "arrival_time": "23:00"}
        return fare(10, flies=day, departure_city="hub", arrival_city=city, **times)

    inbound = fare(
        100, arrival_city="上海", departure_time="08:00", arrival_time="10:00"
    )
    legs = [("a", 1, "11:59"), ("b", 2, "10:00"), ("b", 1, "12:00"), ("c", 2, "10:00")]
    legs += [("d", 2, "10:01"), ("甲城", 1, "13:00")]
    columns = "to_code first_offer_id second_offer_id total_fare wait_minutes"
    offers = [inbound, inbound, *(make_onward_offer(*leg) for leg in legs)]
    actual = run(itineraries.hub_self_transfer, columns, *offers)
    assert actual == {("B", 1, 5, 110, 120), ("C", 1, 6, 110, 1440)}


def test_round_trip_requires_stay_of_2_to_14_days(run):
    return_leg = {
        "departure_city": "老乙城区",
        "arrival_city": "aaa",
        "transit_city": "x",
    }
    returns = [
        fare(price, flies=day, **return_leg)
        for day, price in {2: 1, 3: 9, 15: 9, 16: 1}.items()
    ]
    columns = "from_code back_date total_fare n_return_dates"
    actual = run(itineraries.cheapest_round_trips, columns, fare(100), *returns)
    assert actual == {("AAA", april(3), 109, 2)}


def test_cascade_keeps_the_best_tier(run):
    files = {
        "a": [" 上海", None, "上海"],
        "b": [None, "上海停留"],
        "c": [None, *["x"] * 5],
    }
    offers = [
        dict(source_file=name, transit_city=city)
        for name in files
        for city in files[name]
    ]
    actual = run(items.hub_cascade_filter, "offer_id place tier n_in_search", *offers)
    assert actual == {
        (3, 1, 1, 3),
        (5, 1, 2, 2),
        *((5 + n, n, 3, 6) for n in range(1, 6)),
    }


RESULT_ITEMS = [
    *(
        item(1, n, price, "转上海")
        for n, price in enumerate("0 900 ¥１００ 100 300 400".split(), 1)
    ),
    item(1, 2, "900", "转上海"),
    item(1, 7, "1"),
    item(2, 1, None),
    item(3, 1, flight_no_text="\u3000"),
    item(9, 1),
]


def test_cheapest_five_sorts_missing_prices_last(run):
    actual = run(
        items.cheapest_five_per_search,
        "search_id place item_no",
        item_texts=RESULT_ITEMS,
    )
    assert actual == {
        (1, 1, 3),
        (1, 2, 4),
        (1, 3, 5),
        (1, 4, 6),
        (1, 5, 2),
        (2, 1, 1),
        (9, 1, 1),
    }


def test_capture_run_counts(run):
    columns = "n_searches n_items n_offers n_hub_offers n_empty n_fallback n_kept"
    tables = {"item_texts": RESULT_ITEMS, "searches": [search(n) for n in range(1, 5)]}
    assert run(items.capture_run_counts, columns, **tables) == {(4, 9, 8, 6, 2, 1, 6)}


def test_parses_valid_items_and_records_dropped_items(spark, tmp_path):
    texts = {"flight_no_text": " X1\xa0Jet\n7 ", "arrive_time_text": "09:40+1\nlater"}
    flight = item(1, 1, "¥3,830.50起", "转乙城停留1小时", **texts)
    rows = [flight, flight, item(1, 2, flight_no_text=None), item(2, 1)]
    input_dfs = make_df(spark, "item_texts", rows), make_df(
        spark, "searches", [search(1)]
    )
    columns = "flight_no aircraft_type arrival_time arrival_next_day price transit_city".split()
    parsed_df = items.parse_items(*input_dfs, str(tmp_path)).select(columns)
    assert parsed_df.collect() == [("X1", "Jet 7", "09:40+1", True, 3830, "乙城停留")]
    dropped_df = StoredTable(spark, f"{tmp_path}/dropped_items").read()
    assert sorted(dropped_df.collect()) == [(1, 2, "not_a_flight"), (2, 1, "no_search")]


def test_connecting_flights_are_not_counted_as_lost_direct_flights(run):
    notes = ["转GYV1小时45分", "转 乙城1小时", "转2次", "经停乙城", "直飞", None]
    actual = run(
        capture_checks.capture_filter_losses,
        "destination n_lost_direct n_lost_cheapest mean_extra_cost",
        searches=[search(n, destination=str(note)) for n, note in enumerate(notes)],
        item_texts=[
            row
            for n, note in enumerate(notes)
            for row in (
                item(n, 1, "70" if note else "100", note),
                item(n, 2, "100", "转上海"),
            )
        ],
    )
    assert actual == {
        *((note, 0, 1, 30.0) for note in notes[:3]),
        *((note, 1, 1, 30.0) for note in notes[3:5]),
        ("None", 1, 0, None),
    }


def test_reports_misparsed_transit_cities(run):
    notes = [
        "转BBB",
        "转 乙城1小时",
        "转乙城停留",
        "经停乙城",
        "经停上海",
        "转乙城1分",
        "转 上海",
        None,
    ]
    actual = run(
        capture_checks.misread_transit_report,
        "written captured_city likely_city fault n_offers",
        item_texts=[item(1, n, note=note) for n, note in enumerate(notes)] * 2,
    )
    assert actual == {
        ("BBB", None, "乙城", "unread", 1),
        ("乙城", None, "乙城", "unread", 1),
        ("乙城停留", "乙城停留", "乙城", "run_on", 1),
        ("乙城", None, "乙城", "stopover", 1),
        ("上海", "上海", "上海", "stopover", 1),
    }


def test_best_offers_upsert_aggregates_across_batches(run):
    offers = [
        fare(500, 9),
        fare(400, data_get_time=None),
        fare(400, 3),
        fare(1, transit_city="x"),
    ]
    actual = run(
        stores.best_offers_upsert, "offer_id n_seen first_seen last_seen", *offers
    )
    assert actual == {(2, 4, noon(3), noon(20))}


def test_current_offers_upsert_prefers_latest_search_then_highest_id(run):
    actual = run(
        stores.current_offers_upsert,
        "search_id item_no price",
        searches=[search(1), search(2), search(9, fetched=19)],
        item_texts=RESULT_ITEMS,
    )
    assert actual == {(2, 1, 0)}


def test_plan_routes_preserves_order_and_duplicates(run):
    plans = [
        plan(1, origins=["a", None, "a"], destinations=["上海", None]),
        plan(2, origins=[]),
    ]
    actual = run(
        worklist.plan_routes, "plan_id route_no direct_only", crawl_plans=plans
    )
    assert actual == {(1, 1, False), (1, 2, True), (1, 3, False), (1, 4, True)}


SCHEDULES = [
    plan(1, crawl_days=4, days_interval=2),
    plan(2, begin_date="2026-03-19", end_date="2026-03-20", crawl_days=9),
    plan(3, begin_date="2026-02-30", days_interval=0),
    plan(4, begin_date="", start_interval=0),
    plan(5, days_interval=0),
    plan(6, origins=[None], crawl_days=0),
    plan(7, end_date="2026-03-31"),
]


def test_plan_flight_dates(run):
    actual = run(
        worklist.plan_flight_dates, "plan_id date_no lead_days", crawl_plans=SCHEDULES
    )
    assert actual == {(1, 1, 12), (1, 2, 14), (2, 1, -1), (2, 2, 0)}


def test_plan_validation_reports_first_error(run):
    actual = run(
        worklist.plan_validation, "plan_id status n_searches", crawl_plans=SCHEDULES
    )
    errors = ["bad_date", "no_start", "bad_interval", "no_routes", "no_dates"]
    assert actual == {
        (1, "ok", 4),
        (2, "ok", 4),
        *((*pair, 0) for pair in enumerate(errors, 3)),
    }


def test_work_list_skips_searches_captured_on_run_date_and_stores_invalid_plans(
    spark, tmp_path
):
    existing_paths = [
        "2026-04-01/2026-03-20/甲城-乙城.csv",
        "2026-04-01/2026-03-19/甲城-上海.csv",
    ]
    pending_df = worklist.write_work_list(
        make_df(spark, "crawl_plans", [plan(1), *SCHEDULES[2:4]]),
        make_df(spark, "lake_files", [{"file_path": path} for path in existing_paths]),
        make_df(spark, "city_codes", [{"city": "上海", "code": "HUB"}]),
        str(tmp_path),
    )
    assert pending_df.select("search_key").collect() == [
        ("oneway-甲城-HUB?depdate=2026-04-01",)
    ]
    invalid_df = StoredTable(spark, f"{tmp_path}/invalid_plans").read()
    assert sorted(invalid_df.collect()) == [(3, "bad_date"), (4, "no_start")]
