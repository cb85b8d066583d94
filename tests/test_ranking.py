"""Test offer ranking through the library API."""

import pytest
from pyspark.sql.functions import col

from faresift.plans.offers import merge_offer_tables
from faresift.plans.recommendations import recommend
from faresift.schema import MissingColumnsError
from faresift.settings import Preferences
from faresift.sources.export import export_leaderboard
from tests.support.made_up import make_offers_df


@pytest.fixture
def offers(spark):
    return make_offers_df(
        spark,
        {"departure_time": "15:00", "price": "900"},
        {"departure_time": "15:00", "price": "500", "transit_city": "上海"},
        {"departure_time": "18:00", "price": "100"},
        {"departure_time": "17:59", "price": "400", "transit_city": "上海"},
        {"departure_time": "16:00", "price": "50", "transit_city": "丙城"},
        {"departure_time": "16:30", "price": "0"},
    )


def collect_column_by_rank(leaderboard, column="offer_id"):
    return [
        row[column]
        for row in sorted(leaderboard.collect(), key=lambda row: row["place"])
    ]


def test_ranks_by_route_type_then_preferred_hours_then_price(offers):
    assert collect_column_by_rank(recommend(offers)) == [6, 1, 3, 4, 5]


def test_applies_custom_preferences(offers):
    assert collect_column_by_rank(
        recommend(offers, Preferences("丙城", 18, 20, size=4))
    ) == [3, 6, 1, 5]
    assert collect_column_by_rank(
        recommend(offers, Preferences(zero_is_missing=True, size=2))
    ) == [1, 6]


@pytest.mark.parametrize("setting", [{"hub": ""}, {"from_hour": 19}, {"size": 0}])
def test_invalid_preferences_are_rejected(setting):
    with pytest.raises(ValueError):
        Preferences(**setting)


def test_strict_mode_does_not_fall_back_to_other_offers(offers, tmp_path):
    assert collect_column_by_rank(recommend(offers, strict=True)) == [4]
    empty_leaderboard = recommend(offers, Preferences(hub="丁城"), strict=True)
    assert export_leaderboard(empty_leaderboard, str(tmp_path)) is None and not list(
        tmp_path.iterdir()
    )


def test_all_offers_are_direct_without_a_transit_column(offers):
    leaderboard = recommend(offers.drop("transit_city"))
    assert (
        collect_column_by_rank(leaderboard) == [6, 5, 4, 2, 3]
        and "transit_city" not in leaderboard.columns
    )


def test_accepts_minimal_schema_with_numeric_prices(offers):
    price = (col("price").cast("double") + 0.75).alias("price")
    minimal_df = offers.select(
        "departure_city", "arrival_city", "date_folder", "departure_time", price
    )
    assert collect_column_by_rank(recommend(minimal_df), "price_num") == [
        0,
        50,
        400,
        500,
        100,
    ]


@pytest.mark.parametrize(
    "name", ["departure_city", "arrival_city", "date_folder", "departure_time", "price"]
)
def test_missing_column_error_includes_column_name(offers, name):
    with pytest.raises(MissingColumnsError, match=name):
        recommend(offers.drop(name))


def test_hyphenated_city_names_collide_only_with_text_key(spark):
    routes = [("A-B", "C"), ("A", "B-C"), (None, "C"), ("C", None)]
    offers = make_offers_df(
        spark,
        *(dict(departure_city=origin, arrival_city=dest) for origin, dest in routes)
    )
    assert collect_column_by_rank(recommend(offers)) == [1, 2, 3, 4]
    assert collect_column_by_rank(recommend(offers, Preferences(text_key=True))) == [
        1,
        3,
        4,
    ]


def test_tables_with_different_schemas_are_merged_by_name(spark):
    chinese_headers_df = spark.createDataFrame(
        [(300, "16:00", "2026-04-02", "x")], ["价格", "出发时间", "航班日期", "备注"]
    )
    leaderboard = recommend(
        merge_offer_tables(make_offers_df(spark, {}), chinese_headers_df)
    )
    assert collect_column_by_rank(leaderboard, "price") == ["300", "500"]
    assert collect_column_by_rank(leaderboard, "flight_date") == [
        "2026-04-02",
        "2026-04-01",
    ]
    assert collect_column_by_rank(leaderboard, "departure_city") == [None, "甲城"]
