"""Test physical plan properties that only matter on large inputs."""

import re

import pytest

from faresift.learning.buy_or_wait import build_daily_low_features
from faresift.operators import graphs
from faresift.plans import (
    fares,
    history,
    items,
    itineraries,
    network,
    quality,
    ranking,
    recommendations,
    worklist,
)
from faresift.plans.offers import read_offers
from faresift.session import preferring
from faresift.workspace import materialize
from tests.support.compare import get_physical_plan

EXPECTED_SHUFFLE_COUNTS = {
    ranking.offer_rank_features: 0,
    ranking.best_offer_per_departure: 1,
    ranking.cheapest_per_route_date: 1,
    recommendations.top_ten_per_route: 2,
    quality.analysis_run_counts: 2,
    worklist.plan_routes: 0,
    worklist.plan_flight_dates: 0,
    fares.hub_fare_vs_through_fare: 1,
    fares.price_duration_frontier: 3,
    history.fare_calendar: 3,
    history.offer_snapshot_diff: 4,
    itineraries.cheapest_round_trips: 3,
}


@pytest.mark.parametrize("query", EXPECTED_SHUFFLE_COUNTS)
def test_plan_avoids_extra_shuffles_costly_operators_and_unused_columns(
    spark, awkward_dir, query
):
    plan = get_physical_plan(query(spark, awkward_dir))
    assert len(re.findall(r"\bExchange ", plan)) == EXPECTED_SHUFFLE_COUNTS[query]
    assert not re.search("Cartesian|NestedLoop|SinglePartition|Python", plan)
    assert "departure_airport" not in plan


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Disable auto-broadcast and record the physical plans of materialized intermediate tables."""
    plans = []

    def record_plan_and_materialize(df, label):
        plans.append(get_physical_plan(df))
        return materialize(df, label)

    for module in (graphs, items):
        monkeypatch.setattr(module, "materialize", record_plan_and_materialize)
    with preferring(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield plans


def test_hub_connections_join_on_slot_and_origin_bucket(
    spark, awkward_dir, tiny_parts, stored_plans
):
    plan = get_physical_plan(itineraries.hub_self_transfer(spark, awkward_dir))
    assert re.search(r"Join \[slot#\w+, bucket#\w+\]", plan)
    assert re.search(r"pmod\(hash\(from_code#\d+, 42\), (?!1\))", plan)
    assert len(re.findall(r"Exchange hashpartitioning\(slot", plan)) == 2
    assert not re.search(r"Exchange .*\n.*Exchange ", plan)


def test_arrivals_join_on_city_and_day(spark, awkward_dir, stored_plans):
    network.earliest_arrival_from_hub(spark, awkward_dir)
    assert re.search(r"Join .*\[from_code#\w+, ready_day#\w+\]", stored_plans[-1])
    assert not re.search(r"Exchange .*\n.*Exchange ", stored_plans[-1])


def test_offers_and_rejects_are_materialized_from_one_scan(
    spark, awkward_dir, stored_plans
):
    result = items.items_to_offers(spark, awkward_dir)
    [plan] = stored_plans
    assert len(re.findall(r"FileScan parquet \[search_id#\w+,item_no", plan)) == 1
    assert not any("item_texts" in path for path in result.inputFiles())


def test_route_level_window_uses_only_daily_aggregates(spark, awkward_dir):
    plan = get_physical_plan(build_daily_low_features(read_offers(spark, awkward_dir)))
    windows = [line for line in plan.splitlines() if "Window [" in line]
    [route_window] = [line for line in windows if "flight_date" not in line]
    assert "n_lows" in route_window and "low_fare" not in route_window
