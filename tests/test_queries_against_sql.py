"""Test every query that can be expressed in SQL against its reference SQL."""

import pytest

from faresift.plans import (
    capture_checks,
    capture_checks_sql,
    cities,
    cities_sql,
    fares,
    fares_sql,
    gaps,
    gaps_sql,
    history,
    history_sql,
    items,
    items_sql,
    itineraries,
    itineraries_sql,
    quality,
    quality_sql,
    ranking,
    ranking_sql,
    recommendations,
    recommendations_sql,
    stores,
    stores_sql,
    worklist,
    worklist_sql,
)
from faresift.streaming.capture import stream_item_enrichment
from faresift.streaming.capture_sql import ENRICHED_ITEMS_SQL
from faresift.streaming.fares import stream_daily_route_lows, stream_new_low_alerts
from faresift.streaming.fares_sql import DAILY_ROUTE_LOWS_SQL, NEW_LOW_ALERTS_SQL
from faresift.streaming.ranking import stream_best_offers, stream_top_ten
from faresift.streaming.ranking_sql import LIVE_BEST_OFFERS_SQL, LIVE_LEADERBOARD_SQL
from faresift.streaming.sessions import stream_crawl_sessions
from faresift.streaming.sessions_sql import SESSIONS_SQL
from tests.support.compare import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    capture_checks.capture_filter_losses: capture_checks_sql.FILTER_LOSSES_SQL,
    capture_checks.misread_transit_report: capture_checks_sql.MISPARSED_TRANSITS_SQL,
    cities.city_code_lookup: cities_sql.CITY_SPELLINGS_SQL,
    fares.airline_route_share: fares_sql.AIRLINE_SHARES_SQL,
    fares.fare_outliers: fares_sql.FARE_OUTLIERS_SQL,
    fares.hub_fare_vs_through_fare: fares_sql.HUB_AND_THROUGH_FARES_SQL,
    fares.price_duration_frontier: fares_sql.PARETO_OPTIMAL_OFFERS_SQL,
    fares.route_type_premium: fares_sql.DIRECT_PREMIUMS_SQL,
    gaps.fill_offer_gaps: gaps_sql.IMPUTED_OFFERS_SQL,
    history.booking_curve: history_sql.FARES_BY_LEAD_WEEK_SQL,
    history.fare_calendar: history_sql.LOW_FARE_CALENDAR_SQL,
    history.fare_change_periods: history_sql.PRICE_HISTORY_SQL,
    history.offer_snapshot_diff: history_sql.SNAPSHOT_CHANGES_SQL,
    history.search_fare_vs_last_known: history_sql.LAST_KNOWN_FARE_COMPARISON_SQL,
    items.capture_run_counts: items_sql.RUN_COUNTS_SQL,
    items.cheapest_five_per_search: items_sql.CHEAPEST_PER_SEARCH_SQL,
    items.hub_cascade_filter: items_sql.HUB_PREFERRED_SQL,
    items.items_to_offers: items_sql.PARSED_ITEMS_SQL,
    itineraries.cheapest_round_trips: itineraries_sql.RETURN_TRIPS_SQL,
    itineraries.hub_self_transfer: itineraries_sql.SELF_TRANSFERS_SQL,
    quality.analysis_run_counts: quality_sql.TYPE_COUNTS_SQL,
    quality.offer_quality_report: quality_sql.DAILY_QUALITY_ISSUES_SQL,
    quality.transit_value_counts: quality_sql.TRANSIT_VALUE_COUNTS_SQL,
    ranking.best_offer_normalized: ranking_sql.BEST_PER_NORMALIZED_DEPARTURE_SQL,
    ranking.best_offer_per_departure: ranking_sql.BEST_PER_DEPARTURE_SQL,
    ranking.cheapest_per_route_date: ranking_sql.CHEAPEST_BY_ROUTE_AND_FOLDER_SQL,
    recommendations.current_top_ten: recommendations_sql.BOOKABLE_TOP_TEN_SQL,
    ranking.offer_rank_features: ranking_sql.RANK_FEATURES_SQL,
    ranking.offers_full_ranking: ranking_sql.FULL_RANKING_SQL,
    recommendations.rank_offers_top_ten: recommendations_sql.TOP_TEN_SQL,
    recommendations.rank_priced_top_ten: recommendations_sql.PRICED_TOP_TEN_SQL,
    recommendations.strict_hub_top_ten: recommendations_sql.STRICT_TOP_TEN_SQL,
    recommendations.top_ten_per_plan: recommendations_sql.TOP_TEN_PER_PLAN_SQL,
    recommendations.top_ten_per_route: recommendations_sql.TOP_TEN_PER_ROUTE_SQL,
    stores.best_offers_upsert: stores_sql.BEST_OFFERS_SQL,
    stores.current_offers_upsert: stores_sql.CURRENT_OFFERS_SQL,
    stores.merge_crawler_lakes: stores_sql.MERGED_LAKES_SQL,
    worklist.plan_flight_dates: worklist_sql.FLIGHT_DATES_SQL,
    worklist.plan_pending_searches: worklist_sql.PENDING_SEARCHES_SQL,
    worklist.plan_routes: worklist_sql.ROUTES_SQL,
    worklist.plan_validation: worklist_sql.VALIDATION_SQL,
    stream_best_offers: LIVE_BEST_OFFERS_SQL,
    stream_crawl_sessions: SESSIONS_SQL,
    stream_daily_route_lows: DAILY_ROUTE_LOWS_SQL,
    stream_item_enrichment: ENRICHED_ITEMS_SQL,
    stream_new_low_alerts: NEW_LOW_ALERTS_SQL,
    stream_top_ten: LIVE_LEADERBOARD_SQL,
}


@pytest.mark.parametrize("query", REFERENCE_SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(spark, data_dir, query, REFERENCE_SQL_BY_QUERY[query])
