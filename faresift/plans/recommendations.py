"""Top-N flight recommendations: overall, per route, per plan and as of a given date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_set,
    explode,
    expr,
    nvl,
)

from faresift.functions import times, trips
from faresift.operators.joins import salted_join
from faresift.operators.selection import first_row_per_key, top_distinct, top_per_group
from faresift.plans.offers import get_priced_offers, read_offers, filter_not_null
from faresift.plans.ranking import (
    OFFER_RANK_COLUMNS,
    RANK_COLUMNS,
    select_ranking_columns,
    with_rank_features,
)
from faresift.plans.worklist import read_plans, with_distinct_routes
from faresift.schema import (
    DEPARTURE_KEY,
    REQUIRED_COLUMNS,
    ROUTE_KEY,
    ROUTE_DATE_KEY,
    ROUTE_FOLDER_KEY,
    require_columns,
)
from faresift.settings import DEFAULT_PREFERENCES, Preferences
from faresift.sources.export import EXPORT_COLUMNS, export_leaderboard
from faresift.workspace import materialize, make_unique_path


def _get_offer_key_columns(offers: DataFrame) -> list[str]:
    """Return the available columns that identify an offer, or an empty list if there are none."""
    if "offer_id" in offers.columns:
        return ["offer_id"]
    return [name for name in ("source_file", "row_no") if name in offers.columns]


def get_candidate_offers(
    offers: DataFrame,
    preferences: Preferences,
    strict: bool,
    price_num: Column | None = None,
) -> tuple[DataFrame, list[str]]:
    """Return the candidates for `recommend`, with ranking features, and their deduplication key."""
    require_columns(offers, [*REQUIRED_COLUMNS, "date_folder"])
    candidates = with_rank_features(offers, preferences, price_num)
    dedup_key = DEPARTURE_KEY
    if strict:
        is_eligible = (col("type_priority") == trips.VIA_HUB) & col("in_window")
        candidates = candidates.filter(is_eligible)
        dedup_key = ROUTE_FOLDER_KEY
    if preferences.text_key:
        return candidates.withColumn(
            "text_key", array_join(array(*dedup_key), "-", "nan")
        ), ["text_key"]
    return candidates, dedup_key


def recommend(
    offers: DataFrame,
    preferences: Preferences = DEFAULT_PREFERENCES,
    strict: bool = False,
    price_num: Column | None = None,
) -> DataFrame:
    """Return the top departures in any offer table, each with its best offer and rank (``place``).

    A departure is keyed by route, date folder and raw departure time; the date folder is returned
    as the flight date. Ties are broken by ``offer_id``, falling back to ``source_file`` and
    ``row_no``, then to the display columns.

    Args:
        strict: apply the preferences as hard filters. Only trips through the hub in the preferred
            hours qualify, one per route and date folder, and a short result is not padded.
        price_num: see `with_rank_features`.

    Raises:
        MissingColumnsError: if a city, date folder, departure time or price column is missing.
    """
    candidates, dedup_key = get_candidate_offers(offers, preferences, strict, price_num)
    candidates = candidates.withColumn("flight_date", col("date_folder"))
    display_cols = [name for name in EXPORT_COLUMNS if name in candidates.columns]
    id_cols = _get_offer_key_columns(offers)
    order_cols = [*RANK_COLUMNS, *(id_cols or display_cols)]
    projected = candidates.select(
        *dict.fromkeys([*dedup_key, *order_cols, *display_cols])
    )
    leaderboard = top_distinct(projected, dedup_key, order_cols, preferences.size)
    return leaderboard.select("place", *display_cols, "price_num", *id_cols)


def recommend_per_route(
    offers: DataFrame, preferences: Preferences = DEFAULT_PREFERENCES
) -> DataFrame:
    """Return the top departures for each route across all dates."""
    best_offers = first_row_per_key(
        select_ranking_columns(offers, preferences, "flight_no"),
        DEPARTURE_KEY,
        OFFER_RANK_COLUMNS,
    )
    return top_per_group(
        best_offers, ROUTE_KEY, OFFER_RANK_COLUMNS, preferences.size
    ).select(
        *ROUTE_KEY,
        "place",
        "offer_id",
        "date_folder",
        "departure_time",
        "flight_no",
        "flight_type",
        "price_num",
    )


def _get_top_departures_per_group(
    group_cols: list[str], offers: DataFrame, top_n: int
) -> DataFrame:
    best_offers = first_row_per_key(
        offers, list(dict.fromkeys([*group_cols, *DEPARTURE_KEY])), OFFER_RANK_COLUMNS
    )
    return top_per_group(best_offers, group_cols, OFFER_RANK_COLUMNS, top_n).drop(
        "place"
    )


def _get_requested_routes(plans: DataFrame) -> DataFrame:
    """Return each plan's distinct routes and date range; missing or invalid bounds are open-ended."""
    first_date = nvl(times.parse_date(col("begin_date")), expr("DATE '0001-01-01'"))
    last_date = nvl(times.parse_date(col("end_date")), expr("DATE '9999-12-31'"))
    return with_distinct_routes(plans).select(
        "plan_id",
        col("origin").alias("departure_city"),
        col("destination").alias("arrival_city"),
        first_date.alias("first_date"),
        last_date.alias("last_date"),
    )


def recommend_per_plan(
    plans: DataFrame, offers: DataFrame, preferences: Preferences = DEFAULT_PREFERENCES
) -> DataFrame:
    """Return the top departures for each plan's routes and date range.

    Plans are never joined to raw offers. A departure in a plan's top N must also be in the top N
    for its route and flight date, so offers are pruned to those first. Each distinct request (a
    route and date range) is then computed once for all plans that share it.
    """
    top_n = preferences.size
    request_key = [*ROUTE_KEY, "first_date", "last_date"]
    offer_features = select_ranking_columns(
        filter_not_null(offers, ROUTE_DATE_KEY), preferences, "flight_date"
    )
    candidates = materialize(
        _get_top_departures_per_group(ROUTE_DATE_KEY, offer_features, top_n),
        "candidates",
    )
    dates_by_route = candidates.groupBy(*ROUTE_KEY).agg(
        collect_set("flight_date").alias("calendar")
    )

    requests = _get_requested_routes(plans)
    first_date = col("first_date")
    last_date = col("last_date")
    dates_in_range = F.filter(
        "calendar", lambda flight_date: flight_date.between(first_date, last_date)
    )
    requested_dates = (
        requests.select(*request_key)
        .distinct()
        .join(dates_by_route, ROUTE_KEY)
        .select(*request_key, explode(dates_in_range).alias("flight_date"))
    )
    top_per_request = _get_top_departures_per_group(
        request_key, requested_dates.join(candidates, ROUTE_DATE_KEY), top_n
    )
    plan_candidates = salted_join(
        requests, top_per_request, request_key, spread_by="plan_id"
    )
    return top_per_group(
        plan_candidates, ["plan_id"], OFFER_RANK_COLUMNS, top_n
    ).select("plan_id", "place", "offer_id", *DEPARTURE_KEY, "flight_type", "price_num")


def recommend_bookable(
    offers: DataFrame, today: date, preferences: Preferences = DEFAULT_PREFERENCES
) -> DataFrame:
    """Return the top future departures with a valid fare in their latest snapshot as of `today`."""
    future_offers = (
        filter_not_null(offers, ROUTE_KEY)
        .withColumn("fetch_day", col("data_get_time").cast("date"))
        .filter((col("fetch_day") <= today) & (col("flight_date") > today))
    )
    snapshot_key = [*ROUTE_DATE_KEY, "fetch_day"]
    latest_snapshots = future_offers.groupBy(*ROUTE_DATE_KEY).agg(
        F.max("fetch_day").alias("fetch_day")
    )
    bookable_offers = salted_join(
        get_priced_offers(future_offers, []),
        latest_snapshots,
        snapshot_key,
        "offer_id",
        "left_semi",
        census=future_offers,
    )
    display_cols = [
        *ROUTE_DATE_KEY,
        "departure_time",
        "fetch_day",
        "flight_type",
        "fare",
    ]
    candidates = with_rank_features(bookable_offers, preferences, col("fare")).select(
        *OFFER_RANK_COLUMNS, *display_cols
    )
    leaderboard = top_distinct(
        candidates,
        [*ROUTE_DATE_KEY, "departure_time"],
        OFFER_RANK_COLUMNS,
        preferences.size,
    )
    return leaderboard.select("place", "offer_id", *display_cols)


def rank_offers_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departures in the offer table."""
    return recommend(read_offers(spark, data_dir))


def rank_priced_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departures, ranking zero (unparsed) prices as missing, not cheapest."""
    return recommend(read_offers(spark, data_dir), Preferences(zero_is_missing=True))


def strict_hub_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ten cheapest afternoon trips through the hub to CSV and return them."""
    leaderboard = recommend(read_offers(spark, data_dir), strict=True)
    export_leaderboard(leaderboard, make_unique_path(spark, "export"))
    return leaderboard


def top_ten_per_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departures for each route."""
    return recommend_per_route(read_offers(spark, data_dir))


def top_ten_per_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten departures for each crawl plan."""
    return recommend_per_plan(read_plans(spark, data_dir), read_offers(spark, data_dir))


def current_top_ten(
    spark: SparkSession, data_dir: str, today: date = date(2026, 3, 25)
) -> DataFrame:
    """Return the top ten departures that are bookable as of `today`."""
    return recommend_bookable(read_offers(spark, data_dir), today)
