"""Rank offers by flight type (direct, via the hub, other), then preferred hours, then price."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, forall, lit, nvl
from pyspark.sql.types import NumericType

from faresift.functions import prices, times, trips
from faresift.functions.text import to_ascii_digits, strip
from faresift.operators.running import number_rows
from faresift.operators.selection import first_row_per_key
from faresift.plans.cities import read_city_codes, with_city_codes
from faresift.plans.offers import read_offers
from faresift.schema import (
    DEPARTURE_KEY,
    REQUIRED_COLUMNS,
    ROUTE_FOLDER_KEY,
    require_columns,
)
from faresift.settings import DEFAULT_PREFERENCES, Preferences

RANK_COLUMNS = ["type_priority", "time_priority", "price_num"]
OFFER_RANK_COLUMNS = [*RANK_COLUMNS, "offer_id"]


def _parse_price_num(offers: DataFrame) -> Column:
    price = col("price")
    if isinstance(offers.schema["price"].dataType, NumericType):
        return coalesce(price.try_cast("bigint"), lit(prices.PRICE_MISSING))
    return prices.joined_digits(price)


def with_rank_features(
    offers: DataFrame,
    preferences: Preferences = DEFAULT_PREFERENCES,
    price_num: Column | None = None,
) -> DataFrame:
    """Add `RANK_COLUMNS`, ``flight_type``, ``depart_hhmm`` and ``in_window``.

    If the ``transit_city`` column is missing, all offers are treated as direct.

    Args:
        price_num: Optional pre-parsed price. By default, a numeric ``price`` is truncated to an
            integer and a string ``price`` is parsed by concatenating all its digits.
    """
    require_columns(offers, REQUIRED_COLUMNS)
    has_transit = "transit_city" in offers.columns
    transit_city = col("transit_city") if has_transit else lit(None).cast("string")
    priority = trips.type_priority(transit_city, col("arrival_city"), preferences.hub)
    hour = times.clock_hour(col("departure_time"))
    preferred_hours = list(range(preferences.from_hour, preferences.until_hour))
    if price_num is None:
        price_num = _parse_price_num(offers)
    if preferences.zero_is_missing:
        price_num = nvl(prices.null_if_unread(price_num), lit(prices.PRICE_MISSING))
    return offers.withColumns(
        {
            "type_priority": priority,
            "depart_hhmm": times.clock_text(col("departure_time")),
            "in_window": coalesce(hour.isin(preferred_hours), lit(False)),
            "price_num": price_num,
        }
    ).withColumns(
        {
            "flight_type": trips.type_label(col("type_priority"), preferences.hub),
            "time_priority": (~col("in_window")).cast("int"),
        }
    )


def select_ranking_columns(
    offers: DataFrame,
    preferences: Preferences = DEFAULT_PREFERENCES,
    *extra_columns: str
) -> DataFrame:
    """Project offers to `DEPARTURE_KEY`, `OFFER_RANK_COLUMNS`, ``flight_type`` and `extra_columns`."""
    features = with_rank_features(offers, preferences)
    return features.select(
        *DEPARTURE_KEY, *OFFER_RANK_COLUMNS, "flight_type", *extra_columns
    )


def get_best_per_departure(
    offers: DataFrame, preferences: Preferences = DEFAULT_PREFERENCES
) -> DataFrame:
    """Return the top-ranked offer and the offer count for each departure."""
    extra_columns = ["airline_name", "flight_no", "transit_city", "price"]
    features = select_ranking_columns(offers, preferences, *extra_columns)
    best_offers = first_row_per_key(
        features, DEPARTURE_KEY, OFFER_RANK_COLUMNS, n_offers=count("*")
    )
    return best_offers.select(
        *DEPARTURE_KEY,
        "offer_id",
        "flight_type",
        "price_num",
        *extra_columns,
        "n_offers"
    )


def get_best_per_normalized_departure(
    offers: DataFrame,
    city_codes: DataFrame,
    preferences: Preferences = DEFAULT_PREFERENCES,
) -> DataFrame:
    """Like `get_best_per_departure`, but normalize city names, times and backup folder names."""
    key = ["from_code", "to_code", "flight_day", "depart_hhmm"]
    best_per_raw_key = first_row_per_key(
        select_ranking_columns(offers, preferences),
        DEPARTURE_KEY,
        OFFER_RANK_COLUMNS,
        n_written=count("*"),
    )
    normalized = with_city_codes(
        best_per_raw_key,
        city_codes,
        from_code=strip(col("departure_city")),
        to_code=strip(col("arrival_city")),
    ).withColumns(
        {
            "flight_day": col("date_folder").substr(1, 10),
            "depart_hhmm": to_ascii_digits(times.clock_text(col("departure_time"))),
        }
    )
    valid_offers = normalized.filter(forall(array(*key), lambda part: part != "")).drop(
        *DEPARTURE_KEY
    )
    best_offers = first_row_per_key(
        valid_offers, key, OFFER_RANK_COLUMNS, n_offers=F.sum("n_written")
    )
    return best_offers.select(*key, "offer_id", "flight_type", "price_num", "n_offers")


def get_cheapest_by_route_and_folder(offers: DataFrame) -> DataFrame:
    """Return the cheapest offer per route and date folder, regardless of flight type and time."""
    extra_columns = [
        "offer_id",
        "price_num",
        "flight_no",
        "airline_name",
        "departure_time",
        "transit_city",
    ]
    cleaned = offers.withColumn("price_num", _parse_price_num(offers)).select(
        *ROUTE_FOLDER_KEY, *extra_columns
    )
    return first_row_per_key(
        cleaned, ROUTE_FOLDER_KEY, ["price_num", "offer_id"], n_offers=count("*")
    )


def rank_all_offers(
    offers: DataFrame, preferences: Preferences = DEFAULT_PREFERENCES
) -> DataFrame:
    """Assign each offer a global rank (``place``) in order of preference."""
    features = with_rank_features(offers, preferences).select(OFFER_RANK_COLUMNS)
    return number_rows(features, OFFER_RANK_COLUMNS, "place").select(
        "place",
        "offer_id",
        trips.type_label(col("type_priority"), preferences.hub).alias("flight_type"),
        (col("time_priority") == 0).alias("in_window"),
        "price_num",
    )


def offer_rank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight type, time and price features used to rank each offer."""
    return with_rank_features(read_offers(spark, data_dir)).select(
        "offer_id",
        "flight_type",
        "type_priority",
        "depart_hhmm",
        "in_window",
        "time_priority",
        "price_num",
    )


def offers_full_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the global ranking of all offers."""
    return rank_all_offers(read_offers(spark, data_dir))


def best_offer_per_departure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best offer for each route, date folder and departure time."""
    return get_best_per_departure(read_offers(spark, data_dir))


def best_offer_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best offer for each departure after normalizing city names and times."""
    return get_best_per_normalized_departure(
        read_offers(spark, data_dir), read_city_codes(spark, data_dir)
    )


def cheapest_per_route_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest offer for each route and date folder."""
    return get_cheapest_by_route_and_folder(read_offers(spark, data_dir))
