"""Parsing of raw search result items into typed offers, and per-search offer selection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    isnull,
    least,
    lit,
    sort_array,
    struct,
    transform,
    when,
)

from faresift.functions import prices, trips
from faresift.functions.text import (
    first_token,
    contains_word,
    other_tokens,
    stripped_or_null,
)
from faresift.operators.joins import salted_join
from faresift.operators.selection import top_of_best_tier
from faresift.plans.offers import read_offers
from faresift.schema import SEARCH_KEY
from faresift.settings import HUB, OFFERS_PER_SEARCH
from faresift.sources.stored import quarantine_rows
from faresift.sources.tables import read_table
from faresift.workspace import materialize, make_unique_path

ITEM_KEY = ["search_id", "item_no"]


def read_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``item_texts`` table."""
    return read_table(spark, data_dir, "item_texts")


def read_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``searches`` table."""
    return read_table(spark, data_dir, "searches")


def item_is_flight() -> Column:
    """Return whether an ``item_texts`` row is a flight rather than an ad."""
    return trips.is_flight(col("flight_no_text"), col("depart_time_text"))


def parse_item_price() -> Column:
    """Parse the displayed price of an ``item_texts`` row, defaulting to 0."""
    return prices.shown_price(col("price_text"))


def build_offer_columns(read_at: Column, hub: str = HUB) -> list[Column]:
    """Build the 17 offer columns, in order, from an ``item_texts`` row and its `SEARCH_KEY`."""
    flight_no_text = col("flight_no_text")
    arrive_time_text = col("arrive_time_text")
    columns = {
        "flight_no": first_token(flight_no_text),
        "airline_name": stripped_or_null(col("airline_text")),
        "aircraft_type": other_tokens(flight_no_text),
        "departure_city": col("origin"),
        "departure_airport": stripped_or_null(col("depart_airport_text")),
        "departure_terminal": stripped_or_null(col("depart_terminal_text")),
        "departure_time": stripped_or_null(col("depart_time_text")),
        "arrival_city": col("destination"),
        "arrival_airport": stripped_or_null(col("arrive_airport_text")),
        "arrival_terminal": stripped_or_null(col("arrive_terminal_text")),
        "arrival_time": first_token(arrive_time_text),
        "arrival_next_day": trips.lands_next_day(arrive_time_text),
        "duration": stripped_or_null(col("duration_text")),
        "price": parse_item_price(),
        "transit_city": trips.transit_city(col("transfer_text"), hub),
        "flight_date": col("flight_date"),
        "data_get_time": read_at,
    }
    return [column.alias(name) for name, column in columns.items()]


def validate_items(items: DataFrame, searches: DataFrame, hub: str = HUB) -> DataFrame:
    """Deduplicate and parse items into typed offers, with a rejection ``reason`` if invalid."""
    search_lookup = searches.select(
        "search_id", *SEARCH_KEY, lit(True).alias("is_known")
    )
    reason = when(~item_is_flight(), "not_a_flight").when(
        isnull("is_known"), "no_search"
    )
    deduplicated = items.dropDuplicates(ITEM_KEY)
    joined = salted_join(
        deduplicated, search_lookup, ["search_id"], "item_no", "left", census=items
    )
    return joined.select(
        *ITEM_KEY, *build_offer_columns(col("read_at"), hub), reason.alias("reason")
    )


def parse_items(
    items: DataFrame, searches: DataFrame, output_dir: str, hub: str = HUB
) -> DataFrame:
    """Return one typed offer per distinct flight item that belongs to a known search.

    Rejected items' keys and reasons are quarantined in the ``dropped_items`` table in `output_dir`.
    """
    validated = materialize(validate_items(items, searches, hub), "items")
    reason = col("reason")
    rejected = validated.filter(reason.isNotNull()).select(*ITEM_KEY, reason)
    quarantine_rows(rejected, f"{output_dir}/dropped_items")
    return validated.filter(reason.isNull()).drop("reason")


def filter_flights(items: Column) -> Column:
    """Filter a page's item array to flights, removing ads."""
    return F.filter(
        items,
        lambda item: trips.is_flight(item["flight_no_text"], item["depart_time_text"]),
    )


def filter_hub_trips(flights: Column, hub: str = HUB) -> Column:
    """Filter a page's flight array to connections via the hub."""
    return F.filter(flights, lambda item: contains_word(item["transfer_text"], hub))


def _sort_by_price(items: Column) -> Column:
    def add_sort_key(item: Column) -> Column:
        price = prices.shown_price(item["price_text"])
        return struct(
            price == prices.PRICE_NOT_READ, price, item["item_no"], item.alias("item")
        )

    return sort_array(transform(items, add_sort_key))["item"]


def kept_items(
    items: Column,
    hub: str = HUB,
    size: int = OFFERS_PER_SEARCH,
    cheapest_first: bool = False,
) -> Column:
    """Select the first `size` hub connections in a page's item array, falling back to all flights.

    Args:
        cheapest_first: sort by price before selecting, with missing prices last.
    """

    def select_flights(flights: Column) -> Column:
        hub_flights = filter_hub_trips(flights, hub)
        eligible = when(F.size(hub_flights) > 0, hub_flights).otherwise(flights)
        return F.slice(
            _sort_by_price(eligible) if cheapest_first else eligible, 1, size
        )

    # Passing the array through a lambda evaluates `items` once instead of once per use.
    return transform(array(filter_flights(items)), select_flights)[0]


def select_hub_preferred_offers(
    offers: DataFrame, hub: str = HUB, size: int = OFFERS_PER_SEARCH
) -> DataFrame:
    """Select the first `size` offers from the best ``tier`` of each source file.

    Tier 1 is an exact match of the transit city to the hub, tier 2 is a substring match, and
    tier 3 is everything else.
    """
    transit_city = col("transit_city")
    tier = when(transit_city == hub, 1).when(transit_city.contains(hub), 2).otherwise(3)
    detail_columns = ["flight_no", "transit_city", "price"]
    tiered = offers.select(
        "source_file", "offer_id", tier.alias("tier"), *detail_columns
    )
    offer_counts = offers.groupBy("source_file").agg(count("*").alias("n_in_search"))
    return (
        top_of_best_tier(tiered, ["source_file"], "tier", ["offer_id"], size)
        .join(offer_counts, "source_file")
        .select(
            "source_file", "place", "offer_id", "tier", "n_in_search", *detail_columns
        )
    )


def get_cheapest_per_search(
    items: DataFrame, hub: str = HUB, size: int = OFFERS_PER_SEARCH
) -> DataFrame:
    """Return the `size` cheapest hub connections per search, falling back to all flights.

    This matches the result page's own hub filter and price sort. Missing prices sort last.
    """
    flights = (
        items.filter(item_is_flight())
        .select(
            *ITEM_KEY,
            contains_word(col("transfer_text"), hub).alias("via_hub"),
            parse_item_price().alias("price"),
        )
        .distinct()
        .withColumn("tier", ~col("via_hub"))
    )
    sort_columns = [col("price") == prices.PRICE_NOT_READ, "price", "item_no"]
    cheapest = top_of_best_tier(flights, ["search_id"], "tier", sort_columns, size)
    return cheapest.select("search_id", "place", "item_no", "via_hub", "price")


def compute_run_counts(
    searches: DataFrame, items: DataFrame, hub: str = HUB, size: int = OFFERS_PER_SEARCH
) -> DataFrame:
    """Count searches, items, offers, hub offers, empty searches, fallbacks and kept offers per plan."""
    is_offer = item_is_flight()
    is_via_hub = is_offer & contains_word(col("transfer_text"), hub)
    counts_per_search = (
        items.select(*ITEM_KEY, is_offer.alias("is_offer"), is_via_hub.alias("via_hub"))
        .distinct()
        .groupBy("search_id")
        .agg(
            count("*").alias("n_items"),
            count_if("is_offer").alias("n_offers"),
            count_if("via_hub").alias("n_hub_offers"),
        )
    )
    n_offers = col("n_offers")
    n_hub_offers = col("n_hub_offers")
    n_eligible = when(n_hub_offers > 0, n_hub_offers).otherwise(n_offers)
    return (
        searches.join(counts_per_search, "search_id", "left")
        .fillna(0, ["n_items", "n_offers", "n_hub_offers"])
        .groupBy("plan_id")
        .agg(
            count("*").alias("n_searches"),
            F.sum("n_items").alias("n_items"),
            F.sum(n_offers).alias("n_offers"),
            F.sum(n_hub_offers).alias("n_hub_offers"),
            count_if(n_offers == 0).alias("n_empty"),
            count_if((n_offers > 0) & (n_hub_offers == 0)).alias("n_fallback"),
            F.sum(least(n_eligible, lit(size))).alias("n_kept"),
        )
    )


def items_to_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw items into typed offers and quarantine rejected items with their reason."""
    items = read_items(spark, data_dir)
    searches = read_searches(spark, data_dir)
    return parse_items(items, searches, make_unique_path(spark, "parsed"))


def hub_cascade_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select up to five offers per search: exact hub matches, else substring matches, else any."""
    return select_hub_preferred_offers(read_offers(spark, data_dir))


def cheapest_five_per_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five cheapest offers per search, restricted to hub connections if any exist."""
    return get_cheapest_per_search(read_items(spark, data_dir))


def capture_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary counts for each capture run."""
    return compute_run_counts(
        read_searches(spark, data_dir), read_items(spark, data_dir)
    )
