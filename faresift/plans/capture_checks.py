"""Data quality checks for parsing errors and filter losses in the capture step, before ranking."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    left,
    length,
    lit,
    nullifzero,
    regexp_extract,
    sequence,
    struct,
    when,
    zeroifnull,
)

from faresift.functions import trips
from faresift.functions.prices import null_if_unread
from faresift.functions.text import WHITE_SPACE
from faresift.operators.selection import top_of_best_tier
from faresift.plans.cities import read_city_codes
from faresift.plans.items import (
    ITEM_KEY,
    item_is_flight,
    parse_item_price,
    read_items,
    read_searches,
)
from faresift.settings import HUB, OFFERS_PER_SEARCH

# Matches a Chinese city name or a city code.
_TRANSIT_CITY_PATTERN = f"[{WHITE_SPACE}]*([一-龥]+|[A-Za-z]+)"


def find_misparsed_transits(
    items: DataFrame, city_codes: DataFrame, hub: str = HUB
) -> DataFrame:
    """Return the stops, as ``written`` in transfer notes, whose city the capture step misparses.

    ``fault`` is ``unread`` if no city is parsed, so the trip is ranked as direct, and ``run_on``
    if the parsed value is a known city plus trailing text. A ``stopover`` is a landing without a
    plane change, which is misclassified as nonstop, or as a transfer if it is at the hub.
    ``likely_city`` is looked up in ``city_codes`` by code, falling back to the longest prefix match.
    """
    transfer_text = col("transfer_text")
    raw_city = col("written")
    captured_city = col("captured_city")
    has_plane_change = trips.has_plane_change(transfer_text)
    transfer_city, stopover_city = (
        regexp_extract(transfer_text, marker + _TRANSIT_CITY_PATTERN, 1)
        for marker in (trips.TRANSFER, trips.STOPOVER)
    )
    stops = (
        items.filter(item_is_flight())
        .select(
            *ITEM_KEY,
            when(has_plane_change, transfer_city)
            .otherwise(stopover_city)
            .alias("written"),
            has_plane_change.alias("is_change"),
            trips.transit_city(transfer_text, hub).alias("captured_city"),
        )
        .distinct()
        .groupBy(raw_city, captured_city, "is_change")
        .agg(count("*").alias("n_offers"))
        .filter(raw_city != "")
    )
    max_name_length = city_codes.agg(zeroifnull(F.max(length("city")))).scalar()
    prefix_lengths = sequence(
        lit(1), greatest(least(length(raw_city), "longest_name"), lit(1))
    )
    city_by_code = city_codes.groupBy(col("code").alias("written")).agg(
        F.min("city").alias("coded")
    )
    likely_city = col("likely_city")
    fault = (
        when(~col("is_change"), "stopover")
        .when(captured_city.isNull(), "unread")
        .when((captured_city == raw_city) & (likely_city != raw_city), "run_on")
    )
    return (
        stops.withColumn("longest_name", max_name_length)
        .withColumn("size", explode(prefix_lengths))
        .join(city_codes, left(raw_city, "size") == col("city"), "left")
        .groupBy(*stops.columns)
        .agg(F.max("city").alias("named"))
        .join(city_by_code, "written", "left")
        .withColumn("likely_city", coalesce("coded", "named"))
        .select(raw_city, captured_city, likely_city, fault.alias("fault"), "n_offers")
        .filter(col("fault").isNotNull())
    )


def count_filter_losses(
    searches: DataFrame,
    items: DataFrame,
    hub: str = HUB,
    max_offers: int = OFFERS_PER_SEARCH,
) -> DataFrame:
    """Count searches per route where the capture filter dropped the direct or cheapest flights.

    The capture step keeps the first trips through the hub, but ranking prefers direct and cheap
    ones. ``n_lost_direct`` counts searches that had a direct flight and retained none.
    ``n_lost_cheapest`` counts those that lost their lowest price, and ``mean_extra_cost`` is the
    average price increase among them. A flight is direct if its transfer note mentions no plane
    change, whether or not a city can be parsed.
    """
    transit_city = trips.transit_city(col("transfer_text"), hub)
    flights = (
        items.filter(item_is_flight())
        .select(
            *ITEM_KEY,
            (~trips.has_plane_change(col("transfer_text"))).alias("is_direct"),
            (~transit_city.eqNullSafe(hub)).alias("tier"),
            null_if_unread(parse_item_price()).alias("price"),
        )
        .distinct()
    )

    def summarize_by_search(offers: DataFrame, output_col: str) -> DataFrame:
        summary = struct(
            bool_or("is_direct").alias("has_direct"), F.min("price").alias("low")
        )
        return offers.groupBy("search_id").agg(summary.alias(output_col))

    retained_flights = top_of_best_tier(
        flights, ["search_id"], "tier", ["item_no"], max_offers
    )
    lost_cheapest = ~col("kept.low").eqNullSafe(col("seen.low"))
    return (
        searches.join(summarize_by_search(flights, "seen"), "search_id")
        .join(summarize_by_search(retained_flights, "kept"), "search_id")
        .groupBy("origin", "destination")
        .agg(
            count("*").alias("n_searches"),
            count_if(col("seen.has_direct") & ~col("kept.has_direct")).alias(
                "n_lost_direct"
            ),
            count_if(lost_cheapest).alias("n_lost_cheapest"),
            avg(nullifzero(col("kept.low") - col("seen.low"))).alias("mean_extra_cost"),
        )
    )


def misread_transit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report transit cities that the capture step misses or misparses, with their likely matches."""
    return find_misparsed_transits(
        read_items(spark, data_dir), read_city_codes(spark, data_dir)
    )


def capture_filter_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per route how often keeping five trips via the hub drops direct or cheapest flights."""
    return count_filter_losses(
        read_searches(spark, data_dir), read_items(spark, data_dir)
    )
