"""Graph analysis of scraped routes: connected components, cheapest paths and earliest arrivals.

Offers are aggregated to one row per route and week, or per scheduled leg, before any traversal.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    desc,
    explode,
    floor,
    lead,
    lit,
    nvl,
)

from faresift.functions.times import MINUTES_PER_DAY, from_epoch_minute, week_start
from faresift.operators.graphs import best_labels, connected_components
from faresift.operators.joins import salted_join
from faresift.plans.cities import get_city_code, read_city_codes, with_route_codes
from faresift.plans.itineraries import (
    CITY_PAIR_KEY,
    MIN_LAYOVER_MINUTES,
    get_nonstop_legs,
)
from faresift.plans.offers import get_priced_offers, read_offers, filter_not_null
from faresift.schema import ROUTE_KEY, ROUTE_DATE_KEY
from faresift.settings import HUB
from faresift.workspace import materialize

_CITY_WEEK_KEY = ["week_start", "city_code"]


def find_cheapest_paths_to_hub(
    offers: DataFrame, city_codes: DataFrame, hub: str = HUB
) -> DataFrame:
    """Find the cheapest path of separate tickets to the hub, and its next hop, per week and city."""
    hub_code = get_city_code(hub, city_codes)
    min_fares = (
        get_priced_offers(offers, ROUTE_DATE_KEY)
        .groupBy(week_start(col("flight_date")).alias("week_start"), *ROUTE_KEY)
        .agg(F.min("fare").alias("fare"))
    )
    edges = materialize(
        with_route_codes(min_fares, city_codes)
        .filter(col("from_code") != hub_code)
        .withColumnsRenamed({"from_code": "city_code", "to_code": "next_code"})
        .groupBy(*_CITY_WEEK_KEY, "next_code")
        .agg(F.min("fare").alias("fare")),
        "tickets",
    )

    def prepend_edge(paths: DataFrame) -> DataFrame:
        suffixes = paths.drop("next_code").withColumnRenamed("city_code", "next_code")
        return edges.join(suffixes, ["week_start", "next_code"]).select(
            *_CITY_WEEK_KEY,
            (col("fare") + col("total_fare")).alias("total_fare"),
            (col("n_tickets") + 1).alias("n_tickets"),
            "next_code",
        )

    initial_paths = edges.filter(col("next_code") == hub_code).select(
        *_CITY_WEEK_KEY,
        col("fare").alias("total_fare"),
        lit(1).alias("n_tickets"),
        "next_code",
    )
    order_by = ["total_fare", "n_tickets", "next_code"]
    return best_labels(initial_paths, prepend_edge, _CITY_WEEK_KEY, order_by)


def _to_epoch_day(minute: Column) -> Column:
    return floor(minute / MINUTES_PER_DAY)


def _prune_dominated_legs(legs: DataFrame, min_layover: int) -> DataFrame:
    """Drop legs for which a later departure between the same cities arrives at least as early.

    Each remaining leg is optimal for passengers ready to depart in (``missed``, ``leaves``]. It is
    exploded to one row per ``ready_day`` in that interval on which some arrival's minimum layover
    ends.
    """
    all_ready_days = legs.agg(
        collect_set(_to_epoch_day(col("lands") + min_layover))
    ).scalar()
    first_day = _to_epoch_day(col("missed") + 1)
    last_day = _to_epoch_day(col("leaves"))
    ready_days = F.filter(
        "calendar", lambda day: day.between(coalesce(first_day, day), last_day)
    )
    pair_window = Window.partitionBy(*CITY_PAIR_KEY)
    later_legs_window = pair_window.orderBy(desc("leaves")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        legs.withColumn(
            "overtaken", F.min("lands").over(later_legs_window) <= col("lands")
        )
        .filter(~nvl("overtaken", lit(False)))
        .withColumn("missed", lead("leaves").over(pair_window.orderBy(desc("leaves"))))
        .withColumn("calendar", all_ready_days)
        .select(
            *CITY_PAIR_KEY,
            "missed",
            "leaves",
            "lands",
            explode(ready_days).alias("ready_day"),
        )
    )


def find_earliest_arrivals(
    offers: DataFrame,
    city_codes: DataFrame,
    hub: str = HUB,
    min_layover: int = MIN_LAYOVER_MINUTES,
) -> DataFrame:
    """Find the earliest arrival in each city per hub departure date, using nonstop legs.

    An itinerary may revisit the hub to catch a flight that is not offered on its start date.
    """
    hub_code = get_city_code(hub, city_codes)
    timetable = (
        get_nonstop_legs(offers)
        .filter(col("lands") > col("leaves"))
        .groupBy(*ROUTE_DATE_KEY, "leaves")
        .agg(F.min("lands").alias("lands"))
    )
    legs = materialize(
        with_route_codes(timetable, city_codes)
        .groupBy(*CITY_PAIR_KEY, "flight_date", "leaves")
        .agg(F.min("lands").alias("lands")),
        "legs",
    )
    connections = materialize(_prune_dominated_legs(legs, min_layover), "connections")
    arrival_columns = [col("to_code").alias("city_code"), col("lands").alias("arrival")]

    def append_leg(arrivals: DataFrame) -> DataFrame:
        """Extend each arrival by one leg to each neighbour, joining on city and ready day."""
        ready_time = col("arrival") + min_layover
        previous_departure = col("missed")
        is_best = (ready_time <= col("leaves")) & (
            previous_departure.isNull() | (ready_time > previous_departure)
        )
        keys_match = (col("city_code") == col("from_code")) & (
            _to_epoch_day(ready_time) == col("ready_day")
        )
        return arrivals.join(connections, keys_match & is_best).select(
            "start_date", *arrival_columns
        )

    first_legs = legs.filter(col("from_code") == hub_code).select(
        col("flight_date").alias("start_date"), *arrival_columns
    )
    node_key = ["start_date", "city_code"]
    earliest_arrivals = best_labels(first_legs, append_leg, node_key, ["arrival"])
    return earliest_arrivals.filter(col("city_code") != hub_code).select(
        *node_key, from_epoch_minute(col("arrival")).alias("arrives_at")
    )


def find_city_components(
    offers: DataFrame, city_codes: DataFrame, hub: str = HUB
) -> DataFrame:
    """Find each city's connected component per week and flag whether it contains the hub."""
    routes = (
        filter_not_null(offers, ROUTE_DATE_KEY)
        .select(week_start(col("flight_date")).alias("week_start"), *ROUTE_KEY)
        .distinct()
    )
    edges = with_route_codes(routes, city_codes).select(
        "week_start", col("from_code").alias("node"), col("to_code").alias("other")
    )
    members = connected_components(edges, ["week_start"]).withColumnsRenamed(
        {"node": "city_code", "leader": "group_code"}
    )
    component_key = ["week_start", "group_code"]
    component_stats = members.groupBy(*component_key).agg(
        count("*").alias("group_size"),
        bool_or(col("city_code") == get_city_code(hub, city_codes)).alias("has_hub"),
    )
    enriched = salted_join(members, component_stats, component_key, "city_code")
    return enriched.select(*_CITY_WEEK_KEY, "group_code", "group_size", "has_hub")


def cheapest_chains_to_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest total fare to the hub per city and week, using any number of tickets."""
    return find_cheapest_paths_to_hub(
        read_offers(spark, data_dir), read_city_codes(spark, data_dir)
    )


def earliest_arrival_from_hub(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest arrival from the hub for each city and start date."""
    return find_earliest_arrivals(
        read_offers(spark, data_dir), read_city_codes(spark, data_dir)
    )


def route_network_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return weekly connected components, showing which cities are disconnected from the hub."""
    return find_city_components(
        read_offers(spark, data_dir), read_city_codes(spark, data_dir)
    )
