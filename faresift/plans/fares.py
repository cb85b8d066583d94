"""Fare comparisons across flight types, across airlines and against route medians."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, struct, when

from faresift.functions import trips
from faresift.functions.text import strip, stripped_or_null
from faresift.functions.times import duration_minutes
from faresift.operators.joins import salted_join
from faresift.operators.running import exact_median, skyline
from faresift.plans.offers import get_priced_offers, read_offers
from faresift.schema import ROUTE_KEY, ROUTE_DATE_KEY
from faresift.settings import HUB
from faresift.workspace import materialize


def compare_hub_and_through_fares(offers: DataFrame, hub: str = HUB) -> DataFrame:
    """Compare the lowest fare to the hub with the lowest fare through it, per origin and date.

    ``extra_cost`` is negative when the through fare is cheaper than the fare to the hub.
    """
    arrival_city = col("arrival_city")
    is_to_hub = strip(arrival_city) == hub
    is_via_hub = (
        trips.type_priority(col("transit_city"), arrival_city, hub) == trips.VIA_HUB
    )
    offer_struct = struct("fare", "offer_id", "arrival_city")
    return (
        get_priced_offers(offers, ROUTE_DATE_KEY)
        .filter(is_to_hub | is_via_hub)
        .withColumn("to_hub", is_to_hub)
        .groupBy("departure_city", "flight_date")
        .agg(
            F.min(when(col("to_hub"), offer_struct)).alias("hub"),
            F.min(when(~col("to_hub"), offer_struct)).alias("through"),
        )
        .select(
            "departure_city",
            "flight_date",
            col("hub.fare").alias("hub_fare"),
            col("hub.offer_id").alias("hub_offer_id"),
            col("through.fare").alias("through_fare"),
            col("through.offer_id").alias("through_offer_id"),
            col("through.arrival_city").alias("through_city"),
            (col("through.fare") - col("hub.fare")).alias("extra_cost"),
        )
    )


def compute_direct_premiums(offers: DataFrame, hub: str = HUB) -> DataFrame:
    """Compute each route's lowest fare by flight type and mean premium of direct over via-hub."""
    priority_by_column = {
        "direct_low": trips.DIRECT,
        "hub_low": trips.VIA_HUB,
        "other_low": trips.VIA_OTHER,
    }
    priority = trips.type_priority(col("transit_city"), col("arrival_city"), hub)
    premium = col("direct_low") - col("hub_low")
    return (
        get_priced_offers(offers, ROUTE_DATE_KEY)
        .withColumn("priority", priority)
        .groupBy(*ROUTE_DATE_KEY)
        .agg(
            *(
                F.min(when(col("priority") == type_priority, col("fare"))).alias(name)
                for name, type_priority in priority_by_column.items()
            )
        )
        .groupBy(*ROUTE_KEY)
        .agg(
            *(F.min(name).alias(name) for name in priority_by_column),
            count(premium).alias("n_dates"),
            avg(premium).alias("mean_premium"),
        )
    )


def find_pareto_optimal_offers(offers: DataFrame) -> DataFrame:
    """Return the Pareto-optimal (fare, duration) pairs for each route and date."""
    points = (
        get_priced_offers(offers, [*ROUTE_DATE_KEY, "duration"])
        .groupBy(
            *ROUTE_DATE_KEY, "fare", duration_minutes(col("duration")).alias("minutes")
        )
        .agg(F.min("offer_id").alias("offer_id"), count("*").alias("n_offers"))
    )
    return skyline(points, ROUTE_DATE_KEY, "fare", "minutes")


def compute_airline_shares(offers: DataFrame) -> DataFrame:
    """Compute how often each airline appears and has the lowest fare in each route's searches."""
    search_key = [*ROUTE_KEY, "source_file"]
    airline_min_fares = (
        get_priced_offers(offers, [*ROUTE_KEY, "source_file"])
        .groupBy(*search_key, stripped_or_null(col("airline_name")).alias("airline"))
        .agg(F.min("fare").alias("fare"))
    )
    search_min_fares = airline_min_fares.groupBy(*search_key).agg(
        F.min("fare").alias("winning_fare")
    )
    route_search_counts = search_min_fares.groupBy(*ROUTE_KEY).agg(
        count("winning_fare").alias("n_route_searches")
    )
    airline_stats = (
        salted_join(
            airline_min_fares, search_min_fares, search_key, "airline", census=offers
        )
        .groupBy(*ROUTE_KEY, "airline")
        .agg(
            count("*").alias("n_searches"),
            count_if(col("fare") == col("winning_fare")).alias("n_wins"),
            F.min("fare").alias("low_fare"),
        )
    )
    return airline_stats.join(route_search_counts, ROUTE_KEY).select(
        *ROUTE_KEY,
        "airline",
        "n_searches",
        "n_wins",
        (col("n_wins") / col("n_route_searches")).alias("win_share"),
        "low_fare",
    )


def find_fare_outliers(
    offers: DataFrame, factor: float = 3, min_offers: int = 20
) -> DataFrame:
    """Find offers priced more than `factor` times above or below their route's exact median.

    Routes with fewer than `min_offers` offers have no reliable baseline and are excluded.
    """
    fares = get_priced_offers(offers, ROUTE_KEY).select("offer_id", *ROUTE_KEY, "fare")
    medians = exact_median(fares, ROUTE_KEY, "fare").filter(col("n_rows") >= min_offers)
    medians = materialize(medians, "medians")
    fare, median = col("fare"), col("median")
    outlier_side = when(fare * factor < median, "low").when(
        fare > median * factor, "high"
    )
    return (
        salted_join(fares, medians, ROUTE_KEY, "offer_id", sized_by="n_rows")
        .filter(outlier_side.isNotNull())
        .select(
            *fares.columns,
            median.alias("median_fare"),
            (fare / median).alias("ratio"),
            outlier_side.alias("side"),
        )
    )


def hub_fare_vs_through_fare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the lowest fares to and through the hub for each origin and date."""
    return compare_hub_and_through_fares(read_offers(spark, data_dir))


def route_type_premium(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the direct-flight premium for each route."""
    return compute_direct_premiums(read_offers(spark, data_dir))


def price_duration_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pareto frontier of price and duration for each route and date."""
    return find_pareto_optimal_offers(read_offers(spark, data_dir))


def airline_route_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how often each airline has the lowest fare on each route."""
    return compute_airline_shares(read_offers(spark, data_dir))


def fare_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find fare outliers, which may be bargains or price parsing errors."""
    return find_fare_outliers(read_offers(spark, data_dir))
