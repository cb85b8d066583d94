"""Two-ticket itineraries: self-transfers through the hub and round trips."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    floor,
    lag,
    lead,
    lit,
    pmod,
    sequence,
    stack,
    struct,
    unix_date,
    when,
)

from faresift.functions.times import MINUTES_PER_DAY, epoch_minute, minute_of_day
from faresift.operators.execution import with_columns_once
from faresift.operators.selection import first_row_per_key
from faresift.plans.cities import get_city_code, read_city_codes, with_route_codes
from faresift.plans.offers import get_priced_offers, read_offers, filter_not_null
from faresift.schema import ROUTE_DATE_KEY
from faresift.session import get_target_parallelism
from faresift.settings import HUB
from faresift.workspace import materialize

# Allowed layover between separately ticketed flights.
MIN_LAYOVER_MINUTES = 120
MAX_LAYOVER_MINUTES = MINUTES_PER_DAY

CITY_PAIR_KEY = ["from_code", "to_code"]

# Time slot width for the range join between arrivals and onward flights.
_TIME_BUCKET_MINUTES = 15

# Target arrivals per origin hash bucket in the busiest time slot. Determines the bucket count.
LANDINGS_PER_BUCKET = 32


def get_nonstop_legs(offers: DataFrame) -> DataFrame:
    """Return nonstop offers with ``leaves`` and ``lands`` in minutes since the Unix epoch."""
    flight_date = col("flight_date")
    overnight_offset = when(col("arrival_next_day"), MINUTES_PER_DAY).otherwise(0)
    legs = with_columns_once(
        filter_not_null(offers, ROUTE_DATE_KEY).filter(col("transit_city").isNull()),
        leaves=epoch_minute(flight_date, minute_of_day(col("departure_time"))),
        lands=epoch_minute(
            flight_date, minute_of_day(col("arrival_time")) + overnight_offset
        ),
    )
    return filter_not_null(legs, ["leaves", "lands"])


def _build_onward_leg_intervals(
    onward: DataFrame, min_layover: int, max_layover: int
) -> DataFrame:
    """Build hub arrival intervals (``since``, ``until``) with the best ``leg`` per destination.

    The best onward leg changes only when a leg enters or leaves the layover window, so only those
    boundaries are evaluated. Each destination has at most a few rows per minute.
    """
    departure = col("leaves")
    legs = onward.select(
        "to_code",
        departure.alias("since"),
        struct("fare", departure, "offer_id").alias("leg"),
    )
    boundaries = onward.select(
        "to_code",
        explode(array(departure - max_layover, departure - min_layover + 1)).alias(
            "since"
        ),
    )
    window = Window.partitionBy("to_code").orderBy("since")
    return (
        legs.unionByName(boundaries, allowMissingColumns=True)
        .groupBy("to_code", "since")
        .agg(F.min("leg").alias("leg"))
        .withColumn(
            "leg", F.min("leg").over(window.rangeBetween(min_layover, max_layover))
        )
        .withColumn("is_change", ~col("leg").eqNullSafe(lag("leg").over(window)))
        .filter("is_change")
        .withColumn("until", lead("since").over(window) - 1)
        .filter(col("leg").isNotNull())
    )


def find_self_transfers(
    offers: DataFrame,
    city_codes: DataFrame,
    hub: str = HUB,
    min_layover: int = MIN_LAYOVER_MINUTES,
    max_layover: int = MAX_LAYOVER_MINUTES,
) -> DataFrame:
    """Find the cheapest pair of nonstop tickets connecting at the hub per city pair and date.

    To avoid a cross join of legs, each distinct arrival matches only the best onward leg per
    destination for its arrival time. The join key is the time slot plus a hash bucket of the
    origin. Onward legs are replicated to every bucket, spreading skewed slots across tasks.
    """
    hub_code = get_city_code(hub, city_codes)
    schedule_key = [*ROUTE_DATE_KEY, "leaves", "lands"]
    fares = get_nonstop_legs(get_priced_offers(offers, ROUTE_DATE_KEY)).select(
        *schedule_key, "fare", "offer_id"
    )
    coded_legs = with_route_codes(
        first_row_per_key(fares, schedule_key, ["fare", "offer_id"]), city_codes
    )
    from_hub = col("from_code") == hub_code
    to_hub = col("to_code") == hub_code
    legs = materialize(coded_legs.filter(from_hub != to_hub), "legs")

    arrival_key = ["from_code", "flight_date", "lands"]
    inbound = first_row_per_key(
        legs.filter(to_hub).select(*arrival_key, "fare", "offer_id"),
        arrival_key,
        ["fare", "offer_id"],
    )
    arrival = col("lands")
    since = col("since")
    until = col("until")
    inbound = inbound.withColumn("slot", floor(arrival / _TIME_BUCKET_MINUTES))
    max_slot_size = inbound.groupBy("slot").count().agg(F.max("count")).first()[0] or 1
    n_buckets = -(-max_slot_size // LANDINGS_PER_BUCKET)
    inbound = inbound.withColumn("bucket", pmod(F.hash("from_code"), lit(n_buckets)))
    onward_intervals = (
        _build_onward_leg_intervals(legs.filter(from_hub), min_layover, max_layover)
        .withColumn(
            "slot",
            explode(
                sequence(
                    floor(since / _TIME_BUCKET_MINUTES),
                    floor(until / _TIME_BUCKET_MINUTES),
                )
            ),
        )
        .withColumn("bucket", explode(sequence(lit(0), lit(n_buckets - 1))))
    )
    trip_key = [*CITY_PAIR_KEY, "flight_date"]
    join_key = ["slot", "bucket"]
    # The join output is far larger than either input, so partitions must not be coalesced by input size.
    n_partitions = get_target_parallelism(offers.sparkSession)
    connections = (
        inbound.repartition(n_partitions, *join_key)
        .join(onward_intervals.repartition(n_partitions, *join_key), join_key)
        .filter(arrival.between(since, until) & (col("from_code") != col("to_code")))
        .select(
            *trip_key,
            col("offer_id").alias("first_offer_id"),
            col("leg.offer_id").alias("second_offer_id"),
            (col("fare") + col("leg.fare")).alias("total_fare"),
            (col("leg.leaves") - arrival).cast("int").alias("wait_minutes"),
        )
    )
    order_by = ["total_fare", "wait_minutes", "first_offer_id", "second_offer_id"]
    return first_row_per_key(connections, trip_key, order_by)


def find_return_trips(
    offers: DataFrame, city_codes: DataFrame, min_stay: int = 2, max_stay: int = 14
) -> DataFrame:
    """Find the cheapest return `min_stay` to `max_stay` days later per city pair and outbound date.

    Each date's lowest fare is stacked as an outbound fare for its city pair and a return fare for
    the reverse pair. A range window over flight dates then replaces the outbound-return self-join.
    """
    min_fares = (
        get_priced_offers(offers, ROUTE_DATE_KEY)
        .groupBy(*ROUTE_DATE_KEY)
        .agg(F.min("fare").alias("fare"))
    )
    from_code = col("from_code")
    to_code = col("to_code")
    is_outbound = col("is_out")
    both_directions = stack(
        lit(2), from_code, to_code, lit(True), to_code, from_code, lit(False)
    )
    fare_calendar = (
        with_route_codes(min_fares, city_codes)
        .filter(from_code != to_code)
        .select("flight_date", "fare", both_directions.alias(*CITY_PAIR_KEY, "is_out"))
        .groupBy(*CITY_PAIR_KEY, "flight_date")
        .agg(
            F.min(when(is_outbound, col("fare"))).alias("out_fare"),
            F.min(when(~is_outbound, col("fare"))).alias("back_fare"),
        )
    )
    stay_window = (
        Window.partitionBy(*CITY_PAIR_KEY)
        .orderBy(unix_date("flight_date"))
        .rangeBetween(min_stay, max_stay)
    )
    return_leg = when(col("back_fare").isNotNull(), struct("back_fare", "flight_date"))
    return (
        fare_calendar.withColumns(
            {
                "back": F.min(return_leg).over(stay_window),
                "n_return_dates": count("back_fare").over(stay_window),
            }
        )
        .filter(col("out_fare").isNotNull() & col("back").isNotNull())
        .select(
            *CITY_PAIR_KEY,
            col("flight_date").alias("out_date"),
            col("back.flight_date").alias("back_date"),
            "out_fare",
            "back.back_fare",
            (col("out_fare") + col("back.back_fare")).alias("total_fare"),
            "n_return_dates",
        )
    )


def hub_self_transfer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest two-ticket trip through the hub for each city pair and date."""
    return find_self_transfers(
        read_offers(spark, data_dir), read_city_codes(spark, data_dir)
    )


def cheapest_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cheapest round trip for each city pair and outbound date."""
    return find_return_trips(
        read_offers(spark, data_dir), read_city_codes(spark, data_dir)
    )
