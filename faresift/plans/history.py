"""Fare trends across flight dates, between snapshots and by booking lead time.

Window functions run over daily aggregates such as `daily_lows`, with one row per calendar day.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    col,
    collect_list,
    count,
    count_if,
    date_sub,
    datediff,
    floor,
    lag,
    last,
    lead,
    max_by,
    median,
    nvl,
    posexplode,
    row_number,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from faresift.functions.prices import null_if_unread
from faresift.operators.joins import salted_join
from faresift.plans.items import (
    item_is_flight,
    parse_item_price,
    read_items,
    read_searches,
)
from faresift.plans.offers import daily_lows, get_dated_fares, read_offers
from faresift.schema import ROUTE_KEY, ROUTE_DATE_KEY, SEARCH_KEY
from faresift.sources.stored import publish
from faresift.workspace import make_unique_path

_SNAPSHOT_KEY = [*ROUTE_DATE_KEY, "fetch_day"]


def build_low_fare_calendar(offers: DataFrame, flex_days: int = 3) -> DataFrame:
    """Build a low-fare calendar for each route with no missing dates.

    Each date has its latest daily low and the lowest such fare within `flex_days` days.
    """
    flight_date = col("flight_date")
    date_window = Window.partitionBy(*ROUTE_KEY).orderBy(unix_date(flight_date))
    range_end = nvl(date_sub(lead(flight_date).over(date_window), 1), flight_date)
    calendar = (
        daily_lows(offers)
        .groupBy(*ROUTE_DATE_KEY)
        .agg(
            F.max("fetch_day").alias("latest_day"),
            max_by("low_fare", "fetch_day").alias("low"),
        )
        .withColumn("until_next", range_end)
        .select(
            "*",
            posexplode(sequence(flight_date, "until_next")).alias("days_after", "day"),
        )
        .select(
            *ROUTE_KEY,
            col("day").alias("flight_date"),
            when(col("days_after") == 0, col("latest_day")).alias("fetch_day"),
            when(col("days_after") == 0, col("low")).alias("low_fare"),
        )
    )

    def build_sort_key(candidate: Column) -> Column:
        fare = candidate["low_fare"]
        candidate_date = candidate["flight_date"]
        days_apart = F.abs(datediff(candidate_date, flight_date))
        return struct(fare.alias("fare"), days_apart, candidate_date.alias("day"))

    dated_fare = when(col("low_fare").isNotNull(), struct("low_fare", flight_date))
    nearby_fares = collect_list(dated_fare).over(
        date_window.rangeBetween(-flex_days, flex_days)
    )
    return (
        calendar.withColumn("nearby", nearby_fares)
        .withColumn("flex", array_min(transform("nearby", build_sort_key)))
        .select(
            *calendar.columns,
            col("flex.fare").alias("flex_fare"),
            col("flex.day").alias("flex_date"),
        )
    )


def build_price_history(offers: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of the lowest fare for each route and date.

    Only days on which the fare changed are kept; period lengths are derived from their row numbers.
    """
    series_window = Window.partitionBy(*ROUTE_DATE_KEY)
    ordered_window = series_window.orderBy("fetch_day")
    fare_change = col("fare_change")
    day_no = col("day_no")
    next_period_start = nvl(lead(day_no).over(ordered_window), col("n_days") + 1)
    return (
        daily_lows(offers)
        .withColumns(
            {
                "fare_change": col("low_fare") - lag("low_fare").over(ordered_window),
                "day_no": row_number().over(ordered_window),
                "n_days": count("*").over(series_window),
            }
        )
        .filter(fare_change.isNull() | (fare_change != 0))
        .select(
            *ROUTE_DATE_KEY,
            col("fetch_day").alias("valid_from"),
            lead("fetch_day").over(ordered_window).alias("valid_to"),
            "low_fare",
            fare_change,
            (next_period_start - day_no).alias("n_fetch_days"),
        )
    )


def detect_snapshot_changes(offers: DataFrame) -> DataFrame:
    """Count flights added, removed or repriced between consecutive snapshots of a route and date.

    Avoids a self-join by using a window over each flight's history. Added and removed counts
    are the two snapshot sizes minus the number of flights present in both.
    """
    flight_key = [*ROUTE_DATE_KEY, "flight_no", "departure_time"]
    flight_window = Window.partitionBy(*flight_key).orderBy("fetch_day")
    fare = col("fare")
    last_fare = col("last_fare")
    change_conditions = {
        "n_cheaper": fare < last_fare,
        "n_dearer": fare > last_fare,
        "n_same": fare == last_fare,
    }
    counts_by_last_seen = (
        get_dated_fares(offers)
        .groupBy(*flight_key, "fetch_day")
        .agg(F.min(fare).alias("fare"))
        .withColumns(
            {
                "last_seen": lag("fetch_day").over(flight_window),
                "last_fare": lag(fare).over(flight_window),
            }
        )
        .groupBy(*_SNAPSHOT_KEY, "last_seen")
        .agg(
            count("*").alias("n_flights"),
            *(
                count_if(condition).alias(name)
                for name, condition in change_conditions.items()
            ),
        )
    )

    snapshot_window = Window.partitionBy(*ROUTE_DATE_KEY).orderBy(
        unix_date("fetch_day")
    )
    previous_day = F.max("fetch_day").over(
        snapshot_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    in_previous_snapshot = col("last_seen") == col("previous_day")
    n_shared = sum(map(col, change_conditions))
    return (
        counts_by_last_seen.withColumn("previous_day", previous_day)
        .groupBy(*_SNAPSHOT_KEY, "previous_day")
        .agg(
            F.sum("n_flights").alias("n_flights"),
            *(
                F.sum(when(in_previous_snapshot, col(name)).otherwise(0)).alias(name)
                for name in change_conditions
            ),
        )
        .select(
            *_SNAPSHOT_KEY,
            "previous_day",
            (col("n_flights") - n_shared).alias("n_new"),
            (lag("n_flights").over(snapshot_window) - n_shared).alias("n_gone"),
            *change_conditions,
        )
        .filter(col("previous_day").isNotNull())
    )


def aggregate_fares_by_lead_week(offers: DataFrame) -> DataFrame:
    """Aggregate daily lows by route and lead time in weeks.

    Markup is the ratio of a daily low to the minimum for that route and flight date.
    """
    min_fare = F.min("low_fare").over(Window.partitionBy(*ROUTE_DATE_KEY))
    lead_days = datediff("flight_date", "fetch_day")
    return (
        daily_lows(offers)
        .filter(lead_days >= 0)
        .withColumn("markup", col("low_fare") / min_fare)
        .groupBy(*ROUTE_KEY, floor(lead_days / 7).cast("int").alias("lead_week"))
        .agg(
            count("*").alias("n_lows"),
            avg("low_fare").alias("mean_low"),
            median("low_fare").alias("median_low"),
            avg("markup").alias("mean_markup"),
        )
    )


def compare_with_last_known_fares(
    searches: DataFrame, items: DataFrame, offers: DataFrame
) -> DataFrame:
    """Compare each search's lowest fare with the latest daily low in `offers` before that day.

    Search days and daily lows are unioned into one timeline per route and date, so the
    as-of lookup runs once per day instead of once per search.
    """
    join_key = [*SEARCH_KEY, "fetch_day"]
    dated_searches = searches.withColumn("fetch_day", col("fetched_at").cast("date"))
    low_fares = daily_lows(offers).withColumnsRenamed(
        dict(zip(ROUTE_DATE_KEY, SEARCH_KEY))
    )
    prior_days_window = (
        Window.partitionBy(*SEARCH_KEY)
        .orderBy(unix_date("fetch_day"))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    has_fare = col("low_fare").isNotNull()
    last_known_fares = (
        dated_searches.select(*join_key)
        .distinct()
        .unionByName(low_fares, allowMissingColumns=True)
        .withColumns(
            {
                "known_day": F.max(when(has_fare, col("fetch_day"))).over(
                    prior_days_window
                ),
                "known_fare": last("low_fare", ignorenulls=True).over(
                    prior_days_window
                ),
            }
        )
        .filter(~has_fare)
    )
    search_fares = (
        items.filter(item_is_flight())
        .groupBy("search_id")
        .agg(F.min(null_if_unread(parse_item_price())).alias("search_fare"))
    )
    return (
        salted_join(dated_searches, last_known_fares, join_key, "search_id")
        .join(search_fares, "search_id", "left")
        .select(
            "search_id",
            "search_fare",
            "known_day",
            "known_fare",
            (col("search_fare") - col("known_fare")).alias("fare_change"),
        )
    )


def fare_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a daily low-fare calendar per route, with the cheapest option within three days."""
    return build_low_fare_calendar(read_offers(spark, data_dir))


def fare_change_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the price history for each route and date."""
    return publish(
        build_price_history(read_offers(spark, data_dir)),
        make_unique_path(spark, "history"),
    )


def offer_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each snapshot of a route and date with the previous snapshot."""
    return detect_snapshot_changes(read_offers(spark, data_dir))


def booking_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each route's lowest fares by weeks until departure."""
    return aggregate_fares_by_lead_week(read_offers(spark, data_dir))


def search_fare_vs_last_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each search's lowest fare with the last known fare in the stored offers."""
    return compare_with_last_known_fares(
        read_searches(spark, data_dir),
        read_items(spark, data_dir),
        read_offers(spark, data_dir),
    )
