"""Data quality and profiling metrics for the ranking input."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    col,
    count,
    count_if,
    desc,
    isnotnull,
    posexplode,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from faresift.functions import trips
from faresift.functions.text import is_full_match
from faresift.functions.times import clock_hour, clock_minute
from faresift.operators.joins import salted_join
from faresift.operators.running import number_rows
from faresift.plans.offers import read_offers
from faresift.plans.ranking import with_rank_features
from faresift.schema import DEPARTURE_KEY, OFFER_COLUMNS, ROUTE_DATE_KEY
from faresift.settings import DEFAULT_PREFERENCES, Preferences
from faresift.workspace import materialize

# Columns that distinguish most offers. The choice affects performance, never the result.
_TELLING_COLUMNS = [
    *ROUTE_DATE_KEY,
    "departure_time",
    "flight_no",
    "price",
    "data_get_time",
]


def count_values(df: DataFrame, column: str, include_nulls: bool = True) -> DataFrame:
    """Return each value of `column` with its frequency rank (``place``), ``n_offers`` and ``share``."""
    if not include_nulls:
        df = df.filter(col(column).isNotNull())
    counts = df.groupBy(column).agg(count("*").alias("n_offers"))
    ranked = number_rows(counts, [desc("n_offers"), asc_nulls_last(column)], "place")
    total = ranked.agg(F.sum("n_offers")).scalar()
    return ranked.select(
        col("place").cast("int"),
        column,
        "n_offers",
        (col("n_offers") / total).alias("share"),
    )


def count_by_flight_type(
    offers: DataFrame, preferences: Preferences = DEFAULT_PREFERENCES
) -> DataFrame:
    """Count offers per flight type: total, in the preferred hours, kept as best, and removed.

    A departure's best offer always has the best flight type among its offers, so prices need no
    parsing. Its offers also share a departure time, and therefore the same ``in_window`` value.
    """
    priorities = (trips.DIRECT, trips.VIA_HUB, trips.VIA_OTHER)
    priority = col("type_priority")
    n_offers = col("n_offers")
    return (
        with_rank_features(offers, preferences)
        .groupBy(*DEPARTURE_KEY, "in_window")
        .agg(
            F.min(priority).alias("best_priority"),
            array(*(count_if(priority == level) for level in priorities)).alias(
                "counts"
            ),
        )
        .select("*", posexplode("counts").alias("type_priority", "n_offers"))
        .filter(n_offers > 0)
        .groupBy(trips.type_label(priority, preferences.hub).alias("flight_type"))
        .agg(
            F.sum(n_offers).alias("n_offers"),
            F.sum(when(col("in_window"), n_offers).otherwise(0)).alias("n_in_window"),
            count_if(priority == col("best_priority")).alias("n_kept"),
        )
        .withColumn("n_removed", n_offers - col("n_kept"))
    )


def _flag_duplicate_candidates(offers: DataFrame) -> DataFrame:
    """Add ``may_repeat``, true when another offer has the same hash of `_TELLING_COLUMNS`."""
    hashed = offers.withColumn("_hash", xxhash64(*_TELLING_COLUMNS))
    duplicate_hashes = materialize(
        hashed.groupBy("_hash").count().filter("count > 1"), "shared-hashes"
    )
    # With a shuffle hash join, each task buffers only its partition of the duplicate hashes.
    # A sort-merge join would buffer the offers too.
    joined = salted_join(
        hashed,
        duplicate_hashes,
        ["_hash"],
        spark_partition_id(),
        "left",
        sized_by="count",
        strategy="shuffle_hash",
    )
    return joined.select(*offers.columns, isnotnull("count").alias("may_repeat"))


def count_daily_quality_issues(offers: DataFrame) -> DataFrame:
    """Count offers per fetch day for each data quality issue that distorts the ranking.

    To count duplicates, only offers that share a hash are buffered and compared in full. The rest
    are aggregated directly into the daily counts. Eagerly scans the offers to find those hashes.
    """
    price = col("price")
    departure_time = col("departure_time")
    has_date_mismatch = col("flight_date").cast("string") != col("date_folder").substr(
        1, 10
    )
    issue_conditions = {
        "n_no_price": price.isNull(),
        "n_zero_price": is_full_match(price, "0+"),
        "n_text_price": ~is_full_match(price, "[0-9]+"),
        "n_no_time": col("hour").isNull(),
        "n_bad_time": (col("hour") > 23) | (clock_minute(departure_time) > 59),
        "n_no_city": col("departure_city").isNull() | col("arrival_city").isNull(),
        "n_date_mismatch": col("misfiled"),
    }
    dedup_key = when(col("may_repeat"), struct(*OFFER_COLUMNS)).alias("compared")
    n_duplicates = when(isnotnull("compared"), col("n_offers") - 1).otherwise(0)
    return (
        _flag_duplicate_candidates(
            offers.select(*OFFER_COLUMNS, has_date_mismatch.alias("misfiled"))
        )
        .withColumn("hour", clock_hour(departure_time))
        .groupBy(col("data_get_time").cast("date").alias("fetch_day"), dedup_key)
        .agg(
            count("*").alias("n_offers"),
            *(
                count_if(condition).alias(name)
                for name, condition in issue_conditions.items()
            ),
        )
        .groupBy("fetch_day")
        .agg(
            *(F.sum(name).alias(name) for name in ("n_offers", *issue_conditions)),
            F.sum(n_duplicates).alias("n_repeats"),
        )
    )


def transit_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the frequency of each raw ``transit_city`` value, including null."""
    return count_values(read_offers(spark, data_dir), "transit_city")


def analysis_run_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the analysis run's summary counts per flight type."""
    return count_by_flight_type(read_offers(spark, data_dir))


def offer_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing prices, unparseable times, date mismatches and duplicates per fetch day."""
    return count_daily_quality_issues(read_offers(spark, data_dir))
