"""Approximate aggregations using Spark's mergeable sketches, which run in bounded memory."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnull,
    left,
    length,
    lit,
    percentile_approx,
    split,
    substr,
    when,
    xxhash64,
    zeroifnull,
)

from faresift.functions.times import week_start
from faresift.operators.frequent import frequent_items
from faresift.plans.offers import get_priced_offers, read_offers, filter_not_null
from faresift.schema import DEPARTURE_KEY, ROUTE_KEY
from faresift.sources.stored import publish
from faresift.workspace import make_unique_path

FARE_QUANTILES = {"p10": 0.1, "p50": 0.5, "p90": 0.9}

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14


def estimate_fare_quantiles(offers: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate the p10, p50 and p90 fares for each route.

    Each estimate is an observed fare with a relative rank error of at most `rank_error`.
    """
    quantiles = percentile_approx(
        "fare", list(FARE_QUANTILES.values()), math.ceil(1 / rank_error)
    )
    return (
        get_priced_offers(offers, ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(count("*").alias("n_offers"), quantiles.alias("levels"))
        .withColumns(
            {name: col("levels")[index] for index, name in enumerate(FARE_QUANTILES)}
        )
        .drop("levels")
    )


def build_departure_sketches(offers: DataFrame) -> DataFrame:
    """Count offers and build a HyperLogLog ``sketch`` of departures per origin and fetch week."""
    # xxhash64 skips nulls, so add null flags to distinguish keys with nulls in different columns.
    departure_hash = xxhash64(*DEPARTURE_KEY, *map(isnull, DEPARTURE_KEY))
    return (
        filter_not_null(offers, ["departure_city", "data_get_time"])
        .groupBy("departure_city", week_start(col("data_get_time")).alias("week_start"))
        .agg(
            count("*").alias("n_offers"),
            hll_sketch_agg(departure_hash, _SKETCH_BITS).alias("sketch"),
        )
    )


def estimate_distinct_departures(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct departures at the ``week``, ``city`` and ``all`` levels.

    Sketches for the same week from multiple loads can be merged without double-counting departures.
    """
    level = when(grouping("week_start") == 0, "week").otherwise("city")
    measures = [
        zeroifnull(F.sum("n_offers")).alias("n_offers"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_departures"),
    ]
    group_columns = ["departure_city", "week_start"]
    subtotals = sketches.groupingSets(
        [group_columns, group_columns[:1]], *group_columns
    ).agg(level.alias("level"), *measures)
    grand_total = sketches.agg(lit("all").alias("level"), *measures)
    return subtotals.unionByName(grand_total, allowMissingColumns=True).select(
        "level", *group_columns, "n_offers", "n_departures"
    )


def find_frequent_routes(
    offers: DataFrame, min_share: float = 0.005, error: float = 0.001
) -> DataFrame:
    """Find routes with at least `min_share` of all offers using a frequent-items sketch.

    The count error is less than `error` times the total, and routes with a share below
    `min_share` minus `error` are never returned. Both guarantees hold regardless of row order.
    """
    if not 0 < error < min_share:
        raise ValueError("error must lie between 0 and min_share")
    # Use enough counters to bound the sketch error at half of `error`.
    n_counters = math.ceil(7 / error)
    n_candidates = math.ceil(1 / (min_share - error))
    encoded_route = concat_ws(":", length("departure_city"), concat(*ROUTE_KEY))
    parts = split("item", ":", 2)
    origin_length = parts[0].cast("int")
    cities = parts[1]
    return (
        frequent_items(
            filter_not_null(offers, ROUTE_KEY), encoded_route, n_candidates, n_counters
        )
        .filter(col("count") >= col("n_total") * (min_share - error / 2))
        .select(
            left(cities, origin_length).alias("departure_city"),
            substr(cities, origin_length + 1).alias("arrival_city"),
            col("count").alias("n_offers"),
            "n_total",
        )
    )


def approx_fare_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate fare quantiles per route as a baseline for identifying good deals."""
    return estimate_fare_quantiles(read_offers(spark, data_dir))


def approx_distinct_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish weekly sketches and use them to estimate the distinct departures captured."""
    sketches = build_departure_sketches(read_offers(spark, data_dir))
    return estimate_distinct_departures(
        publish(sketches, make_unique_path(spark, "sketches"))
    )


def approx_heavy_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequently captured routes (heavy hitters)."""
    return find_frequent_routes(read_offers(spark, data_dir))
