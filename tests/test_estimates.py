"""Test that approximate aggregations stay within their error bounds of the exact results."""

from bisect import bisect_left, bisect_right

from pyspark.sql.functions import col, lit, when

from faresift.plans import estimates
from faresift.plans.offers import read_offers
from faresift.plans.offers_sql import OFFERS_SQL
from tests.support.compare import fetch_sql_rows


def index_by_key(rows, n_keys):
    return {tuple(row)[:n_keys]: tuple(row)[n_keys:] for row in rows}


def exact(data_dir, sql, n_keys):
    rows = fetch_sql_rows(data_dir, f"WITH {OFFERS_SQL} {sql}")
    return index_by_key((row.values() for row in rows), n_keys)


def test_fare_quantiles_are_observed_fares_within_rank_error(spark, data_dir):
    sql = """SELECT departure_city, arrival_city, list(fare ORDER BY fare)
        FROM route_fares GROUP BY ALL"""
    fares_by_route = exact(data_dir, sql, 2)
    actual = index_by_key(estimates.approx_fare_quantiles(spark, data_dir).collect(), 2)
    assert actual.keys() == fares_by_route.keys()
    for route, (n_offers, *quantiles) in actual.items():
        [fares] = fares_by_route[route]
        assert n_offers == len(fares) and quantiles == sorted(quantiles)
        for quantile, probability in zip(quantiles, estimates.FARE_QUANTILES.values()):
            assert quantile in fares
            assert bisect_left(fares, quantile) <= (probability + 0.01) * n_offers
            assert bisect_right(fares, quantile) >= (probability - 0.01) * n_offers


def test_distinct_departure_counts_are_within_tolerance(spark, data_dir):
    sql = """
    SELECT ['week', 'city', '', 'all'][grouping(departure_city, week) + 1], departure_city, week,
        count(*), count(DISTINCT row(departure_city, arrival_city, date_folder, departure_time))
    FROM (SELECT *, date_trunc('week', fetch_day)::DATE AS week FROM offers)
    WHERE departure_city IS NOT NULL AND week IS NOT NULL GROUP BY ROLLUP (departure_city, week)
    """
    expected = exact(data_dir, sql, 3)
    actual = index_by_key(
        estimates.approx_distinct_departures(spark, data_dir).collect(), 3
    )
    assert actual.keys() == expected.keys()
    for key, (n_offers, n_departures) in expected.items():
        assert actual[key][0] == n_offers
        assert abs(actual[key][1] - n_departures) <= max(3, 0.05 * n_departures)


def test_merged_sketches_do_not_double_count_departures(spark, awkward_dir):
    sketches_df = estimates.build_departure_sketches(read_offers(spark, awkward_dir))
    single_load, double_load = (
        estimates.estimate_distinct_departures(df).filter("level = 'all'").first()
        for df in (sketches_df, sketches_df.union(sketches_df))
    )
    assert double_load["n_offers"] == 2 * single_load["n_offers"]
    assert double_load["n_departures"] == single_load["n_departures"]


def assert_heavy_routes(result_df, counts):
    total = sum(count for [count] in counts.values())
    actual = index_by_key(result_df.collect(), 2)
    assert {
        route for route, [count] in counts.items() if count >= 0.005 * total
    } <= actual.keys()
    for route, (estimate, n_total) in actual.items():
        [count] = counts[route]
        assert n_total == total and count >= 0.004 * total
        assert abs(estimate - count) <= 0.001 * total


def test_heavy_route_counts_are_within_tolerance(spark, data_dir):
    sql = """SELECT departure_city, arrival_city, count(*) FROM offers
        WHERE departure_city IS NOT NULL AND arrival_city IS NOT NULL GROUP BY ALL"""
    assert_heavy_routes(
        estimates.approx_heavy_routes(spark, data_dir), exact(data_dir, sql, 2)
    )


def test_heavy_routes_when_cardinality_exceeds_counter_capacity(spark):
    bucket = col("id") % 10_000
    origin = (
        when(bucket < 50, "just in")
        .when(bucket < 89, "just out")
        .when(bucket < 3400, "hot")
    )
    offers_df = spark.range(300_000, numPartitions=4).select(
        origin.otherwise(col("id").cast("string")).alias("departure_city"),
        lit("x").alias("arrival_city"),
    )
    counts = index_by_key(offers_df.groupBy(offers_df.columns).count().collect(), 2)
    assert_heavy_routes(estimates.find_frequent_routes(offers_df), counts)
