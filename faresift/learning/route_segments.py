"""Cluster similar routes into segments that can share a capture schedule."""

import logging

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, lit, stddev_pop

from faresift.functions.text import contains_word
from faresift.plans.offers import get_priced_offers, read_offers
from faresift.schema import ROUTE_KEY
from faresift.settings import HUB
from faresift.workspace import materialize

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ["mean_log", "spread_log", "hub_share"]

# A feature with a standard deviation below this is constant up to floating-point error.
_MIN_DEVIATION = 1e-9

# k-means can converge to a poor local optimum. Restart with a new seed until the fraction of
# unexplained variance is at most this threshold, or `_MAX_STARTS` is reached.
_EARLY_STOP_THRESHOLD = 0.55
_MAX_STARTS = 8


def build_route_profiles(
    offers: DataFrame, hub: str = HUB, min_offers: int = 20
) -> DataFrame:
    """Compute `FEATURE_COLUMNS` per route: log fare mean and stddev, and hub transfer share."""
    log_fare = F.log("fare")
    return (
        get_priced_offers(offers, ROUTE_KEY)
        .groupBy(*ROUTE_KEY)
        .agg(
            count("*").alias("n_offers"),
            avg(log_fare).alias("mean_log"),
            stddev_pop(log_fare).alias("spread_log"),
            avg(contains_word(col("transit_city"), hub).cast("double")).alias(
                "hub_share"
            ),
        )
        .filter(col("n_offers") >= min_offers)
        .drop("n_offers")
    )


def _fit_kmeans(
    scaled_df: DataFrame, n_segments: int, total_variance: float
) -> KMeansModel:
    best_model = None
    for seed in range(_MAX_STARTS):
        kmeans = KMeans(
            k=n_segments, seed=seed, maxIter=100, tol=0.005, predictionCol="segment"
        )
        model = kmeans.fit(scaled_df)
        if (
            best_model is None
            or model.summary.trainingCost < best_model.summary.trainingCost
        ):
            best_model = model
        if best_model.summary.trainingCost <= _EARLY_STOP_THRESHOLD * total_variance:
            break
    log.info(
        "segments leave %.2f of the variance",
        best_model.summary.trainingCost / total_variance,
    )
    return best_model


def segment_routes(profiles: DataFrame, n_segments: int = 4) -> DataFrame:
    """Assign each route a ``segment`` using k-means on the standardized `FEATURE_COLUMNS`."""
    profiles = materialize(profiles, "profiles")
    n_routes, means, stddevs = profiles.agg(
        count("*"),
        array(*map(avg, FEATURE_COLUMNS)),
        array(*map(stddev_pop, FEATURE_COLUMNS)),
    ).first()
    scaled_features = [
        (col(name) - mean) / stddev
        for name, mean, stddev in zip(FEATURE_COLUMNS, means, stddevs)
        if n_routes and stddev > _MIN_DEVIATION
    ]
    if not scaled_features:
        return profiles.withColumn("segment", lit(0))
    scaled_df = profiles.withColumn(
        "features", array_to_vector(array(*scaled_features))
    )
    return (
        _fit_kmeans(scaled_df, n_segments, n_routes * len(scaled_features))
        .transform(scaled_df)
        .drop("features")
    )


def learn_route_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster routes with enough offers into four segments by fare level, spread and hub share."""
    return segment_routes(build_route_profiles(read_offers(spark, data_dir)))
