"""Predict the probability that the lowest fare for a route and date drops at the next capture.

Daily lows above their own or their route's historical average tend to fall. A minimum over many
searches is less likely to drop further, and all fares rise as departure approaches. A logistic
regression combines these features, each computed from historical data only.
"""

import logging
from datetime import date

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    datediff,
    greatest,
    lag,
    lead,
    lit,
    log1p,
    signum,
    tanh,
    weekday,
    zeroifnull,
)

from faresift.learning.features import one_hot_encode, with_prior
from faresift.plans.offers import get_dated_fares, read_offers
from faresift.schema import ROUTE_KEY, ROUTE_DATE_KEY
from faresift.sources.stored import publish
from faresift.workspace import materialize, make_unique_path

log = logging.getLogger(__name__)


def _feature_columns() -> dict[str, Column]:
    series_window = Window.partitionBy(*ROUTE_DATE_KEY).orderBy("fetch_day")
    history_window = series_window.rowsBetween(Window.unboundedPreceding, -1)
    log_low_fare = F.log("low_fare")
    lead_days = greatest(datediff("flight_date", "fetch_day"), lit(0))

    def deviation_from(baseline: Column) -> Column:
        """Return the log fare minus `baseline`, tanh-scaled to dampen misparsed prices."""
        return zeroifnull(tanh(3 * (log_low_fare - baseline)))

    return {
        "last_move": signum(deviation_from(lag(log_low_fare).over(series_window))),
        "above_mean": deviation_from(avg(log_low_fare).over(history_window)),
        "off_mean": F.abs(deviation_from(avg(log_low_fare).over(history_window))),
        "above_route": deviation_from(col("route_level")),
        "log_searches": F.log("n_searches"),
        "log_lead": log1p(lead_days),
        **one_hot_encode("weekday", weekday("flight_date"), range(6)),
    }


def _route_price_levels(daily_lows: DataFrame) -> DataFrame:
    """Compute each route's running mean log low fare, pre-aggregating to one row per fetch day."""
    route_window = Window.partitionBy(*ROUTE_KEY).orderBy("fetch_day")
    running_mean = F.sum("total").over(route_window) / F.sum("n_lows").over(
        route_window
    )
    return (
        daily_lows.groupBy(*ROUTE_KEY, "fetch_day")
        .agg(F.sum(F.log("low_fare")).alias("total"), count("*").alias("n_lows"))
        .select(*ROUTE_KEY, "fetch_day", running_mean.alias("route_level"))
    )


def build_daily_low_features(offers: DataFrame) -> DataFrame:
    """Return daily lows with model features, the label ``fell`` and its date ``next_day``."""
    series_window = Window.partitionBy(*ROUTE_DATE_KEY).orderBy("fetch_day")
    label_columns = {
        "next_day": lead("fetch_day").over(series_window),
        "fell": lead("low_fare").over(series_window) < col("low_fare"),
    }
    daily_lows = materialize(
        get_dated_fares(offers)
        .groupBy(*ROUTE_DATE_KEY, "fetch_day")
        .agg(
            F.min("fare").alias("low_fare"),
            count_distinct("source_file").alias("n_searches"),
        ),
        "daily-lows",
    )
    return daily_lows.join(
        _route_price_levels(daily_lows), [*ROUTE_KEY, "fetch_day"]
    ).withColumns(_feature_columns() | label_columns)


def fit_model(daily_lows: DataFrame, cutoff: date) -> PipelineModel:
    """Train on the `build_daily_low_features` rows whose label was known before `cutoff`."""
    feature_names = list(_feature_columns())
    train_df = daily_lows.filter(col("next_day") < cutoff)
    examples = train_df.select(
        *feature_names, col("fell").cast("double").alias("label")
    )
    stages = [
        VectorAssembler(inputCols=feature_names, outputCol="features"),
        LogisticRegression(regParam=0.01, tol=1e-4, family="binomial"),
    ]
    return Pipeline(stages=stages).fit(with_prior(examples, [0.0, 1.0]))


def predict_price_drops(model: PipelineModel, daily_lows: DataFrame) -> DataFrame:
    """Predict ``p_fall`` for `build_daily_low_features` rows using a fitted or loaded model."""
    p_fall = vector_to_array(col("probability"))[1].alias("p_fall")
    return model.transform(daily_lows).select(
        *ROUTE_DATE_KEY, "fetch_day", "low_fare", "fell", p_fall
    )


def area_under_roc(scores: DataFrame) -> float:
    """Compute the ROC AUC of ``p_fall`` against ``fell``, ignoring unlabeled rows."""
    label = col("fell")
    labeled_df = scores.filter(label.isNotNull()).withColumn(
        "label", label.cast("double")
    )
    return BinaryClassificationEvaluator(rawPredictionCol="p_fall").evaluate(labeled_df)


def train_and_score(offers: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Train on the history before `cutoff` and score the daily lows on or after it.

    Writes the ``model`` and the ``quality`` table to `output_dir`.
    """
    daily_lows = materialize(build_daily_low_features(offers), "lows")
    model = fit_model(daily_lows, cutoff)
    model.save(f"{output_dir}/model")
    scores = predict_price_drops(model, daily_lows.filter(col("fetch_day") >= cutoff))
    metrics = scores.agg(
        count("fell").alias("n_outcomes"),
        lit(area_under_roc(scores)).alias("area_under_roc"),
    )
    log.info(
        "buy or wait: %s", publish(metrics, f"{output_dir}/quality").first().asDict()
    )
    return scores


def learn_buy_or_wait(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 29)
) -> DataFrame:
    """Train a model and predict the price drop probability of each daily low from `cutoff` on."""
    return train_and_score(
        read_offers(spark, data_dir), cutoff, make_unique_path(spark, "wait-model")
    )
