"""Predict each offer's expected fare to identify good deals.

A fare is modelled as its route's median times the effects of lead time, weekday, flight type and
airline. Medians are stored in a table because route cardinality grows with the data; the effects
are a fixed-size regression. Medians and clipped residuals make it robust to misparsed prices.
"""

import logging
import math
from dataclasses import dataclass
from datetime import date

from pyspark.ml.feature import FeatureHasher, VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    datediff,
    exp,
    inline,
    lit,
    struct,
    weekday,
)

from faresift.functions import trips
from faresift.functions.text import stripped_or_null
from faresift.learning.features import (
    clip,
    one_hot_encode,
    lead_time_features,
    with_prior,
)
from faresift.operators.joins import salted_join
from faresift.operators.running import exact_median
from faresift.plans.offers import get_dated_fares, read_offers
from faresift.schema import ROUTE_KEY
from faresift.settings import HUB
from faresift.sources.stored import StoredTable, publish
from faresift.workspace import materialize, make_unique_path

log = logging.getLogger(__name__)

_AIRLINE_BUCKETS = 512
_MAX_LEAD_DAYS = 365
_MAX_RESIDUAL = math.log(2)
_DEFAULT_FARE = 1000.0


def _feature_columns() -> dict[str, Column]:
    """Return the raw feature expressions. All except the airline have low cardinality."""
    lead_days = datediff("flight_date", col("data_get_time").cast("date"))
    return {
        "lead_days": clip(lead_days, 0, _MAX_LEAD_DAYS),
        "weekday": weekday("flight_date"),
        "type_priority": trips.type_priority(
            col("transit_city"), col("arrival_city"), HUB
        ),
        "airline": stripped_or_null(col("airline_name")),
    }


def _with_features(df: DataFrame) -> DataFrame:
    numeric_features = {
        **lead_time_features(col("lead_days")),
        **one_hot_encode("weekday", col("weekday"), range(7)),
        **one_hot_encode("type", col("type_priority"), range(3)),
    }
    hasher = FeatureHasher(
        numFeatures=_AIRLINE_BUCKETS, inputCols=["airline"], outputCol="carrier"
    )
    assembler = VectorAssembler(
        inputCols=[*numeric_features, "carrier"], outputCol="features"
    )
    return assembler.transform(hasher.transform(df.withColumns(numeric_features)))


def _route_medians(fares: DataFrame) -> DataFrame:
    """Compute the ``median`` fare and ``n_rows`` per route, plus a global ``is_overall`` row."""
    route_group = struct(lit(False).alias("is_overall"), *ROUTE_KEY)
    overall_group = struct(
        lit(True).alias("is_overall"), *(lit("").alias(name) for name in ROUTE_KEY)
    )
    exploded = fares.select("fare", inline(array(route_group, overall_group)))
    return exact_median(exploded, ["is_overall", *ROUTE_KEY], "fare")


def _with_baseline_fare(
    offers: DataFrame, medians: DataFrame, sized_by: str | None
) -> DataFrame:
    """Add ``usual_fare``: the route median, or the overall median for an unseen route."""
    overall_median = medians.filter("is_overall").select("median").scalar()
    route_medians = medians.filter("NOT is_overall")
    baseline_fare = coalesce("median", overall_median, lit(_DEFAULT_FARE))
    joined = salted_join(
        offers, route_medians, ROUTE_KEY, "offer_id", "left", sized_by=sized_by
    )
    return joined.select(*offers.columns, baseline_fare.alias("usual_fare"))


@dataclass(frozen=True)
class FareModel:
    """A trained fare model: per-route median fares and a regression on the log residuals."""

    medians: DataFrame
    effects: LinearRegressionModel

    @classmethod
    def fit(cls, offers: DataFrame, model_dir: str) -> "FareModel":
        """Train on offers with a valid fare and save the model to the new directory `model_dir`.

        Offers with identical features become one weighted example to keep the training set small.
        """
        fares = get_dated_fares(offers)
        feature_columns = _feature_columns()
        medians = publish(_route_medians(fares), f"{model_dir}/medians")
        residual = clip(
            F.log(col("fare") / col("usual_fare")), -_MAX_RESIDUAL, _MAX_RESIDUAL
        )
        examples = (
            _with_baseline_fare(fares, medians, sized_by="n_rows")
            .withColumns(feature_columns)
            .groupBy(*feature_columns)
            .agg(avg(residual).alias("label"), count("*").alias("weight"))
        )
        examples = materialize(with_prior(examples, [0.0], weight=lit(1)), "examples")
        regression = LinearRegression(
            weightCol="weight", regParam=0.001, solver="normal"
        )
        effects = regression.fit(_with_features(examples))
        effects.save(f"{model_dir}/effects")
        return cls(medians, effects)

    @classmethod
    def load(cls, spark: SparkSession, model_dir: str) -> "FareModel":
        """Load the model that `fit` saved to `model_dir`."""
        medians = StoredTable(spark, f"{model_dir}/medians").read()
        return cls(medians, LinearRegressionModel.load(f"{model_dir}/effects"))

    def predict(self, offers: DataFrame) -> DataFrame:
        """Add the route's ``usual_fare`` and the offer's ``expected_fare``; the price is unused."""
        baseline_df = _with_baseline_fare(offers, self.medians, sized_by=None)
        predictions = self.effects.transform(
            _with_features(baseline_df.withColumns(_feature_columns()))
        )
        expected_fare = col("usual_fare") * exp("prediction")
        return predictions.select(
            *baseline_df.columns, expected_fare.alias("expected_fare")
        )


def train_and_score(offers: DataFrame, cutoff: date, output_dir: str) -> DataFrame:
    """Train on the offers fetched before `cutoff` and score the rest.

    Writes the ``model`` and the ``scores`` and ``quality`` tables to `output_dir`. ``quality``
    holds the mean absolute log error of the model and of the route median baseline.
    """
    fares = get_dated_fares(offers)
    is_train = col("fetch_day") < cutoff
    fare = col("fare")
    model = FareModel.fit(fares.filter(is_train), f"{output_dir}/model")
    scores = model.predict(fares.filter(~is_train)).select(
        "offer_id",
        fare,
        "usual_fare",
        "expected_fare",
        (fare / col("expected_fare")).alias("value_ratio"),
    )
    scores = publish(scores, f"{output_dir}/scores")
    metrics = scores.agg(
        count("*").alias("n_offers"),
        avg(F.abs(F.log("value_ratio"))).alias("model_error"),
        avg(F.abs(F.log(fare / col("usual_fare")))).alias("baseline_error"),
    )
    log.info(
        "expected fares: %s", publish(metrics, f"{output_dir}/quality").first().asDict()
    )
    return scores.drop("usual_fare")


def learn_expected_fare(
    spark: SparkSession, data_dir: str, cutoff: date = date(2026, 3, 29)
) -> DataFrame:
    """Predict fares for offers fetched on or after `cutoff`, training on earlier captures."""
    return train_and_score(
        read_offers(spark, data_dir), cutoff, make_unique_path(spark, "fare-model")
    )
