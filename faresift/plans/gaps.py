"""Imputation of missing offer values from other captures of the same trip.

A connecting flight with a missing transit city is ranked as direct, so imputation affects
recommendations. Each trip appears across many flight dates and fetch days, which allows nulls
to be filled by majority vote.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    max_by,
    stack,
    struct,
    when,
)

from faresift.functions import trips
from faresift.operators.joins import salted_join
from faresift.plans.offers import read_offers, filter_not_null
from faresift.schema import ROUTE_KEY
from faresift.settings import HUB

TRIP_KEY = [*ROUTE_KEY, "flight_no", "departure_time", "duration"]

# Trip-level attributes that do not depend on the flight date or capture.
IMPUTED_COLUMNS = [
    "airline_name",
    "aircraft_type",
    "departure_airport",
    "departure_terminal",
    "arrival_airport",
    "arrival_terminal",
    "arrival_time",
    "arrival_next_day",
    "transit_city",
]


def _compute_majority_values(offers: DataFrame) -> DataFrame:
    """Return trips with imputable nulls, with those columns' majority values in struct ``usual``.

    Identical rows are pre-aggregated before unpivoting, and every step is an aggregation,
    so a trip can have any number of offers and distinct values.
    """
    column_name = col("cell")
    value = col("value")
    n_offers = col("count")
    stack_args = (
        arg for name in IMPUTED_COLUMNS for arg in (lit(name), col(name).cast("string"))
    )
    majority_values = (
        F.max(when(column_name == name, value))
        .cast(offers.schema[name].dataType)
        .alias(name)
        for name in IMPUTED_COLUMNS
    )
    can_impute = (2 * F.max(n_offers) > F.sum(n_offers)) & bool_or(value.isNull())
    return (
        filter_not_null(offers, TRIP_KEY)
        .groupBy(*TRIP_KEY, *IMPUTED_COLUMNS)
        .count()
        .select(
            *TRIP_KEY,
            stack(lit(len(IMPUTED_COLUMNS)), *stack_args).alias("cell", "value"),
            n_offers,
        )
        .groupBy(*TRIP_KEY, column_name, value)
        .agg(F.sum(n_offers).alias("count"))
        .groupBy(*TRIP_KEY, column_name)
        .agg(max_by(value, n_offers).alias("value"), can_impute.alias("can_fill"))
        .filter(col("can_fill") & value.isNotNull())
        .groupBy(*TRIP_KEY)
        .agg(struct(*majority_values).alias("usual"))
    )


def impute_missing_values(offers: DataFrame, hub: str = HUB) -> DataFrame:
    """Fill nulls in `IMPUTED_COLUMNS` with the value shared by over half of the trip's offers.

    Nulls count towards the total, which makes imputation idempotent. Offers with a null in
    `TRIP_KEY` are not imputed. Adds ``n_filled`` and the flight type before and after imputation
    as ``type_before`` and ``type_after``.
    """

    def get_flight_type(transit_city: Column) -> Column:
        return trips.type_label(
            trips.type_priority(transit_city, col("arrival_city"), hub), hub
        )

    imputed_values = {name: coalesce(name, f"usual.{name}") for name in IMPUTED_COLUMNS}
    imputed_flags = (
        isnull(name) & isnotnull(f"usual.{name}") for name in IMPUTED_COLUMNS
    )
    audit_columns = {
        "n_filled": sum(flag.cast("int") for flag in imputed_flags),
        "type_before": get_flight_type(col("transit_city")),
        "type_after": get_flight_type(imputed_values["transit_city"]),
    }
    joined = salted_join(
        offers, _compute_majority_values(offers), TRIP_KEY, "offer_id", "left"
    )
    return (
        joined.select(*offers.columns, "usual")
        .withColumns(imputed_values | audit_columns)
        .drop("usual")
    )


def fill_offer_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all offers with missing values imputed and the flight type before and after."""
    imputed_offers = impute_missing_values(read_offers(spark, data_dir))
    return imputed_offers.select(
        "offer_id", *IMPUTED_COLUMNS, "n_filled", "type_before", "type_after"
    )
