"""Map city spellings to the codes used in searches."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    length,
    lit,
    posexplode,
    when,
)

from faresift.functions.text import upper
from faresift.plans.offers import read_offers
from faresift.sources.tables import read_table

# A spelling of this length is treated as a code and is not looked up.
CODE_LENGTH = 3


def read_city_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``city_codes`` lookup table."""
    return read_table(spark, data_dir, "city_codes")


def _code(city: Column, lookup_code: Column) -> Column:
    return coalesce(when(length(city) != CODE_LENGTH, lookup_code), upper(city))


def with_city_codes(
    df: DataFrame, city_codes: DataFrame, **city_cols: Column
) -> DataFrame:
    """Add a city code column per keyword argument, falling back to the uppercased city name.

    No join hint is set, so Spark broadcasts the lookup table only if it is small enough.
    """
    lookup = city_codes.select(col("city").alias("_city"), col("code").alias("_code"))
    for name, city in city_cols.items():
        df = (
            df.join(lookup, city == col("_city"), "left")
            .withColumn(name, _code(city, col("_code")))
            .drop("_city", "_code")
        )
    return df


def with_route_codes(df: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Add ``from_code`` and ``to_code`` for each offer's departure and arrival cities."""
    return with_city_codes(
        df, city_codes, from_code=col("departure_city"), to_code=col("arrival_city")
    )


def get_city_code(city: str, city_codes: DataFrame) -> str:
    """Return the search code for a single city."""
    matches = city_codes.filter(col("city") == city)
    return matches.agg(_code(lit(city), F.min("code"))).first()[0]


def count_city_spellings(offers: DataFrame, city_codes: DataFrame) -> DataFrame:
    """Count each city spelling in the offers, with its code and the rule that resolved it.

    Rule ``unlisted`` marks spellings that are missing from the lookup table.
    """
    city, lookup_code = col("city"), col("code")
    rule = (
        when(length(city) == CODE_LENGTH, "three_characters")
        .when(lookup_code.isNotNull(), "listed")
        .otherwise("unlisted")
    )
    return (
        offers.select(
            posexplode(array("departure_city", "arrival_city")).alias("end", "city")
        )
        .filter(city.isNotNull())
        .groupBy("city")
        .agg(
            count_if(col("end") == 0).alias("n_departures"),
            count_if(col("end") == 1).alias("n_arrivals"),
        )
        .join(city_codes, "city", "left")
        .select(
            "city",
            _code(city, lookup_code).alias("code"),
            rule.alias("rule"),
            "n_departures",
            "n_arrivals",
        )
    )


def city_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each city spelling in the offers to its search code."""
    return count_city_spellings(
        read_offers(spark, data_dir), read_city_codes(spark, data_dir)
    )
