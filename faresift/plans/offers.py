"""The merged offer table and the base views for fare statistics."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nvl

from faresift.functions.prices import is_valid_fare
from faresift.schema import OFFER_COLUMNS, OFFER_HEADERS, ROUTE_DATE_KEY
from faresift.sources.tables import read_table


def read_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``flight_offers`` table."""
    return read_table(spark, data_dir, "flight_offers")


def merge_offer_tables(*tables: DataFrame) -> DataFrame:
    """Union offer tables from any source into an all-string table for ranking, keeping duplicates.

    Columns are matched by name or CSV header. Missing columns are filled with nulls and unknown
    columns are dropped. A null ``date_folder`` falls back to the offer's flight date.
    """
    header_to_column = {header: name for name, header in OFFER_HEADERS.items()}

    def align_schema(table: DataFrame) -> DataFrame:
        table = table.withColumnsRenamed(header_to_column)
        columns = (
            (col(name) if name in table.columns else lit(None))
            .cast("string")
            .alias(name)
            for name in ["date_folder", *OFFER_COLUMNS]
        )
        return table.select(*columns)

    merged = reduce(DataFrame.unionByName, map(align_schema, tables))
    return merged.withColumn("date_folder", nvl("date_folder", "flight_date"))


def filter_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Drop rows with a null in any of `columns`, using filters that allow predicate pushdown."""
    for name in columns:
        df = df.filter(col(name).isNotNull())
    return df


def get_priced_offers(offers: DataFrame, required_columns: Sequence[str]) -> DataFrame:
    """Return offers with non-null `required_columns` and a valid price, parsed into ``fare``."""
    price = col("price")
    valid_offers = filter_not_null(offers, required_columns).filter(
        is_valid_fare(price)
    )
    return valid_offers.withColumn("fare", price.try_cast("bigint"))


def get_dated_fares(offers: DataFrame) -> DataFrame:
    """Return offers from `get_priced_offers` with a route, a flight date and a ``fetch_day``."""
    fares = get_priced_offers(offers, [*ROUTE_DATE_KEY, "data_get_time"])
    return fares.withColumn("fetch_day", col("data_get_time").cast("date"))


def daily_lows(offers: DataFrame) -> DataFrame:
    """Compute the minimum fare (``low_fare``) per route, flight date and ``fetch_day``.

    Each route has one row per flight date and fetch day regardless of its offer count, so window
    partitions over a route's daily lows stay small.
    """
    grouped_fares = get_dated_fares(offers).groupBy(*ROUTE_DATE_KEY, "fetch_day")
    return grouped_fares.agg(F.min("fare").alias("low_fare"))
