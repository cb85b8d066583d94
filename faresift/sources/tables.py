"""Readers for the input tables."""

from pyspark.sql import DataFrame, SparkSession

# Schemas of the settings tables, which may also be written by hand.
SETTINGS_SCHEMAS = {
    "crawl_plans": """plan_id bigint, run_date date, origins array<string>,
        destinations array<string>, hub_city string, begin_date string, end_date string,
        crawl_days int, days_interval int, start_interval int""",
    "page_selectors": "field_name string, try_order int, selector string",
    "city_codes": "city string, code string",
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet file or folder ``NAME.parquet`` in `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_settings(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read a table listed in `SETTINGS_SCHEMAS` from Parquet or a ``.json`` array of objects."""
    if not location.endswith(".json"):
        return spark.read.parquet(location)
    return spark.read.json(
        location, SETTINGS_SCHEMAS[name], multiLine=True, mode="FAILFAST"
    )
