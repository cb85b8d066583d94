"""Expand crawl plans into searches, find pending searches and report search coverage."""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_distinct,
    coalesce,
    col,
    count,
    date_from_unix_date,
    datediff,
    explode,
    floor,
    format_string,
    least,
    lit,
    nvl,
    posexplode,
    sequence,
    size,
    unix_date,
    when,
    zeroifnull,
)

from faresift.functions.paths import lake_path
from faresift.functions.times import parse_date
from faresift.operators.execution import deal_out, with_columns_once
from faresift.plans.cities import read_city_codes, with_city_codes
from faresift.schema import SEARCH_KEY
from faresift.settings import PLAN_DEFAULTS
from faresift.sources.lake import parse_files, read_archive
from faresift.sources.stored import publish, quarantine_rows
from faresift.sources.tables import read_table
from faresift.workspace import make_unique_path

log = logging.getLogger(__name__)


def read_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``crawl_plans`` table."""
    return read_table(spark, data_dir, "crawl_plans")


def with_defaults(plans: DataFrame, today: date) -> DataFrame:
    """Fill null plan settings from `PLAN_DEFAULTS` and default the run date to `today`."""
    return plans.fillna(PLAN_DEFAULTS).withColumn(
        "run_date", nvl("run_date", lit(today))
    )


def _is_set(col_name: str) -> Column:
    return col(col_name).isNotNull() & (col(col_name) != "")


def _get_search_destinations() -> Column:
    """Return an array of the plan's non-null destinations followed by its hub."""
    return array_append(array_compact("destinations"), col("hub_city"))


def _with_schedule(plans: DataFrame) -> DataFrame:
    """Add ``fault`` (the date validation error, if any), ``first_day`` and ``n_dates``.

    Dates are represented as bigint epoch days so that no setting can cause an overflow.
    """
    parsed = with_columns_once(
        plans,
        begin_day=unix_date(parse_date(col("begin_date"))).cast("bigint"),
        end_day=unix_date(parse_date(col("end_date"))).cast("bigint"),
    )
    begin_day = col("begin_day")
    end_day = col("end_day")
    step = col("days_interval")
    error_code = (
        when(_is_set("begin_date") & begin_day.isNull(), "bad_date")
        .when(_is_set("end_date") & end_day.isNull(), "bad_date")
        .when(begin_day.isNull() & (col("start_interval") == 0), "no_start")
        .when(step < 1, "bad_interval")
    )
    first_day = nvl(
        begin_day, unix_date("run_date").cast("bigint") + col("start_interval")
    )
    span_days = least(col("crawl_days").cast("bigint") - 1, end_day - first_day)
    n_dates = when(
        error_code.isNull() & (span_days >= 0), floor(span_days / step) + 1
    ).otherwise(0)
    return with_columns_once(
        parsed, fault=error_code, first_day=first_day, n_dates=n_dates
    )


def _with_flight_dates(scheduled_plans: DataFrame) -> DataFrame:
    date_no = explode(sequence(lit(1), col("n_dates")))
    epoch_day = col("first_day") + (col("date_no") - 1) * col("days_interval")
    return (
        scheduled_plans.filter(col("n_dates") > 0)
        .withColumn("date_no", date_no)
        .withColumn("flight_date", date_from_unix_date(epoch_day))
    )


def validate_plans(plans: DataFrame) -> DataFrame:
    """Return each plan's validation ``status`` and search count without expanding the plan."""
    n_origins = size(array_compact("origins")).cast("bigint")
    n_routes = n_origins * (size(array_compact("destinations")) + 1)
    n_dates = col("n_dates")
    status = coalesce(
        "fault",
        when(n_routes == 0, "no_routes").when(n_dates == 0, "no_dates").otherwise("ok"),
    )
    return _with_schedule(plans).select(
        "plan_id",
        status.alias("status"),
        n_routes.alias("n_routes"),
        n_dates,
        (n_routes * n_dates).alias("n_searches"),
    )


def expand_routes(plans: DataFrame) -> DataFrame:
    """Explode plans into routes in crawl order: each origin's destinations, then the hub (direct only)."""
    destinations = _get_search_destinations()
    n_destinations = col("n_targets")
    destination_no = col("target_index") + 1
    return (
        plans.select(
            "plan_id",
            destinations.alias("targets"),
            size(destinations).alias("n_targets"),
            posexplode(array_compact("origins")).alias("origin_index", "origin"),
        )
        .select("*", posexplode("targets").alias("target_index", "destination"))
        .select(
            "plan_id",
            (col("origin_index") * n_destinations + destination_no).alias("route_no"),
            "origin",
            "destination",
            (destination_no == n_destinations).alias("direct_only"),
        )
    )


def expand_dates(plans: DataFrame) -> DataFrame:
    """Explode plans into flight dates. Plans with invalid date settings produce no rows."""
    return _with_flight_dates(_with_schedule(plans)).select(
        "plan_id",
        "flight_date",
        col("date_no").cast("int"),
        datediff("flight_date", "run_date").alias("lead_days"),
    )


def with_distinct_routes(plans: DataFrame) -> DataFrame:
    """Explode to one row per plan, ``origin`` and ``destination``, deduplicating the arrays first."""
    origins = explode(array_distinct(array_compact("origins")))
    destinations = explode(array_distinct(_get_search_destinations()))
    return plans.withColumn("origin", origins).withColumn("destination", destinations)


def expand_searches(plans: DataFrame) -> DataFrame:
    """Return one row per plan, distinct route and flight date, with its expected ``file_path``.

    Routes are repartitioned before exploding by date to spread a large plan across many tasks.
    """
    routes = with_distinct_routes(_with_schedule(plans))
    path = lake_path(
        col("flight_date"), col("run_date"), col("origin"), col("destination")
    )
    searches = _with_flight_dates(deal_out(routes, "plan_id", "origin", "destination"))
    return searches.select("plan_id", *SEARCH_KEY, "run_date", path.alias("file_path"))


def find_pending_searches(
    plans: DataFrame, files: DataFrame, city_codes: DataFrame
) -> DataFrame:
    """Return planned searches whose ``file_path`` is not in `files`, each with a ``search_key``.

    Any existing file counts as complete, even if empty or corrupt; `coverage` distinguishes these.
    """
    planned = expand_searches(plans)
    pending = planned.join(files.select("file_path"), "file_path", "left_anti")
    pending_with_codes = with_city_codes(
        pending, city_codes, from_code=col("origin"), to_code=col("destination")
    )
    search_key = format_string(
        "oneway-%s-%s?depdate=%s",
        "from_code",
        "to_code",
        col("flight_date").cast("string"),
    )
    return pending_with_codes.select(*planned.columns, search_key.alias("search_key"))


def quarantine_invalid_plans(plans: DataFrame, output_dir: str) -> None:
    """Write the id and status of plans that produce no searches to the ``invalid_plans`` table."""
    invalid_plans = (
        validate_plans(plans).filter(col("status") != "ok").select("plan_id", "status")
    )
    n_invalid = quarantine_rows(invalid_plans, f"{output_dir}/invalid_plans").count()
    if n_invalid:
        log.warning(
            "%d invalid plans are listed in %s/invalid_plans", n_invalid, output_dir
        )


def write_work_list(
    plans: DataFrame, files: DataFrame, city_codes: DataFrame, output_dir: str
) -> DataFrame:
    """Write the ``invalid_plans`` and ``work_list`` tables to `output_dir`; return the work list."""
    quarantine_invalid_plans(plans, output_dir)
    return publish(
        find_pending_searches(plans, files, city_codes), f"{output_dir}/work_list"
    )


def coverage(plans: DataFrame, parsed_files: DataFrame) -> DataFrame:
    """Classify each planned search's file as ``found``, ``empty``, ``broken`` or ``missing``."""
    file_status = col("status")
    status = (
        when(file_status.isNull(), "missing")
        .when(file_status == "loaded", "found")
        .when(file_status == "header_only", "empty")
        .otherwise("broken")
    )
    return (
        expand_searches(plans)
        .groupBy("file_path", *SEARCH_KEY, "run_date")
        .agg(count("*").alias("n_plans"))
        .join(
            parsed_files.select("file_path", "status", "n_records"), "file_path", "left"
        )
        .select(
            *SEARCH_KEY,
            "run_date",
            "n_plans",
            status.alias("status"),
            zeroifnull("n_records").alias("n_offers"),
        )
    )


def plan_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ordered routes for each plan."""
    return expand_routes(read_plans(spark, data_dir))


def plan_flight_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flight dates for each plan."""
    return expand_dates(read_plans(spark, data_dir))


def plan_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and search count for each plan."""
    return validate_plans(read_plans(spark, data_dir))


def plan_pending_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the work list of planned searches that have no file in the lake yet."""
    return write_work_list(
        read_plans(spark, data_dir),
        read_table(spark, data_dir, "lake_files"),
        read_city_codes(spark, data_dir),
        make_unique_path(spark, "work-list"),
    )


def search_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the coverage table with the lake file status of each planned search."""
    coverage_df = coverage(
        read_plans(spark, data_dir), parse_files(read_archive(spark, data_dir))
    )
    return publish(coverage_df, make_unique_path(spark, "coverage"))
