"""Content extraction from saved pages, with selector usage and crawler retry reports."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    collect_list,
    concat,
    count_if,
    flatten,
    inline,
    lit,
    posexplode,
    struct,
    transform,
    when,
)

from faresift.functions.times import seconds_between, week_start
from faresift.operators.joins import salted_join
from faresift.schema import SEARCH_KEY
from faresift.settings import MAX_LOAD_ATTEMPTS
from faresift.sources.pages import (
    FAILED_OUTCOMES,
    ITEM,
    LIST,
    NO_RESULT,
    PAGE_FIELDS,
    Selector,
    get_matched_selector_index,
    get_failed_pages,
    extract_page_items,
    read_pages,
    read_selectors,
    scan_pages,
    get_selector_css,
)
from faresift.sources.stored import publish, quarantine_rows
from faresift.workspace import materialize, make_unique_path


def classify_pages(
    pages: DataFrame, selectors: Sequence[Selector], output_dir: str
) -> DataFrame:
    """Classify pages, write ``outcomes`` and ``quarantine`` to `output_dir`, and return outcomes."""
    outcomes = scan_pages(
        pages.select("page_id", "html"), selectors, with_items=False
    ).select(
        "page_id",
        "outcome",
        get_selector_css(col("list_by"), selectors).alias("list_selector"),
        get_selector_css(col("item_by"), selectors).alias("item_selector"),
        "n_items",
    )
    outcomes = publish(outcomes, f"{output_dir}/outcomes")
    quarantine_rows(get_failed_pages(outcomes), f"{output_dir}/quarantine")
    return outcomes


def item_texts(pages: DataFrame, selectors: Sequence[Selector]) -> DataFrame:
    """Extract the text of every field, with one row per result item on each page, including ads."""
    scanned = scan_pages(pages.select("page_id", "html"), selectors)
    return scanned.select("page_id", inline(extract_page_items(selectors)))


def compute_selector_usage(
    pages: DataFrame, selectors: Sequence[Selector]
) -> DataFrame:
    """Count, per week and selector, the lookups of its field and how many the selector resolved.

    A shift toward fallback selectors indicates a layout change. A long run of zero counts
    indicates an obsolete selector.
    """
    weekly_pages = pages.select(
        week_start(col("fetched_at")).alias("week_start"), "html"
    )
    text_fields = sorted(
        {selector.field_name for selector in selectors} - set(PAGE_FIELDS)
    )

    def build_lookup(field: str, selector_index: Column) -> Column:
        return struct(lit(field).alias("field"), selector_index.alias("decided_by"))

    def build_item_lookups(texts: Column) -> Column:
        lookups = (
            build_lookup(field, get_matched_selector_index(texts, selectors, field))
            for field in text_fields
        )
        return array(*lookups).cast("array<struct<field: string, decided_by: int>>")

    page_lookups = array(
        build_lookup(LIST, col("list_by")),
        when(
            col("list_by").isNull(), build_lookup(NO_RESULT, col("no_result_by"))
        ).otherwise(build_lookup(ITEM, col("item_by"))),
    )
    all_lookups = concat(page_lookups, flatten(transform("found", build_item_lookups)))
    # Each week has at most one count per selector and field, so the collected list fits in one row.
    weekly_counts = (
        scan_pages(weekly_pages, selectors)
        .select("week_start", inline(all_lookups))
        .groupBy("week_start", "field", "decided_by")
        .count()
        .groupBy("week_start")
        .agg(collect_list(struct("field", "decided_by", "count")).alias("tallies"))
    )

    def sum_counts(predicate: Callable[[Column], Column]) -> Column:
        counts = F.filter("tallies", predicate)["count"]
        return aggregate(counts, lit(0).cast("bigint"), lambda acc, count: acc + count)

    selector_structs = array(
        *(struct(*map(lit, selector)) for selector in selectors)
    ).cast("array<struct<field_name: string, try_order: int, selector: string>>")
    return weekly_counts.select(
        "*", posexplode(selector_structs).alias("index", "rule")
    ).select(
        "week_start",
        "rule.*",
        sum_counts(lambda entry: entry["field"] == col("rule.field_name")).alias(
            "n_chances"
        ),
        sum_counts(lambda entry: entry["decided_by"] == col("index")).alias("n_used"),
    )


def summarize_load_attempts(
    pages: DataFrame,
    selectors: Sequence[Selector],
    max_attempts: int = MAX_LOAD_ATTEMPTS,
) -> DataFrame:
    """Report failed page loads and time lost before the first success for each planned search.

    Uses aggregations and a salted join instead of a window, so the skewed rows of a search stuck
    in a retry loop are not sorted in a single task.
    """
    search_key = ["plan_id", *SEARCH_KEY]
    scanned = scan_pages(
        pages.select(*search_key, "fetched_at", "page_id", "html"),
        selectors,
        with_items=False,
    )
    is_usable = ~col("outcome").isin(FAILED_OUTCOMES)
    attempts = materialize(
        scanned.select(
            *search_key, "fetched_at", "page_id", is_usable.alias("is_usable")
        ),
        "loads",
    )
    attempt = struct("fetched_at", "page_id")
    first_success = col("success")
    first_successes = (
        attempts.filter("is_usable")
        .groupBy(*search_key)
        .agg(F.min(attempt).alias("success"))
    )
    status = (
        when(col("n_failed") == 0, "first_try")
        .when(first_success.isNotNull(), "recovered")
        .when(col("n_loads") >= max_attempts, "given_up")
        .otherwise("open")
    )
    return (
        salted_join(attempts, first_successes, search_key, "page_id", "left")
        .groupBy(*search_key, "success")
        .agg(
            F.count("*").alias("n_loads"),
            count_if(first_success.isNull() | (attempt < first_success)).alias(
                "n_failed"
            ),
            F.min("fetched_at").alias("began_at"),
        )
        .select(
            *search_key,
            "n_loads",
            "n_failed",
            status.alias("status"),
            "success.page_id",
            seconds_between(col("began_at"), first_success["fetched_at"]).alias(
                "seconds_lost"
            ),
        )
    )


def page_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as a result page, a confirmed no-result page or a failed fetch to retry."""
    pages = read_pages(spark, data_dir)
    selectors = read_selectors(spark, data_dir)
    return classify_pages(pages, selectors, make_unique_path(spark, "pages"))


def page_field_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field texts of every result item on the saved pages."""
    return item_texts(read_pages(spark, data_dir), read_selectors(spark, data_dir))


def selector_hit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report weekly hit counts for each selector."""
    return compute_selector_usage(
        read_pages(spark, data_dir), read_selectors(spark, data_dir)
    )


def search_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report load attempts per search and which searches exhausted their retries."""
    return summarize_load_attempts(
        read_pages(spark, data_dir), read_selectors(spark, data_dir)
    )
