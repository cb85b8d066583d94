"""Capture job: parse saved result pages into one CSV per search in the date-partitioned lake."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    posexplode_outer,
    size,
    transform,
    when,
    zeroifnull,
)

from faresift.functions import csv_text, paths, prices
from faresift.operators.batches import ordered_batches
from faresift.operators.execution import with_columns_once
from faresift.operators.selection import first_row_per_key
from faresift.plans.items import (
    filter_flights,
    filter_hub_trips,
    kept_items,
    build_offer_columns,
)
from faresift.plans.lake import restored_lake
from faresift.plans.worklist import (
    expand_searches,
    read_plans,
    quarantine_invalid_plans,
)
from faresift.schema import OFFER_COLUMNS, OFFER_HEADERS, SEARCH_KEY
from faresift.session import LARGE_ROWS_SETTINGS, preferring
from faresift.settings import HUB, OFFERS_PER_SEARCH
from faresift.sources.folders import (
    find_existing_files,
    filter_missing_files,
    write_files,
)
from faresift.sources.lake import lake_records, read_lake, with_types
from faresift.sources.pages import (
    FAILED_OUTCOMES,
    Selector,
    extract_page_items,
    read_pages,
    read_selectors,
    scan_pages,
)
from faresift.sources.stored import StoredTable, publish, quarantine_rows
from faresift.workspace import materialize, make_unique_path

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class CaptureResult:
    """Metrics for one capture run.

    Attributes:
        n_written: files added to the lake.
        n_hub: searches that found a trip via the hub.
        n_fallback: searches that found only non-hub trips.
        n_empty: searches that found no trips.
        n_offers: flights found on the selected pages.
        n_kept: offers written.
    """

    n_written: int
    n_hub: int
    n_fallback: int
    n_empty: int
    n_offers: int
    n_kept: int

    def __str__(self) -> str:
        return (
            f"{self.n_written} files were written: {self.n_hub} with hub matches, "
            f"{self.n_fallback} fallbacks and {self.n_empty} empty; "
            f"{self.n_kept} of {self.n_offers} offers were kept"
        )


def _with_file_path(pages: DataFrame) -> DataFrame:
    fetch_date = col("fetched_at").cast("date")
    path = paths.lake_path(
        col("flight_date"), fetch_date, col("origin"), col("destination")
    )
    return pages.select(
        path.alias("file_path"), "page_id", *SEARCH_KEY, "fetched_at", "html"
    )


def _classify_search_result() -> Column:
    """Classify a journal entry's search result as ``hub``, ``fallback`` or ``empty``."""
    n_offers = col("n_offers")
    has_hub_trip = col("n_hub_offers") > 0
    return (
        when(has_hub_trip, "hub")
        .when(n_offers > 0, "fallback")
        .when(n_offers == 0, "empty")
    )


def _extract_offers(
    pending_pages: DataFrame,
    selectors: Sequence[Selector],
    hub: str,
    max_offers: int,
    cheapest_first: bool,
) -> DataFrame:
    """Extract each page's selected ``items`` and counts, or the ``reason`` it was rejected."""
    outcome = col("outcome")
    page_items = col("on_page")
    rejection_reason = when(outcome.isin(FAILED_OUTCOMES), outcome).when(
        ~paths.is_writable(col("file_path")), "unwritable_path"
    )
    return with_columns_once(
        scan_pages(pending_pages, selectors), on_page=extract_page_items(selectors)
    ).select(
        *pending_pages.drop("html").columns,
        rejection_reason.alias("reason"),
        kept_items(page_items, hub, max_offers, cheapest_first).alias("items"),
        "n_items",
        size(filter_flights(page_items)).alias("n_offers"),
        size(filter_hub_trips(filter_flights(page_items), hub)).alias("n_hub_offers"),
    )


def _build_journal_entries(selected_pages: DataFrame, run_no: int) -> DataFrame:
    return selected_pages.select(
        "file_path",
        "page_id",
        "n_items",
        "n_offers",
        "n_hub_offers",
        size("items").alias("n_kept"),
        col("items.item_no").alias("kept_items"),
        transform("items.price_text", prices.shown_price).alias("kept_prices"),
        lit(run_no).alias("run_no"),
    )


def _build_lake_files(selected_pages: DataFrame, hub: str) -> DataFrame:
    position = col("place")
    item = posexplode_outer("items").alias("place", "item")
    offers = (
        selected_pages.select("file_path", *SEARCH_KEY, "fetched_at", item)
        .select("*", "item.*")
        .select("file_path", position, *build_offer_columns(col("fetched_at"), hub))
    )
    line = csv_text.format_line([offers.schema[name] for name in OFFER_COLUMNS])
    content = csv_text.collect_file(
        list(OFFER_HEADERS.values()), position, when(position.isNotNull(), line)
    )
    return offers.groupBy("file_path").agg(content.alias("file_bytes"))


def capture_pages(
    pages: DataFrame,
    selectors: Sequence[Selector],
    lake_folder: str,
    output_folder: str,
    hub: str = HUB,
    max_offers: int = OFFERS_PER_SEARCH,
    cheapest_first: bool = False,
    requested_searches: DataFrame | None = None,
) -> CaptureResult:
    """Write a lake file for every search that does not have one yet.

    Each file is built from the search's earliest valid page. It contains the first `max_offers`
    trips via the hub, falling back to the first trips of any kind, or to just the header, which
    marks the search as complete. Existing files are never modified, so rerunning resumes an
    interrupted run. The file existence check runs in the task that reads the page, and only a
    page's selected items are shuffled.

    Two tables are written to `output_folder`. ``quarantine`` lists the pages rejected in this run;
    their searches stay pending. ``journal`` records, across all runs, each file's source page and
    the offers found and kept.

    Args:
        cheapest_first: keep the cheapest trips instead of the first on the page.
        requested_searches: if given, only searches with a matching ``file_path`` are captured.
    """

    def filter_requested(df: DataFrame) -> DataFrame:
        return (
            df
            if requested_searches is None
            else df.join(requested_searches, "file_path", "left_semi")
        )

    pending_pages = filter_missing_files(_with_file_path(pages), lake_folder)
    reason = col("reason")
    extracted = _extract_offers(
        pending_pages, selectors, hub, max_offers, cheapest_first
    )
    with preferring(pages.sparkSession, LARGE_ROWS_SETTINGS):
        extracted = materialize(extracted, "extracted")
    rejected_pages = extracted.filter(reason.isNotNull()).select(
        "file_path", "page_id", reason
    )
    quarantine_rows(filter_requested(rejected_pages), f"{output_folder}/quarantine")

    valid_pages = extracted.filter(reason.isNull())
    selected_pages = filter_requested(
        first_row_per_key(valid_pages, ["file_path"], ["fetched_at", "page_id"])
    )
    # Write the journal first so that it covers every file even if the run is interrupted mid-write.
    journal = StoredTable(pages.sparkSession, f"{output_folder}/journal")
    run_no = journal.version + 1
    journal.append(_build_journal_entries(selected_pages, run_no), run_no)
    n_written = write_files(_build_lake_files(selected_pages, hub), lake_folder)

    status_counts = (
        count_if(_classify_search_result() == status)
        for status in ("hub", "fallback", "empty")
    )
    totals = (zeroifnull(F.sum(name)) for name in ("n_offers", "n_kept"))
    entries = journal.read().filter(col("run_no") == run_no)
    result = CaptureResult(n_written, *entries.agg(*status_counts, *totals).first())
    log.info("%s: %s", lake_folder, result)
    return result


def _with_journal(
    searches: DataFrame, lake_folder: str, output_folder: str
) -> DataFrame:
    """Add ``has_file`` (true or null) and the latest journal entry for each captured file."""
    journal = StoredTable(searches.sparkSession, f"{output_folder}/journal").read()
    latest_entries = first_row_per_key(
        journal.withColumn("age", -col("run_no")), ["file_path"], ["age"]
    )
    files = find_existing_files(searches, lake_folder).join(
        latest_entries, "file_path", "left"
    )
    return searches.join(files.withColumn("has_file", lit(True)), "file_path", "left")


def get_capture_status(
    pages: DataFrame, lake_folder: str, output_folder: str
) -> DataFrame:
    """Return the status of each search in `pages` across `capture_pages` runs on these folders.

    ``status`` is ``written`` or ``empty`` for files these runs wrote, ``skipped`` for a file from
    another source, and ``failed`` if no file exists yet.
    """
    searches = _with_file_path(pages).select("file_path").distinct()
    n_kept = col("n_kept")
    status = when(n_kept > 0, "written").when(n_kept == 0, "empty")
    status = status.when(col("has_file"), "skipped").otherwise("failed")
    return _with_journal(searches, lake_folder, output_folder).select(
        "file_path", status.alias("status"), "page_id", n_kept.alias("n_records")
    )


def capture_plans(
    plans: DataFrame,
    pages: DataFrame,
    selectors: Sequence[Selector],
    lake_folder: str,
    output_folder: str,
    hub: str = HUB,
    max_offers: int = OFFERS_PER_SEARCH,
) -> tuple[CaptureResult, DataFrame]:
    """Capture the cheapest trips for each search in `plans` and log its status.

    Writes ``invalid_plans`` and the returned ``search_log`` to `output_folder`, in addition to the
    `capture_pages` tables. A search is ``skipped`` if its file came from another source,
    ``not_fetched`` if it has no page, ``failed`` if it has no valid page, and otherwise ``hub``,
    ``fallback`` or ``empty``.
    """
    quarantine_invalid_plans(plans, output_folder)
    planned_searches = materialize(
        expand_searches(plans).select("file_path").distinct(), "planned"
    )
    result = capture_pages(
        pages,
        selectors,
        lake_folder,
        output_folder,
        hub,
        max_offers,
        True,
        planned_searches,
    )
    page_counts = (
        _with_file_path(pages).groupBy("file_path").agg(count("*").alias("n_loads"))
    )
    unwritten_status = when(col("has_file"), "skipped").when(
        col("n_loads") > 0, "failed"
    )
    status = coalesce(
        _classify_search_result(), unwritten_status, lit("not_fetched")
    ).alias("status")
    metric_cols = [
        "n_items",
        "n_offers",
        "n_hub_offers",
        "n_kept",
        "kept_items",
        "kept_prices",
    ]
    searches = _with_journal(planned_searches, lake_folder, output_folder).join(
        page_counts, "file_path", "left"
    )
    search_log = searches.select("file_path", status, *metric_cols)
    return result, publish(search_log, f"{output_folder}/search_log")


def read_captured_offers(spark: SparkSession, lake_folder: str) -> DataFrame:
    """Read captured offers back as written. A header-only file yields one row with ``row_no`` 0."""
    records = lake_records(
        read_lake(spark, lake_folder), null_marks=(), every_file=True
    )
    typed_df = with_types(records).withColumn("price", col("price").try_cast("bigint"))
    return typed_df.select(
        col("source_file").alias("file_path"), "row_no", *OFFER_COLUMNS
    )


def capture_pages_to_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture all saved pages into an empty lake, and read that lake back."""
    pages = read_pages(spark, data_dir)
    selectors = read_selectors(spark, data_dir)
    lake_folder = make_unique_path(spark, "lake")
    capture_pages(pages, selectors, lake_folder, make_unique_path(spark, "capture"))
    return read_captured_offers(spark, lake_folder)


def capture_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a capture into the existing lake that is interrupted halfway and then resumed."""
    pages = read_pages(spark, data_dir)
    selectors = read_selectors(spark, data_dir)
    lake_folder = restored_lake(spark, data_dir)
    output_folder = make_unique_path(spark, "capture")
    in_first_batch, _ = ordered_batches(pages, "fetched_at", 2)
    capture_pages(pages.filter(in_first_batch), selectors, lake_folder, output_folder)
    capture_pages(pages, selectors, lake_folder, output_folder)
    return get_capture_status(pages, lake_folder, output_folder)


def capture_planned_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the planned searches into the existing lake and return the search log."""
    pages = read_pages(spark, data_dir)
    selectors = read_selectors(spark, data_dir)
    folders = restored_lake(spark, data_dir), make_unique_path(spark, "capture")
    _, search_log = capture_plans(
        read_plans(spark, data_dir), pages, selectors, *folders
    )
    return search_log
