"""Streaming jobs that parse crawled pages and item texts into offers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, inline_outer, sequence
from pyspark.sql.streaming import StreamingQuery

from faresift.functions.times import seconds_between
from faresift.operators.joins import salted_join
from faresift.plans.items import (
    ITEM_KEY,
    item_is_flight,
    parse_item_price,
    kept_items,
    build_offer_columns,
    read_items,
    read_searches,
)
from faresift.schema import OFFER_TYPES, SEARCH_KEY
from faresift.settings import HUB, OFFERS_PER_SEARCH
from faresift.sources.pages import (
    FAILED_OUTCOMES,
    Selector,
    get_failed_pages,
    extract_page_items,
    read_pages,
    read_selectors,
    scan_pages,
)
from faresift.sources.stored import StoredTable
from faresift.streaming.job import StreamJob, replay
from faresift.workspace import materialize, make_unique_path


class PageCapture(StreamJob):
    """Extracts and filters the offers on each page. Stateless, since pages are independent."""

    _SCHEMA = "page_id bigint, item_no int, {}, outcome string".format(
        ", ".join(f"{name} {data_type}" for name, data_type in OFFER_TYPES.items())
    )

    def start(
        self,
        pages: DataFrame,
        selectors: Sequence[Selector],
        hub: str = HUB,
        max_offers: int = OFFERS_PER_SEARCH,
    ) -> StreamingQuery:
        """Append the first `max_offers` trips via the hub from each page.

        Falls back to the first trips on the page if none goes via the hub.
        """
        selected_items = inline_outer(
            kept_items(extract_page_items(selectors), hub, max_offers)
        )
        offer_columns = build_offer_columns(col("fetched_at"), hub)
        offers = (
            scan_pages(
                pages.select("page_id", *SEARCH_KEY, "fetched_at", "html"), selectors
            )
            .select("page_id", *SEARCH_KEY, "fetched_at", "outcome", selected_items)
            .select("page_id", "item_no", *offer_columns, "outcome")
        )
        return self._start_appending(offers, partition_by=["outcome"])

    def read(self) -> DataFrame:
        """Return the selected offers with their page ID and position on the page."""
        return (
            self._read_appended(self._SCHEMA)
            .filter(col("item_no").isNotNull())
            .drop("outcome")
        )

    def empty_pages(self) -> DataFrame:
        """Return ``page_id`` and ``outcome`` for valid pages with no flights."""
        is_empty = col("item_no").isNull() & ~col("outcome").isin(FAILED_OUTCOMES)
        return (
            self._read_appended(self._SCHEMA)
            .filter(is_empty)
            .select("page_id", "outcome")
        )

    def quarantine(self) -> DataFrame:
        """Return ``page_id`` and ``reason`` for pages that must be fetched again."""
        return get_failed_pages(self._read_appended(self._SCHEMA))


class ItemEnrichment(StreamJob):
    """Joins a stream of items to a stream of searches, regardless of arrival order.

    Late rows are never dropped, and no state store is used. Searches, matched offers and pending
    items are persisted in tables partitioned by ``read_day``. Each search is written to every day
    partition in which an item could match it, so a batch only touches its own partitions.
    """

    _SCHEMA = """search_id bigint, item_no int, origin string, destination string,
        flight_date date, read_at timestamp_ntz, delay_seconds bigint, price bigint"""
    _ITEM = ["read_day", *ITEM_KEY, "read_at", "price"]
    _SEARCH = ["read_day", "search_id", *SEARCH_KEY, "fetched_at", "closes_at"]

    def start(
        self, items: DataFrame, searches: DataFrame, max_delay_seconds: int = 300
    ) -> StreamingQuery:
        """Append each distinct flight read within `max_delay_seconds` after its search."""
        flights = items.filter(item_is_flight()).withColumns(
            {"read_day": col("read_at").cast("date"), "price": parse_item_price()}
        )
        closes_at = col("fetched_at") + expr(f"INTERVAL {max_delay_seconds:d} SECONDS")
        days = sequence(col("fetched_at").cast("date"), closes_at.cast("date"))
        search_days = searches.withColumns(
            {"closes_at": closes_at, "read_day": explode(days)}
        )
        events = flights.select(self._ITEM).unionByName(
            search_days.select(self._SEARCH), True
        )
        return self._start(events.writeStream.foreachBatch(self._apply))

    def read(self) -> DataFrame:
        """Return the matched offers."""
        matched = self._table("matched")
        empty_df = self._spark.createDataFrame([], self._SCHEMA)
        return matched.read().select(empty_df.columns) if matched.version else empty_df

    def waiting(self) -> DataFrame:
        """Return the pending items, which have no search for their ``read_day`` yet."""
        return self._table("waiting").read()

    def _table(self, name: str) -> StoredTable:
        return StoredTable(
            self._spark, f"{self._folder}/{name}", ["read_day"], ["search_id"]
        )

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        """Process a micro-batch.

        Pending items are removed last, so a batch retried after a crash still finds them.
        """
        searches, matched, pending = map(
            self._table, ["searches", "matched", "waiting"]
        )
        batch = materialize(batch, "arrivals")
        is_item = col("item_no").isNotNull()
        searches.append(batch.filter(~is_item).select(self._SEARCH), batch_id)
        items = batch.filter(is_item).select(self._ITEM)
        if pending.version:
            items = items.unionByName(pending.read(partitions_of=batch))
        lookup = searches.read(partitions_of=batch).distinct()
        join_key = ["read_day", "search_id"]
        joined = salted_join(
            items.distinct(), lookup, join_key, "item_no", "left", census=items
        )
        joined = materialize(joined, "items")
        fetched_at = col("fetched_at")

        in_window = joined.filter(col("read_at").between(fetched_at, col("closes_at")))
        if matched.version:
            in_window = in_window.join(
                matched.read(partitions_of=batch), ITEM_KEY, "left_anti"
            )
        delay = seconds_between(fetched_at, col("read_at")).alias("delay_seconds")
        matched.append(in_window.select(*self._ITEM, *SEARCH_KEY, delay), batch_id)
        unmatched = joined.filter(fetched_at.isNull()).select(self._ITEM)
        pending.replace_partitions(unmatched, batch, batch_id)


def stream_page_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all saved pages through `PageCapture` and return the selected offers."""
    job = PageCapture(spark, make_unique_path(spark, "pages"))
    selectors = read_selectors(spark, data_dir)
    replay(
        lambda pages: job.start(pages, selectors),
        (read_pages(spark, data_dir), "page_id"),
    )
    return job.read()


def stream_item_enrichment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all items and searches through `ItemEnrichment` and return the matched offers."""
    items = read_items(spark, data_dir).select(
        *ITEM_KEY, "read_at", "flight_no_text", "depart_time_text", "price_text"
    )
    job = ItemEnrichment(spark, make_unique_path(spark, "enriched"))
    replay(job.start, (items, "read_at"), (read_searches(spark, data_dir), "search_id"))
    return job.read()
