"""Stored tables maintained by incremental batch upserts.

Each table is partitioned by flight date, which is part of its key. A batch rewrites only the
affected partitions, so past flights are never re-read. Upserts are idempotent per batch id.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    instr,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    substr,
    substring_index,
    when,
    xxhash64,
)

from faresift.functions import paths
from faresift.functions.text import first_token, stripped_or_null
from faresift.functions.times import week_start
from faresift.operators.batches import ordered_batches
from faresift.operators.joins import salted_join
from faresift.operators.running import number_within
from faresift.operators.selection import first_row_per_key
from faresift.plans.items import (
    ITEM_KEY,
    item_is_flight,
    parse_item_price,
    read_items,
    read_searches,
)
from faresift.plans.offers import read_offers
from faresift.plans.ranking import OFFER_RANK_COLUMNS, select_ranking_columns
from faresift.schema import DEPARTURE_KEY, SEARCH_KEY
from faresift.settings import DEFAULT_PREFERENCES, Preferences
from faresift.sources.stored import BatchId, StoredTable
from faresift.workspace import materialize, make_unique_path

# Merged-lake partitions above this row count are split across tasks. This does not affect results.
ROWS_PER_MERGE = 1_000_000


def _union_stored_and_changes(stored: DataFrame, changes: DataFrame) -> DataFrame:
    """Union both inputs with an ``is_new`` flag so redelivered rows can replace stored ones."""
    return stored.withColumn("is_new", lit(False)).unionByName(
        changes.withColumn("is_new", lit(True))
    )


class BestOffersStore:
    """Store of the best offer per departure, with its observation count and first/last seen times."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        preferences: Preferences = DEFAULT_PREFERENCES,
    ):
        self._table = StoredTable(spark, location, ["flight_week"])
        self._preferences = preferences

    def apply(self, offers: DataFrame, batch_id: BatchId) -> None:
        """Upsert a batch of offers by departure key."""
        changes = first_row_per_key(
            select_ranking_columns(offers, self._preferences, "data_get_time"),
            DEPARTURE_KEY,
            OFFER_RANK_COLUMNS,
            n_seen=count("*"),
            first_seen=F.min("data_get_time"),
            last_seen=F.max("data_get_time"),
        ).drop("data_get_time")
        flight_week = week_start(paths.flight_day(col("date_folder")))
        self._table.merge(
            changes.withColumn("flight_week", flight_week), self._combine, batch_id
        )

    @staticmethod
    def _combine(stored: DataFrame, changes: DataFrame) -> DataFrame:
        return first_row_per_key(
            stored.unionByName(changes),
            DEPARTURE_KEY,
            OFFER_RANK_COLUMNS,
            n_seen=F.sum("n_seen"),
            first_seen=F.min("first_seen"),
            last_seen=F.max("last_seen"),
        )

    def read(self) -> DataFrame:
        """Read the table as of the last committed batch."""
        return self._table.read().select(
            *DEPARTURE_KEY,
            "offer_id",
            "flight_type",
            "price_num",
            "n_seen",
            "first_seen",
            "last_seen",
        )


class CurrentOffersStore:
    """Store of the offers from the latest search for each route and flight date.

    Each search is also stored as a marker row with a null ``item_no``. For an empty search, that
    row acts as a tombstone, preventing a late-arriving older search from restoring stale offers.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._table = StoredTable(spark, location, ["flight_week"])

    def apply(self, searches: DataFrame, items: DataFrame, batch_id: BatchId) -> None:
        """Upsert a batch of searches and their items, replacing the results of older searches."""
        offers = items.filter(item_is_flight()).select(
            *ITEM_KEY,
            first_token(col("flight_no_text")).alias("flight_no"),
            stripped_or_null(col("depart_time_text")).alias("departure_time"),
            parse_item_price().alias("price"),
        )
        offers_and_markers = offers.distinct().unionByName(
            searches.select("search_id"), allowMissingColumns=True
        )
        changes = salted_join(
            offers_and_markers,
            self._latest(searches),
            ["search_id"],
            "item_no",
            census=items,
        )
        flight_week = week_start(col("flight_date"))
        self._table.merge(
            changes.withColumn("flight_week", flight_week), self._combine, batch_id
        )

    @staticmethod
    def _latest(searches: DataFrame, *tie_breakers: str) -> DataFrame:
        latest = F.max(struct("fetched_at", "search_id", *tie_breakers)).alias("latest")
        return searches.groupBy(*SEARCH_KEY).agg(latest).select(*SEARCH_KEY, "latest.*")

    @classmethod
    def _combine(cls, stored: DataFrame, changes: DataFrame) -> DataFrame:
        combined = _union_stored_and_changes(stored, changes)
        join_key = ["search_id", "is_new"]
        latest_searches = cls._latest(
            combined.filter(col("item_no").isNull()), "is_new"
        ).select(join_key)
        return salted_join(combined, latest_searches, join_key, "item_no", "left_semi")

    def read(self) -> DataFrame:
        """Read the current offers as of the last committed batch."""
        offers = self._table.read().filter(col("item_no").isNotNull())
        return offers.select(
            *SEARCH_KEY,
            "item_no",
            "search_id",
            "fetched_at",
            "flight_no",
            "departure_time",
            "price",
        )


class MergedLakeStore:
    """Store that merges multiple crawlers' lakes, partitioned by flight date and fetch date.

    A file's ``target`` is its path without the crawler folder. For each target, all offers from
    the latest file are kept, and ``n_versions`` counts the distinct files. Every ingested file is
    tracked by one marker row with a null ``row_no``, so a redelivered file is counted only once.
    """

    _DAYS = ["flight_day", "fetch_day"]

    def __init__(self, spark: SparkSession, location: str):
        self._table = StoredTable(spark, location, self._DAYS, ["target"])

    def apply(self, offers: DataFrame, batch_id: BatchId) -> None:
        """Merge a batch of complete files, preserving other targets in the same partitions."""
        if self._table.has_batch(batch_id):
            return
        # Each file contributes its offers plus one marker row.
        files = offers.groupBy("source_file").agg(
            F.max("data_get_time").alias("file_time"), (count("*") + 1).alias("n_rows")
        )
        files = materialize(self._placed(files), "files")
        merge_fn = partial(self._merged, self._placed(offers), files.drop("n_rows"))
        self._table.rewrite(files, merge_fn, batch_id, ROWS_PER_MERGE)

    @staticmethod
    def _placed(df: DataFrame) -> DataFrame:
        source_file = col("source_file")
        target = col("target")
        df = df.withColumn("target", substr(source_file, instr(source_file, "/") + 1))
        return df.withColumns(
            {
                "flight_day": paths.flight_day(target),
                "fetch_day": paths.fetch_day(target),
            }
        )

    @classmethod
    def _merged(
        cls,
        offers: DataFrame,
        files: DataFrame,
        stored: DataFrame | None,
        is_oversized: Column | None,
    ) -> DataFrame:
        """Return the merged rows of the affected partitions, repartitioned for writing."""
        if stored is None:
            stored = cls._changes(offers.limit(0), files.limit(0))
        inputs = offers, files, stored
        if is_oversized is None:
            return cls._merged_at_once(*inputs)
        regular_partitions = cls._merged_at_once(
            *(df.filter(~is_oversized) for df in inputs)
        )
        return regular_partitions.unionByName(
            cls._merged_in_parts(*(df.filter(is_oversized) for df in inputs))
        )

    @classmethod
    def _merged_at_once(
        cls, offers: DataFrame, files: DataFrame, stored: DataFrame
    ) -> DataFrame:
        """Merge with a single shuffle and sort, shared by file selection, row numbering and the write."""
        source_file = col("source_file")
        is_file = col("is_file")
        latest_version = col("newest")
        existing = stored.withColumn("is_file", col("row_no").isNull()).drop(
            "row_no", "n_versions"
        )
        incoming = offers.withColumn("is_file", lit(False)).unionByName(
            files.withColumn("is_file", lit(True)), allowMissingColumns=True
        )
        # Within a target, offers sort before file markers, and each file's latest marker sorts last.
        ordered_window = Window.partitionBy(*cls._DAYS, "target").orderBy(
            is_file, source_file, "file_time", "is_new", "offer_id"
        )
        unbounded_window = ordered_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        version = when(is_file, struct("file_time", source_file, "is_new"))
        is_latest = ~source_file.eqNullSafe(lead(source_file).over(ordered_window))
        in_latest_version = (source_file == latest_version["source_file"]) & (
            col("is_new") == latest_version["is_new"]
        )
        deduplicated = (
            _union_stored_and_changes(existing, incoming)
            .repartition(*cls._DAYS)
            .withColumns(
                {
                    "newest": F.max(version).over(unbounded_window),
                    "is_latest": is_latest,
                }
            )
            .filter(when(is_file, col("is_latest")).otherwise(in_latest_version))
        )
        window_cols = {
            "row_no": when(~is_file, row_number().over(ordered_window).cast("bigint")),
            "n_versions": when(~is_file, count_if(is_file).over(unbounded_window)),
        }
        file_time = when(is_file, col("file_time")).otherwise(
            latest_version["file_time"]
        )
        return (
            deduplicated.withColumns(window_cols)
            .withColumn("file_time", file_time)
            .select(stored.columns)
        )

    @classmethod
    def _merged_in_parts(
        cls, offers: DataFrame, files: DataFrame, stored: DataFrame
    ) -> DataFrame:
        """Compute the same merge in stages so that no single task processes an entire day or file."""
        merged = cls._combine(stored, cls._changes(offers, files))
        return merged.select(stored.columns).hint("rebalance", *cls._DAYS)

    @classmethod
    def _changes(cls, offers: DataFrame, files: DataFrame) -> DataFrame:
        path_cols = "target", *cls._DAYS
        latest_files = cls._newest(files)
        latest_offers = number_within(
            offers.drop(*path_cols), ["source_file"], "offer_id", "row_no", latest_files
        )
        return cls._placed(latest_offers).unionByName(files, allowMissingColumns=True)

    @staticmethod
    def _newest(files: DataFrame, *tie_breakers: str) -> DataFrame:
        latest_version = F.max(struct("file_time", "source_file", *tie_breakers))
        return (
            files.groupBy("target")
            .agg(latest_version.alias("newest"), count("*").alias("n_versions"))
            .select("target", "newest.*", "n_versions")
        )

    @classmethod
    def _combine(cls, stored: DataFrame, changes: DataFrame) -> DataFrame:
        # Materialize the union so that each of the many stored partitions is scanned only once.
        combined = materialize(
            _union_stored_and_changes(stored, changes), "old-and-new"
        )
        join_key = ["source_file", "is_new"]
        files = (
            combined.filter(col("row_no").isNull())
            .groupBy("source_file", "target", *cls._DAYS)
            .agg(F.max(struct("file_time", "is_new")).alias("latest"))
            .select("source_file", "target", *cls._DAYS, "latest.*")
        )
        latest_files = cls._newest(files, "is_new").select(*join_key, "n_versions")
        offers = combined.filter(col("row_no").isNotNull()).drop("n_versions")
        latest_offers = salted_join(offers, latest_files, join_key, "offer_id")
        return latest_offers.unionByName(files, allowMissingColumns=True)

    def read(self) -> DataFrame:
        """Read the merged offers. Filters on ``flight_day`` and ``fetch_day`` prune partitions."""
        return self._table.read().filter(col("row_no").isNotNull()).drop("file_time")


def best_offers_upsert(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Upsert the entire offer table in batches and return the stored best offers."""
    offers = read_offers(spark, data_dir)
    store = BestOffersStore(spark, make_unique_path(spark, "best"))
    for batch_id, batch_filter in enumerate(
        ordered_batches(offers, "offer_id", n_batches)
    ):
        store.apply(offers.filter(batch_filter), batch_id)
    return store.read()


def current_offers_upsert(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Upsert all searches in batches and return the stored current offers."""
    searches = read_searches(spark, data_dir)
    items = read_items(spark, data_dir)
    store = CurrentOffersStore(spark, make_unique_path(spark, "current"))
    for batch_id, batch_filter in enumerate(
        ordered_batches(searches, "search_id", n_batches)
    ):
        store.apply(searches.filter(batch_filter), items.filter(batch_filter), batch_id)
    return store.read()


def merge_crawler_lakes(
    spark: SparkSession, data_dir: str, n_batches: int = 3
) -> DataFrame:
    """Merge all crawlers' files, batched by crawler, and return the merged offers."""
    offers = read_offers(spark, data_dir)
    store = MergedLakeStore(spark, make_unique_path(spark, "merged"))
    crawler = substring_index("source_file", "/", 1)
    for batch_id in range(n_batches):
        batch_filter = pmod(xxhash64(crawler), lit(n_batches)) == batch_id
        store.apply(offers.filter(batch_filter), batch_id)
    return store.read().select(
        "target",
        col("row_no").cast("int"),
        "offer_id",
        "source_file",
        "n_versions",
        "flight_no",
        "departure_time",
        "price",
        "data_get_time",
    )
