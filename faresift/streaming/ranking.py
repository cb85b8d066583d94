"""Incremental ranking of streaming offers. Late offers are never dropped."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from faresift.functions import paths
from faresift.functions.times import week_start
from faresift.operators.selection import first_row_per_key, top_distinct
from faresift.plans.offers import read_offers
from faresift.plans.ranking import OFFER_RANK_COLUMNS, select_ranking_columns
from faresift.schema import DEPARTURE_KEY
from faresift.settings import DEFAULT_PREFERENCES, Preferences
from faresift.sources.stored import StoredTable
from faresift.streaming.job import StreamJob, replay
from faresift.workspace import make_unique_path

_RANKING_INPUT_COLUMNS = ["offer_id", *DEPARTURE_KEY, "transit_city", "price"]


class LiveBestOffers(StreamJob):
    """Maintains the best offer per departure. Each batch upserts only the affected flight weeks.

    The stored table is the job's only state. A streaming aggregation would keep a second copy of
    every departure ever seen, since none can be evicted by a watermark.
    """

    def start(
        self, offers: DataFrame, preferences: Preferences = DEFAULT_PREFERENCES
    ) -> StreamingQuery:
        """Start upserting the best offers from a stream of offers."""
        candidates = select_ranking_columns(
            offers, preferences, "flight_no"
        ).withColumn("flight_week", week_start(paths.flight_day(col("date_folder"))))
        return self._start(candidates.writeStream.foreachBatch(self._upsert))

    def read(self) -> DataFrame:
        """Return the best offer for each departure."""
        offers = self._table().read()
        return offers.select(
            *DEPARTURE_KEY, "offer_id", "flight_no", "flight_type", "price_num"
        )

    def _table(self) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder}/table", ["flight_week"])

    def _upsert(self, batch: DataFrame, batch_id: int) -> None:
        def merge_best_offers(stored: DataFrame, updates: DataFrame) -> DataFrame:
            return first_row_per_key(
                stored.unionByName(updates), DEPARTURE_KEY, OFFER_RANK_COLUMNS
            )

        self._table().merge(
            first_row_per_key(batch, DEPARTURE_KEY, OFFER_RANK_COLUMNS),
            merge_best_offers,
            batch_id,
        )


class LiveLeaderboard(StreamJob):
    """Maintains the global top-N departures, overwriting the table after each batch.

    The leaderboard is the job's only state. A departure that drops out can only re-enter with an
    offer better than all its previous ones, so its history is not needed.
    """

    def start(
        self, offers: DataFrame, preferences: Preferences = DEFAULT_PREFERENCES
    ) -> StreamingQuery:
        """Start updating the leaderboard from a stream of offers."""
        table = self._table()

        def process_batch(candidates: DataFrame, batch_id: int) -> None:
            if table.has_batch(batch_id):
                return
            if table.version:
                candidates = candidates.unionByName(table.read().drop("place"))
            leaderboard = top_distinct(
                candidates, DEPARTURE_KEY, OFFER_RANK_COLUMNS, preferences.size
            )
            table.replace(leaderboard, batch_id)

        return self._start(
            select_ranking_columns(offers, preferences).writeStream.foreachBatch(
                process_batch
            )
        )

    def read(self) -> DataFrame:
        """Return the leaderboard, with each departure's rank in ``place``."""
        leaderboard = self._table().read()
        return leaderboard.select(
            "place", "offer_id", *DEPARTURE_KEY, "flight_type", "price_num"
        )

    def _table(self) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder}/table")


def stream_best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all offers and return the best offer for each departure."""
    job = LiveBestOffers(spark, make_unique_path(spark, "best"))
    offers = read_offers(spark, data_dir).select(*_RANKING_INPUT_COLUMNS, "flight_no")
    replay(job.start, (offers, "offer_id"))
    return job.read()


def stream_top_ten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all offers and return the top ten departures."""
    job = LiveLeaderboard(spark, make_unique_path(spark, "board"))
    replay(
        job.start,
        (read_offers(spark, data_dir).select(_RANKING_INPUT_COLUMNS), "offer_id"),
    )
    return job.read()
