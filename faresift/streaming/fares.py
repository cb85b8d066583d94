"""Streaming fare monitoring: daily summaries and price drop alerts."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, least, lit, min_by, nvl, window
from pyspark.sql.streaming import StreamingQuery

from faresift.functions.times import as_instant, week_start
from faresift.operators.joins import salted_join
from faresift.operators.running import with_preceding_min
from faresift.plans.offers import get_dated_fares, get_priced_offers, read_offers
from faresift.schema import ROUTE_KEY, ROUTE_DATE_KEY
from faresift.sources.stored import StoredTable
from faresift.streaming.job import StreamJob, replay, state_in_partitions
from faresift.workspace import materialize, make_unique_path

_OFFER_FIELDS = ["offer_id", *ROUTE_DATE_KEY, "data_get_time"]


def _encode_fare_sort_key() -> Column:
    """Encode ``(fare, offer_id)`` as a single number with the same sort order.

    Spark can hash-aggregate a numeric key, whereas a struct key requires sorting all offers.
    """
    # The multiplier exceeds the 64-bit ID range, and the sentinel sorts null IDs first.
    multiplier = lit(Decimal(10**20))
    null_id_sentinel = lit(Decimal(-(10**19)))
    return col("fare").cast("decimal(9)") * multiplier + nvl(
        "offer_id", null_id_sentinel
    )


class DailyRouteLows(StreamJob):
    """Aggregates fares per route and fetch day, emitting each row once its window closes."""

    _SCHEMA = """departure_city string, arrival_city string, fetch_day date,
        n_offers bigint, low_fare bigint, offer_id bigint"""

    def start(
        self,
        offers: DataFrame,
        grace_period: str = "24 hours",
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start the daily windowed aggregation.

        Args:
            grace_period: watermark delay. A window closes and its state is evicted once an
                offer's event time is this far past the window's end.
            state_partitions: number of state partitions, fixed at the first start. Defaults to
                one per core, since the state is only one row per route and open window, and
                every batch opens and commits every partition.
        """
        summaries = (
            get_dated_fares(offers)
            .withColumn("at", as_instant(col("data_get_time")))
            .withWatermark("at", grace_period)
            .groupBy(window("at", "1 day"), *ROUTE_KEY, "fetch_day")
            .agg(
                count("*").alias("n_offers"),
                F.min("fare").alias("low_fare"),
                min_by("offer_id", _encode_fare_sort_key()).alias("offer_id"),
            )
            .drop("window")
        )
        n_cores = self._spark.sparkContext.defaultParallelism
        with state_in_partitions(offers.sparkSession, state_partitions or n_cores):
            return self._start_appending(summaries)

    def read(self) -> DataFrame:
        """Return the summaries for all closed daily windows."""
        return self._read_appended(self._SCHEMA)


class NewLowAlerts(StreamJob):
    """Alerts when a fare is at least a given percentage below the low for its route and date.

    Previous lows are kept in a stored table, because per-key streaming state would send all of a
    batch's offers for a hot route to one task. Batches must arrive in ``offer_id`` order.
    """

    def start(self, offers: DataFrame, min_drop_percent: int = 10) -> StreamingQuery:
        """Start monitoring a stream of offers for price drops."""
        fares = get_priced_offers(offers, ROUTE_DATE_KEY).select(*_OFFER_FIELDS, "fare")
        fares = fares.withColumn("flight_week", week_start(col("flight_date")))

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._apply(batch, batch_id, min_drop_percent)

        return self._start(fares.writeStream.foreachBatch(process_batch))

    def read(self) -> DataFrame:
        """Return the offers that triggered an alert, with ``fare`` and ``previous_low``."""
        return self._alerts().read()

    def _alerts(self) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder}/table")

    def _apply(self, fares: DataFrame, batch_id: int, min_drop_percent: int) -> None:
        lows = StoredTable(self._spark, f"{self._folder}/lows", ["flight_week"])
        fare = col("fare")
        previous_low = col("previous_low")
        # Only an offer cheaper than all earlier ones in its batch can alert or set a new low.
        is_batch_low = previous_low.isNull() | (fare < previous_low)
        compared = with_preceding_min(
            fares, ROUTE_DATE_KEY, "offer_id", "fare", "previous_low"
        )
        candidates = compared = materialize(compared.filter(is_batch_low), "records")
        if lows.version:
            stored_lows = lows.read(partitions_of=candidates).select(
                *ROUTE_DATE_KEY, fare.alias("known_low")
            )
            compared = salted_join(
                candidates, stored_lows, ROUTE_DATE_KEY, "offer_id", "left"
            ).withColumn("previous_low", least(previous_low, "known_low"))
        alerts = compared.filter(fare * 100 <= previous_low * (100 - min_drop_percent))

        def get_min_fares(df: DataFrame) -> DataFrame:
            return df.groupBy(*ROUTE_DATE_KEY, "flight_week").agg(
                F.min(fare).alias("fare")
            )

        # Write alerts before updating the lows, so a retry computes them from the previous lows.
        self._alerts().append(
            alerts.select(*_OFFER_FIELDS, fare, previous_low), batch_id
        )
        lows.merge(
            get_min_fares(candidates),
            lambda stored, updates: get_min_fares(stored.unionByName(updates)),
            batch_id,
        )


def stream_daily_route_lows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all offers in fetch time order and return the summaries for closed windows."""
    job = DailyRouteLows(spark, make_unique_path(spark, "daily-lows"))
    replay(
        job.start,
        (read_offers(spark, data_dir).select(*_OFFER_FIELDS, "price"), "data_get_time"),
    )
    return job.read()


def stream_new_low_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all offers and return the alerts for price drops of 10% or more."""
    job = NewLowAlerts(spark, make_unique_path(spark, "alerts"))
    replay(
        job.start,
        (read_offers(spark, data_dir).select(*_OFFER_FIELDS, "price"), "offer_id"),
    )
    return job.read()
