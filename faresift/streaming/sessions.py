"""Sessionization of capture runs, used to detect stalls and restarts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, pmod, struct
from pyspark.sql.streaming import StreamingQuery

from faresift.functions.times import epoch_seconds
from faresift.operators.joins import salted_join
from faresift.plans.items import read_searches
from faresift.sources.stored import StoredTable
from faresift.streaming.job import StreamJob, replay
from faresift.workspace import make_unique_path

_SESSION_KEY = ["plan_id", "started_at", "ended_at"]
_ROUTE_KEY = ["origin", "destination"]

# Plans with nearby IDs run at about the same time, so co-locating them limits the partitions a
# batch touches. Taking the group number modulo _N_GROUPS caps the total partition count.
_PLANS_PER_GROUP = 1024
_N_GROUPS = 4096


def merge_into_sessions(intervals: DataFrame, max_gap_seconds: int) -> DataFrame:
    """Merge each plan's activity intervals that are at most `max_gap_seconds` apart.

    `intervals` has the `_SESSION_KEY` and `_ROUTE_KEY` columns and ``n_searches``. The result has
    one row per session and route, plus a totals row with a null route for each session.

    Intervals are bucketed by start time into slots of `max_gap_seconds`. Those in the same slot
    always share a session, so the window that detects session boundaries processes one row per
    slot, regardless of how many searches a plan makes.
    """
    slot_key = ["plan_id", "slot"]
    started_at = col("started_at")
    ended_at = col("ended_at")
    bucketed = intervals.withColumn(
        "slot", floor(epoch_seconds(started_at) / max_gap_seconds)
    )
    plan_window = Window.partitionBy("plan_id").orderBy("slot")
    previous_end = F.max(ended_at).over(
        plan_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_restart = (
        epoch_seconds(started_at) - epoch_seconds(previous_end) > max_gap_seconds
    )
    session_window = Window.partitionBy("plan_id", "session_no")
    bounds = (
        bucketed.groupBy(*slot_key)
        .agg(F.min(started_at).alias("started_at"), F.max(ended_at).alias("ended_at"))
        .withColumn("is_restart", is_restart)
        .withColumn("session_no", count_if("is_restart").over(plan_window))
        .select(
            *slot_key,
            F.min(started_at).over(session_window).alias("started_at"),
            F.max(ended_at).over(session_window).alias("ended_at"),
        )
    )
    return (
        salted_join(
            bucketed.drop("started_at", "ended_at"),
            bounds,
            slot_key,
            struct(*_ROUTE_KEY),
        )
        .groupBy(*_SESSION_KEY, *_ROUTE_KEY)
        .agg(F.sum("n_searches").alias("n_searches"))
        .groupingSets(
            [[*_SESSION_KEY, *_ROUTE_KEY], _SESSION_KEY], *_SESSION_KEY, *_ROUTE_KEY
        )
        .agg(F.sum("n_searches").alias("n_searches"), count("*").alias("n_routes"))
    )


class CrawlSessions(StreamJob):
    """Sessionizes each capture run. A late search is included and may merge two sessions.

    Spark's session windows need a watermark to emit output and then drop late rows, so each batch
    is merged with the stored sessions instead.
    """

    def start(self, searches: DataFrame, max_gap_seconds: int = 300) -> StreamingQuery:
        """Sessionize a stream of searches. A gap over `max_gap_seconds` starts a new session."""
        plan_group = pmod(floor(col("plan_id") / _PLANS_PER_GROUP), lit(_N_GROUPS))

        def sessionize(df: DataFrame) -> DataFrame:
            return merge_into_sessions(df, max_gap_seconds).withColumn(
                "plan_group", plan_group
            )

        def merge_sessions(stored: DataFrame, updates: DataFrame) -> DataFrame:
            return sessionize(
                stored.unionByName(updates).filter(col("origin").isNotNull())
            )

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self._table().merge(sessionize(batch), merge_sessions, batch_id)

        intervals = searches.select(
            "plan_id",
            col("fetched_at").alias("started_at"),
            col("fetched_at").alias("ended_at"),
            *_ROUTE_KEY,
            lit(1).alias("n_searches"),
        )
        return self._start(intervals.writeStream.foreachBatch(process_batch))

    def read(self) -> DataFrame:
        """Return one row per session, with its search count and distinct route count."""
        totals = self._table().read().filter(col("origin").isNull())
        return totals.select(*_SESSION_KEY, "n_searches", "n_routes")

    def _table(self) -> StoredTable:
        return StoredTable(self._spark, f"{self._folder}/table", ["plan_group"])


def stream_crawl_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all searches and return the sessions of every capture run."""
    job = CrawlSessions(spark, make_unique_path(spark, "sessions"))
    replay(job.start, (read_searches(spark, data_dir), "search_id"))
    return job.read()
