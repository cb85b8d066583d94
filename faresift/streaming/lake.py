"""Incremental ingestion of lake files into the merged table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from faresift.functions import paths
from faresift.operators.batches import ordered_batches
from faresift.sources.folders import read_files, write_files
from faresift.sources.lake import (
    RECORD_COLUMNS,
    lake_records,
    list_lake,
    parse_files,
    unreadable_files,
)
from faresift.sources.storage import Folder
from faresift.sources.tables import read_table
from faresift.streaming.job import N_DELIVERIES, StreamJob
from faresift.workspace import make_unique_path

_COLUMNS = [*RECORD_COLUMNS, "status"]
_SCHEMA = ", ".join(
    f"{name} {'int' if name == 'row_no' else 'string'}" for name in _COLUMNS
)
_NOTIFICATION_SCHEMA = "file_path string"


class LakeIngest(StreamJob):
    """Ingests each lake file once, using its own encoding and header, even if it is late or old.

    The source is a stream of file notifications. Spark's file source would list the whole lake and
    track every path on the driver; here the listing is distributed and a table tracks the paths.
    """

    def start(self, lake_folder: str) -> StreamingQuery:
        """Run `announce` on `lake_folder`, then consume the job's own notifications."""
        self.announce(lake_folder)
        notifications = self._spark.readStream.schema(_NOTIFICATION_SCHEMA).parquet(
            self._notices_folder()
        )
        return self.start_from_notices(notifications, lake_folder)

    def announce(self, lake_folder: str) -> None:
        """Write a notification for each new file. Files must be created atomically.

        A running query picks up the notifications in its next batch. Do not call concurrently.
        """
        seen_files = self._spark.read.schema(_NOTIFICATION_SCHEMA).parquet(
            self._notices_folder()
        )
        new_files = list_lake(self._spark, lake_folder).join(
            seen_files, "file_path", "left_anti"
        )
        new_files.hint("rebalance").write.mode("append").parquet(self._notices_folder())

    def start_from_notices(
        self, notifications: DataFrame, lake_folder: str
    ) -> StreamingQuery:
        """Ingest files from any stream that emits each new ``file_path`` exactly once.

        If the storage system or the crawlers send notifications, no lake listing is needed.
        """
        valid_paths = notifications.filter(
            paths.misplacement(col("file_path")).isNull()
        )
        records = lake_records(
            parse_files(read_files(valid_paths, lake_folder)), every_file=True
        )
        return self._start_appending(records.select(_COLUMNS), partition_by=["status"])

    def read(self) -> DataFrame:
        """Return the merged table, with one row per record."""
        df = self._read_appended(_SCHEMA)
        return df.filter(col("status") == "loaded").select(RECORD_COLUMNS)

    def quarantine(self) -> DataFrame:
        """Return ``file_path`` and ``reason`` for unreadable files."""
        df = self._read_appended(_SCHEMA)
        return unreadable_files(df.withColumnRenamed("source_file", "file_path"))

    def _notices_folder(self) -> str:
        location = f"{self._folder}/notices"
        Folder(self._spark, location).ensure()
        return location


def stream_lake_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived files into a lake folder in batches and return the merged table."""
    archive = read_table(spark, data_dir, "lake_files")
    lake_folder = make_unique_path(spark, "lake")
    job = LakeIngest(spark, make_unique_path(spark, "ingest"))
    for batch_filter in ordered_batches(archive, "modified_at", N_DELIVERIES):
        write_files(archive.filter(batch_filter), lake_folder)
        job.start(lake_folder).awaitTermination()
    return job.read()
