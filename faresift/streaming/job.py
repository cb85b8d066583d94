"""Base class and helpers for streaming jobs: checkpoints, triggers and backfills."""

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from faresift.operators.batches import ordered_batches
from faresift.session import preferring, get_target_parallelism
from faresift.workspace import make_unique_path

N_DELIVERIES = 2

# Use RocksDB so that state that grows with the data stays on disk, off the executor heap.
_ROCKSDB_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Counting state rows for progress metrics adds a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def state_in_partitions(spark: SparkSession, n_partitions: int) -> Iterator[None]:
    """Use `n_partitions` state partitions for queries first started within this context."""
    conf_key = "spark.sql.shuffle.partitions"
    previous_value = spark.conf.get(conf_key, None)
    spark.conf.set(conf_key, n_partitions)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(conf_key)
        else:
            spark.conf.set(conf_key, previous_value)


class StreamJob:
    """Base class for streaming jobs.

    Args:
        folder: location of the job's tables and checkpoint.
        trigger_interval: time between micro-batches, such as ``"1 minute"``. If omitted, the
            query processes all available input and then stops.
    """

    def __init__(
        self, spark: SparkSession, folder: str, trigger_interval: str | None = None
    ):
        self._spark = spark
        self._folder = folder
        self._trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        # The state partition count is fixed at the first start, so size it for the cluster.
        shuffle_conf = {
            "spark.sql.shuffle.partitions": str(get_target_parallelism(self._spark))
        }
        # A query copies the config on start, so the caller's settings can be restored afterwards.
        with preferring(self._spark, _ROCKSDB_STATE_SETTINGS | shuffle_conf):
            checkpoint = f"{self._folder}/checkpoint"
            return (
                writer.option("checkpointLocation", checkpoint)
                .trigger(**self._trigger)
                .start()
            )

    def _start_appending(
        self, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> StreamingQuery:
        """Append `df` to the job's table. The file sink log gives exactly-once semantics."""
        writer = df.writeStream.format("parquet").option(
            "path", f"{self._folder}/table"
        )
        return self._start(
            writer.partitionBy(*partition_by) if partition_by else writer
        )

    def _read_appended(self, schema: str) -> DataFrame:
        return self._spark.read.schema(schema).parquet(f"{self._folder}/table")


def replay(
    start_query: Callable[..., StreamingQuery],
    *sources: tuple[DataFrame, str],
    n_deliveries: int = N_DELIVERIES,
) -> None:
    """Backfill a job by replaying whole tables in `n_deliveries` ordered batches.

    Each source is a (DataFrame, ordering column) pair, and `start_query` receives one stream per
    source. The query is restarted for each batch, like a scheduled job, so only persisted state
    carries over between runs.
    """
    spark = sources[0][0].sparkSession
    inputs = [
        (
            df,
            ordered_batches(df, order_column, n_deliveries),
            make_unique_path(spark, "inbox"),
        )
        for df, order_column in sources
    ]
    for batch_index in range(n_deliveries):
        for df, batch_filters, path in inputs:
            df.filter(batch_filters[batch_index]).write.mode("append").parquet(path)
        streams = [
            spark.readStream.schema(df.schema).parquet(path) for df, _, path in inputs
        ]
        start_query(*streams).awaitTermination()
