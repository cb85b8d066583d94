"""SparkSession setup and configuration. `build_session` is tuned for these jobs, but any session works."""

import sys
from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark import cloudpickle
from pyspark.sql import SparkSession

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # A run generates more classes than the default codegen cache holds, and batches reuse them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every column expression slows down building wide plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Cap Arrow batches for rows containing entire pages or files: a Python worker needs several times
# the batch size in memory.
LARGE_ROWS_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `master` defaults to the value passed to spark-submit."""
    builder = SparkSession.builder.appName("faresift")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def preferring(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily apply `settings` as defaults, without overriding explicitly set config keys."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    try:
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.startswith("local")


def get_target_parallelism(spark: SparkSession) -> int:
    """Return the number of tasks to use for workloads whose size Spark cannot estimate.

    On a cluster, use several tasks per core to allow for scale-up and limit work lost on node failure.
    """
    n_cores = spark.sparkContext.defaultParallelism
    if is_local(spark):
        return n_cores
    return max(4 * n_cores, int(spark.conf.get("spark.sql.shuffle.partitions")))


def get_file_listing_settings(spark: SparkSession) -> dict[str, str]:
    """Return settings that cap file listing parallelism.

    By default Spark starts one task per path, and that overhead exceeds the cost of the listing.
    """
    return {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            get_target_parallelism(spark)
        )
    }


def register_module_by_value(module_name: str) -> None:
    """Register a module to be pickled by value so that executors do not need it installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


register_module_by_value(__name__)
