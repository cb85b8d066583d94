"""Hints that change how Spark executes a plan without affecting its results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, inline, struct, xxhash64

from faresift.session import get_target_parallelism


def deal_out(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but expensive-to-process rows, such as paths, across the whole cluster.

    AQE would coalesce such partitions based on their size. It respects an explicit partition count,
    provided that the shuffle is not mistaken for an earlier one on the same keys.
    """
    return df.repartition(get_target_parallelism(df.sparkSession), xxhash64(*keys))


def repartition_if_small(scan: DataFrame, key: str) -> DataFrame:
    """Repartition `scan` by a unique `key` via `deal_out` if at least half the cores would idle.

    Intended for small inputs with a high per-row cost. Large inputs are never shuffled.
    """
    cores = scan.sparkSession.sparkContext.defaultParallelism
    return deal_out(scan, key) if 2 * scan.rdd.getNumPartitions() <= cores else scan


def with_columns_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns so that each is evaluated only once per row.

    The optimizer inlines a regular column's expression into every filter that references it, but
    a generator acts as an optimization barrier.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    return df.select("*", inline(array(values)))
