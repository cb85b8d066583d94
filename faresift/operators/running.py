"""Row numbers, running minimums and medians that avoid single-task sorts of tables or hot keys."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    isnotnull,
    least,
    monotonically_increasing_id,
    row_number,
    shiftright,
    spark_partition_id,
)

from faresift.workspace import materialize

# A block covers 2**BLOCK_BITS consecutive positions of one group.
BLOCK_BITS = 16

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33


def number_rows(
    df: DataFrame, order_by: Sequence[str | Column], name: str
) -> DataFrame:
    """Add a global 1-based row number, sorted by `order_by`, which must have no ties.

    Range partitions are sorted in parallel, then offset by the row count of preceding partitions.
    Range boundaries are sampled, so the partitions are materialized to keep the counts and the
    rows consistent.
    """
    sorted_df = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
        .withColumn(
            "_index", monotonically_increasing_id().bitwiseAND(2**_ROW_INDEX_BITS - 1)
        ),
        "sorted",
    )
    # One row per partition regardless of table size, so it is safe to broadcast.
    partition_sizes = dict(sorted(sorted_df.groupBy("_range").count().collect()))
    offsets = pa.table(
        {
            "_range": pa.array(list(partition_sizes), pa.int32()),
            "_start": pa.array(
                list(accumulate(partition_sizes.values(), initial=1))[:-1], pa.int64()
            ),
        }
    )
    return sorted_df.join(
        broadcast(df.sparkSession.createDataFrame(offsets)), "_range"
    ).select((col("_start") + col("_index")).alias(name), *df.columns)


def _with_block(df: DataFrame, position_col: str) -> DataFrame:
    return df.withColumn("_block", shiftright(position_col, BLOCK_BITS))


def number_within(
    df: DataFrame,
    keys: Sequence[str],
    position_col: str,
    name: str,
    groups: DataFrame | None = None,
) -> DataFrame:
    """Add a 1-based row number within each group, ordered by `position_col`.

    Keys must be non-null, and `position_col` must be an integer that is unique within its group.
    Groups are split into blocks of positions, and only per-block counts are combined across blocks.

    Args:
        groups: one row for each key to keep. Its other columns are joined to the rows together
            with the block offsets, which avoids an extra shuffle.
    """
    block_keys = [*keys, "_block"]
    blocked_df = _with_block(df, position_col)
    block_size = col("count")
    offset = (
        F.sum(block_size).over(Window.partitionBy(*keys).orderBy("_block")) - block_size
    )
    block_offsets = (
        blocked_df.groupBy(*block_keys)
        .count()
        .select(*block_keys, offset.alias("_before"))
    )
    if groups is not None:
        block_offsets = block_offsets.join(groups, list(keys))
    block_row_number = row_number().over(
        Window.partitionBy(*block_keys).orderBy(position_col)
    )
    numbered = blocked_df.withColumn(name, block_row_number).join(
        block_offsets, block_keys
    )
    return numbered.withColumn(name, col("_before") + col(name)).drop(
        "_block", "_before"
    )


def with_preceding_min(
    df: DataFrame, keys: Sequence[str], position_col: str, value: str, name: str
) -> DataFrame:
    """Add the minimum `value` over the group's preceding rows, or null for its first row.

    Uses the same ordering and blocks as `number_within`, and has the same input requirements.
    """
    block_keys = [*keys, "_block"]
    blocked_df = _with_block(df, position_col)
    preceding_window = Window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_block_mins = (
        blocked_df.groupBy(*block_keys)
        .agg(F.min(value).alias("_low"))
        .withColumn(
            "_low",
            F.min("_low").over(preceding_window.partitionBy(*keys).orderBy("_block")),
        )
        .filter(col("_low").isNotNull())
    )
    min_in_block = F.min(value).over(
        preceding_window.partitionBy(*block_keys).orderBy(position_col)
    )
    joined = blocked_df.withColumn(name, min_in_block).join(
        preceding_block_mins, block_keys, "left"
    )
    return joined.select(*df.columns, least(name, "_low").alias(name))


def exact_median(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Compute the exact ``median`` of an integer column and its count, ``n_rows``, per group.

    Keys must be non-null. Rows are aggregated into a histogram before the shuffle. Per-block
    counts locate the block of values that contains the median, and only that block is sorted.
    """
    block_keys = [*keys, "_block"]
    group_window = Window.partitionBy(*keys)
    n = col("_n")
    n_below = col("_below")
    n_rows = col("n_rows")
    contains_median = (2 * n_below <= n_rows) & (2 * (n_below + n) >= n_rows)
    value_counts = (
        df.filter(isnotnull(value)).groupBy(*keys, value).agg(count("*").alias("_n"))
    )
    histogram = _with_block(materialize(value_counts, "histogram"), value)
    median_blocks = (
        histogram.groupBy(*block_keys)
        .agg(F.sum(n).alias("_n"))
        .withColumn("_below", F.sum(n).over(group_window.orderBy("_block")) - n)
        .withColumn("n_rows", F.sum(n).over(group_window))
        .filter(contains_median)
        .drop("_n")
    )
    return (
        histogram.join(median_blocks, block_keys)
        .withColumn(
            "_below",
            n_below + F.sum(n).over(Window.partitionBy(*block_keys).orderBy(value)) - n,
        )
        .filter(contains_median)
        .groupBy(*keys, "n_rows")
        .agg(avg(value).alias("median"))
    )


def skyline(
    points: DataFrame, keys: Sequence[str], cost: str, other_cost: str
) -> DataFrame:
    """Return each group's Pareto frontier: its distinct, non-dominated points over two costs.

    `cost` must be an integer, and points with a null `other_cost` are dropped. Each block of costs
    is pruned separately first, so a group's final task receives only the per-block skylines.
    """
    preceding_window = Window.orderBy(cost, other_cost).rowsBetween(
        Window.unboundedPreceding, -1
    )
    for partition_cols in ([*keys, shiftright(cost, BLOCK_BITS)], keys):
        preceding_min = F.min(other_cost).over(
            preceding_window.partitionBy(*partition_cols)
        )
        is_non_dominated = coalesce(
            col(other_cost) < preceding_min, col(other_cost).isNotNull()
        )
        points = (
            points.withColumn("_unbeaten", is_non_dominated)
            .filter("_unbeaten")
            .drop("_unbeaten")
        )
    return points
