"""Deduplication and top-N selection: per key, per group and across a whole table.

`order_by` always lists ascending sort columns that together have no ties, so results do not
depend on partitioning or input order.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    min_by,
    posexplode,
    row_number,
    sort_array,
    struct,
)

# Over-fetch factor for the first pass of `top_distinct`. Affects performance only, not results.
SHORTLIST_PER_PLACE = 50

# A single task merges the top rows of every partition, so cap the partition count of large scans.
_MAX_SHORTLISTS = 20_000


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Deduplicate on `keys`, keeping the first row by `order_by` and adding named `aggregates`.

    Null keys compare equal. Partial aggregation runs before the shuffle, so a hot key sends one
    row per task. An aggregate replaces any input column of the same name.
    """
    payload = struct(*(name for name in df.columns if name not in (*keys, *aggregates)))
    return (
        df.groupBy(*keys)
        .agg(
            min_by(payload, struct(*order_by)).alias("_best"),
            *(aggregate.alias(name) for name, aggregate in aggregates.items()),
        )
        .select(*keys, "_best.*", *aggregates)
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str | Column], limit: int
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based rank in ``place``.

    Spark also applies the limit before the shuffle, so a hot group sends `limit` rows per task.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= limit)


def top_of_best_tier(
    df: DataFrame,
    keys: Sequence[str],
    tier_col: str,
    order_by: Sequence[str | Column],
    limit: int,
) -> DataFrame:
    """Apply `top_per_group` to the rows with each group's lowest `tier_col`.

    Limiting before filtering by tier gives the same result as the reverse order, and lets Spark
    apply the limit before the shuffle.
    """
    best_tier = F.min(tier_col).over(Window.partitionBy(*keys))
    return (
        top_per_group(df, keys, [tier_col, *order_by], limit)
        .withColumn("_best_tier", best_tier)
        .filter(col(tier_col) == col("_best_tier"))
        .drop("_best_tier")
    )


def top_rows(df: DataFrame, order_by: Sequence[str], limit: int) -> DataFrame:
    """Return the first `limit` rows of the table, sorted and with a 1-based rank in ``place``."""
    sortable_row = struct(
        *order_by, *(name for name in df.columns if name not in order_by)
    )
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .agg(sort_array(collect_list(sortable_row)).alias("leaders"))
        .select(posexplode("leaders").alias("index", "leader"))
        .select((col("index") + 1).alias("place"), "leader.*")
    )


def top_distinct(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], limit: int
) -> DataFrame:
    """Return `top_rows` with at most one row per key. The result is computed eagerly.

    If the table's leading rows contain enough distinct keys, this takes one scan and no shuffle.
    Otherwise it falls back to deduplicating the whole table.
    """
    shortlist = (
        df.coalesce(_MAX_SHORTLISTS)
        .orderBy(*order_by)
        .limit(limit * SHORTLIST_PER_PLACE)
    )
    for candidates in (shortlist, df):
        top_df = top_rows(
            first_row_per_key(candidates, keys, order_by), order_by, limit
        )
        arrow_table = top_df.toArrow()
        if arrow_table.num_rows == limit:
            break
    return df.sparkSession.createDataFrame(arrow_table, top_df.schema)
