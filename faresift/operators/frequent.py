"""Approximate the most frequent values of a column in bounded memory."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    floor,
    inline,
    lit,
    spark_partition_id,
)

# Merge sketches in two stages so that no single task receives every sketch of a large scan.
_SKETCHES_PER_MERGE = 1024


def frequent_items(
    df: DataFrame, item: Column, n_items: int, n_counters: int
) -> DataFrame:
    """Return the top `n_items` values as ``item`` and ``count``, with the exact ``n_total``.

    Counts come from Spark's Misra-Gries sketch. The error is at most 3.5 / `n_counters` of the
    total, regardless of row order. Only sketches are shuffled, never rows.
    """
    n_counters = lit(max(n_counters, n_items))
    merge_group = floor(spark_partition_id() / _SKETCHES_PER_MERGE)
    sketch = call_function("approx_top_k_accumulate", col("item"), n_counters)
    merged_sketch = call_function("approx_top_k_combine", col("sketch"), n_counters)
    top_items = call_function("approx_top_k_estimate", col("sketch"), lit(n_items))
    return (
        df.select(item.alias("item"), merge_group.alias("merge_group"))
        .groupBy("merge_group")
        .agg(sketch.alias("sketch"), count("*").alias("n_total"))
        .groupBy(lit("all"))
        .agg(merged_sketch.alias("sketch"), F.sum("n_total").alias("n_total"))
        .select(inline(top_items), "n_total")
    )
