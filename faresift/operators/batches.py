"""Split a table into batches to replay its history through an incremental job."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, percentile_approx


def ordered_batches(df: DataFrame, column: str, n_batches: int) -> list[Column]:
    """Return predicates that split `df` into consecutive `column` ranges of roughly equal size.

    Each row matches exactly one predicate; nulls go to the first. Range predicates are pushed down
    to the scan, so a table roughly sorted by `column` is read about once across all batches.
    """
    if n_batches < 1:
        raise ValueError("n_batches must be at least 1")
    value = col(column)
    data_type = df.schema[column].dataType
    fractions = [step / n_batches for step in range(1, n_batches + 1)]
    approx_quantiles = percentile_approx(value, fractions, accuracy=100)
    # Collect as strings so local timestamps round-trip unchanged regardless of time zone.
    quantiles = df.agg(approx_quantiles.cast("array<string>")).first()[0]
    if quantiles is None or n_batches == 1:
        return [lit(index == 0) for index in range(n_batches)]
    bounds = [lit(quantile).cast(data_type) for quantile in quantiles[:-1]]
    inner_ranges = [
        (value > low) & (value <= high) for low, high in zip(bounds, bounds[1:])
    ]
    return [value.isNull() | (value <= bounds[0]), *inner_ranges, value > bounds[-1]]
