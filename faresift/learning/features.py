"""Feature engineering helpers."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import exp, explode, greatest, least, lit, log1p, when


def clip(value: Column, lower: float, upper: float) -> Column:
    """Clip `value` to the range [`lower`, `upper`]. Nulls become `upper`."""
    return greatest(least(value, lit(upper)), lit(lower))


def one_hot_encode(
    prefix: str, value: Column, levels: Iterable[int]
) -> dict[str, Column]:
    """Return a 0/1 indicator column for each known level of a low-cardinality feature."""
    return {
        f"{prefix}_{level}": when(value == level, 1.0).otherwise(0.0)
        for level in levels
    }


def lead_time_features(lead_days: Column) -> dict[str, Column]:
    """Return features for the gradual lead time trend and the steep rise in the final week."""
    return {"log_lead": log1p(lead_days), "urgency": exp(-lead_days / 7)}


def with_prior(
    examples: DataFrame, labels: Sequence[float], **extra_columns: Column
) -> DataFrame:
    """Add one neutral example per ``label`` (Laplace smoothing) to stabilize fits on small data."""
    prior_columns = {"label": explode(lit(list(labels))), **extra_columns}
    prior = examples.sparkSession.range(1, numPartitions=1).withColumns(prior_columns)
    return examples.unionByName(prior.drop("id"), allowMissingColumns=True).fillna(0)
