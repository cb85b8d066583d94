"""A salted join that distributes skewed keys across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    nvl,
    pmod,
    sequence,
    xxhash64,
)

from faresift.operators.frequent import frequent_items

# Keys with more rows than this are split into salt buckets of about this size, up to _MAX_PARTS.
ROWS_PER_PART = 100_000
_MAX_PARTS = 2**16

# Caps the broadcast list of salted keys. A key that is not on the list is joined unsalted, but
# accounts for at most about 1 / MAX_SPLIT_KEYS of the rows.
MAX_SPLIT_KEYS = 10_000
_N_COUNTERS = 4 * MAX_SPLIT_KEYS

_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    spread_by: str | Column,
    how: str = "inner",
    census: DataFrame | None = None,
    sized_by: str | None = None,
    strategy: str | None = None,
) -> DataFrame:
    """Join `facts` to a `lookup` with few rows per key, salting any hot keys.

    The result matches a plain join, which is used if an eager scan of the join keys finds no hot
    keys. Rows of a hot key are assigned to salt buckets by the hash of `spread_by`, and its lookup
    rows are replicated to each bucket. Adaptive query execution cannot handle this skew when the
    lookup comes directly from an aggregation, which is the usual case here.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        census: a DataFrame to estimate key frequencies from, if cheaper to scan than `facts`.
        sized_by: a column of `lookup` with precomputed row counts per key, to avoid counting.
        strategy: a join hint for the `lookup` side, such as ``shuffle_hash``.
    """
    if how not in _JOIN_TYPES:
        raise ValueError(f"a salted join cannot be of type {how}")
    key_hash = xxhash64(
        *(col(key).cast(facts.schema[key].dataType) for key in join_keys)
    )
    if sized_by:
        key_counts = lookup.groupBy(key_hash.alias("item")).agg(
            F.max(sized_by).alias("count")
        )
    else:
        count_source = facts if census is None else census
        key_counts = frequent_items(count_source, key_hash, MAX_SPLIT_KEYS, _N_COUNTERS)
    required_buckets = least(ceil(col("count") / ROWS_PER_PART), lit(_MAX_PARTS))
    hot_keys = (
        key_counts.filter(col("count") > ROWS_PER_PART)
        .orderBy(desc("count"))
        .limit(MAX_SPLIT_KEYS)
        .select(col("item").alias("_key"), required_buckets.alias("_parts"))
        .toArrow()
    )

    def with_join_hint(df: DataFrame) -> DataFrame:
        return df.hint(strategy) if strategy else df

    if not hot_keys.num_rows:
        return facts.join(with_join_hint(lookup), list(join_keys), how)

    hot_keys_df = broadcast(facts.sparkSession.createDataFrame(hot_keys))
    n_buckets = nvl("_parts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.join(hot_keys_df, key_hash == col("_key"), "left")
        return joined.select(*df.columns, salt.alias("_part"))

    salted_facts = with_salt(facts, pmod(xxhash64(spread_by), n_buckets))
    replicated_lookup = with_salt(lookup, explode(sequence(lit(0), n_buckets - 1)))
    return salted_facts.join(
        with_join_hint(replicated_lookup), [*join_keys, "_part"], how
    ).drop("_part")
