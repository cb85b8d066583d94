"""Shared vector search utilities: vector tables, sharding, query blocks and top-k merging.

An index is hash-partitioned by id into shards of bounded size, so duplicate vectors cause no skew.
Queries are partitioned into blocks the same way. Each (shard, block) pair is searched in one task,
which returns at most k rows per query, and a pushed-down limit merges the results.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from faresift.llm.arrays import flatten_lists, run_start_mask
from faresift.llm.frames import column
from faresift.session import register_module_by_value, get_target_parallelism
from faresift.workspace import materialize

register_module_by_value(__name__)

# Target number of vector components per shard; also the approximate limit for a query block.
SHARD_COMPONENTS = 2**20
QUERIES_PER_STEP = 2**10
_MIN_WIDTH = 16


def finite_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    """Select ``vec_id`` and a double ``vector``, keeping non-null ids with all-finite vectors."""
    vector = col("vector")
    return df.select(
        column(vec_id).cast("long").alias("vec_id"),
        column(embedding).cast("array<double>").alias("vector"),
    ).filter(
        col("vec_id").isNotNull() & forall(vector, lambda x: F.abs(x) < float("inf"))
    )


def deduplicate_vectors(vectors: DataFrame, label: str) -> tuple[DataFrame, int, int]:
    """Materialize the maximum vector per id; also return the row count and maximum dimension."""
    deduped = materialize(
        vectors.groupBy("vec_id").agg(F.max("vector").alias("vector")), label
    )
    n_vectors, dim = deduped.agg(count("*"), F.max(size("vector"))).first()
    return deduped, n_vectors, dim or 1


def _part(n_partitions: int) -> Column:
    return pmod(xxhash64("vec_id"), lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return explode(sequence(lit(0), lit(n_partitions - 1)))


def _n_shards(n_vectors: int, dim: int) -> int:
    return max(1, -(-n_vectors * max(dim, _MIN_WIDTH) // SHARD_COMPONENTS))


def assign_shards(
    vectors: DataFrame, n_vectors: int, dim: int
) -> tuple[DataFrame, int]:
    """Return `vectors` with a ``shard`` column added, and the number of shards."""
    n_shards = _n_shards(n_vectors, dim)
    return vectors.withColumn("shard", _part(n_shards)), n_shards


def as_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    """Return a matrix with one row per vector, zero-padded to `dim` columns."""
    values, lengths = flatten_lists(vectors)
    matrix = np.zeros((len(lengths), dim), values.dtype)
    matrix[np.arange(dim) < lengths[:, None]] = values
    return matrix


def top_k_per_query(
    queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int
) -> tuple:
    """Return the indices and ranks of each query's top `k` scores, breaking ties by smaller id."""
    order = np.lexsort((ids, -scores, queries))
    positions = np.arange(len(order))
    ranks = positions - np.maximum.accumulate(
        positions * run_start_mask(queries[order])
    )
    return order[ranks < k], ranks[ranks < k]


def search_shards(
    index: DataFrame,
    n_shards: int,
    queries: DataFrame,
    search: Callable[[pa.Table, pa.Table, int], pa.Table],
    k: int,
    score_type: str,
) -> DataFrame:
    """Return ``query_id``, ``rank``, ``vec_id`` and ``score`` for each query's global top `k`.

    Args:
        search: takes a shard's rows, a batch of queries and the maximum query dimension, and
            returns ``query_id``, ``vec_id`` and ``score``.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, n_queries, dim = deduplicate_vectors(queries, "queries")
    # The index is replicated per block, so keep blocks large unless that leaves cores idle.
    parallelism = get_target_parallelism(index.sparkSession)
    n_blocks = min(-(-parallelism // n_shards), -(-n_queries // QUERIES_PER_STEP))
    n_blocks = max(n_blocks, _n_shards(n_queries, dim))
    # Comparisons dominate task cost, so AQE must not coalesce partitions by byte size.
    n_tasks = max(parallelism, min(n_shards * n_blocks, 2**16))
    shards = index.withColumn("block", _explode_partition_ids(n_blocks))
    blocks = queries.withColumns(
        {"shard": _explode_partition_ids(n_shards), "block": _part(n_blocks)}
    )
    shards, blocks = (
        df.repartition(n_tasks, "shard", "block").groupBy("shard", "block")
        for df in (shards, blocks)
    )

    def search_block(shard: pa.Table, block: pa.Table) -> pa.Table:
        starts = range(0, block.num_rows if shard.num_rows else 0, QUERIES_PER_STEP)
        results = [
            search(shard, block.slice(start, QUERIES_PER_STEP), dim) for start in starts
        ]
        return pa.concat_tables(results) if results else pa.table({})

    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return (
        shards.cogroup(blocks)
        .applyInArrow(search_block, f"query_id long, vec_id long, score {score_type}")
        .select("query_id", rank.alias("rank"), "vec_id", "score")
        .filter(col("rank") <= k)
    )
