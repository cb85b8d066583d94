"""Exact top-k inner product search with M-trees (Ciaccia, Patella and Zezula, 1997).

Vectors are quantized to integers, so scores and ties are exact. The inner product is not a metric,
so each vector is augmented with an extra component, ``lift``, that gives all vectors in a shard the
same norm. A query's nearest neighbour is then the vector with the highest score.

Each shard has its own tree, stored as one row per page entry. Every entry stores the distance to
its parent routing object, and internal entries also store the covering radius of their subtree.
Each block of queries traverses a tree best-first, using these two values and the triangle
inequality to prune entries and whole subtrees before computing any distance to them.
"""

import heapq
from collections import deque
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, floor, lit, transform

from faresift.llm.arrays import matrix_to_list_array
from faresift.llm.vectors import (
    as_matrix,
    top_k_per_query,
    finite_vectors,
    deduplicate_vectors,
    search_shards,
    assign_shards,
)
from faresift.session import register_module_by_value
from faresift.workspace import materialize

register_module_by_value(__name__)

_ENTRY_SCHEMA = """shard int, page int, child int, radius double, parent_distance double, vec_id long,
    vector array<long>, lift double"""
_NO_CHILD = -1
_NO_SCORE = -np.iinfo(np.int64).max
# Squared norms below this limit guarantee that every inner product fits in 64 bits.
_MAX_SQUARED_LENGTH = 2.0**62
# Slack added to pruning bounds, relative to the vector norms, to absorb floating-point error.
_TOLERANCE = 1e-6


def _quantize(df: DataFrame, scale: float, vec_id: str, embedding: str) -> DataFrame:
    squared_norm = aggregate(
        "vector", lit(0.0), lambda acc, x: acc + (F.abs(x * scale) + 1) ** 2
    )
    quantized = transform("vector", lambda x: floor(x * scale))
    vectors = finite_vectors(df, vec_id, embedding).filter(
        squared_norm < _MAX_SQUARED_LENGTH
    )
    return vectors.withColumn("vector", quantized)


def _distances(points: np.ndarray, centre: np.ndarray) -> np.ndarray:
    return np.linalg.norm(points - centre, axis=1)


def _split_clusters(
    points: np.ndarray, members: np.ndarray, leaf_size: int, fanout: int
) -> list:
    """Build up to `fanout` clusters by repeatedly splitting the largest between two distant members.

    Each split is made at the widest gap in the middle half of the projected points, so trees stay
    shallow even if all vectors are equal.
    """
    clusters = [members]
    while len(clusters) < fanout and len(clusters[-1]) > leaf_size:
        cluster = clusters.pop()
        cluster_points = points[cluster]
        pivot = cluster_points[_distances(cluster_points, cluster_points[0]).argmax()]
        projections = cluster_points @ (
            cluster_points[_distances(cluster_points, pivot).argmax()] - pivot
        )
        order = np.argsort(projections, kind="stable")
        margin = len(cluster) // 4
        split = (
            margin
            + 1
            + np.diff(projections[order[margin : len(cluster) - margin]]).argmax()
        )
        clusters = sorted(
            [*clusters, cluster[order[:split]], cluster[order[split:]]], key=len
        )
    return clusters


def build_tree(shard: pa.Table, width: int, leaf_size: int, fanout: int) -> pa.Table:
    """Bulk-load one shard's M-tree top-down from the root (page 0) and return its entries."""
    shard = shard.sort_by("vec_id")
    vectors = as_matrix(shard["vector"], width)
    squared_norms = np.square(vectors, dtype=float).sum(1)
    points = np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)])
    queue = deque([(np.arange(len(points)), None)])
    pages = []
    while queue:
        members, parent = queue.popleft()
        radii = np.zeros(len(members))
        children = np.full(len(members), _NO_CHILD)
        if len(members) > leaf_size:
            clusters = _split_clusters(points, members, leaf_size, fanout)
            members = [
                idx[_distances(points[idx], points[idx].mean(0)).argmin()]
                for idx in clusters
            ]
            radii = [
                _distances(points[idx], points[pivot]).max()
                for idx, pivot in zip(clusters, members)
            ]
            children = len(pages) + len(queue) + 1 + np.arange(len(clusters))
            queue.extend(zip(clusters, members))
        parent_points = points[members] if parent is None else points[parent]
        page = np.full(len(members), len(pages))
        pages.append(
            (page, children, radii, _distances(points[members], parent_points), members)
        )
    page, child, radius, parent_distance, member = map(np.concatenate, zip(*pages))
    return pa.table(
        {
            "shard": shard["shard"].take(member),
            "page": page.astype(np.int32),
            "child": child.astype(np.int32),
            "radius": radius,
            "parent_distance": parent_distance,
            "vec_id": shard["vec_id"].take(member),
            "vector": matrix_to_list_array(vectors[member]),
            "lift": points[member, -1],
        }
    )


class TreeSearch:
    """Best-first search of one tree for a block of queries.

    Attributes:
        n_computed: number of inner products computed so far.
    """

    def __init__(self, entries: pa.Table, block: pa.Table, width: int, k: int):
        entries = entries.sort_by("page")
        page, self._child, self._radius, self._to_parent, self._ids, lift = (
            entries[name].to_numpy()
            for name in ("page", "child", "radius", "parent_distance", "vec_id", "lift")
        )
        self._page_starts = np.searchsorted(page, np.arange(page[-1] + 2))
        self._vectors = as_matrix(entries["vector"], width)
        self._queries = as_matrix(block["vector"], width)
        self._query_ids = block["vec_id"].to_numpy()
        # A query's squared distance to an augmented vector is this sum minus twice their product.
        self._squares = np.square(self._queries, dtype=float).sum(1)
        self._squares += np.square(self._vectors[0], dtype=float).sum() + lift[0] ** 2
        if self._squares.max() < 2**52:
            # Doubles represent products in this range exactly and multiply much faster.
            self._vectors, self._queries = self._vectors.astype(
                float
            ), self._queries.astype(float)
        self._best_scores = np.full((len(self._queries), k), _NO_SCORE)
        self._best_ids = np.zeros_like(self._best_scores)
        self._reach = np.full(len(self._queries), np.inf)
        self.n_computed = 0

    def run(self) -> pa.Table:
        """Return ``query_id``, ``vec_id`` and ``score`` for each query's top k in this tree."""
        zeros = np.zeros(len(self._queries))
        heap = [(0.0, 0, np.arange(len(zeros)), zeros, zeros)]
        while heap:
            _, page, query_idx, parent_dist, bounds = heapq.heappop(heap)
            in_range = bounds <= self._reach[query_idx]
            query_idx, entries = self._survivors(
                page, query_idx[in_range], parent_dist[in_range]
            )
            if not len(query_idx):
                continue
            products = self._queries[query_idx] @ self._vectors[entries].T
            self.n_computed += products.size
            if self._child[entries[0]] == _NO_CHILD:
                self._offer(query_idx, self._ids[entries], products)
                continue
            for entry, distances in zip(entries, self._distance(query_idx, products.T)):
                bounds = distances - self._radius[entry]
                if (overlaps := bounds <= self._reach[query_idx]).any():
                    item = (
                        self._child[entry],
                        query_idx[overlaps],
                        distances[overlaps],
                        bounds[overlaps],
                    )
                    heapq.heappush(heap, (bounds[overlaps].min(), *item))
        found = self._best_scores != _NO_SCORE
        query_ids = np.repeat(self._query_ids, found.sum(1))
        return pa.table(
            {
                "query_id": query_ids,
                "vec_id": self._best_ids[found],
                "score": self._best_scores[found],
            }
        )

    def _distance(self, query_idx: np.ndarray, products: np.ndarray) -> np.ndarray:
        return np.sqrt(np.maximum(self._squares[query_idx] - 2.0 * products, 0))

    def _survivors(
        self, page: int, query_idx: np.ndarray, parent_dist: np.ndarray
    ) -> tuple:
        """Return the queries and page entries that cannot be pruned using the stored distances."""
        entries = np.arange(*self._page_starts[page : page + 2])
        stored_dist = self._to_parent[entries]
        radius = self._radius[entries]
        search_radius = self._reach[query_idx]
        is_candidate = (parent_dist - search_radius)[:, None] <= stored_dist + radius
        is_candidate &= (parent_dist + search_radius)[:, None] >= stored_dist - radius
        return query_idx[is_candidate.any(1)], entries[is_candidate.any(0)]

    def _offer(
        self, query_idx: np.ndarray, ids: np.ndarray, products: np.ndarray
    ) -> None:
        rows, columns = np.nonzero(products >= self._best_scores[query_idx, -1:])
        is_not_self = self._query_ids[query_idx[rows]] != ids[columns]
        rows = rows[is_not_self]
        columns = columns[is_not_self]
        k = self._best_scores.shape[1]
        changed = query_idx[np.unique(rows)]
        queries = np.append(query_idx[rows], np.repeat(changed, k))
        ids = np.append(ids[columns], self._best_ids[changed])
        scores = np.append(
            products[rows, columns].astype(np.int64), self._best_scores[changed]
        )
        top_k, ranks = top_k_per_query(queries, ids, scores, k)
        self._best_ids[queries[top_k], ranks] = ids[top_k]
        self._best_scores[queries[top_k], ranks] = scores[top_k]
        filled_idx = changed[self._best_scores[changed, -1] != _NO_SCORE]
        kth_distance = self._distance(filled_idx, self._best_scores[filled_idx, -1])
        self._reach[filled_idx] = kth_distance + _TOLERANCE * np.sqrt(
            self._squares[filled_idx]
        )


def _search(
    width: int, k: int, entries: pa.Table, block: pa.Table, query_width: int
) -> pa.Table:
    return TreeSearch(entries, block, max(width, query_width), k).run()


@dataclass(frozen=True)
class MetricForest:
    """A materialized index with one M-tree per shard, quantized as ``floor(scale * x)``.

    Both indexed rows and queries are dropped if the id or vector is null, a component is null or
    non-finite, or their scores could overflow 64 bits. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors, including empty ones, are zero-padded. Other columns are
    ignored, and an empty index or query table returns no results.
    """

    entries: DataFrame
    n_shards: int
    width: int
    scale: float

    @classmethod
    def build(
        cls,
        df: DataFrame,
        scale: float = 64,
        leaf_size: int = 256,
        fanout: int = 16,
        vec_id: str = "vec_id",
        embedding: str = "embedding",
    ) -> "MetricForest":
        """Index `df` with at most `leaf_size` vectors or `fanout` subtrees per page."""
        if leaf_size < 1 or fanout < 2:
            raise ValueError("a page needs room for a vector or for two subtrees")
        quantized = _quantize(df, scale, vec_id, embedding)
        vectors, n_vectors, width = deduplicate_vectors(quantized, "vectors")
        vectors, n_shards = assign_shards(vectors, n_vectors, width)
        entries = vectors.groupBy("shard").applyInArrow(
            lambda shard: build_tree(shard, width, leaf_size, fanout), _ENTRY_SCHEMA
        )
        return cls(materialize(entries, "metric-trees"), n_shards, width, scale)

    def search(
        self,
        queries: DataFrame,
        k: int,
        vec_id: str = "vec_id",
        embedding: str = "embedding",
    ) -> DataFrame:
        """Return up to `k` top matches per query by inner product, excluding the query's own id.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``. Ties are
        broken by ascending id.
        """
        queries = _quantize(queries, self.scale, vec_id, embedding)
        search_fn = partial(_search, self.width, k)
        return search_shards(self.entries, self.n_shards, queries, search_fn, k, "long")
