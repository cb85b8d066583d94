"""Approximate nearest neighbour cosine search with multi-index hashing (Norouzi et al., 2012).

Rotations learned by iterative quantization (Gong and Lazebnik, 2011) map each vector to a binary
code, which is split into m substrings with one hash table each. Two codes that differ in fewer than
m * (s + 1) bits differ in at most s bits of some substring, so probing every table within s bits
retrieves every code within that Hamming radius. The radius grows until it yields enough candidates,
which are reranked by cosine similarity on the original vectors. It is then expanded to cover the
likely codes of vectors as close as the k-th best, so dense clusters of any size are searched.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, count, exists, lit, xxhash64

from faresift.llm.arrays import matrix_to_list_array, lengths_to_offsets, concat_ranges
from faresift.llm.vectors import (
    as_matrix,
    finite_vectors,
    deduplicate_vectors,
    search_shards,
    assign_shards,
)
from faresift.session import register_module_by_value
from faresift.workspace import materialize

register_module_by_value(__name__)

ROTATION_STEPS = 20
# Standard deviations added to a neighbour's expected Hamming distance to get the search radius.
_DEVIATIONS = 3


def _nonzero_vectors(df: DataFrame, vec_id: str, embedding: str) -> DataFrame:
    return finite_vectors(df, vec_id, embedding).filter(
        exists("vector", lambda x: x != 0)
    )


def _scale_vectors(
    vectors: pa.Array | pa.ChunkedArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two to avoid overflow; return the matrix and row norms."""
    matrix = as_matrix(vectors, width)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(1, keepdims=True))[1])
    return matrix, np.sqrt((matrix * matrix).sum(1))


@dataclass(frozen=True)
class BinaryCoder:
    """Encode unit vectors, relative to `centre`, as one sign bit per column of `projection`."""

    centre: np.ndarray
    projection: np.ndarray
    substring_bits: int

    @classmethod
    def fit(
        cls, unit_vectors: np.ndarray, n_substrings: int, substring_bits: int
    ) -> "BinaryCoder":
        """Learn a rotation of the principal axes that minimizes binary quantization error.

        Codes with more bits than the vectors have dimensions use several rotations, each with its
        own random initialization.
        """
        n_bits = n_substrings * substring_bits
        rng = np.random.default_rng(0)
        centre = unit_vectors.sum(0) / max(len(unit_vectors), 1)
        centred = unit_vectors - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :n_bits]
        points, rotated = centred @ axes, []
        for _ in range(0, n_bits, axes.shape[1]):
            rotation = np.linalg.qr(rng.normal(size=(axes.shape[1],) * 2))[0]
            for _ in range(ROTATION_STEPS):
                left, _, right = np.linalg.svd(points.T @ np.sign(points @ rotation))
                rotation = left @ right
            rotated.append(axes @ rotation)
        return cls(centre, np.hstack(rotated)[:, :n_bits], substring_bits)

    def encode(self, matrix: np.ndarray, norms: np.ndarray) -> np.ndarray:
        """Return each vector's binary code as a row of substrings."""
        unit_vectors = matrix[:, : len(self.centre)] / norms[:, None]
        bits = (unit_vectors - self.centre) @ self.projection > 0
        by_substring = bits.reshape(len(bits), bits.shape[1] // self.substring_bits, -1)
        return (by_substring @ (1 << np.arange(self.substring_bits))).astype(np.int16)

    def radius(self, unit_vector: np.ndarray, cosine: float) -> int:
        """Estimate the Hamming radius covering nearly all vectors at `cosine` to `unit_vector`."""
        projected = unit_vector[: len(self.centre)] @ self.projection
        threshold = self.centre @ self.projection
        margins = (cosine * projected - threshold) * np.sign(projected - threshold)
        std = np.sqrt(max(1 - cosine**2, np.finfo(float).eps) / len(self.centre))
        # A bit flips if the orthogonal part exceeds its margin; tanh approximates the normal tail.
        flip_probs = (1 - np.tanh(0.85 * margins / std)) / 2
        return int(
            np.ceil(
                flip_probs.sum() + _DEVIATIONS * np.sqrt(flip_probs @ (1 - flip_probs))
            )
        )


class SubstringTables:
    """Hash tables that index one shard's codes by the value of each substring."""

    def __init__(self, codes: np.ndarray, substring_bits: int):
        self._n_codes, self._n_tables = codes.shape
        self._words = self._packed(codes)
        self._table_starts = np.arange(self._n_tables) << substring_bits
        slots = (codes + self._table_starts).ravel()
        self._rows = np.argsort(slots, kind="stable") // self._n_tables
        self._sizes = np.bincount(slots, minlength=self._n_tables << substring_bits)
        self._starts = lengths_to_offsets(self._sizes)
        n_flipped = np.bitwise_count(np.arange(1 << substring_bits))
        self._flips = [
            np.flatnonzero(n_flipped == n) for n in range(substring_bits + 1)
        ]

    @staticmethod
    def _packed(codes: np.ndarray) -> np.ndarray:
        """Pack four substrings into each 64-bit word, with one row per word position."""
        padded = np.zeros((len(codes), -(-codes.shape[1] // 4) * 4), np.int16)
        padded[:, : codes.shape[1]] = codes
        return np.ascontiguousarray(padded.view(np.uint64).T)

    def ball(self, code: np.ndarray, n_candidates: int) -> np.ndarray:
        """Return the rows in the smallest Hamming ball around `code` that holds `n_candidates`."""
        seen = np.zeros(self._n_codes, bool)
        words = self._packed(code[None])
        rows = np.empty(0, np.int64)
        distances = np.empty(0, np.int64)
        for n_flipped, flip_masks in enumerate(self._flips):
            slots = ((code + self._table_starts)[:, None] ^ flip_masks).ravel()
            previously_seen = seen.copy()
            seen[self._rows[concat_ranges(self._starts[slots], self._sizes[slots])]] = (
                True
            )
            new_rows = np.flatnonzero(seen & ~previously_seen)
            new_distances = np.bitwise_count(self._words.take(new_rows, 1) ^ words).sum(
                0, dtype=np.int64
            )
            rows = np.append(rows, new_rows)
            distances = np.append(distances, new_distances)
            cumulative_counts = np.cumsum(
                np.bincount(distances)[: self._n_tables * (n_flipped + 1)]
            )
            if (radius := np.searchsorted(cumulative_counts, n_candidates)) < len(
                cumulative_counts
            ):
                return rows[distances <= radius]
        return rows

    def within(self, code: np.ndarray, radius: int) -> np.ndarray:
        """Return a mask of codes within `radius` of `code`. A scan beats probing at large radii."""
        return np.bitwise_count(self._words ^ self._packed(code[None])).sum(0) <= radius


def _search(
    coder: BinaryCoder,
    k: int,
    n_candidates: int | None,
    shard: pa.Table,
    block: pa.Table,
    query_width: int,
) -> pa.Table:
    """Return each query's `k` nearest candidates, scanning all rows if `n_candidates` is unset."""
    width = max(len(coder.centre), query_width)
    ids = shard["vec_id"].to_numpy()
    vectors, norms = _scale_vectors(shard["vector"], width)
    queries, query_norms = _scale_vectors(block["vector"], width)
    codes = coder.encode(queries, query_norms)
    tables = SubstringTables(
        as_matrix(shard["code"], codes.shape[1]), coder.substring_bits
    )

    def rerank(
        rows: np.ndarray, query_id: int, query: np.ndarray, norm: float
    ) -> tuple:
        rows = rows[ids[rows] != query_id]
        # Unlike matmul, this sums every row in the same order, so equal vectors tie exactly.
        products = vectors.take(rows, 0)
        cosines = np.multiply(products, query, out=products).sum(1) / (
            norms[rows] * norm
        )
        if len(rows) > k:
            meets_cutoff = cosines >= np.partition(cosines, -k)[-k]
            rows = rows[meets_cutoff]
            cosines = cosines[meets_cutoff]
        top_k = np.lexsort((ids[rows], -cosines))[:k]
        return rows[top_k], cosines[top_k]

    query_ids = block["vec_id"].to_numpy()
    results = []
    for query_id, query, norm, code in zip(query_ids, queries, query_norms, codes):
        rows = tables.ball(code, n_candidates) if n_candidates else np.arange(len(ids))
        top_k, cosines = rerank(rows, query_id, query, norm)
        if len(rows) < len(ids):
            is_candidate = tables.within(code, coder.radius(query / norm, cosines[-1]))
            is_candidate[rows], is_candidate[top_k] = False, True
            top_k, cosines = rerank(np.flatnonzero(is_candidate), query_id, query, norm)
        results.append((np.full(len(top_k), query_id), ids[top_k], cosines))
    return pa.table(
        list(map(np.concatenate, zip(*results))), ["query_id", "vec_id", "score"]
    )


@dataclass(frozen=True)
class MultiIndex:
    """A materialized index of vectors with their ``shard`` and binary ``code``.

    Both indexed rows and queries are dropped if the id or vector is null, the vector is empty or
    all zeros, or a component is null or non-finite. Rows are deduplicated by id, keeping the
    greatest vector. Shorter vectors are zero-padded. Other columns are ignored, and an empty index
    or query table returns no results.
    """

    entries: DataFrame
    n_shards: int
    coder: BinaryCoder

    @classmethod
    def build(
        cls,
        df: DataFrame,
        n_substrings: int = 12,
        substring_bits: int = 11,
        sample_size: int = 4096,
        vec_id: str = "vec_id",
        embedding: str = "embedding",
    ) -> "MultiIndex":
        """Index `df`, learning the rotations from a hash-based sample of `sample_size` rows."""
        if n_substrings < 1 or not 1 <= substring_bits <= 15:
            raise ValueError("a code needs at least one substring of 1 to 15 bits")
        vectors, n_vectors, width = deduplicate_vectors(
            _nonzero_vectors(df, vec_id, embedding), "vectors"
        )
        sample = (
            vectors.orderBy(xxhash64("vec_id"), "vec_id").limit(sample_size).toArrow()
        )
        matrix, norms = _scale_vectors(sample["vector"], width)
        coder = BinaryCoder.fit(matrix / norms[:, None], n_substrings, substring_bits)

        def encode(vectors: pa.Array) -> pa.Array:
            return matrix_to_list_array(coder.encode(*_scale_vectors(vectors, width)))

        vectors, n_shards = assign_shards(vectors, n_vectors, width)
        entries = vectors.withColumn(
            "code", arrow_udf(encode, "array<short>")("vector")
        )
        return cls(materialize(entries, "multi-index"), n_shards, coder)

    def search(
        self,
        queries: DataFrame,
        k: int,
        n_candidates: int | None = 1000,
        vec_id: str = "vec_id",
        embedding: str = "embedding",
    ) -> DataFrame:
        """Return up to `k` approximate nearest neighbours per query, excluding its own id.

        The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact
        cosine similarity). Ties are broken by ascending id.

        Args:
            n_candidates: minimum number of codes per shard within the initial Hamming radius, which
                is then expanded based on the k-th best similarity among them. Higher values
                improve recall. None runs an exact brute-force search.
        """
        search_fn = partial(
            _search, self.coder, k, n_candidates and max(n_candidates, k + 1)
        )
        queries = _nonzero_vectors(queries, vec_id, embedding)
        return search_shards(
            self.entries, self.n_shards, queries, search_fn, k, "double"
        )


def recall(retrieved: DataFrame, ground_truth: DataFrame) -> float:
    """Return the fraction of `ground_truth` neighbours that appear in `retrieved`."""
    join_keys = ["query_id", "vec_id"]
    joined = ground_truth.join(
        retrieved.select(*join_keys, lit(True).alias("is_found")), join_keys, "left"
    )
    n_found, n_true = joined.agg(count("is_found"), count("*")).first()
    return n_found / n_true if n_true else 1.0
