"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match on a whole band share a bucket. Instead of enumerating pairs:

1. Documents with identical shingle sets are linked to the one with the lowest id, which represents
   them in later steps.
2. The lowest id in a bucket is its pivot, and buckets with the same pivot form a *candidate
   cluster*. Every member is verified against the pivot, which resolves a cluster of near duplicates
   of any size with one comparison per member.
3. A cluster that still spans several duplicate groups is partitioned into tiles of bounded size,
   which tasks compare exactly. Tiles of its largest group are not compared with each other. Large
   clusters are first pruned of members with too many shingles that occur in no other group.

This preserves every link that verifying all pairs in every bucket would find.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    array_remove,
    ceil,
    coalesce,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from faresift.llm.arrays import (
    to_list_array,
    flatten_lists,
    matrix_to_list_array,
    lengths_to_offsets,
    run_start_mask,
)
from faresift.llm.frames import (
    broadcast_if_small,
    column,
    map_texts,
    sanitize_text,
    row_struct,
)
from faresift.llm.sketches import band_keys, shingle_sets, similarity_sketches
from faresift.operators.graphs import connected_components
from faresift.session import register_module_by_value
from faresift.workspace import materialize

register_module_by_value(__name__)

# Approximate maximum number of shingles per tile, including a fixed overhead per member.
TILE_SHINGLES = 2**18
_MEMBER_WEIGHT = 2**8
_SHINGLES_PER_PRODUCT = 2**11

_SKETCH = pa.struct(
    {"n_shingles": pa.int64(), "digest": pa.binary(), "buckets": pa.list_(pa.int64())}
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    With the default bands, the false negative rate is about 8 in a million for pairs at exactly
    80 percent similarity, and about 1 in a billion at 85 percent.

    Attributes:
        n_words: number of words per shingle.
        percent: minimum Jaccard similarity of two shingle sets, as a percentage.
    """

    n_words: int = 5
    percent: int = 80
    n_bands: int = 64
    bins_per_band: int = 8

    def __post_init__(self) -> None:
        if (
            min(self.n_words, self.n_bands, self.bins_per_band) < 1
            or not 0 < self.percent <= 100
        ):
            raise ValueError(
                "sizes must be at least 1, and percent above 0 and at most 100"
            )

    def holds(self, n_shared, size, other_size):
        """Check the Jaccard threshold given intersection and set sizes, as columns or arrays."""
        return (100 + self.percent) * n_shared >= self.percent * (size + other_size)


def _compute_sketches(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, sizes = shingle_sets(texts, likeness.n_words)
    bounds = pairwise(lengths_to_offsets(sizes).tolist())
    digests = [
        xxhash.xxh3_128_digest(shingles[start:end].tobytes()) for start, end in bounds
    ]
    sketches = similarity_sketches(
        shingles, sizes, likeness.n_bands * likeness.bins_per_band
    )
    buckets = matrix_to_list_array(band_keys(sketches, likeness.n_bands))
    return pa.StructArray.from_arrays([sizes, digests, buckets], type=_SKETCH)


def _compute_shingles(likeness: SimilarityConfig, texts: pa.Array) -> pa.Array:
    shingles, sizes = shingle_sets(texts, likeness.n_words)
    return to_list_array(shingles.view(np.int64), sizes)


def _count_shared_shingles(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Count the shingles shared by each pair of different sets using incidence matrix products."""
    order = np.argsort(shingles)
    is_run_start = run_start_mask(shingles[order])
    is_shared = ~(is_run_start & np.append(is_run_start[1:], True))
    set_idx = np.repeat(np.arange(len(sizes)), sizes)[order[is_shared]]
    blocks, columns = np.divmod(
        np.cumsum(is_run_start[is_shared]) - 1, _SHINGLES_PER_PRODUCT
    )
    overlaps = np.zeros((len(sizes), len(sizes)), np.int64)
    for start, end in pairwise([*np.flatnonzero(run_start_mask(blocks)), len(blocks)]):
        incidence = np.zeros((len(sizes), columns[end - 1] + 1), np.float32)
        incidence[set_idx[start:end], columns[start:end]] = 1
        overlaps += (incidence @ incidence.T).astype(np.int32)
    return overlaps


def _merge_groups(likeness: SimilarityConfig, members: pa.Table) -> pa.Table:
    """Link each group in `members` to its lowest connected group, omitting self-links."""
    shingles, sizes = flatten_lists(members["shingles"])
    leaders, group_idx = np.unique(members["leader"].to_numpy(), return_inverse=True)
    adjacency = likeness.holds(
        _count_shared_shingles(shingles, sizes), sizes[:, None].astype(np.int64), sizes
    )
    adjacency |= group_idx[:, None] == group_idx
    labels = np.full(len(group_idx), -1)
    for member in np.argsort(group_idx):
        frontier = [member] if labels[member] < 0 else []
        while len(frontier):
            labels[frontier] = group_idx[member]
            frontier = np.flatnonzero(adjacency[frontier].any(0) & (labels < 0))
    is_merged = labels != group_idx
    return pa.table(
        {"node": leaders[group_idx[is_merged]], "other": leaders[labels[is_merged]]}
    )


def _drop_singleton_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop single-row buckets from batches sorted by ``bucket``, except at batch boundaries."""
    for batch in batches:
        is_run_start = run_start_mask(batch["bucket"].to_numpy())
        is_run_start[:1] = False
        yield batch.filter(~(is_run_start & np.roll(is_run_start, -1)))


def _first_node_per_shared_key(df: DataFrame, key: str) -> DataFrame:
    """Return the lowest node, as ``other``, for each `key` shared by multiple nodes."""
    node_bounds = df.groupBy(key).agg(
        F.min("node").alias("other"), F.max("node").alias("last")
    )
    shared_keys = node_bounds.filter(F.col("other") != F.col("last")).drop("last")
    return broadcast_if_small(materialize(shared_keys, f"first-by-{key}"))


def _candidate_clusters(sketches: DataFrame) -> DataFrame:
    """Return the distinct pairs of ``node`` and pivot (``other``) across all shared buckets.

    Nearly all buckets are singletons, so a single sort filters them out before pivots are chosen.
    Its range partitioning splits hot buckets to avoid skew.
    """
    bucketed = sketches.select("node", "n_shingles", explode("buckets").alias("bucket"))
    sorted_df = bucketed.repartitionByRange("bucket", "node").sortWithinPartitions(
        "bucket"
    )
    shared = materialize(
        sorted_df.mapInArrow(_drop_singleton_buckets, bucketed.schema), "shared-buckets"
    )
    clusters = (
        shared.join(_first_node_per_shared_key(shared, "bucket"), "bucket")
        .drop("bucket")
        .distinct()
    )
    return materialize(clusters, "circles")


def _verify_pivot_links(
    members: DataFrame, shingles_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return the member-to-pivot links whose exact similarity meets the threshold."""
    left = F.col("shingles")
    right = F.col("other_shingles")
    sizes = (
        F.size(col).cast("long") for col in (array_intersect(left, right), left, right)
    )
    return (
        members.filter(F.col("node") != F.col("other"))
        .join(shingles_df, "node")
        .join(shingles_df.toDF("other", "other_shingles"), "other")
        .filter(likeness.holds(*sizes))
        .select("node", "other")
    )


def _with_leader(df: DataFrame, groups: DataFrame) -> DataFrame:
    joined = df.join(broadcast_if_small(groups), "node", "left")
    return joined.withColumn("leader", coalesce("leader", "node"))


def _tilings(members: DataFrame) -> DataFrame:
    """Return the ``largest`` group and tile counts for each cluster with unverified pairs.

    Of ``n_tiles`` tiles, the first ``n_mixed`` hold members of the smaller groups and the rest hold
    the largest group. If the smaller groups have few members, the largest group also gets small
    tiles, since a task's cost is quadratic in its row count.
    """
    mixed_weight = F.sum("weight") - F.max("weight")
    tile_weight = least(
        greatest(mixed_weight, lit(TILE_SHINGLES / 16)), lit(TILE_SHINGLES)
    )
    mixed_tiles = ceil(mixed_weight / tile_weight)
    weight = F.col("n_shingles") + _MEMBER_WEIGHT
    is_non_pivot = F.col("node") != F.col("other")
    unresolved = (
        members.groupBy("other", "leader")
        .agg(F.sum(weight).alias("weight"), count_if(is_non_pivot).alias("n_followers"))
        .groupBy("other")
        .agg(
            F.max(struct("weight", "leader"))["leader"].alias("largest"),
            mixed_tiles.alias("n_mixed"),
            (mixed_tiles + ceil(F.max("weight") / tile_weight)).alias("n_tiles"),
            F.sum("n_followers").alias("n_followers"),
        )
        .filter((F.col("n_mixed") > 0) & (F.col("n_followers") > 1))
    )
    return materialize(unresolved, "tilings")


def _prune_candidates(
    members: DataFrame, shingles_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Keep members that share enough shingles with the union of all other groups.

    Only these can match a member of another group. This prunes documents that merely share a
    passage, in time linear in the number of documents.
    """
    size = F.col("size")
    is_common = F.min("leader") != F.max("leader")
    exploded = (
        members.select("node", "leader")
        .distinct()
        .join(shingles_df, "node")
        .withColumn("size", F.size("shingles").cast("long"))
        .select("node", "leader", size, explode("shingles").alias("shingle"))
    )
    common = (
        exploded.groupBy("shingle")
        .agg(is_common.alias("is_common"))
        .filter("is_common")
    )
    candidates = (
        exploded.join(materialize(common, "common-shingles"), "shingle", "left_semi")
        .groupBy("node", size)
        .count()
        .filter(100 * F.col("count") >= likeness.percent * size)
    )
    return members.join(candidates, "node", "left_semi")


def _find_cross_group_links(
    members: DataFrame, shingles_df: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Link the leaders of groups with similar members that pivot verification did not merge.

    Every pair of tiles in a cluster is compared in a task, unless both belong to its largest group.
    """
    tile = F.col("tile")
    n_mixed = F.col("n_mixed")
    n_tiles = F.col("n_tiles")
    tilings = _tilings(members)
    if not (large_clusters := tilings.filter(n_mixed > 1)).isEmpty():
        candidates = _prune_candidates(
            members.join(large_clusters, "other", "left_semi"), shingles_df, likeness
        )
        members = members.join(large_clusters, "other", "left_anti").unionByName(
            candidates
        )
        members = materialize(members, "circles")
        tilings = _tilings(members)
    in_largest = F.col("leader") == F.col("largest")
    node_hash = xxhash64("node")
    assigned_tile = when(in_largest, n_mixed + pmod(node_hash, n_tiles - n_mixed))
    partner_tiles = sequence(lit(0), when(in_largest, n_mixed).otherwise(n_tiles) - 1)
    tile_pair_id = least(tile, "partner") * n_tiles + greatest(tile, "partner")
    return (
        members.join(broadcast_if_small(tilings), "other")
        .withColumn("tile", assigned_tile.otherwise(pmod(node_hash, n_mixed)))
        .join(shingles_df, "node")
        .withColumn("partner", explode(array_remove(partner_tiles, tile)))
        .select("other", tile_pair_id.alias("meeting"), "leader", "shingles")
        .repartitionByRange("other", "meeting")
        .groupBy("other", "meeting")
        .applyInArrow(
            lambda tiles: _merge_groups(likeness, tiles), "node long, other long"
        )
    )


def _build_duplicate_groups(
    texts: DataFrame, sketches: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Map each ``node`` to its group's ``leader``. Leaders themselves may be omitted."""
    node, other = F.col("node"), F.col("other")
    valid_df = sketches.filter(node.isNotNull() & (F.col("n_shingles") > 0))
    marked = valid_df.join(
        _first_node_per_shared_key(valid_df, "digest"), "digest", "left"
    )
    members = _candidate_clusters(marked.filter(other.isNull() | (node == other)))
    # Only the few documents that share a bucket need their full shingle sets.
    candidate_ids = broadcast_if_small(
        materialize(members.select(node).distinct(), "candidates")
    )
    shingles = map_texts(
        F.col("text"), partial(_compute_shingles, likeness), pa.list_(pa.int64())
    )
    shingles_df = materialize(
        texts.join(candidate_ids, "node", "left_semi")
        .distinct()
        .select(node, shingles.alias("shingles")),
        "shingles",
    )
    exact_duplicates = marked.filter(node != other).select(node, other)
    groups = connected_components(
        exact_duplicates.union(_verify_pivot_links(members, shingles_df, likeness)), []
    )
    merged = connected_components(
        _find_cross_group_links(_with_leader(members, groups), shingles_df, likeness),
        [],
    )
    non_leaders = groups.filter(node != F.col("leader")).toDF("follower", "node")
    return merged.union(_with_leader(non_leaders, merged).select("follower", "leader"))


def near_duplicate_groups(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each input row.

    ``component_id`` is the lowest integer id in the connected component, and the document with
    that id is kept. Every link is verified on the full shingle sets.

    Text that is null or has no words has an empty shingle set and no links. Rows with the same id
    are treated as one document with the links of all their texts. Rows with a null id are never
    linked; they are kept with a null component. Other columns are ignored, and empty input produces
    empty output.
    """
    node = F.col("node")
    texts = docs.select(
        column(doc_id).cast("long").alias("node"), sanitize_text(text).alias("text")
    )
    sketch = map_texts(
        F.col("text"), partial(_compute_sketches, likeness), _SKETCH
    ).alias("sketch")
    sketches = materialize(
        texts.select(node, sketch).select(node, "sketch.*"), "sketches"
    )
    groups = materialize(_build_duplicate_groups(texts, sketches, likeness), "groups")
    return _with_leader(sketches, groups).select(
        node.alias("doc_id"),
        "n_shingles",
        F.col("leader").alias("component_id"),
        node.eqNullSafe(F.col("leader")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return the rows kept by `near_duplicate_groups`, with all input columns.

    Rows that share an id are deduplicated, keeping one with the greatest text.
    """
    duplicates = materialize(
        near_duplicate_groups(docs, likeness, doc_id, text)
        .groupBy("doc_id", "kept")
        .count()
        .filter(~F.col("kept") | (F.col("count") > 1))
        .drop("count"),
        "duplicates",
    )
    rows = docs.select(row_struct(docs), column(doc_id).cast("long").alias("doc_id"))
    unique = rows.join(broadcast_if_small(duplicates), "doc_id", "left_anti")
    deduplicated = (
        rows.join(broadcast_if_small(duplicates.filter("kept")), "doc_id", "left_semi")
        .groupBy("doc_id")
        .agg(max_by("row", struct(F.col("row")[text])).alias("row"))
    )
    return unique.unionByName(deduplicated).select("row.*")
