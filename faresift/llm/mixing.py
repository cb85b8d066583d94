"""Mix sources to target weights using deterministic hash-based sampling.

Each document gets a seeded hash, stored in ``draw``. A source is repeated in full as many times as
fits in its target, and the remainder is filled with documents whose hash is below a threshold.
The threshold comes from a histogram of word counts by hash prefix: only the boundary bucket, where
the budget runs out, is refined using the next bits. Documents are never sorted, and the mix for a
smaller budget is always a subset of the mix for a larger one.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    call_function,
    coalesce,
    col,
    create_map,
    explode,
    get,
    greatest,
    least,
    lit,
    shiftright,
    shiftrightunsigned,
    when,
    xxhash64,
)

from faresift.llm.arrays import flatten_bytes
from faresift.llm.frames import (
    broadcast_if_small,
    column,
    map_texts,
    sanitize_text,
    row_struct,
)
from faresift.operators.running import number_rows
from faresift.session import register_module_by_value
from faresift.workspace import materialize

register_module_by_value(__name__)

_DRAW_BITS = 60
BUCKET_BITS = 12

_QUOTA_COLUMNS = ["source", "source_size", "target", "passes"]

# Adds a ``weight`` column to a DataFrame of ``source`` and ``source_size``.
Weighting = Callable[[DataFrame], DataFrame]


def cyclic_weights(sources: DataFrame, cycle: Sequence[float] = (1, 2, 3)) -> DataFrame:
    """Assign weights from `cycle` round-robin to sources in code point order, nulls last."""
    name = col("source")
    numbered = number_rows(sources, [name.isNull(), name], "at")
    weight = get(
        lit(list(map(float, cycle))), ((col("at") - 1) % len(cycle)).cast("int")
    )
    return numbered.select(*sources.columns, weight.alias("weight"))


def named_weights(weights: Mapping[str, float], others: float = 0.0) -> Weighting:
    """Build a `Weighting` keyed by source name. Unlisted and null sources default to `others`."""
    pairs = (
        lit(item) for name, weight in weights.items() for item in (name, float(weight))
    )
    weight = create_map(*pairs).cast("map<string, double>")[col("source")]
    return lambda sources: sources.withColumn("weight", coalesce(weight, lit(others)))


def _count_words(texts: pa.Array) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    is_space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    at_boundary = np.concatenate([[True], is_space])
    at_boundary[offsets] = True
    return pa.array(
        np.diff(np.searchsorted(np.flatnonzero(at_boundary[:-1] & ~is_space), offsets))
    )


def _allocate_targets(sources: DataFrame, share: float, max_passes: int) -> Column:
    """Allocate target sizes by weight, redistributing any excess over a source's capacity."""
    size = col("source_size")
    weight = greatest("weight", lit(0.0))
    capacity = max_passes * size
    words_per_weight = 0.0
    while True:
        is_capped = weight * words_per_weight > capacity
        total, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            F.sum(when(is_capped, capacity)),
            F.sum(when(~is_capped, weight)),
        ).first()
        next_estimate = (
            (share * total - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if next_estimate <= words_per_weight:
            return least(weight * words_per_weight, capacity.cast("double"))
        words_per_weight = next_estimate


def _narrow_boundary_buckets(
    doc_sizes: DataFrame, searches: DataFrame, shift: int
) -> DataFrame:
    """Narrow each source's ``bucket`` to the sub-bucket where its ``budget`` runs out.

    If that sub-bucket holds a single distinct hash, it determines the ``threshold``: the hash is
    included when doing so brings the source closer to its target.
    """
    sample_hash, words, budget, words_before = map(
        col, ["draw", "words", "budget", "before"]
    )
    docs = doc_sizes.select(col("source").alias("own_source"), "size", "draw")
    in_bucket = col("own_source").eqNullSafe(col("source")) & (
        shiftright(sample_hash, shift + BUCKET_BITS) == col("bucket")
    )
    histogram = (
        docs.join(broadcast_if_small(searches), in_bucket)
        .groupBy(
            *_QUOTA_COLUMNS, budget, shiftright(sample_hash, shift).alias("bucket")
        )
        .agg(
            F.sum("size").alias("words"),
            F.min(sample_hash).alias("low"),
            F.max(sample_hash).alias("high"),
        )
    )
    threshold = col("low") + (2 * (budget - words_before) >= words).cast("long")
    running_total = F.sum(words).over(Window.partitionBy("source").orderBy("bucket"))
    return (
        histogram.withColumn("before", running_total - words)
        .filter((words_before <= budget) & (budget < words_before + words))
        .select(
            *_QUOTA_COLUMNS,
            (budget - words_before).alias("budget"),
            "bucket",
            when(col("low") == col("high"), threshold).alias("threshold"),
        )
    )


def _find_sampling_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    size = col("source_size")
    target = F.round("target").cast("long")
    zero = lit(0).cast("long")
    searches = targets.filter(size > 0).withColumns(
        {
            "passes": call_function("div", target, size),
            "budget": target % size,
            "bucket": zero,
        }
    )
    resolved = [
        targets.filter(size == 0).withColumns({"passes": zero, "threshold": zero})
    ]
    for shift in range(_DRAW_BITS - BUCKET_BITS, -1, -BUCKET_BITS):
        narrowed = materialize(
            _narrow_boundary_buckets(doc_sizes, searches, shift), "mix-buckets"
        )
        resolved.append(narrowed.filter(col("threshold").isNotNull()))
        searches = narrowed.filter(col("threshold").isNull())
        if searches.isEmpty():
            break
    return reduce(
        DataFrame.union, (df.select(*_QUOTA_COLUMNS, "threshold") for df in resolved)
    )


class SourceMix:
    """Compute how many copies of each document are needed to reach the target source weights.

    Sizes are word counts, with words delimited by ASCII whitespace. Documents are never split,
    however long, so a source misses its rounded target by at most half of its boundary document.

    Null or empty text has size 0, and sources with no words are excluded. Null is treated as a
    separate source. The sampling hash depends on the id (which may be null) and the text, so reruns
    are deterministic and exact duplicate rows are sampled together as one large document. Empty
    input produces an empty mix.

    Args:
        weighting: assigns a weight to each source; null or negative weights are treated as 0.
        share: size of the mix relative to the corpus.
        max_passes: maximum number of copies of a document.

    Attributes:
        quotas: one row per ``source`` with its ``source_size``, ``target``, number of full
            ``passes``, and the hash ``threshold`` below which a document gets one extra copy.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting = cyclic_weights,
        share: float = 1.0,
        max_passes: int = 3,
        seed: int = 0,
        doc_id: str = "doc_id",
        text: str = "text",
        source: str = "source",
    ):
        if share < 0 or max_passes < 1:
            raise ValueError(
                "share must not be negative, and max_passes must be at least 1"
            )
        hashed = xxhash64(lit(seed), column(doc_id), column(text))
        self._docs = docs
        self._source = column(source).cast("string").alias("source")
        self._draw = shiftrightunsigned(hashed, 64 - _DRAW_BITS).alias("draw")
        size = map_texts(sanitize_text(text), _count_words, pa.int64()).alias("size")
        self._measured = materialize(
            docs.select(column(doc_id).alias("doc_id"), self._source, size, self._draw),
            "mix-sizes",
        )
        sizes = self._measured.groupBy("source").agg(F.sum("size").alias("source_size"))
        sources = materialize(weighting(sizes), "mix-sources")
        targets = sources.withColumn(
            "target", _allocate_targets(sources, share, max_passes)
        )
        self.quotas = _find_sampling_thresholds(self._measured, targets)

    def report(self) -> DataFrame:
        """Return each row's ``size``, source totals, ``copies`` and sampled words (``taken``)."""
        sampled_words = (col("copies") * col("size")).alias("taken")
        return self._with_copies(self._measured).select(
            "doc_id", "size", "source_size", "target", sampled_words, "copies", "source"
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with all input columns and one row per sampled copy."""
        df = self._with_copies(
            self._docs.select(row_struct(self._docs), self._source, self._draw)
        )
        repeats = array_repeat(lit(0), col("copies").cast("int"))
        return df.select("row", explode(repeats)).select("row.*")

    def _with_copies(self, df: DataFrame) -> DataFrame:
        quotas = broadcast_if_small(
            self.quotas.withColumnRenamed("source", "quota_source")
        )
        extra_copy = (col("draw") < col("threshold")).cast("long")
        joined = df.join(quotas, col("source").eqNullSafe(col("quota_source")))
        return joined.withColumn("copies", col("passes") + extra_copy)
