"""Exact substring deduplication using a distributed sparse suffix array.

A window of text is a duplicate if the same bytes occur at any other position. Sorting a suffix for
every position would shuffle hundreds of times the corpus size, so each window selects a
content-defined anchor at its minimum hash (a minimizer). Identical windows select the same anchor,
and runs of consecutive windows share one. A *piece* is the suffix at an anchor plus the preceding
bytes needed to cover its windows.

Pieces are range-partitioned into evenly sized buckets using boundaries sampled from their prefixes
(the ``lead`` column). Each bucket sorts its suffixes with multikey quicksort and finds duplicates
from the common prefixes of adjacent suffixes. Pieces whose prefix is on a partition boundary, or is
too frequent for one bucket, are deferred to another pass. They are split into narrower pieces with
longer prefixes until each is a single window. Matches are verified on bytes, never on hashes alone.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    collect_set,
    concat,
    concat_ws,
    count,
    length,
    lit,
    md5,
    struct,
    substring,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from faresift.llm.arrays import run_start_mask
from faresift.llm.frames import column
from faresift.llm.suffix_sort import repeated_spans
from faresift.session import register_module_by_value
from faresift.workspace import materialize

register_module_by_value(__name__)

# Number of pieces a task buffers in memory at a time.
BUCKET_PIECES = 2**14

_HASHED_BYTES = 16
_INITIAL_PREFIX_BYTES = 32
_NARROWING_FACTOR = 8
_WINDOWS_PER_STEP = 2**16
_DICTIONARY_BYTES = 2**16
_DICTIONARY_SAMPLES = 2**11

# A row is a piece, or a duplicate span if "lead" is null. Both cover [start, end) of a document.
_ROW = pa.struct(
    {
        "doc": pa.binary(),
        "start": pa.int32(),
        "end": pa.int32(),
        "lead": pa.binary(),
        "anchor": pa.int32(),
        "packed": pa.binary(),
    }
)
_SPAN = pa.struct({"start": pa.int64(), "end": pa.int64()})
_REMOVAL_RESULT = pa.struct({"kept": pa.binary(), "removed": pa.list_(_SPAN)})

# (document key, start offset in the document, anchor offset in the piece, piece bytes)
Piece = tuple[bytes, int, int, bytes]
Batches = Iterator[pa.RecordBatch]


def _rows(batches: Batches) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(col.to_numpy(zero_copy_only=False).tolist() for col in batch.columns)
        )


def _to_record_batches(rows: Iterator[tuple]) -> Batches:
    while batch := list(islice(rows, BUCKET_PIECES)):
        yield pa.RecordBatch.from_struct_array(pa.array(batch, _ROW))


def _merged(spans: Iterable[tuple]) -> list[list]:
    """Merge overlapping or adjacent (document, start, end) spans and return them sorted."""
    merged = []
    for doc, start, end in sorted(spans):
        if merged and merged[-1][0] == doc and start <= merged[-1][2]:
            merged[-1][2] = max(merged[-1][2], end)
        else:
            merged.append([doc, start, end])
    return merged


def _span_rows(spans: Iterable[tuple]) -> Iterator[tuple]:
    return ((*span, None, 0, None) for span in _merged(spans))


def _find_minimizers(text: bytes, n_windows: int, reach: int) -> np.ndarray:
    """Return the leftmost minimum-hash position among each window's first `reach` positions."""
    words = np.ndarray(n_windows + reach + 7, "<u8", text, strides=(1,))
    hashes = words[:-8] * 0x9E3779B97F4A7C15 + words[8:] * 0xC2B2AE3D27D4EB4F
    hashes &= 0xFFFFFFFF00000000
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < reach:
        step = min(covered, reach - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes.astype(np.uint32)


@dataclass(frozen=True)
class _Pass:
    """A single sort pass in which each anchor is within the first `reach` bytes of its windows.

    Pieces are too short to compress well alone, so a shared `dictionary` is used to compress them
    for the shuffle.
    """

    window: int
    reach: int
    dictionary: bytes

    def narrower(self) -> "_Pass":
        """Return the next pass, which has a smaller `reach`."""
        return replace(self, reach=-(-self.reach // _NARROWING_FACTOR))

    def split(self, batches: Batches) -> Batches:
        """Split batches of (document key, text bytes) into piece rows."""
        pieces = (
            piece for doc, text in _rows(batches) for piece in self._pieces(doc, text)
        )
        return _to_record_batches(self._sent(pieces))

    def compare(self, batches: Batches) -> Batches:
        """Emit duplicate spans and next-pass pieces for a range partition sorted by ``lead``."""
        return _to_record_batches(self._compared(_rows(batches)))

    def _pieces(self, doc: bytes, text: bytes) -> Iterator[Piece]:
        for offset in range(0, len(text) - self.window + 1, _WINDOWS_PER_STEP):
            chunk = text[offset : offset + _WINDOWS_PER_STEP + self.window - 1]
            anchors = _find_minimizers(chunk, len(chunk) - self.window + 1, self.reach)
            starts = np.flatnonzero(run_start_mask(anchors))
            ends = np.append(starts[1:], len(anchors)) + self.window - 1
            for start, end, anchor in zip(
                starts.tolist(), ends.tolist(), anchors[starts].tolist()
            ):
                yield doc, offset + start, anchor - start, chunk[start:end]

    def _recut(self, piece: Piece) -> Iterator[Piece]:
        """Split a wider piece across new anchors, stepping back from its anchor by `reach`."""
        doc, start, anchor, text = piece
        last_window = len(text) - self.window
        for new_anchor in range(anchor, -1, -self.reach):
            first = max(new_anchor - self.reach + 1, 0)
            last = min(new_anchor, last_window)
            if first <= last:
                yield doc, start + first, new_anchor - first, text[
                    first : last + self.window
                ]

    def _sent(self, pieces: Iterator[Piece]) -> Iterator[tuple]:
        """Yield a compressed row per distinct piece in each batch, plus spans for duplicates."""
        compress = zstandard.ZstdCompressor(
            1, self._codes(), write_dict_id=False
        ).compress
        prefix_len = self.window - self.reach + 1
        while batch := list(islice(pieces, BUCKET_PIECES)):
            first_seen, spans = {}, set()
            for doc, start, anchor, text in batch:
                span = doc, start, start + len(text)
                if text in first_seen:
                    spans.update((span, first_seen[text]))
                    continue
                first_seen[text], prefix = span, text[anchor : anchor + prefix_len]
                # Replace the rest of the prefix with a hash, used only to select match candidates.
                prefix = prefix[:_HASHED_BYTES] + xxhash.xxh3_64_digest(prefix)
                yield *span, prefix, anchor, compress(text)
            yield from _span_rows(spans)

    def _codes(self) -> zstandard.ZstdCompressionDict | None:
        return (
            zstandard.ZstdCompressionDict(self.dictionary) if self.dictionary else None
        )

    def _sorted_bucket(self, pieces: list[Piece]) -> Iterator[tuple]:
        if pieces:
            docs, starts, anchors, texts = zip(*pieces)
            repeats = zip(
                *(arr.tolist() for arr in repeated_spans(texts, anchors, self.window))
            )
            yield from _span_rows(
                (docs[i], starts[i] + a, starts[i] + b) for i, a, b in repeats
            )

    def _compared(self, rows: Iterator[tuple]) -> Iterator[tuple]:
        decompress = zstandard.ZstdDecompressor(self._codes()).decompress
        next_pass = self.narrower()

        def decode_pieces(group: Iterable[tuple]) -> Iterator[Piece]:
            return (
                (doc, start, anchor, decompress(data))
                for doc, start, _, _, anchor, data in group
            )

        def defer_to_next_pass(group: Iterable[tuple]) -> Iterator[tuple]:
            return next_pass._sent(
                chain.from_iterable(map(next_pass._recut, decode_pieces(group)))
            )

        bucket, pending_rows, at_boundary = [], [], True
        for prefix, group in groupby(rows, itemgetter(3)):
            if prefix is None:
                yield from group
                continue
            if len(pending_rows) > 1:
                bucket.extend(decode_pieces(pending_rows))
            if len(bucket) >= BUCKET_PIECES:
                yield from self._sorted_bucket(bucket)
                bucket = []
            pending_rows = list(islice(group, BUCKET_PIECES + 1))
            if at_boundary or len(pending_rows) > BUCKET_PIECES:
                yield from defer_to_next_pass(chain(pending_rows, group))
                pending_rows, at_boundary = [], False
        yield from self._sorted_bucket(bucket)
        yield from defer_to_next_pass(pending_rows)


def _build_compression_dictionary(texts: DataFrame) -> bytes:
    """Train a zstd dictionary on sample excerpts. It affects data size only, never the result."""
    excerpts = texts.select(substring("text", 1, 1024)).take(_DICTIONARY_SAMPLES)
    try:
        samples = [bytes(excerpt) for (excerpt,) in excerpts]
        return zstandard.train_dictionary(
            _DICTIONARY_BYTES, samples, k=256, d=8
        ).as_bytes()
    except zstandard.ZstdError:
        return b""


def _find_repeats(texts: DataFrame, window: int) -> DataFrame:
    """Return spans (``doc``, ``start``, ``end``) covering all duplicate windows; may overlap."""
    prefix = F.col("lead")
    schema = from_arrow_type(_ROW)
    span_cols = ["doc", "start", "end"]
    sort_pass = _Pass(
        window,
        max(window - _INITIAL_PREFIX_BYTES, 1) + 1,
        _build_compression_dictionary(texts),
    )
    # Sort for determinism, so a retried task keeps the same copy of each duplicate piece.
    rows = texts.sortWithinPartitions("doc").mapInArrow(sort_pass.split, schema)
    span_dfs = []
    while sort_pass.reach > 1:
        buckets = rows.repartitionByRange(prefix, "doc", "start").sortWithinPartitions(
            prefix
        )
        compared = materialize(
            buckets.mapInArrow(sort_pass.compare, schema), "suffixes"
        )
        span_dfs.append(compared.where(prefix.isNull()).select(span_cols))
        rows = compared.where(prefix.isNotNull())
        sort_pass = sort_pass.narrower()
    # The remaining pieces are single windows, each emitted at most once per bucket.
    n_equal = count("*").over(Window.partitionBy("packed"))
    repeats = (
        rows.withColumn("n_equal", n_equal)
        .where(F.col("n_equal") > 1)
        .select(span_cols)
    )
    for span_df in span_dfs:
        repeats = repeats.union(span_df)
    return repeats


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    def remove(text: bytes, spans: list[dict]) -> tuple[bytes, list[tuple]]:
        ranges = [
            tuple(span[1:])
            for span in _merged((0, x["start"], x["end"]) for x in spans)
        ]
        bounds = [0, *chain.from_iterable(ranges), len(text)]
        return (
            b"".join(text[start:end] for start, end in zip(bounds[::2], bounds[1::2])),
            ranges,
        )

    pairs = zip(texts, spans)
    return pa.array(
        [remove(a.as_py(), b.as_py()) if b.is_valid else None for a, b in pairs],
        _REMOVAL_RESULT,
    )


def _document_key(doc_id: Column, content: Column) -> Column:
    """Return a content hash key, salted with the id to spread duplicates across tasks."""
    salt = concat_ws("", xxhash64(doc_id), lit(":")).cast("binary")
    return unhex(md5(concat(salt, content)))


def remove_repeated_passages(
    docs: DataFrame, window: int = 400, doc_id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Remove every substring of `window` bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones and those within a single document.
    Matches are found on the original input and never cross document boundaries. Each output row has
    ``doc_id``, ``n_bytes``, the merged ``removed`` byte ranges as ``start`` and ``end``, and the
    ``kept`` bytes. These are UTF-8, except that a removal may split a multi-byte character.

    Null text is treated as empty, and text shorter than the window is unchanged. Every row is a
    separate document regardless of its id, even a null one, so duplicate rows match each other.
    Other columns are ignored, and empty input produces no rows.
    """
    if window <= _HASHED_BYTES:
        raise ValueError(f"the window must be longer than {_HASHED_BYTES} bytes")
    content = coalesce(column(text).cast("string"), lit("")).cast("binary")
    texts = docs.select(
        column(doc_id).alias("doc_id"),
        _document_key(column(doc_id), content).alias("doc"),
        content.alias("text"),
    )
    repeats = (
        _find_repeats(texts.select("doc", "text"), window)
        .groupBy("doc")
        .agg(collect_set(struct("start", "end")).alias("spans"))
    )
    spans = F.col("spans")
    result = arrow_udf(_remove_spans, from_arrow_type(_REMOVAL_RESULT))(
        when(spans.isNotNull(), F.col("text")), spans
    )
    return texts.join(materialize(repeats, "repeats"), "doc", "left").select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        coalesce(result["removed"], array()).alias("removed"),
        coalesce(result["kept"], "text").alias("kept"),
    )
