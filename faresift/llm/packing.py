"""Pack documents into fixed-length training sequences by concatenating and chunking.

The first pass tokenizes each partition and stores every document with its partition-local offset.
The second adds the token counts of all preceding partitions to get global offsets, then splits the
token stream into sequences. Tokens are never shuffled, and only the last sequence needs padding.
"""

from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    explode,
    greatest,
    least,
    lit,
    rpad,
    sequence,
    sort_array,
    spark_partition_id,
    struct,
    substring,
    transform,
)

from faresift.llm.arrays import lengths_to_offsets, text_slices
from faresift.llm.frames import column, sanitize_text
from faresift.llm.tokens import ID_BYTES, Encoder, ids_to_bytes, load_tokenizer
from faresift.session import register_module_by_value
from faresift.workspace import materialize

register_module_by_value(__name__)

_SLICE_BYTES = 2**21


def _tokenize(
    tokenizer: Broadcast, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = Encoder(*tokenizer.value)
    next_offset = 0
    for batch in batches:
        for rows in text_slices(batch["text"], _SLICE_BYTES):
            text_ids = encoder.encode(batch["text"][rows])
            ids = pc.binary_join_element_wise(text_ids, ids_to_bytes([end_id]), b"")
            lengths = pc.binary_length(ids).cast(pa.int64()).to_numpy() // ID_BYTES
            offsets = next_offset + lengths_to_offsets(lengths)
            next_offset = offsets[-1]
            pa.default_memory_pool().release_unused()
            yield pa.record_batch(
                [batch["doc_id"][rows], ids, lengths, offsets[:-1]],
                ["doc_id", "ids", "doc_tokens", "local_offset"],
            )


def _partition_offsets(tokenized: DataFrame) -> DataFrame:
    """Return the global start offset of each ``partition``, one row per first-pass task."""
    totals = tokenized.groupBy("partition").agg(F.sum("doc_tokens").alias("total"))
    totals = totals.toArrow().sort_by("partition")
    starts = lengths_to_offsets(totals["total"].to_numpy())[:-1]
    offsets = pa.table({"partition": totals["partition"], "partition_offset": starts})
    return broadcast(tokenized.sparkSession.createDataFrame(offsets))


def pack(
    docs: DataFrame,
    tokenizer_file: str,
    sequence_length: int = 1024,
    end_id: int = 0,
    doc_id: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Pack documents into sequences, returning one row per piece of a document in a sequence.

    Each document is encoded as its token ids followed by `end_id`, ``doc_tokens`` in total. A piece
    holds ``length`` tokens from position ``start`` as little-endian 32-bit ``ids``, and is placed
    at ``offset`` in ``sequence_id``. Sequence ids are consecutive from 0, and every sequence except
    the last is full.

    Documents keep the input's partition and row order. That order is materialized with the ids, so
    executor loss cannot move a piece. Null or empty text encodes to just `end_id`, and long text
    spans as many sequences as needed. Duplicate rows and rows with a null id are packed normally
    and can be distinguished by ``doc_offset``, the document's global token offset. Other columns
    are ignored, and empty input produces no rows.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    texts = docs.select(
        column(doc_id).alias("doc_id"), sanitize_text(text).alias("text")
    )
    schema = (
        texts.select("doc_id")
        .schema.add("ids", "binary")
        .add("doc_tokens", "long")
        .add("local_offset", "long")
    )
    # Broadcast the tokenizer so it is loaded only once per worker, since every load leaks memory.
    tokenizer = docs.sparkSession.sparkContext.broadcast(load_tokenizer(tokenizer_file))
    tokenize = partial(_tokenize, tokenizer, end_id)
    tokenized = materialize(
        texts.mapInArrow(tokenize, schema).withColumn(
            "partition", spark_partition_id()
        ),
        "tokens",
    )

    doc_start = col("doc_offset")
    seq_len = lit(sequence_length)
    doc_end = doc_start + col("doc_tokens")
    seq_start = col("sequence_id") * seq_len
    seq_ids = sequence(
        *(call_function("div", pos, seq_len) for pos in (doc_start, doc_end - 1))
    )
    piece_start = greatest(doc_start, seq_start)
    start = piece_start - doc_start
    length = least(doc_end, seq_start + seq_len) - piece_start
    return (
        tokenized.join(_partition_offsets(tokenized), "partition")
        .withColumn("doc_offset", col("partition_offset") + col("local_offset"))
        .withColumn("sequence_id", explode(seq_ids))
        .select(
            "doc_id",
            start.alias("start"),
            length.alias("length"),
            substring("ids", ID_BYTES * start + 1, ID_BYTES * length).alias("ids"),
            "doc_tokens",
            "sequence_id",
            (piece_start - seq_start).alias("offset"),
            "doc_offset",
        )
    )


def assemble_sequences(
    pieces: DataFrame, sequence_length: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Assemble the output of `pack` into padded training sequences.

    Returns one row per ``sequence_id`` with the padded ``ids``, the unpadded length ``n_tokens``,
    and the piece ``boundaries``, from which attention masks and position ids can be derived.
    """
    piece = struct("offset", "length", "doc_id", "start", "ids")
    token_ids = aggregate(
        col("pieces.ids"), lit(b""), lambda acc, ids: concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            sort_array(collect_list(piece)).alias("pieces"),
            F.sum("length").alias("n_tokens"),
        )
        .select(
            "sequence_id",
            rpad(
                token_ids, ID_BYTES * sequence_length, lit(ids_to_bytes([pad_id]))
            ).alias("ids"),
            "n_tokens",
            transform("pieces", lambda x: x.dropFields("ids")).alias("boundaries"),
        )
    )
