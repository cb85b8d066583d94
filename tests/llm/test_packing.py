"""Tests for tokenization and sequence packing."""

import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from faresift.llm import tokens
from faresift.llm.packing import assemble_sequences, pack
from faresift.llm.queries import TOKENIZER_FILE, piece_report
from faresift.llm.tokens import Encoder, ids_to_bytes, load_tokenizer
from tests.llm.support import documents, generate_text, with_conflicting_columns


def get_tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_token_ids(texts, name=TOKENIZER_FILE):
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_cached_encoder_matches_reference_tokenizer(name, monkeypatch):
    monkeypatch.setattr(tokens, "CACHE_BYTES", 200_000)
    rng = random.Random(5)
    parts = [
        *" \n\n\t\r\x1f\x85\xa0 \u3000",
        "  ",
        "it",
        "'s",
        "é",
        "ß",
        "…",
        "12",
        "😀",
        ".",
    ]
    texts = [
        "".join(rng.choices([*parts, "<|endoftext|>"], k=i % 30)) for i in range(3000)
    ]
    encoder = Encoder(*load_tokenizer(get_tokenizer_path(name)))
    expected = [ids_to_bytes(ids) for ids in reference_token_ids(texts, name)]
    for batch in (slice(500), slice(300, 3000), slice(1000)):
        assert encoder.encode(pa.array(texts)[batch]).to_pylist() == expected[batch]
    assert encoder.encode(pa.array(["", ""])).to_pylist() == [b"", b""]


def test_pieces_cover_documents_and_sequences_contiguously(spark):
    rng = random.Random(6)
    texts = [generate_text(rng, rng.choice([1, 30, 900]), "ül") for _ in range(60)] + [
        None,
        "",
    ]
    expected = [[*ids, 0] for ids in reference_token_ids(texts)]
    position, packed_counts = 0, [0] * len(texts)
    for piece in (
        piece_report(documents(spark, texts)).orderBy("sequence_id", "offset").collect()
    ):
        ids, start, length = expected[piece["doc_id"]], piece["start"], piece["length"]
        assert (piece["sequence_id"], piece["offset"]) == divmod(position, 1024)
        assert 0 < length <= 1024 - piece["offset"]
        assert (start, piece["doc_tokens"]) == (
            packed_counts[piece["doc_id"]],
            len(ids),
        )
        assert piece["ids_crc32"] == zlib.crc32(
            np.array(ids[start : start + length], "<u4")
        )
        position, packed_counts[piece["doc_id"]] = position + length, start + length
    assert packed_counts == list(map(len, expected))


def test_edge_case_rows_round_trip_through_packing(spark):
    rows = [
        (None, "no id"),
        (1, "twice"),
        (1, "twice"),
        (2, None),
        (3, "long text " * 50_000),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, rows), "ids", "start", "partition"
    )
    sequences = sorted(
        assemble_sequences(
            pack(docs_df, get_tokenizer_path(), 64), 64, pad_id=7
        ).collect()
    )
    expected_ids = [
        token_id
        for ids in reference_token_ids(text for _, text in rows)
        for token_id in (*ids, 0)
    ]
    assert b"".join(row["ids"] for row in sequences) == ids_to_bytes(
        expected_ids + [7] * (-len(expected_ids) % 64)
    )
    assert sum(row["n_tokens"] for row in sequences) == len(expected_ids)
    assert [boundary["doc_id"] for boundary in sequences[0]["boundaries"]] == [
        None,
        1,
        1,
        2,
        3,
    ]
    assert piece_report(documents(spark, [])).collect() == []
