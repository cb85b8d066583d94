"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

import json
import os
import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from faresift.llm.arrays import flatten_bytes, lengths_to_offsets, text_slices
from faresift.session import register_module_by_value

register_module_by_value(__name__)

# Token ids are packed into binary values as little-endian unsigned 32-bit integers.
ID_BYTES = 4

CACHE_BYTES = 2**23
_WORDS_PER_LINE = 2**8
_BYTES_PER_CALL = 2**16


def ids_to_bytes(ids: list[int]) -> bytes:
    """Pack `ids` into a binary value."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _encodes_words_independently(config: dict) -> bool:
    """Return whether tokens cover the text's exact bytes and split before each whitespace run."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        not config.get("normalizer")
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and model.get("type") == "BPE"
        and not (
            model.get("continuing_subword_prefix") or model.get("end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["content"].split() != [token["content"]]
            for token in config.get("added_tokens", [])
        )
    )


def load_tokenizer(path: str) -> tuple[Tokenizer, np.ndarray | None]:
    """Load a tokenizer for `Encoder`, plus token byte lengths if it supports per-word encoding."""
    tokenizer = Tokenizer.from_file(os.fspath(path))
    tokenizer.no_truncation()
    tokenizer.no_padding()
    if not _encodes_words_independently(json.loads(tokenizer.to_str())):
        return tokenizer, None
    vocabulary = tokenizer.get_vocab()
    token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int32)
    token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        token_bytes[token_id] = len(token.content.encode())
    return tokenizer, token_bytes


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask over n + 1 offsets, marking spaces and newlines after known non-whitespace."""
    is_non_space = (data > 0x20) & (data < 0x7F)
    # No character from U+00C0 to U+07FF is whitespace.
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_start = np.zeros(len(data) + 1, bool)
    is_start[1:-1] = ((data[1:] == 0x20) | (data[1:] == 0x0A)) & is_non_space[:-1]
    return is_start


def _split_at_offsets(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class Encoder:
    """Produces the same token ids as the wrapped tokenizer, without adding special tokens.

    A byte-level tokenizer never merges across word boundaries, so each distinct word is encoded
    once and cached. Other tokenizers encode whole texts.
    """

    def __init__(self, tokenizer: Tokenizer, token_bytes: np.ndarray | None):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = tokenizer
        self._token_bytes = token_bytes
        self._words = self._word_ids = pa.array([], pa.large_binary())

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return one binary value of packed token ids per text. `texts` must not contain nulls."""
        if self._token_bytes is None:
            return self._encode_whole(texts)
        data, offsets = flatten_bytes(texts)
        is_boundary = _word_starts(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = _split_at_offsets(data, boundaries).dictionary_encode()
        ids, id_offsets = flatten_bytes(
            self._look_up(words.dictionary).take(words.indices)
        )
        return _split_at_offsets(
            ids, id_offsets[np.searchsorted(boundaries, offsets)]
        ).cast(pa.binary())

    def _encode_whole(self, texts: pa.Array) -> pa.Array:
        ids = []
        for rows in text_slices(texts, _BYTES_PER_CALL):
            batch = texts[rows].to_pylist()
            encodings = self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            ids += [ids_to_bytes(encoding.ids) for encoding in encodings]
        return pa.array(ids, pa.binary())

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words concatenated into lines, then split the ids by word using token lengths."""
        data, offsets = flatten_bytes(words)
        ends_line = ~_word_starts(data)[offsets]
        ends_line[::_WORDS_PER_LINE] = True
        ids, _ = flatten_bytes(
            self._encode_whole(
                _split_at_offsets(data, offsets[ends_line]).cast(pa.string())
            )
        )
        token_starts = lengths_to_offsets(self._token_bytes[ids.view("<u4")])
        return _split_at_offsets(ids, ID_BYTES * np.searchsorted(token_starts, offsets))

    def _look_up(self, words: pa.Array) -> pa.Array:
        """Return ids for distinct words. The cache never evicts, as common words appear early."""
        indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = words.filter(indices < 0)
        indices[indices < 0] = len(self._words) + np.arange(len(cache_misses))
        word_ids = pa.concat_arrays([self._word_ids, self._encode_words(cache_misses)])
        if self._words.nbytes + word_ids.nbytes < CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, cache_misses]),
                word_ids,
            )
        return word_ids.take(indices)
