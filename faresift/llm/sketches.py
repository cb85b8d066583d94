"""Word shingles and their fast similarity sketches (Dahlgaard, Knudsen and Thorup, 2017)."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from faresift.llm.arrays import lengths_to_offsets, concat_ranges, run_start_mask, mix64
from faresift.session import register_module_by_value

register_module_by_value(__name__)

_EMPTY = np.iinfo(np.uint64).max
_ROUND_BITS = 16
_HASHES_PER_STEP = 2**18


def shingle_sets(texts: pa.Array, n_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct 64-bit shingle hashes, concatenated, and their counts.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than `n_words`
    words produces a single shingle containing all of them.
    """
    split = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    is_word = pc.not_equal(split.flatten(), "")
    words = split.flatten().filter(is_word).dictionary_encode()
    vocabulary = words.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    hashes = hashes[words.indices.to_numpy()]
    lengths = np.bincount(
        pc.list_parent_indices(split).filter(is_word), minlength=len(texts)
    )

    counts = np.maximum(lengths - n_words + 1, np.minimum(lengths, 1))
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    widths = np.repeat(lengths, counts)
    shingles = np.zeros(len(starts), np.uint64)
    for pos in range(n_words):
        extended = mix64(shingles) + hashes.take(starts + pos, mode="clip")
        shingles = np.where(pos < widths, extended, shingles)

    offsets = lengths_to_offsets(counts)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    is_new = run_start_mask(shingles)
    is_new[offsets[:-1][counts > 0]] = True
    return shingles[is_new], np.diff(lengths_to_offsets(is_new)[offsets])


def similarity_sketches(
    elements: np.ndarray, sizes: np.ndarray, n_bins: int
) -> np.ndarray:
    """Return `n_bins` minima per set. The fraction of matching bins estimates Jaccard similarity.

    In each of the first `n_bins` rounds, every element is hashed to a random bin and a value. In
    each of the next `n_bins` rounds, all elements go to one bin, so no bin can stay empty. Values
    increase from round to round, so a set is finished once its bins are filled, which takes one
    round for a large set. Unlike with densified one-permutation hashing, the number of matching
    bins satisfies Chernoff bounds even for small sets.
    """
    sketches = np.full((len(sizes), n_bins), _EMPTY, np.uint64)
    starts = lengths_to_offsets(sizes)[:-1]
    unfilled = np.flatnonzero(sizes)
    n_done = 0
    while len(unfilled):
        active_elements = elements[concat_ranges(starts[unfilled], sizes[unfilled])]
        n_rounds = max(1, min(n_done // 2, _HASHES_PER_STEP // len(active_elements)))
        end_round = min(n_done + n_rounds, n_bins if n_done < n_bins else 2 * n_bins)
        rounds = np.arange(n_done, end_round, dtype=np.uint64)[:, None]
        hashes = mix64(active_elements ^ mix64(rounds + 1))
        bins = (
            ((hashes & 0xFFFFFFFF) * n_bins) >> 32
            if n_done < n_bins
            else rounds - n_bins
        )
        flat_indices = np.repeat(unfilled * n_bins, sizes[unfilled]) + bins.view(
            np.int64
        )
        values = (rounds << (64 - _ROUND_BITS)) | (hashes >> _ROUND_BITS)
        np.minimum.at(sketches.reshape(-1), flat_indices.ravel(), values.ravel())
        unfilled = unfilled[sketches[unfilled].max(1) == _EMPTY]
        n_done = end_round
    return sketches


def band_keys(sketches: np.ndarray, n_bands: int) -> np.ndarray:
    """Split each sketch into `n_bands` equal LSH bands and return a 64-bit key per band."""
    bin_hashes = mix64(sketches + mix64(np.arange(sketches.shape[1], dtype=np.uint64)))
    return bin_hashes.reshape(len(sketches), n_bands, -1).sum(2).view(np.int64)
