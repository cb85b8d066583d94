"""NumPy and Arrow helpers for the work inside a task."""

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from faresift.session import register_module_by_value

register_module_by_value(__name__)

# Texts are worked on in slices of about this size, which bounds the temporary arrays.
SLICE_BYTES = 2**20
_BYTES_PER_ROW = 512


def text_slices(texts: pa.Array, n_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Consecutive ranges of rows with about `n_bytes` of text each. No text is cut."""
    ends = np.cumsum(pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW)
    cuts = [*np.flatnonzero(run_start_mask(ends // n_bytes)).tolist(), len(texts)]
    return (slice(start, stop) for start, stop in pairwise(cuts))


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of non-null `texts` end to end, and the n + 1 offsets that separate them."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(wide) + 1, 8 * wide.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The values of non-null `lists` end to end, and the length of each list."""
    return pc.list_flatten(lists).to_numpy(), pc.list_value_length(lists).to_numpy()


def to_list_array(values: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """The inverse of `flat_lists`."""
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """One list per row of `matrix`."""
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where runs of these lengths start when laid end to end, and where the last one ends."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, end to end."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """A mask of the values that differ from the one before."""
    heads = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=heads[1:])
    return heads


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one hash of unsigned 64-bit numbers: the finalizer of SplitMix64."""
    values = values ^ (values >> 30)
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def scan_matching(
    texts: pa.Array,
    pattern: str,
    scan: Callable[[list[str]], list[list]],
    item: pa.DataType,
) -> pa.Array:
    """The findings of `scan` for the texts in which the RE2 `pattern` occurs; none for the rest.

    Most texts hold nothing of interest, and this way they never become Python objects.
    """
    suspect = pc.match_substring_regex(texts, pattern)
    findings = iter(scan(texts.filter(suspect).to_pylist()))
    by_row = [
        next(findings) if is_suspect else [] for is_suspect in suspect.to_pylist()
    ]
    return pa.array(by_row, pa.list_(item))
