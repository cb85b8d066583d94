"""Sort a bucket of suffixes and find duplicate windows from their longest common prefixes."""

from collections.abc import Sequence

import numpy as np

from faresift.llm.arrays import run_start_mask
from faresift.session import register_module_by_value

register_module_by_value(__name__)

_WORD_BYTES = 8


def multikey_quicksort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that sort the rows of `keys` (Bentley and Sedgewick, 1997).

    Each range of rows is partitioned three ways around a random pivot in one column, and only the
    equal partition advances to the next column. Each step is vectorized over all unsorted ranges.
    """
    order = np.arange(len(keys))
    rng = np.random.default_rng(0)
    positions = np.arange(len(keys))
    ranges = np.zeros_like(order)
    depths = np.zeros_like(order)
    while len(positions):
        is_start = run_start_mask(ranges)
        ranges = np.cumsum(is_start) - 1
        starts = np.flatnonzero(is_start)
        values = keys[order[positions], depths]
        pivots = values[rng.integers(starts, np.append(starts[1:], len(positions)))][
            ranges
        ]
        partitions = 3 * ranges + (values >= pivots) + (values > pivots)
        permutation = np.argsort(partitions, kind="stable")
        order[positions] = order[positions[permutation]]
        ranges = partitions[permutation]
        depths = (depths + (values == pivots))[permutation]
        unsorted = (np.bincount(ranges)[ranges] > 1) & (depths < keys.shape[1])
        positions = positions[unsorted]
        ranges = ranges[unsorted]
        depths = depths[unsorted]
    return order


class SortedStrings:
    """Sort ranks and longest common prefix (LCP) lengths of byte strings.

    Attributes:
        ranks: each string's position in sorted order.
        common: the LCP length with the preceding string, indexed by rank.
        longest: each string's maximum LCP length with any other string.
    """

    def __init__(self, strings: Sequence[bytes]):
        lengths = np.fromiter(map(len, strings), np.int64, len(strings))
        width = (lengths.max() // _WORD_BYTES + 1) * _WORD_BYTES
        padded = (
            np.array(strings, f"S{width}").view(np.uint8).reshape(len(strings), width)
        )
        # Use the length as the last sort key to distinguish padding from zero bytes.
        sort_keys = np.column_stack([padded.view(">u8"), lengths.astype(np.uint64)])
        order = multikey_quicksort(sort_keys)
        differs = padded[order[1:]] != padded[order[:-1]]
        differs[:, -1] = True
        min_lengths = np.minimum(lengths[order[1:]], lengths[order[:-1]])
        self.ranks = np.argsort(order)
        self.common = np.append(0, np.minimum(differs.argmax(1), min_lengths))
        self.longest = np.maximum(self.common, np.append(self.common[1:], 0))[
            self.ranks
        ]

    def classes(self, length: int, indices: np.ndarray) -> np.ndarray:
        """Group the strings at `indices` by their first `length` bytes and return the group ids."""
        return np.searchsorted(
            np.flatnonzero(self.common < length), self.ranks[indices], "right"
        )


def repeated_spans(
    texts: Sequence[bytes], anchors: Sequence[int], window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find texts that share a window with another text at the same distance before their anchors.

    Returns their indices, with the start of the first and the end of the last such window. Two
    windows are equal if both the suffixes at the anchors and the reversed text before them have
    long enough common prefixes, so two sorts cover every distance.
    """
    suffixes = SortedStrings([text[anchor:] for text, anchor in zip(texts, anchors)])
    prefixes = SortedStrings(
        [text[:anchor][::-1] for text, anchor in zip(texts, anchors)]
    )
    candidates = np.flatnonzero(suffixes.longest + prefixes.longest >= window)
    min_distance = window - suffixes.longest[candidates]
    max_distance = prefixes.longest[candidates]
    nearest = np.full(len(texts), window)
    farthest = np.full(len(texts), -1)
    for distance in range(
        min_distance.min(initial=window), max_distance.max(initial=0) + 1
    ):
        eligible = candidates[(min_distance <= distance) & (distance <= max_distance)]
        keys = suffixes.classes(window - distance, eligible) * (len(texts) + 1)
        keys += prefixes.classes(distance, eligible)
        _, inverse, counts = np.unique(keys, return_inverse=True, return_counts=True)
        matched = eligible[counts[inverse] > 1]
        nearest[matched], farthest[matched] = (
            np.minimum(nearest[matched], distance),
            distance,
        )
    indices = np.flatnonzero(farthest >= 0)
    anchor_offsets = np.asarray(anchors)[indices]
    return (
        indices,
        anchor_offsets - farthest[indices],
        anchor_offsets - nearest[indices] + window,
    )
