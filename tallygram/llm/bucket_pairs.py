"""Generate candidate line pairs within buckets, filtered by length and character bigram counts."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from tallygram.functions.arrays import expand_ranges
from tallygram.llm.line_table import PackedLines

SKETCH_BYTES = 128

# An edit removes at most two bigrams and adds at most two. An edit that changes the length affects one fewer.
CHANGES_PER_EDIT = 4

_PAIRS_PER_BATCH = 200_000
_BYTES_PER_BATCH = 1 << 18
_HASH_MULTIPLIER = np.uint16(40503)


def compute_bigram_sketches(
    lines: PackedLines, width: int = SKETCH_BYTES
) -> np.ndarray:
    """Return each line's hashed bigram counts. Collisions and overflow can only make lines look more similar.

    ``width`` is the number of bins and must be a power of two.
    """
    next_letters = np.roll(lines.letters, -1).astype(np.uint16)
    next_letters[np.cumsum(lines.lengths) - 1] = 0
    bins = (
        next_letters * 251 + lines.letters
    ) * _HASH_MULTIPLIER >> 17 - width.bit_length()
    flat_indices = np.repeat(np.arange(len(lines.lengths)) * width, lines.lengths)
    flat_indices += bins
    counts = np.zeros(len(lines.lengths) * width, np.int8)
    np.add.at(counts, flat_indices, np.int8(1))
    return counts.reshape(-1, width)


def changes(
    sketches: np.ndarray, lengths: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the L1 distance between sketches plus the length difference for each pair of indices."""
    distances = np.empty(len(a), np.uint16)
    batch_size = _BYTES_PER_BATCH // sketches.shape[1]
    for start in range(0, len(a), batch_size):
        batch = slice(start, start + batch_size)
        abs_diffs = np.abs(
            sketches.take(a[batch], axis=0) - sketches.take(b[batch], axis=0)
        )
        distances[batch] = abs_diffs.view(np.uint8).sum(axis=1, dtype=np.uint16)
    return distances + np.abs(lengths[a] - lengths[b])


def generate_pairs_by_length(
    lengths: np.ndarray, edit_limits: np.ndarray, bounds: np.ndarray
) -> Iterator[tuple[np.ndarray, ...]]:
    """Pair each row with earlier rows in its bucket that are at most its edit limit shorter.

    Each bucket must be sorted by length.
    """
    sort_keys = np.repeat(bounds[:-1], np.diff(bounds)) << 32 | lengths
    window_starts = np.searchsorted(sort_keys, sort_keys - edit_limits)
    pair_counts = np.arange(len(lengths)) - window_starts
    for rows in np.split(
        np.arange(len(lengths)),
        np.flatnonzero(np.diff(np.cumsum(pair_counts) // _PAIRS_PER_BATCH)) + 1,
    ):
        yield np.repeat(rows, pair_counts[rows]), expand_ranges(
            window_starts[rows], pair_counts[rows]
        )
