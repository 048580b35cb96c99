"""Blocking keys: two lines share a key whenever their edit distance is within a percentage of the longer line's length.

A line that allows ``k`` edits is indexed under ``k + 1`` segments, and any similar line of equal or shorter length
contains one of them unedited. Probing every segment at every shift would take about ``k ** 2`` keys. Three
optimizations make that linear:

- All lengths in a band use the same segment width and positions, and bands with the same width share their keys.
- Adjacent segments are grouped into a cell, and each substring is probed once per cell. Cells grow with the shifts.
- A wide segment is indexed under one of a few overlapping q-grams, selected by the segment's content. Adjacent
  substrings usually select the same q-gram, so one probe covers several positions (Groot Koerkamp and Pibiri, 2024).

Consider the last indexed segment preceded by at least as many edits as indexed segments. It is unedited, and the next
``width`` characters contain at most one edit (after Qin and Xiao, 2018). A key can carry a digest of this continuation,
which separates similar lines from most lines that only share a phrase by chance.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable
from functools import cache, partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tallygram.functions.arrays import expand_ranges
from tallygram.llm.edit_budget import length_band
from tallygram.llm.line_table import PackedLines
from tallygram.llm.signatures import CONTINUATION_BITS, SignatureBatch

ALL_BANDS = range(1 << 32)

# Each cell holds a quarter as many segments as precede it, with a minimum of one.
_CELL_GROWTH = 4
_MAX_STRIDE = 4
_SHORTEST_GRAM, _LONGEST_GRAM = 14, 24
_WORD_BYTES = 8
_HASH_MULTIPLIER_64 = np.uint64(0x9E3779B97F4A7C15)

# A q-gram is selected by the minimum four-character hash (the minimizer). The hash's low bits store its position.
_HASHED_LETTERS, _PLACE = 4, np.uint16(31)
_HASH_MULTIPLIER_16 = np.uint16(40503)
_LETTERS_PER_BATCH = 1 << 16


class SegmentSettings(NamedTuple):
    """Key generation settings: the edit threshold as a ``percent`` of line length, and the length ``bands`` to cover.

    The segment width is ``width_percent`` of the maximum possible width. Narrower segments give a line more than it
    needs, so it is indexed under those that are rarest in the current batch. Any selection finds all similar lines.
    """

    percent: int
    width_percent: int = 100
    bands: range = ALL_BANDS


class _SearchPlan(NamedTuple):
    """A segment width to search, with the maximum ``edits`` and ``segments`` of a candidate match at that width.

    ``own_segments`` and ``own_edits`` describe the line itself, and are zero if it is not indexed at this width.
    """

    width: int
    edits: int
    segments: int
    own_segments: int = 0
    own_edits: int = 0

    @property
    def stride(self) -> int:
        """The number of candidate q-grams per segment."""
        return min(max(self.width - _SHORTEST_GRAM + 1, 1), _MAX_STRIDE)

    @property
    def gram(self) -> int:
        return min(self.width - self.stride + 1, _LONGEST_GRAM)


def compute_segment_keys(
    lines: PackedLines,
    tags: np.ndarray,
    settings: SegmentSettings,
    *,
    sequels: bool = False,
) -> SignatureBatch:
    """Compute signatures for the tagged lines. With ``sequels``, each key's low bits hold its continuation digest."""
    padded = np.concatenate(
        [lines.letters, np.zeros(lines.lengths.max() + 2 * _LONGEST_GRAM, np.uint8)]
    )
    # View the eight characters starting at each position as one 64-bit word.
    words = np.ndarray(len(lines.letters), "<u8", padded, strides=1)
    starts = lines.starts()
    get_gram_offsets = cache(partial(_select_gram_offsets, padded))
    parities = _compute_prefix_parities(lines.letters)
    ends = starts + lines.lengths
    lengths_by_plan = defaultdict(list)
    for length in np.unique(lines.lengths).tolist():
        for plan in _plan_searches(length, settings):
            lengths_by_plan[plan].append(length)
    batches = [SignatureBatch(np.zeros(0, np.uint64), tags[:0], np.zeros(0, bool))]
    for plan, lengths in lengths_by_plan.items():
        rows = np.flatnonzero(
            (lines.lengths >= lengths[0]) & (lines.lengths <= lengths[-1])
        )
        counts, cells, positions, own_indices = _locate_grams(
            get_gram_offsets(plan.gram, plan.stride), starts[rows], ends[rows], plan
        )
        keys = _compute_keys(words, cells, positions, plan)
        indexed = _select_index_keys(keys, own_indices, plan)
        if sequels:
            stops = np.minimum(
                positions + (plan.gram + plan.width), np.repeat(ends[rows], counts)
            )
            keys |= parities[plan.gram :].take(positions) ^ parities.take(stops)
        batches.append(SignatureBatch(keys, np.repeat(tags[rows], counts), indexed))
    return SignatureBatch(*map(np.concatenate, zip(*batches)))


def _plan_searches(length: int, settings: SegmentSettings) -> Iterable[_SearchPlan]:
    """Return one plan per segment width among the bands that can hold a similar line of equal or greater length."""

    def count_segments(line_length: int, width: int) -> int:
        return (
            line_length * settings.percent // 100 + 1
            if settings.width_percent == 100
            else line_length // width
        )

    max_length = 100 * length // (100 - settings.percent)
    plans = {}
    while max_length >= length:
        # Both lines of a pair must be segmented the same way, so the width depends only on the band.
        band = length_band(max_length)
        if band in settings.bands:
            width = max(
                1, settings.width_percent * band // (settings.percent * band + 100)
            )
            match_params = plans.get(
                width,
                (
                    width,
                    max_length * settings.percent // 100,
                    count_segments(max_length, width),
                ),
            )[:3]
            own_params = (
                (count_segments(length, width), length * settings.percent // 100)
                if band <= length
                else ()
            )
            plans[width] = _SearchPlan(*match_params, *own_params)
        max_length = band - 1
    return plans.values()


def _select_gram_offsets(letters: np.ndarray, gram: int, stride: int) -> np.ndarray:
    """Return the q-gram offset within the segment at each position. It depends only on that segment's characters."""
    gram_offsets = np.zeros_like(letters)
    window = max(0, gram + stride - _HASHED_LETTERS) // stride * stride
    for start in range(0, len(letters) - gram - stride, _LETTERS_PER_BATCH):
        chunk = letters[start : start + _LETTERS_PER_BATCH + gram + stride].astype(
            np.uint16
        )
        bigrams, covered = chunk[:-1] * 251 + chunk[1:], 1
        min_hashes = (
            bigrams[:-2] * _HASH_MULTIPLIER_16 + bigrams[2:]
        ) * _HASH_MULTIPLIER_16 & ~_PLACE
        while covered < window:
            step = min(covered, window - covered)
            min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:] + step)
            covered = covered + step
        positions = min_hashes & _PLACE
        gram_offsets[start : start + len(positions)] = (
            positions - positions // stride * stride
        )
    return gram_offsets


def _compute_prefix_parities(letters: np.ndarray) -> np.ndarray:
    """Return a bitmask for each prefix, with one bit per character class that is set if the class's count is odd."""
    bits = np.zeros(len(letters) + 1, np.uint16)
    np.left_shift(np.uint16(1), letters & CONTINUATION_BITS - 1, out=bits[1:])
    return np.bitwise_xor.accumulate(bits, out=bits)


def _locate_grams(
    gram_offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, plan: _SearchPlan
) -> tuple[np.ndarray, ...]:
    """Locate the selected q-grams of each line.

    Returns the q-gram count per line, the cell and position of each q-gram, and one row per line with the indices of
    the q-grams of its own segments.
    """
    cells, offsets, own_indices = _build_probe_layout(plan)
    bounds = np.searchsorted(cells, np.arange(cells[-1] + 2)).tolist()
    by_line = sliding_window_view(gram_offsets, offsets[-1] + 1)[starts]
    selected = np.hstack(
        [
            by_line[:, offsets[start] : offsets[stop - 1] + 1]
            for start, stop in pairwise(bounds)
        ]
    )
    is_new = np.ones(selected.shape, bool)
    is_new[:, 1:] = (selected[:, 1:] + 1 != selected[:, :-1]) | (
        cells[1:] != cells[:-1]
    )
    is_new &= (
        offsets.astype(np.int32)
        <= (ends - starts - plan.width).astype(np.int32)[:, None]
    )
    flat_indices = np.flatnonzero(is_new)
    row_starts = np.arange(len(starts)) * len(offsets)
    counts = np.diff(
        np.searchsorted(flat_indices, row_starts), append=len(flat_indices)
    )
    columns = flat_indices - np.repeat(row_starts, counts)
    positions = (
        np.repeat(starts, counts) + offsets.take(columns) + selected.take(flat_indices)
    )
    return (
        counts,
        cells.take(columns),
        positions,
        np.searchsorted(flat_indices, row_starts[:, None] + own_indices, "right") - 1,
    )


def _compute_keys(
    words: np.ndarray, cells: np.ndarray, positions: np.ndarray, plan: _SearchPlan
) -> np.ndarray:
    keys = _mix_hash(
        np.arange(cells.max(initial=0) + 1, dtype=np.uint64) + (plan.width << 32)
    ).take(cells)
    for offset in range(0, plan.gram, _WORD_BYTES):
        block = words[offset:][positions]
        block <<= 8 * max(0, offset + _WORD_BYTES - plan.gram)
        block ^= keys
        keys = _mix_hash(block)
    keys *= _HASH_MULTIPLIER_64
    keys &= ~np.uint64((1 << CONTINUATION_BITS) - 1)
    return keys


def _select_index_keys(
    keys: np.ndarray, own_indices: np.ndarray, plan: _SearchPlan
) -> np.ndarray:
    """Return a mask of the keys to index: each line's own segments, or the rarest if it has more than it needs."""
    if plan.own_segments > plan.own_edits + 1:
        _, inverse, counts = np.unique(keys[own_indices], False, True, True)
        own_indices = own_indices[
            counts[inverse].reshape(own_indices.shape).argsort(kind="stable").argsort()
            <= plan.own_edits
        ]
    indexed = np.zeros(len(keys), bool)
    indexed[own_indices] = True
    return indexed


def _build_probe_layout(plan: _SearchPlan) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the cell and offset of each probed substring, and the indices of the line's own segments among them.

    At least one indexed segment is unedited and has no more edits than segments on either side of it. In a line of
    equal or shorter length, the edits after that segment must cancel out any shift to the right.
    """
    width, edits, segments, own_segments, _ = plan
    bounds = [0]
    while bounds[-1] < segments:
        bounds.append(bounds[-1] + max(1, bounds[-1] // _CELL_GROWTH))
    first = np.array(bounds[:-1])
    last = np.minimum(bounds[1:], segments) - 1
    starts = first * width - np.minimum(first, edits)
    sizes = (
        last * width
        + np.minimum(np.minimum(last, segments - 1 - last), edits // 2)
        - starts
        + 1
    )
    own_indices = np.arange(own_segments)
    own_indices = (np.cumsum(sizes) - sizes - starts)[
        np.searchsorted(last, own_indices)
    ] + own_indices * width
    return (
        np.repeat(np.arange(len(sizes)), sizes),
        expand_ranges(starts, sizes),
        own_indices,
    )


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values *= _HASH_MULTIPLIER_64
    values ^= values >> 32
    return values
