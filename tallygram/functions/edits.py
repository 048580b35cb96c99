"""Join keys for matching strings within a small edit distance."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import combinations

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array_distinct, expr

from tallygram.functions.arrays import expand_ranges

MAX_EDITS = 2

LONG_TEXT_THRESHOLD = 32

_PAIRS_PER_BATCH = 1 << 18


def edit_join_keys(text: str, max_edits: int = MAX_EDITS) -> Column:
    """Return hashed join keys such that any two strings within ``max_edits`` Levenshtein edits share at least one.

    An equi-join on these keys avoids an all-pairs comparison. The candidate pairs must still be verified.
    """
    return array_distinct(edit_signatures(text, max_edits)["key"])


def edit_signatures(text: str, max_edits: int = MAX_EDITS) -> Column:
    """Return the ``edit_join_keys`` as ``segment_signatures``-style structs. ``rest`` is null for short-string keys.

    Short strings are keyed by their deletion variants, with up to ``max_edits`` code points removed (Bocek, Hunt and
    Stiller, 2007). Long strings would have too many variants, so they are keyed by segments.
    """
    length = f"length({text})"
    variants = f"array({text})"
    for _ in range(max_edits):
        single_deletions = "transform(sequence(1, length(variant) + 1), at -> overlay(variant, '', at, 1))"
        variants = f"array_distinct(flatten(transform({variants}, variant -> {single_deletions})))"
    deletion_keys = f"transform({variants}, variant -> (xxhash64(variant) AS key, string(NULL) AS rest, 0 AS shorter))"
    keys_for_length = _segment_signatures_sql(text, "shorter", max_edits)
    segment_keys = f"flatten(transform(sequence({length} - {max_edits}, {length}), shorter -> {keys_for_length}))"
    return expr(
        f"concat(if({length} <= {LONG_TEXT_THRESHOLD + max_edits}, {deletion_keys}, array()),"
        f" if({length} > {LONG_TEXT_THRESHOLD}, {segment_keys}, array()))"
    )


def segment_signatures(
    text: str, min_length: str, max_edits: int = MAX_EDITS
) -> Column:
    """Return a string's segment join keys for pairs whose shorter string has ``min_length`` code points.

    At least one of ``max_edits + 1`` segments is unchanged, and its shift is bounded by the edits before and after
    it (Li et al., 2011). Each struct holds the segment's ``key``, the ``rest`` of the string, and the ``shorter``
    length without that segment. The remainders of a matching pair are within the same edit distance, so they can be
    keyed recursively.
    """
    return expr(_segment_signatures_sql(text, min_length, max_edits))


def _segment_signatures_sql(text: str, min_length: str, max_edits: int) -> str:
    width = f"int({min_length} div {max_edits + 1})"
    length_diff = f"(length({text}) - {min_length})"
    start = f"greatest(1, 1 + part * {width} + shift)"
    signature = (
        f"(xxhash64({min_length}, part, substring({text}, {start}, {width})) AS key,"
        f" overlay({text}, '', {start}, {width}) AS rest, {min_length} - {width} AS shorter)"
    )
    edits_after = f"({max_edits} - part)"
    shifts = f"sequence(greatest(-part, {length_diff} - {edits_after}), least(part, {length_diff} + {edits_after}))"
    return f"flatten(transform(sequence(0, {max_edits}), part -> transform({shifts}, shift -> {signature})))"


def generate_deletion_candidates(
    texts: Sequence[str], max_edits: int = MAX_EDITS
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs ``a < b`` for short strings that match after up to ``max_edits`` deletions each.

    Runs within a single task. Every pair within the edit distance appears exactly once, but the candidates must
    still be verified.
    """
    lengths = np.array([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4")
    starts = np.cumsum(lengths) - lengths
    text_ids, pair_counts = [], []
    for variant_length in range(max(0, lengths.min() - max_edits), lengths.max() + 1):
        keys = []
        for length in range(variant_length, variant_length + max_edits + 1):
            if len(rows := np.flatnonzero(lengths == length)):
                hashes = code_points[starts[rows, None] + np.arange(length)].astype(
                    np.int64
                ) @ _factors(length, variant_length)
                keys.append(
                    (hashes >> len(texts).bit_length()) * len(texts) + rows[:, None]
                )
        if keys:
            keys = np.sort(np.concatenate(keys, axis=None))
            variants, rows = np.divmod(
                keys[np.r_[True, keys[1:] != keys[:-1]]], len(texts)
            )
            rank_in_group = np.arange(len(rows)) - np.searchsorted(variants, variants)
            is_shared = (rank_in_group > 0) | np.r_[rank_in_group[1:] > 0, False]
            text_ids.append(rows[is_shared])
            pair_counts.append(rank_in_group[is_shared])
    text_ids = np.concatenate(text_ids)
    pair_counts = np.concatenate(pair_counts)
    order = text_ids.argsort()
    batch_ids = (
        np.cumsum(np.bincount(text_ids, pair_counts))[text_ids[order]]
        // _PAIRS_PER_BATCH
    )
    for batch in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        left_ids = text_ids[
            expand_ranges(batch - pair_counts[batch], pair_counts[batch])
        ]
        yield np.divmod(
            np.unique(
                left_ids * len(texts) + text_ids[batch].repeat(pair_counts[batch])
            ),
            len(texts),
        )


@cache
def _factors(length: int, left: int) -> np.ndarray:
    """Build a hash coefficient matrix with one column for each way to keep ``left`` of ``length`` code points.

    Multiplying a string's code points by this matrix hashes each of those deletion variants.
    """
    coefficients = np.random.default_rng(left).integers(-(2**63), 2**63, left)
    retained_positions = list(combinations(range(length), left))
    matrix = np.zeros((length, len(retained_positions)), np.int64)
    matrix[
        np.array(retained_positions, int), np.arange(len(retained_positions))[:, None]
    ] = coefficients
    return matrix
