"""Bounded edit distance checks, counting insertions, deletions and substitutions of code points."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

import numpy as np

_NARROW_BAND = 128
# The top bit of each word is reserved for the addition carry.
_WORD_BITS = 63
_WORD_MASK = np.uint64((1 << _WORD_BITS) - 1)
_WORDS_PER_BATCH = 4_000
_MIN_VECTORIZED_PAIRS = 40


def within_edits(a: str, b: str, limit: int) -> bool:
    """Check whether the Levenshtein distance is at most ``limit``, using banded Myers bit vectors (Hyyrö, 2003).

    An alignment within the limit stays on the ``2 * limit + 1`` diagonals around the main one, so each column of the
    DP matrix needs only that many bits, regardless of line length. The distance is tracked along the diagonal that
    ends in the last cell. It never decreases there, which allows an early exit.
    """
    if len(a) < len(b):
        a, b = b, a
    distance = len(a) - len(b)
    if distance > limit:
        return False
    for _ in ("start", "end"):
        prefix_length = _common_prefix_length(a, b)
        a = a[prefix_length:][::-1]
        b = b[prefix_length:][::-1]
    # Try a narrower band first: wide bands are slow, and similar long lines rarely need the full width.
    if len(a) <= limit or (limit > _NARROW_BAND and within_edits(a, b, limit // 8)):
        return True

    band_mask = (1 << 2 * limit + 1) - 1
    top_bit = 1 << 2 * limit
    target_mask = 1 << limit + distance
    # Standard notation: vp/vn and hp/hn mark vertical and horizontal deltas of +1/-1; d0 marks zero diagonal deltas.
    vp, vn = band_mask >> limit << limit, 0
    # For each character of ``a``: the column where it last entered the band, and its position bitmask at that column.
    char_masks: dict[str, tuple[int, int]] = {}
    for column in range(-limit, len(b)):
        if column + limit < len(a):
            last_column, mask = char_masks.get(a[column + limit], (column, 0))
            char_masks[a[column + limit]] = (
                column,
                mask >> column - last_column | top_bit,
            )
        if column < 0:
            continue
        last_column, mask = char_masks.get(b[column], (column, 0))
        matches = mask >> column - last_column
        d0 = ((((matches & vp) + vp) ^ vp) | matches | vn) & band_mask
        if not d0 & target_mask:
            distance += 1
            if distance > limit:
                return False
        hp, hn = vn | ~(d0 | vp), d0 & vp
        vp = (hn | ~(d0 >> 1 | hp)) & band_mask
        vn = d0 >> 1 & hp
    return True


def pairs_within_edits(
    lines: Sequence[str], a: np.ndarray, b: np.ndarray, limits: np.ndarray
) -> np.ndarray:
    """Check whether each pair of line indices is within its edit limit. Line ``b`` must not be longer than line ``a``.

    Pairs with similar band widths are vectorized together, unless there are too few to justify the overhead.
    """
    lengths = np.fromiter(map(len, lines), np.int64, len(lines))
    # An alignment that leaves the main diagonal must still end on the last cell's diagonal, which narrows the band.
    within_limit = np.zeros(len(a), bool)
    word_counts = (limits + lengths[a] - lengths[b]) // _WORD_BITS + 1
    group_keys = word_counts * _WORD_BITS + np.log2(limits + 1).astype(int)
    for group_key in np.unique(group_keys).tolist():
        group, n_words = (
            np.flatnonzero(group_keys == group_key),
            group_key // _WORD_BITS,
        )
        if len(group) <= _MIN_VECTORIZED_PAIRS:
            within_limit[group] = [
                within_edits(lines[a[i]], lines[b[i]], int(limits[i])) for i in group
            ]
            continue
        for batch in np.array_split(
            group,
            -(-len(group) // max(_MIN_VECTORIZED_PAIRS, _WORDS_PER_BATCH // n_words)),
        ):
            within_limit[batch] = _within_edits_vectorized(
                lines, a[batch], b[batch], limits[batch], n_words
            )
    return within_limit


def _within_edits_vectorized(
    lines: Sequence[str], a: np.ndarray, b: np.ndarray, limits: np.ndarray, n_words: int
) -> np.ndarray:
    """Compute ``within_edits`` for arrays of pairs, using a band of ``n_words`` machine words."""
    (long_indices, a), (short_indices, b) = np.unique(
        a, return_inverse=True
    ), np.unique(b, return_inverse=True)
    texts = [lines[index] for index in (*long_indices, *short_indices)]
    b = b + len(long_indices)
    lengths = np.array([len(text) for text in texts])
    band_center = (n_words * _WORD_BITS - 1) // 2
    lookahead = n_words * _WORD_BITS // 2
    # Appending the same padding to both lines does not change the distance along their final diagonal.
    padded_length = int(lengths.max()) + lookahead
    code_points = to_code_points(
        "".join([text.ljust(padded_length) for text in texts])
    ).reshape(len(texts), padded_length)
    symbol_offsets = np.zeros(code_points.max() + 1, np.int32)
    symbol_offsets[code_points[: len(long_indices)]] = 1
    alphabet = np.flatnonzero(symbol_offsets)
    symbol_offsets[alphabet] = np.arange(1, len(alphabet) + 1) * len(long_indices)
    columns = symbol_offsets[code_points].T.copy()
    line_offsets = np.arange(len(long_indices))
    # Position bitmasks per symbol and long line. The band slides over these bits, which shift down a word at a time.
    char_masks = np.zeros(
        (n_words + 1, (len(alphabet) + 1) * len(long_indices)), np.uint64
    )

    bit_offsets = np.arange(n_words)[:, None] * _WORD_BITS
    length_diffs = lengths[a] - lengths[b]
    target_word, target_bit = np.divmod(band_center + length_diffs, _WORD_BITS)
    target_mask = (bit_offsets == target_word * _WORD_BITS).astype(
        np.uint64
    ) << target_bit.astype(np.uint64)
    vp = np.repeat(
        _WORD_MASK
        << np.clip(band_center - bit_offsets, 0, _WORD_BITS).astype(np.uint64)
        & _WORD_MASK,
        len(a),
        axis=1,
    )
    vn = np.zeros_like(vp)
    remaining_edits = limits - length_diffs
    pair_indices = np.arange(len(a))
    within_limit = np.zeros(len(a), bool)
    for column in range(-lookahead, lengths[b].max()):
        shift = (column + lookahead) % _WORD_BITS
        if not shift:
            char_masks[:-1], char_masks[-1] = char_masks[1:], 0
        word, bit = divmod(shift + n_words * _WORD_BITS - 1, _WORD_BITS)
        char_masks[word][
            columns[column + lookahead, : len(long_indices)] + line_offsets
        ] |= np.uint64(1 << bit)
        if column < 0:
            continue
        window = char_masks.take(columns[column].take(b) + a, axis=1)
        matches = (window[:-1] >> shift | window[1:] << _WORD_BITS - shift) & _WORD_MASK
        sums = (matches & vp) + vp
        for word in range(1, n_words):
            sums[word] += sums[word - 1] >> _WORD_BITS
        d0 = ((sums ^ vp) | matches | vn) & _WORD_MASK
        remaining_edits -= reduce(np.bitwise_or, d0 & target_mask) == 0
        hp = vn | ~(d0 | vp)
        hn = d0 & vp
        d0_shifted = _shift_right_one_bit(d0)
        vp = (hn | ~(d0_shifted | hp)) & _WORD_MASK
        vn = d0_shifted & hp
        if column % 32 == 0:
            state, active = (
                a,
                b,
                pair_indices,
                remaining_edits,
                target_mask,
                vp,
                vn,
            ), np.flatnonzero(remaining_edits >= 0)
            a, b, pair_indices, remaining_edits, target_mask, vp, vn = (
                values.take(active, axis=-1) for values in state
            )
            if not len(active):
                break
    within_limit[pair_indices] = remaining_edits >= 0
    return within_limit


def _shift_right_one_bit(bits: np.ndarray) -> np.ndarray:
    """Shift multi-word integers right by one bit. Each row holds one word, least significant first."""
    shifted = bits >> 1
    if len(bits) > 1:
        shifted[:-1] |= (bits[1:] & 1) << _WORD_BITS - 1
    return shifted


def _common_prefix_length(a: str, b: str) -> int:
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (
            (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
        )
    return low


def to_code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
