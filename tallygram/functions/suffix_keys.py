"""Encode token sequences as string keys that sort token by token and are much cheaper to shuffle than arrays."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, lit, replace, split

SEPARATOR = "\x00"

# These escapes reserve the lowest character for the separator while preserving token sort order.
_ESCAPES = (("\x01", "\x01\x02"), (SEPARATOR, "\x01\x01"))


def escape_tokens(tokens: Column | str) -> Column:
    """Escape a non-empty token array for use with ``encode_suffix_key``."""
    text = array_join(tokens, " ")
    for char, escape in _ESCAPES:
        text = replace(text, lit(char), lit(escape))
    return split(text, " ")


def encode_suffix_key(
    tokens: Column | str, start: Column | int, length: Column | int
) -> Column:
    """Encode up to ``length`` tokens from ``escape_tokens`` as a key, beginning at the 1-based index ``start``."""
    return array_join(F.slice(tokens, start, length), SEPARATOR)


def decode_suffix_key(key: str) -> Column:
    """Decode a key into its tokens, joined by single spaces."""
    text = replace(key, lit(SEPARATOR), lit(" "))
    for char, escape in reversed(_ESCAPES):
        text = replace(text, lit(escape), lit(char))
    return text


def common_prefix_lengths(keys: pa.Array) -> np.ndarray:
    """Return the LCP array: the number of leading tokens each key shares with the previous key (0 for the first)."""
    token_lists = pc.split_pattern(keys, SEPARATOR)
    tokens = token_lists.values
    offsets = token_lists.offsets.to_numpy()
    sizes = np.diff(offsets)
    prefix_lengths = np.zeros(len(keys), np.int32)
    rows = np.arange(1, len(keys))
    for depth in range(sizes.max(initial=0)):
        rows = rows[np.minimum(sizes[rows], sizes[rows - 1]) > depth]
        is_match = pc.equal(
            tokens.take(offsets[rows] + depth), tokens.take(offsets[rows - 1] + depth)
        )
        rows = rows[is_match.to_numpy(zero_copy_only=False)]
        prefix_lengths[rows] += 1
    return prefix_lengths
