"""Array search and comparison functions."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_position,
    coalesce,
    from_json,
    get,
    lit,
    nullifzero,
    size,
    when,
    zip_with,
)


def long_array(values: Sequence[int]) -> Column:
    """Build a constant BIGINT array, passed to Spark as a single string literal regardless of its length."""
    return from_json(lit(str(list(values))), "ARRAY<BIGINT>")


def count_below(sorted_array: Column, value: Column, max_size: int) -> Column:
    """Count the elements less than ``value`` by binary search on an ascending array of up to ``max_size`` elements."""
    steps = long_array(
        [1 << bit for bit in reversed(range(max_size.bit_length()))]
    ).cast("array<int>")
    return aggregate(
        steps,
        lit(0),
        lambda pos, step: when(
            get(sorted_array, pos + step - 1) < value, pos + step
        ).otherwise(pos),
    )


def common_prefix_length(a: Column | str, b: Column | str) -> Column:
    """Return the length of the longest common prefix of two arrays."""
    first_mismatch = array_position(zip_with(a, b, lambda x, y: x.eqNullSafe(y)), False)
    return coalesce(nullifzero(first_mismatch) - 1, size(a)).cast("int")


def expand_ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[starts[i], starts[i] + counts[i])`` in order."""
    ends = np.cumsum(counts)
    return np.repeat(starts - (ends - counts), counts) + np.arange(counts.sum())
