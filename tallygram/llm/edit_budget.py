"""Edit distance thresholds for matching lines."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class EditJoinSettings:
    """Settings for the edit distance join. The longer line of a pair determines the match threshold.

    The threshold grows linearly to ``max_edits`` at ``min_length`` code points. If ``edit_percent`` of the length is
    larger, that is used instead. Both are rounded down. ``block_lines`` is the approximate maximum number of lines per
    block when a bucket is split; each task compares two blocks.
    """

    max_edits: int = 3
    min_length: int = 24
    block_lines: int = 1024
    edit_percent: int = 5

    def __post_init__(self) -> None:
        if (
            not 0 <= 2 * self.max_edits < self.min_length
            or self.block_lines < 1
            or not 0 <= self.edit_percent <= 25
        ):
            raise ValueError(f"unusable settings: {self}")

    def edits(self, lengths: np.ndarray | int) -> np.ndarray:
        """Return the maximum edit distance allowed for each length of a pair's longer line."""
        lengths = np.asarray(lengths, np.int64)
        base_limits = (
            np.minimum(lengths, self.min_length) * self.max_edits // self.min_length
        )
        return np.maximum(base_limits, lengths * self.edit_percent // 100)

    def long_from(self) -> int:
        """Return the minimum length at which ``edit_percent`` allows more than ``max_edits``.

        If ``edit_percent`` is 0, return a length that no line reaches.
        """
        return (
            -(-100 * (self.max_edits + 1) // self.edit_percent)
            if self.edit_percent
            else 1 << 32
        )


def length_band(length: int) -> int:
    """Round a length down to its three most significant bits."""
    dropped_bits = max(0, length.bit_length() - 3)
    return length >> dropped_bits << dropped_bits
