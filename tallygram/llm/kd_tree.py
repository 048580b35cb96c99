"""A k-d tree (Bentley, 1975) over vectors of small counts, with batched range queries."""

from __future__ import annotations

import numpy as np

from tallygram.functions.arrays import expand_ranges

MAX_COUNT = 127


class KdTree:
    """Splits ``points`` on the highest-variance axis until each leaf has at most ``leaf_size``, or only identical ones.

    A ``tight`` tree covers only the bounding box of its points. Otherwise, the leaves partition the entire space.

    A range query bounds the two components of the L1 distance separately: the ``surplus``, by which the query's counts
    exceed a point's, and the ``deficit``, by which they fall short.
    """

    def __init__(
        self, points: np.ndarray, leaf_size: int, *, tight: bool = True
    ) -> None:
        self.points = points
        self._order = np.arange(len(points))
        full_box = np.zeros(points.shape[1], np.int8), np.full(
            points.shape[1], MAX_COUNT, np.int8
        )
        self._box = (points.min(axis=0), points.max(axis=0)) if tight else full_box
        boxes, nodes = [(0, len(points), *self._box)], []
        for start, stop, low, high in boxes:
            indices = self._order[start:stop]
            variances = (
                points[indices].var(axis=0) if len(indices) > leaf_size else np.zeros(1)
            )
            if not variances.any():
                nodes.append((start, stop, 0, 0, 0, 0, 0))
                continue
            axis = variances.argmax()
            values = points[indices, axis]
            split_value = int(values.mean())
            self._order[start:stop] = indices[
                np.argsort(values > split_value, kind="stable")
            ]
            split_index = start + np.count_nonzero(values <= split_value)
            left_high = high.copy()
            right_low = low.copy()
            left_high[axis], right_low[axis] = split_value, split_value + 1
            nodes.append(
                (start, stop, len(boxes), axis, split_value, low[axis], high[axis])
            )
            boxes += (start, split_index, low, left_high), (
                split_index,
                stop,
                right_low,
                high,
            )
        # A node's children are ``left`` and ``left + 1``. ``low`` and ``high`` are its bounds along its split ``axis``.
        columns = np.array(nodes, np.int32).T.copy()
        (
            self._start,
            self._stop,
            self._left,
            self._axis,
            self._cut,
            self._low,
            self._high,
        ) = columns

    def leaves_in_range(
        self, queries: np.ndarray, surplus: int, deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return (query, leaf) index pairs where the leaf's box is in range. Out-of-range subtrees are pruned."""
        query = np.arange(len(queries))
        node = np.zeros(len(queries), np.int32)
        # The budget remaining under each limit after subtracting the distance from the query to the node's box.
        surplus_budget = surplus - _sum_excess_counts(queries, self._box[1])
        deficit_budget = deficit - _sum_excess_counts(self._box[0], queries)
        matches = []
        while True:
            in_range = (surplus_budget >= 0) & (deficit_budget >= 0)
            is_leaf = self._left[node] == 0
            matches.append((query[in_range & is_leaf], node[in_range & is_leaf]))
            active = np.flatnonzero(in_range & ~is_leaf)
            if not len(active):
                return tuple(map(np.concatenate, zip(*matches)))
            query = query[active]
            node = node[active]
            surplus_budget = surplus_budget[active]
            deficit_budget = deficit_budget[active]
            nearest = np.clip(
                queries[query, self._axis[node]], self._low[node], self._high[node]
            )
            split_offset = nearest - self._cut[node]
            left = self._left[node]
            query = np.concatenate([query, query])
            node = np.concatenate([left, left + 1])
            surplus_budget = np.concatenate(
                [surplus_budget - np.maximum(split_offset, 0), surplus_budget]
            )
            deficit_budget = np.concatenate(
                [deficit_budget, deficit_budget - np.maximum(1 - split_offset, 0)]
            )

    def points_in_range(
        self, queries: np.ndarray, surplus: int, deficit: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return all (query, point) index pairs where the point is in range."""
        query, leaf = self.leaves_in_range(queries, surplus, deficit)
        leaf_sizes = self._stop[leaf] - self._start[leaf]
        query = np.repeat(query, leaf_sizes)
        point = self._order[expand_ranges(self._start[leaf], leaf_sizes)]
        in_range = (
            _sum_excess_counts(
                queries.take(query, axis=0), self.points.take(point, axis=0)
            )
            <= surplus
        )
        query, point = query[in_range], point[in_range]
        in_range = (
            _sum_excess_counts(
                self.points.take(point, axis=0), queries.take(query, axis=0)
            )
            <= deficit
        )
        return query[in_range], point[in_range]


def _sum_excess_counts(counts: np.ndarray, other_counts: np.ndarray) -> np.ndarray:
    return (counts - np.minimum(counts, other_counts)).sum(axis=1, dtype=np.int16)
