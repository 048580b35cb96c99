"""Exact edit distance self-join of lines, based on Pass-Join (Li, Deng, Wang and Feng, 2011).

A line that allows k edits is indexed under k + 1 segments. At least one segment survives the edits, so any matching
line contains it, at one of a few positions determined by the two lengths. Each line probes with those substrings.

1. Shuffle segment and probe hashes without the text, and drop those that no other line shares.
2. Assign the remaining lines to buckets. ``short_lines`` and ``long_lines`` each split their large buckets further.
3. Split buckets that are still too large into blocks, with one task per pair of blocks (a tile).
4. Verify lines of similar length in the same bucket by banded edit distance. Near-duplicates share many buckets, so
   each pair is verified only in the first one.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    sha2,
    shiftright,
    substring,
    unhex,
    xxhash64,
)

from tallygram.llm.batches import (
    coalesce_batches,
    slice_text_batches,
    align_batches_to_groups,
)
from tallygram.llm.bucket_pairs import (
    CHANGES_PER_EDIT,
    changes,
    generate_pairs_by_length,
    compute_bigram_sketches,
)
from tallygram.llm.edit_budget import EditJoinSettings
from tallygram.llm.edit_distance import pairs_within_edits
from tallygram.llm.line_table import HASH_BITS, pack_lines, find_large_buckets
from tallygram.llm.long_lines import bucket_long_lines
from tallygram.llm.short_lines import bucket_short_lines
from tallygram.operators.graphs import union_find
from tallygram.operators.joins import lookup

_TILE_KEY = ["key", "low", "high"]

# Verify each line's best candidate, then a few more, then all. Among near-duplicates, the first round connects the rest.
_VERIFICATION_ROUNDS = ((0, 1), (1, 16), (16, np.inf))

# A band column costs nearly as much for fifty pairs as for a thousand, so verify many tiles per batch.
_BYTES_AT_ONCE = 24 << 20
_ROWS_AT_ONCE = 60_000
_PAIRS_AT_ONCE = 200_000

# These sketches are not shuffled, so they can be wide enough that hash collisions rarely hide differences.
_SKETCH_WIDTH = 512


def line_id(column: str = "line") -> Column:
    """Return a 16-byte line id, the truncated SHA-256 hash of the line."""
    return unhex(substring(sha2(column, 256), 1, 32))


def build_similarity_edges(
    lines: DataFrame, settings: EditJoinSettings = EditJoinSettings()
) -> DataFrame:
    """Return ``line_id`` edges (``a``, ``b``) with the same connected components as all matching ``line`` pairs.

    ``lines`` is a table from ``store_lines`` and may contain duplicates.
    """
    # A tag encodes at most 32,768 distinct lengths, which bounds the number of rows collected.
    length_stats = (
        lines.groupBy(shiftright("tag", HASH_BITS))
        .agg(count("*"), F.sum("length"))
        .collect()
    )
    bucketed_lines = bucket_short_lines(
        lines,
        sum(n for length, n, _ in length_stats if length < settings.long_from()),
        settings,
    )
    if settings.edit_percent:
        bucketed_lines = bucketed_lines.unionByName(
            bucket_long_lines(
                lines, {length: chars for length, _, chars in length_stats}, settings
            )
        )

    n_blocks = coalesce(ceil(col("size") / settings.block_lines), lit(1))
    # Tile size bounds the work per byte, so Spark can safely coalesce small partitions, which fills verification batches.
    tiles = (
        lookup(
            bucketed_lines,
            find_large_buckets(bucketed_lines, settings.block_lines),
            "key",
            "left",
            weight="size",
        )
        .withColumn("own", pmod(xxhash64("line"), n_blocks))
        .withColumn("other", explode(sequence(lit(0), n_blocks - 1)))
        .selectExpr(
            *bucketed_lines.columns,
            "least(own, other) low",
            "greatest(own, other) high",
            "own > other side",
        )
        .repartition(*_TILE_KEY)
        .withColumn("length", F.length("line"))
        .sortWithinPartitions(*_TILE_KEY, "length", "line", "indexed")
        .withColumn("id", line_id())
    )
    return tiles.mapInArrow(
        partial(_verify_candidates, settings=settings), "a BINARY, b BINARY"
    ).distinct()


def _verify_candidates(
    batches: Iterator[pa.RecordBatch], settings: EditJoinSettings
) -> Iterator[pa.RecordBatch]:
    """Yield an edge from each line to the first line of its connected component. Each tile must be sorted by length."""
    for batch, bounds in align_batches_to_groups(
        coalesce_batches(
            slice_text_batches(batches, ["line"]), _BYTES_AT_ONCE, _ROWS_AT_ONCE
        ),
        _TILE_KEY,
    ):
        yield _link_tiles(batch, bounds, settings)


def _link_tiles(
    batch: pa.RecordBatch, bounds: np.ndarray, settings: EditJoinSettings
) -> pa.RecordBatch:
    nodes = batch["id"].dictionary_encode().indices.to_numpy().astype(np.int64)
    distinct_rows = batch.take(np.unique(nodes, return_index=True)[1])
    sketches = np.concatenate(
        [
            compute_bigram_sketches(pack_lines(chunk["line"]), _SKETCH_WIDTH)
            for chunk in slice_text_batches([distinct_rows], ["line"])
        ]
    )
    side, indexed, lengths = (
        batch[name].to_numpy(zero_copy_only=False)
        for name in ("side", "indexed", "length")
    )
    same_block = batch["low"].to_numpy() == batch["high"].to_numpy()
    earlier_masks = _encode_earlier_buckets(batch["earlier"], bounds)
    lines = distinct_rows["line"].to_pylist()
    node_lengths = distinct_rows["length"].to_numpy()
    edit_limits, roots, pending_pairs = (
        settings.edits(node_lengths),
        np.arange(len(lines)),
        np.zeros((3, 0), np.int64),
    )
    for a, b in generate_pairs_by_length(lengths, edit_limits[nodes], bounds):
        is_candidate = (
            (same_block[a] | (side[a] != side[b]))
            & (indexed[a] | indexed[b])
            & (earlier_masks[a] & earlier_masks[b] == 0)
        )
        is_candidate &= roots[nodes[a]] != roots[nodes[b]]
        a = nodes[a[is_candidate]]
        b = nodes[b[is_candidate]]
        sketch_distances = changes(sketches, node_lengths, a, b)
        pending_pairs = np.hstack(
            [
                pending_pairs,
                np.stack([a, b, sketch_distances])[
                    :, sketch_distances <= CHANGES_PER_EDIT * edit_limits[a]
                ],
            ]
        )
        if pending_pairs.shape[1] >= _PAIRS_AT_ONCE:
            roots, pending_pairs = (
                _union_similar_pairs(lines, edit_limits, roots, pending_pairs),
                pending_pairs[:, :0],
            )
    roots = _union_similar_pairs(lines, edit_limits, roots, pending_pairs)
    non_roots = np.flatnonzero(roots != np.arange(len(lines)))
    return pa.record_batch(
        [
            distinct_rows["id"].take(endpoints)
            for endpoints in (non_roots, roots[non_roots])
        ],
        names=["a", "b"],
    )


def _encode_earlier_buckets(
    earlier_keys: pa.ListArray, bounds: np.ndarray
) -> np.ndarray:
    """Encode each row's earlier bucket keys as a bitmask.

    Only the 64 most frequent keys in a tile get a bit. Pairs that share only other keys are compared again.
    """
    rows = pc.list_parent_indices(earlier_keys).to_numpy()
    keys = earlier_keys.flatten().dictionary_encode().indices.to_numpy()
    unique_keys, inverse, counts = np.unique(
        np.searchsorted(bounds, rows, "right") << 32 | keys, False, True, True
    )
    tile_ids = unique_keys >> 32
    bits = (
        np.lexsort([-counts, tile_ids]).argsort() - np.searchsorted(tile_ids, tile_ids)
    )[inverse].astype(np.uint64)
    masks = np.zeros(len(earlier_keys), np.uint64)
    np.bitwise_or.at(masks, rows[bits < 64], np.uint64(1) << bits[bits < 64])
    return masks


def _union_similar_pairs(
    lines: list[str], edit_limits: np.ndarray, roots: np.ndarray, pairs: np.ndarray
) -> np.ndarray:
    """Union the pairs that are within their edit limit and return the updated roots.

    Each column of ``pairs`` holds two line indices and their sketch distance from ``changes``.
    """
    pairs = pairs[:, np.unique(pairs[0] * len(lines) + pairs[1], return_index=True)[1]]
    a, b, _ = pairs[:, np.argsort(pairs[0] << 32 | pairs[2], kind="stable")]
    ranks = np.arange(len(a)) - np.searchsorted(a, a)
    for start, stop in _VERIFICATION_ROUNDS:
        candidates = np.flatnonzero(
            (ranks >= start) & (ranks < stop) & (roots[a] != roots[b])
        )
        matches = candidates[
            pairs_within_edits(
                lines, a[candidates], b[candidates], edit_limits[a[candidates]]
            )
        ]
        roots = union_find(roots, a[matches], b[matches])
    return roots
