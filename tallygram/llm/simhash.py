"""Near-duplicate detection using SimHash (Charikar, 2002) and a self-join on a binary trie of fingerprints.

Trie nodes are traversed in pairs, and a pair is pruned as soon as the Hamming distance between its prefixes exceeds
the error budget. Allowing the full budget at the root would prune late, so the budget grows with depth: split the
64 bits into ``max_distance + 1`` blocks, and allow no mismatches in the first block, one in the first two, and so
on. Every pair within ``max_distance`` satisfies these limits for some rotation of the blocks (the pigeonring
principle of Qin and Xiao, 2018), so one trie per rotation finds all matches.

Node pairs that are too large for one task are split with Spark shuffles; the rest are traversed within a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    shiftrightunsigned,
    struct,
)
from xxhash import xxh64_intdigest

from tallygram.llm.batches import map_texts, align_batches_to_groups
from tallygram.llm.documents import (
    DOCUMENT_KEY,
    document_key,
    to_keyed_rows,
    null_to_empty,
)
from tallygram.operators.graphs import connected_components, union_find
from tallygram.operators.joins import lookup
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

BITS = 64
SEED = 42

_NODE_PAIR_COLUMNS = ["rotation", "depth", "low", "high"]
_LEVELS_PER_SHUFFLE = 4
_SHINGLE_BATCH_SIZE = 1 << 15
_PAIR_BATCH_SIZE = 1 << 15


@dataclass(frozen=True)
class SimHashSettings:
    """Words per shingle, maximum Hamming distance for a match, and maximum leaves per node pair in a task."""

    shingle_words: int = 3
    max_distance: int = 3
    task_leaves: int = 20_000

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 <= self.max_distance < BITS
            or self.task_leaves < 2
        ):
            raise ValueError(f"unusable settings: {self}")

    def block_bits(self) -> int:
        return BITS // (self.max_distance + 1)

    def budget(self, depth: int) -> int:
        """Return the maximum Hamming distance allowed between two prefixes of ``depth`` bits."""
        return min(self.max_distance, (depth - 1) // self.block_bits())


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Compute the signed 64-bit SimHash of a UTF-8 text by strict bitwise majority vote over its shingle hashes.

    Only ASCII letters are lowercased. A text shorter than a shingle counts as one shingle; a text with no words
    returns 0.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(SEED))
    votes = np.zeros(BITS, np.int64)
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), ">u8")):
        votes += 2 * np.unpackbits(batch.view(np.uint8)).reshape(-1, BITS).sum(
            axis=0, dtype=np.int32
        ) - len(batch)
    return int.from_bytes(np.packbits(votes > 0).tobytes(), signed=True)


def near_duplicate_groups(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, BIGINT ``fingerprint`` and ``component_id`` (the minimum id in its component).

    Null and empty texts have fingerprint 0 and are matched like any other text. Duplicate rows are preserved. Null
    ids are passed through, and ``component_id`` is null only if every id in the connected component is null. Empty
    input returns no rows.
    """
    assignments = _assign_components(docs, settings)
    groups = assignments.groupBy("component").agg(
        F.min("doc_id").alias("component_id"), count("*").alias("members")
    )
    joined = lookup(
        assignments, groups.where("members > 1"), "component", "left", weight="members"
    )
    return joined.select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep only the row with the minimum id in each of the ``near_duplicate_groups``, preserving all columns.

    Ties on id are broken by text hash. If both are equal, an arbitrary row is kept.
    """
    keyed_docs = to_keyed_rows(docs)
    duplicates = _find_docs_to_deduplicate(_assign_components(docs, settings))
    deduplicated = lookup(
        keyed_docs, duplicates, DOCUMENT_KEY, "left_anti", weight="copies", sparse=True
    )
    if duplicates.totals["staying"]:
        canonical_copies = lookup(
            keyed_docs,
            duplicates.rows.where("stays"),
            DOCUMENT_KEY,
            "left_semi",
            weight="copies",
            sparse=True,
        )
        deduplicated = deduplicated.unionByName(
            canonical_copies.dropDuplicates(DOCUMENT_KEY)
        )
    return deduplicated.select("row.*")


def _find_docs_to_deduplicate(assignments: DataFrame) -> MaterializedResult:
    """Return document keys with rows to drop, their row count (``copies``), and whether to keep one (``stays``)."""
    key = struct(*DOCUMENT_KEY)
    groups = assignments.groupBy("component").agg(
        F.min(key).alias("first"), count("*").alias("members")
    )
    doc_counts = (
        lookup(assignments, groups.where("members > 1"), "component", weight="members")
        .groupBy(*DOCUMENT_KEY)
        .agg(count("*").alias("copies"), every(key == col("first")).alias("stays"))
    )
    return materialize_with_stats(
        doc_counts.where("NOT stays OR copies > 1"), staying="count_if(stays)"
    )


def _assign_components(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    texts = docs.select(
        "doc_id", *document_key(), null_to_empty("text").cast("binary").alias("text")
    )
    fingerprints = materialize(
        map_texts(
            texts,
            lambda text: (fingerprint(text, settings.shingle_words),),
            ["text"],
            "fingerprint BIGINT",
        )
    )
    components = connected_components(link_fingerprints(fingerprints, settings)).toDF(
        "fingerprint", "component"
    )
    joined = lookup(fingerprints, components, "fingerprint", "left")
    return joined.withColumn("component", coalesce("component", "fingerprint"))


def link_fingerprints(
    fingerprints: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return edges (``a``, ``b``) that transitively connect all ``fingerprint`` pairs within ``max_distance``.

    Each task emits a spanning forest of the pairs it finds, so a dense cluster needs only one edge per member.
    """
    depth = settings.block_bits()
    rotations = lit([block * depth for block in range(settings.max_distance + 1)])
    # A node pair is stored as one row per leaf: ``own`` is the node containing the leaf, ``other`` the paired node.
    leaves = (
        fingerprints.select("fingerprint")
        .distinct()
        .withColumn("rotation", explode(rotations))
        .withColumn(
            "path",
            expr(f"(fingerprint << rotation) | (fingerprint >>> ({BITS} - rotation))"),
        )
        .withColumns(
            dict.fromkeys(["own", "other"], shiftrightunsigned("path", BITS - depth))
        )
    )
    small_pair_leaves = []
    while True:
        pair_columns = {
            "depth": lit(depth),
            "low": least("own", "other"),
            "high": greatest("own", "other"),
        }
        leaves = materialize(leaves.withColumns(pair_columns))
        pair_sizes = leaves.groupBy(*_NODE_PAIR_COLUMNS).agg(
            expr("count(1) AS size"), expr("min(own) < max(own) AS both")
        )
        oversized_pairs = materialize_with_stats(
            pair_sizes.where(col("size") > settings.task_leaves)
        )
        if not oversized_pairs.count:
            break
        leaves_with_size = lookup(
            leaves, oversized_pairs, _NODE_PAIR_COLUMNS, "left", weight="size"
        )
        small_pair_leaves.append(
            leaves_with_size.where("size IS NULL").select(leaves.columns)
        )
        levels = min(_LEVELS_PER_SHUFFLE, BITS - depth)
        depth += levels
        leaves = (
            leaves_with_size.where("size IS NOT NULL AND (both OR low = high)")
            .selectExpr(
                "fingerprint",
                "rotation",
                "path",
                "other",
                f"explode(sequence(0, {2**levels - 1})) AS child",
            )
            .withColumns(
                {
                    "own": expr(f"path >>> {BITS - depth}"),
                    "other": expr(f"(other << {levels}) | child"),
                }
            )
            .where(f"bit_count(own ^ other) <= {settings.budget(depth)}")
            .drop("child")
        )
    sorted_leaves = (
        reduce(DataFrame.unionByName, small_pair_leaves, leaves)
        .selectExpr(
            *_NODE_PAIR_COLUMNS, "int(own <> low) AS side", "path", "fingerprint"
        )
        .repartition(*_NODE_PAIR_COLUMNS)
        .sortWithinPartitions(*_NODE_PAIR_COLUMNS, "side", "path")
    )
    return sorted_leaves.mapInArrow(
        partial(_link_node_pairs, settings=settings), "a BIGINT, b BIGINT"
    ).distinct()


def _link_node_pairs(
    batches: Iterator[pa.RecordBatch], settings: SimHashSettings
) -> Iterator[pa.RecordBatch]:
    for leaves, bounds in align_batches_to_groups(batches, _NODE_PAIR_COLUMNS):
        starts, ends = bounds[:-1], bounds[1:]
        splits = ends - np.add.reduceat(leaves["side"].to_numpy(), starts)
        is_self_pair = (
            leaves["low"].to_numpy()[starts] == leaves["high"].to_numpy()[starts]
        )
        pairs = np.array(
            [
                starts,
                splits,
                np.where(is_self_pair, starts, splits),
                ends,
                np.zeros_like(starts),
            ]
        )
        fingerprints, inverse_indices = np.unique(
            leaves["fingerprint"].to_numpy(), return_inverse=True
        )
        roots = np.arange(len(fingerprints))
        for a, b in _find_close_leaf_pairs(leaves["path"].to_numpy(), pairs, settings):
            roots = union_find(roots, inverse_indices[a], inverse_indices[b])
        is_non_root = fingerprints[roots] != fingerprints
        yield pa.record_batch(
            {"a": fingerprints[roots][is_non_root], "b": fingerprints[is_non_root]}
        )


def _find_close_leaf_pairs(
    paths: np.ndarray, pairs: np.ndarray, settings: SimHashSettings
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the indices of matching leaves under each node pair. A node is an index range in the sorted ``paths``.

    The rows of ``pairs`` are the first node's start and end, the second's start and end, and their prefix distance.
    """
    bits = np.unpackbits(paths.astype(">i8").view(np.uint8)).reshape(-1, BITS)
    bit_prefix_sums = np.pad(bits.T.cumsum(axis=1, dtype=np.int32), ((0, 0), (1, 0)))
    stack = [(0, pairs)]
    while stack:
        depth, pairs = stack.pop()
        a, a_end, b, b_end, _ = pairs
        is_non_empty = (a < a_end) & (b < b_end)
        is_leaf_pair = (a_end - a == 1) & (b_end - b == 1)
        # Nodes with a single leaf cannot branch further, so compare their full paths directly.
        a, b = a[is_leaf_pair & (a != b)], b[is_leaf_pair & (a != b)]
        is_match = (bits[a] != bits[b]).sum(axis=1) <= settings.max_distance
        yield a[is_match], b[is_match]

        a, a_end, b, b_end, distances = pairs[:, is_non_empty & ~is_leaf_pair]
        if not len(a):
            continue
        prefix_sums = bit_prefix_sums[depth]
        a_split = a_end - (prefix_sums[a_end] - prefix_sums[a])
        b_split = b_end - (prefix_sums[b_end] - prefix_sums[b])
        under_budget = distances < settings.budget(depth + 1)
        children = np.hstack(
            [
                np.array([a, a_split, b, b_split, distances]),
                np.array([a_split, a_end, b_split, b_end, distances]),
                np.array([a, a_split, b_split, b_end, distances + 1])[:, under_budget],
                np.array([a_split, a_end, b, b_split, distances + 1])[
                    :, under_budget & (a != b)
                ],
            ]
        )
        for start in range(0, children.shape[1], _PAIR_BATCH_SIZE):
            stack.append((depth + 1, children[:, start : start + _PAIR_BATCH_SIZE]))
