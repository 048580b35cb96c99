"""Find all word pairs at edit distance one, using k-d tree range searches over letter count vectors.

A substitution changes a word's count vector by an L1 distance of at most two, and a deletion by one. Each word
therefore queries words of the same length with a surplus and a deficit of at most one, and words one letter shorter
with a surplus of at most one. The candidates have nearly the same letters, so their letter order is then verified.

There is one tree per word length. Its upper levels partition the words into cells, and a word is shuffled only to the
cells whose bounding boxes are within its search range. Each task builds the lower levels for its cell. The upper levels
are fitted on a sample, which affects partition balance but not the results.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, xxhash64

from tallygram.functions.arrays import expand_ranges
from tallygram.llm.batches import slice_text_batches
from tallygram.llm.edit_distance import to_code_points
from tallygram.llm.kd_tree import MAX_COUNT, KdTree
from tallygram.operators.joins import lookup, get_parallelism
from tallygram.workspace import materialize

# The letters a to z each get their own dimension. Collisions between other letters can only underestimate distances.
N_DIMENSIONS = 32

_LEAF_SIZE = 4
_SAMPLE_PER_CELL = 128
_PROBES_PER_WORD = 4
_LETTERS_PER_WEIGHT = 64
_LETTERS_PER_BATCH = 8192
_CELL_KEY = ["length", "leaf"]
_TILE_KEY = [*_CELL_KEY, "resident_block", "visitor_block"]


@dataclass(frozen=True)
class CellSettings:
    """Approximate limits on words per cell (``cell_words``) and words sampled for partitioning (``max_sample``)."""

    cell_words: int = 16_384
    max_sample: int = 1_000_000


def find_similar_word_pairs(
    words: DataFrame, n_words: int, settings: CellSettings = CellSettings()
) -> DataFrame:
    """Return the ids ``a`` and ``b`` of words that differ by one inserted, deleted or substituted code point.

    Each pair appears once. ``words`` must be materialized and have about ``n_words`` rows, each with a unique, valid,
    non-null ``word`` and a unique ``id``.
    """
    words = words.select("id", "word", F.length("word").alias("letters"))
    route = partial(
        _route_to_cells, trees=_build_partition_trees(words, n_words, settings)
    )
    schema = (
        "id BIGINT, word STRING, letters INT, length BIGINT, leaf INT, resident BOOLEAN"
    )
    routed = materialize(words.mapInArrow(route, schema))
    # Tiles are small but compute-heavy, so their partitions must not be coalesced by size.
    tiles = _assign_tiles(routed, settings).repartition(
        get_parallelism(words.sparkSession), *_TILE_KEY
    )
    return tiles.groupBy(*_TILE_KEY).applyInArrow(_search_tile, "a BIGINT, b BIGINT")


def count_letters(code_points: np.ndarray) -> np.ndarray:
    """Return a letter count vector per row. Counts are capped at ``MAX_COUNT``, which never increases a distance."""
    bins = (
        np.arange(len(code_points))[:, None] * N_DIMENSIONS + code_points % N_DIMENSIONS
    )
    counts = np.bincount(bins.ravel(), minlength=len(code_points) * N_DIMENSIONS)
    return np.minimum(counts, MAX_COUNT).astype(np.int8).reshape(-1, N_DIMENSIONS)


def _group_by_length(
    rows: pa.RecordBatch | pa.Table,
) -> Iterator[tuple[pa.RecordBatch | pa.Table, np.ndarray]]:
    """Yield the rows of each word length, along with a code point matrix that has one row per word."""
    lengths = rows["letters"].to_numpy()
    for length in np.unique(lengths).tolist():
        group = rows.filter(lengths == length)
        yield group, to_code_points("".join(group["word"].to_pylist())).reshape(
            group.num_rows, length
        )


def _build_partition_trees(
    words: DataFrame, n_words: int, settings: CellSettings
) -> dict[int, KdTree]:
    """Build a partition tree for each word length in the sample. Unsampled lengths use a single cell."""

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, ["word"]):
            for _, chars in _group_by_length(batch):
                yield pa.record_batch(
                    {
                        "length": [chars.shape[1]],
                        "counts": [count_letters(chars).tobytes()],
                    }
                )

    modulus = max(
        1, settings.cell_words // _SAMPLE_PER_CELL, -(-n_words // settings.max_sample)
    )
    sample = words.where(xxhash64("word") % modulus == 0).mapInArrow(
        vectorize, "length BIGINT, counts BINARY"
    )
    counts: dict[int, bytearray] = {}
    for length, chunk in sample.collect():
        counts.setdefault(length, bytearray()).extend(chunk)
    leaf_size = max(1, settings.cell_words // modulus)
    return {
        length: KdTree(
            np.frombuffer(packed, np.int8).reshape(-1, N_DIMENSIONS),
            leaf_size,
            tight=False,
        )
        for length, packed in counts.items()
    }


def _route_to_cells(
    batches: Iterator[pa.RecordBatch], trees: Mapping[int, KdTree]
) -> Iterator[pa.RecordBatch]:
    """Emit each word as a build row (``resident``) for its own cell and as a probe row for each cell it searches."""
    default_tree = KdTree(np.zeros((0, N_DIMENSIONS), np.int8), 1, tight=False)
    for batch in slice_text_batches(batches, ["word"]):
        for rows, chars in _group_by_length(batch):
            counts = count_letters(chars)
            size = chars.shape[1]
            for is_build, length, surplus, deficit in (
                (True, size, 0, 0),
                (False, size, 1, 1),
                (False, size - 1, 1, 0),
            ):
                idx, leaf = trees.get(length, default_tree).leaves_in_range(
                    counts, surplus, deficit
                )
                extra = [np.full(len(idx), length), leaf, np.full(len(idx), is_build)]
                yield pa.record_batch(
                    [*rows.take(idx).columns, *extra],
                    [*rows.schema.names, *_CELL_KEY, "resident"],
                )


def _assign_tiles(routed: DataFrame, settings: CellSettings) -> DataFrame:
    """Split oversized cells into build and probe blocks, with one tile per combination.

    This handles skew from anagrams, which share a count vector and cannot be separated by a tree.
    """
    weight = f"1 + letters DIV {_LETTERS_PER_WEIGHT}"
    capacity = 2 * settings.cell_words
    cells = routed.groupBy(*_CELL_KEY).agg(
        expr(
            f"ceil(sum({weight}) FILTER (WHERE resident) / {capacity}) AS resident_blocks"
        ),
        expr(
            f"ceil(sum({weight}) FILTER (WHERE NOT resident) / {_PROBES_PER_WORD * capacity}) AS visitor_blocks"
        ),
        expr("count(*) AS load"),
    )
    return (
        lookup(routed, cells.where("resident_blocks > 0"), _CELL_KEY, weight="load")
        .withColumn(
            "own",
            expr("pmod(xxhash64(id), if(resident, resident_blocks, visitor_blocks))"),
        )
        .withColumn(
            "other",
            expr(
                "explode(sequence(0, if(resident, visitor_blocks, resident_blocks) - 1))"
            ),
        )
        .selectExpr(
            "*",
            "if(resident, own, other) AS resident_block",
            "if(resident, other, own) AS visitor_block",
        )
        .select(*_TILE_KEY, "resident", "id", "word", "letters")
    )


def _search_tile(tile: pa.Table) -> pa.Table:
    is_build = tile["resident"].to_numpy()
    pairs = [(np.zeros(0, np.int64),) * 2]
    for build_rows, build_chars in _group_by_length(tile.filter(is_build)):
        index = _CellIndex(build_chars)
        build_ids = build_rows["id"].to_numpy()
        for probe_rows, probe_chars in _group_by_length(tile.filter(~is_build)):
            probe_ids = probe_rows["id"].to_numpy()
            for probe_idx, build_idx in index.near(probe_chars):
                a, b = probe_ids[probe_idx], build_ids[build_idx]
                # Deduplicate equal-length pairs, which match in both directions.
                keep_mask = (a < b) | (probe_chars.shape[1] > build_chars.shape[1])
                pairs.append((a[keep_mask], b[keep_mask]))
    return pa.table(list(map(np.concatenate, zip(*pairs))), names=["a", "b"])


def _deduplicate_count_vectors(
    code_points: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct count vectors and each word's index into them. Anagrams share a vector."""
    points, inverse = np.unique(
        count_letters(code_points).view(f"V{N_DIMENSIONS}").ravel(), return_inverse=True
    )
    return points.view(np.int8).reshape(-1, N_DIMENSIONS), inverse


class _CellIndex:
    """A k-d tree over words of equal length, with hash indexes for checking letter order at each point.

    A point can represent many anagrams, so a probe word is not compared with all of them. Instead, it is hashed
    without its surplus letter, and that hash selects the candidate matches at the point.
    """

    def __init__(self, chars: np.ndarray) -> None:
        points, word_to_point = _deduplicate_count_vectors(chars)
        self._spelled = chars
        self._tree = KdTree(points, _LEAF_SIZE)
        randoms = np.random.default_rng(0).integers(
            1 << 64, size=len(points) + chars.shape[1], dtype=np.uint64
        )
        self._salts, self._factors = np.split(randoms | np.uint64(1), [len(points)])
        salts = self._salts[word_to_point][:, None]
        # Sorted hashes and their word indices, indexed by how much longer the probe word is (0 or 1).
        self._orders = []
        for hashes in (
            self._struck(chars),
            self._terms(chars).sum(axis=1, keepdims=True),
        ):
            keys = (hashes + salts).ravel()
            order = np.argsort(keys)
            self._orders.append((keys[order], order // max(1, hashes.shape[1])))

    def near(self, probes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of probe words and indexed words at edit distance one.

        Probe words must be the same length as the indexed words, or one letter longer.
        """
        length_diff = probes.shape[1] - self._spelled.shape[1]
        points, word_to_point = _deduplicate_count_vectors(probes)
        order = np.argsort(word_to_point)
        batch_size = _LETTERS_PER_BATCH // (probes.shape[1] + 1) + 1
        for start in range(0, len(probes), batch_size):
            batch = order[start : start + batch_size]
            batch_points, starts, sizes = np.unique(
                word_to_point[batch], return_index=True, return_counts=True
            )
            query, point_idx = self._tree.points_in_range(
                points[batch_points], surplus=1, deficit=1 - length_diff
            )
            surplus = points[batch_points[query]] > self._tree.points[point_idx]
            # If the counts do not identify the surplus letter, every letter is a candidate.
            masks = np.packbits(
                surplus | ~surplus.any(axis=1, keepdims=True), bitorder="little"
            ).view("<u4")
            idx = expand_ranges(starts[query], sizes[query])
            repeats = sizes[query]
            idx, matches = self._in_order(
                probes[batch],
                idx,
                np.repeat(point_idx, repeats),
                np.repeat(masks, repeats),
            )
            yield batch[idx], matches

    def _in_order(
        self,
        probes: np.ndarray,
        probe_idx: np.ndarray,
        point_idx: np.ndarray,
        axis_masks: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Match each probe to the words at ``point_idx`` that differ only by one letter allowed by ``axis_masks``."""
        length_diff = probes.shape[1] - self._spelled.shape[1]
        editable_bits = np.uint32(1) << probes % N_DIMENSIONS
        if length_diff:
            editable_bits[:, 1:] *= probes[:, 1:] != probes[:, :-1]
        pair_idx, edit_pos = np.nonzero(
            editable_bits.take(probe_idx, axis=0) & axis_masks[:, None] > 0
        )
        probe_idx, (keys, key_to_word) = probe_idx[pair_idx], self._orders[length_diff]
        probe_keys = (
            self._struck(probes)[probe_idx, edit_pos] + self._salts[point_idx[pair_idx]]
        )
        starts = np.searchsorted(keys, probe_keys)
        hits = np.flatnonzero(keys.take(starts, mode="clip") == probe_keys)
        sizes = np.searchsorted(keys, probe_keys[hits], "right") - starts[hits]
        candidate_idx = key_to_word[expand_ranges(starts[hits], sizes)]
        hits = np.repeat(hits, sizes)

        probe_idx = probe_idx[hits]
        edit_pos = edit_pos[hits]
        if not length_diff:
            # Exclude self-matches, which occur at every position.
            differs = (
                probes[probe_idx, edit_pos] != self._spelled[candidate_idx, edit_pos]
            )
            probe_idx = probe_idx[differs]
            edit_pos = edit_pos[differs]
            candidate_idx = candidate_idx[differs]
        probe_chars = probes[probe_idx]
        candidate_chars = self._spelled[candidate_idx]
        offsets = np.arange(candidate_chars.shape[1]) - edit_pos[:, None]
        if length_diff:
            edited = np.where(offsets < 0, probe_chars[:, :-1], probe_chars[:, 1:])
        else:
            edited = np.where(offsets == 0, candidate_chars, probe_chars)
        is_match = (edited == candidate_chars).all(axis=1)
        return probe_idx[is_match], candidate_idx[is_match]

    def _terms(self, chars: np.ndarray) -> np.ndarray:
        return (chars + np.uint64(1)) * self._factors

    def _struck(self, chars: np.ndarray) -> np.ndarray:
        """Hash each word with each letter omitted in turn. In a longer probe word, the following letters shift left."""
        if chars.shape[1] == len(self._factors):
            terms = self._terms(chars)
            return terms.sum(axis=1, keepdims=True) - terms
        unshifted = self._terms(chars[:, :-1])
        shifted = self._terms(chars[:, 1:])
        return np.column_stack([shifted.sum(axis=1), unshifted - shifted]).cumsum(
            axis=1
        )
