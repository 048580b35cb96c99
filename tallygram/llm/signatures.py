"""Find the keys shared by multiple lines without shuffling any text.

A signature is 14 bytes: a line's tag, a word holding 30 key bits and two flags, and the key's continuation digest. The
key's top bits determine its shard. The signatures of each batch of lines are shuffled as one row per shard.

A continuation digest summarizes the characters that follow a key, and one edit flips at most two of its bits. Chance
phrase matches grow quadratically with corpus size; their digests differ, so they are filtered out within the shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygram.llm.bucket_pairs import generate_pairs_by_length
from tallygram.llm.edit_budget import EditJoinSettings
from tallygram.llm.line_table import HASH_BITS
from tallygram.operators.graphs import union_find
from tallygram.operators.joins import get_parallelism

CONTINUATION_BITS = 16
_BIT_FLIPS_PER_EDIT = 2

_INDEXED, _CROWDED, _FLAG_BITS = 1, 2, 2
_SIGNATURE_DTYPE = np.dtype([("word", "<u4"), ("tag", "<i8")])
_PREFILTER_BITS = 19
_SIGNATURES_PER_SHARD = 250_000
_SHARDS_PER_TASK = 2

# If a line has more similar-length candidates than this, its bucket is emitted unsplit. This caps the pairs per shard.
_MAX_CANDIDATES = 512


class SignatureBatch(NamedTuple):
    """The signatures of a batch of lines: each one's key, its line's tag, and whether the line is indexed under it.

    The lowest ``CONTINUATION_BITS`` of a key hold its continuation digest, or zero if it has none. These bits need not
    be equal for lines to match.
    """

    keys: np.ndarray
    tags: np.ndarray
    indexed: np.ndarray


SignatureGenerator = Callable[[Iterator[pa.RecordBatch]], Iterator[SignatureBatch]]


def find_shared_keys(
    lines: DataFrame,
    signature_fn: SignatureGenerator,
    n_signatures: int,
    settings: EditJoinSettings,
) -> DataFrame:
    """Return ``tag``, ``key`` and ``indexed`` for keys that index one line and occur in another of similar length.

    The continuation digests must be at most one edit apart. ``leader`` is an alternative bucket id, shared by all
    buckets with the same minimum tag. ``lines`` must be sorted within partitions so that a retried task sends every
    signature to the same shard as before.
    """
    min_shards = n_signatures // _SIGNATURES_PER_SHARD + 1
    shards = max(_SHARDS_PER_TASK * get_parallelism(lines.sparkSession), min_shards)
    # There are about min_shards batches, so a key that is not hot in any of them fits in its shard.
    hot_key_threshold = max(
        2, min(settings.block_lines, _SIGNATURES_PER_SHARD // min_shards)
    )

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pack_signatures(batch, shards, hot_key_threshold)
            for batch in signature_fn(batches)
            if len(batch.keys)
        )

    def filter_shard(shard: pa.Table) -> pa.Table:
        return _filter_shared_keys(shard, settings)

    return (
        lines.mapInArrow(
            pack_batches, "shard BIGINT, signatures BINARY, sequels BINARY"
        )
        .groupBy("shard")
        .applyInArrow(
            filter_shard, "tag BIGINT, key BIGINT, indexed BOOLEAN, leader BIGINT"
        )
    )


def pack_signatures(batch: SignatureBatch, shards: int, crowd: int) -> pa.RecordBatch:
    """Partition signatures by key and pack them into one row per shard.

    ``crowd`` is the hot-key threshold. If a shard exceeds the average size by more than ``crowd``, keys with more than
    that many signatures are flagged as hot and are known to be shared. One signature per hot key carries the flag to
    the key's shard, and the rest are spread across shards to avoid skew.
    """
    keys, tags, indexed = batch
    continuations = keys.astype(np.uint16)
    shard_ids = ((keys >> 32) * shards >> 32).view(np.int64)
    keys = keys >> CONTINUATION_BITS
    words = keys.astype(np.uint32) << _FLAG_BITS | indexed
    shard_sizes = np.bincount(shard_ids)
    if shard_sizes.max() > len(keys) // shards + crowd:
        _, first_indices, inverse, counts = np.unique(
            keys, return_index=True, return_inverse=True, return_counts=True
        )
        redistribute_mask = counts[inverse] > crowd
        words[redistribute_mask] |= _CROWDED
        redistribute_mask[first_indices] = False
        shard_ids[redistribute_mask] = tags[redistribute_mask] % shards
        shard_sizes = np.bincount(shard_ids)
    order = _argsort_by_shard(shard_ids, shards)
    nonempty_shards = np.flatnonzero(shard_sizes)
    packed = np.empty(len(keys), _SIGNATURE_DTYPE)
    packed["word"], packed["tag"] = words.take(order), tags.take(order)
    bounds = np.r_[0, np.cumsum(shard_sizes[nonempty_shards])]
    columns = {
        "signatures": _to_binary(packed, bounds),
        "sequels": _to_binary(continuations.take(order), bounds),
    }
    return pa.record_batch({"shard": nonempty_shards, **columns})


def _to_binary(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    buffers = [(bounds * values.itemsize).astype(np.int32), values.view(np.uint8)]
    return pa.Array.from_buffers(
        pa.binary(), len(bounds) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def _from_binary(column: pa.ChunkedArray, dtype: np.dtype) -> np.ndarray:
    """Decode all rows of a binary column into one flat array. The data is not copied if there is only one chunk."""
    binary = (
        column.chunk(0) if column.num_chunks == 1 else column.combine_chunks()
    ).cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    start, stop = np.frombuffer(offsets, np.int64, binary.offset + len(binary) + 1)[
        [binary.offset, -1]
    ]
    return np.frombuffer(data[start:stop], dtype)


def _argsort_by_shard(shard_ids: np.ndarray, shards: int) -> np.ndarray:
    """Return a stable argsort of the shard ids.

    Sorting integers with their index packed into the low bits is several times faster than ``argsort``.
    """
    index_bits = len(shard_ids).bit_length()
    dtype = np.uint32 if shards << index_bits <= 1 << 32 else np.uint64
    packed = shard_ids.astype(dtype) << index_bits | np.arange(
        len(shard_ids), dtype=dtype
    )
    packed.sort()
    return (packed & (1 << index_bits) - 1).astype(np.int64)


def _prefilter_shared_keys(words: np.ndarray) -> np.ndarray:
    """Return the indices of all words whose key is hot, or both repeated and indexed, plus a few false positives."""
    sorted_words = np.sort(words)
    # The flags are the lowest bits, so an indexed word sorts after the probes for its key.
    is_shared = np.r_[False, sorted_words[1:] ^ sorted_words[:-1] < 1 << _FLAG_BITS] & (
        sorted_words & _INDEXED > 0
    )
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[
        sorted_words[is_shared | (sorted_words & _CROWDED > 0)] >> 32 - _PREFILTER_BITS
    ] = True
    return np.flatnonzero(prefilter.take(words >> 32 - _PREFILTER_BITS))


def _filter_shared_keys(shard: pa.Table, settings: EditJoinSettings) -> pa.Table:
    signatures = _from_binary(shard["signatures"], _SIGNATURE_DTYPE)
    indices = _prefilter_shared_keys(signatures["word"].copy())
    # If no key is shared, continue with one arbitrary signature, which produces an empty table.
    indices = indices if len(indices) else np.zeros(1, np.int64)
    words = signatures["word"][indices].astype(np.int64)
    tags = signatures["tag"][indices]
    order = np.lexsort([tags, words >> _FLAG_BITS])
    words, tags = words[order], tags[order]
    continuations = _from_binary(shard["sequels"], np.dtype(np.uint16))[indices[order]]
    is_new = np.r_[
        True,
        (words[1:] != words[:-1])
        | (tags[1:] != tags[:-1])
        | (continuations[1:] != continuations[:-1]),
    ]
    words = words[is_new]
    tags = tags[is_new]
    continuations = continuations[is_new]
    keys = words >> _FLAG_BITS
    indexed = words & _INDEXED > 0

    is_new_key = np.r_[True, keys[1:] != keys[:-1]]
    is_hot = _reduce_per_run(np.bitwise_or, words, is_new_key) & _CROWDED > 0
    roots = _assign_buckets(
        is_new_key, tags >> HASH_BITS, indexed, continuations, is_hot, settings
    )
    leaders = tags[roots]
    has_indexed_line = np.zeros(len(roots), bool)
    has_multiple_lines = np.zeros(len(roots), bool)
    has_indexed_line[roots[indexed]], has_multiple_lines[roots[tags != leaders]] = (
        True,
        True,
    )
    columns = {
        "tag": tags,
        "key": np.where(is_hot, keys, leaders ^ keys),
        "indexed": indexed,
        "leader": np.where(is_hot, keys, leaders),
    }
    return pa.table(columns).filter(
        is_hot | (has_indexed_line & has_multiple_lines)[roots]
    )


def _assign_buckets(
    is_new_key: np.ndarray,
    lengths: np.ndarray,
    indexed: np.ndarray,
    continuations: np.ndarray,
    is_hot: np.ndarray,
    settings: EditJoinSettings,
) -> np.ndarray:
    """Map each signature to the index of the first signature in its connected component.

    Edges link signatures with similar line lengths and continuation digests. Input must be sorted by key, then length.
    """
    edit_limits = settings.edits(lengths)
    rows = np.arange(len(lengths))
    # Within a key, no matching pair can span a length gap larger than the edit limit.
    is_run_start = is_new_key | np.r_[True, np.diff(lengths) > edit_limits[1:]]
    run_starts = _reduce_per_run(np.minimum, rows, is_run_start)
    sort_keys = run_starts << 32 | lengths
    n_candidates = rows - np.searchsorted(sort_keys, sort_keys - edit_limits)
    skip_split = is_hot | (
        _reduce_per_run(np.maximum, n_candidates, is_run_start) > _MAX_CANDIDATES
    )
    roots = np.where(skip_split, run_starts, rows)
    bounds = np.r_[np.flatnonzero(is_run_start | skip_split), len(rows)]
    for a, b in generate_pairs_by_length(lengths, edit_limits, bounds):
        is_match = (indexed[a] | indexed[b]) & (
            np.bitwise_count(continuations[a] ^ continuations[b]) <= _BIT_FLIPS_PER_EDIT
        )
        roots = union_find(roots, a[is_match], b[is_match])
    return roots


def _reduce_per_run(
    ufunc: np.ufunc, values: np.ndarray, is_run_start: np.ndarray
) -> np.ndarray:
    starts = np.flatnonzero(is_run_start)
    return np.repeat(
        ufunc.reduceat(values, starts), np.diff(starts, append=len(values))
    )
