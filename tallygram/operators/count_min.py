"""Exact frequent n-gram counts, pruned by a distributed count-min sketch (Cormode and Muthukrishnan, 2005).

Most n-grams are rare, and building and shuffling their strings dominates the cost of counting. Instead, the text is
packed into blocks, and each block sends only 4-byte fingerprints and their counts to the sketch's shards. Each shard
sums them and returns the potentially frequent fingerprints to each block. Only those n-grams are built and counted.
The sketch never underestimates, so the result is exact. Nothing is broadcast, however many n-grams are frequent.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pandas.util import hash_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
)

from tallygram.operators.joins import get_parallelism
from tallygram.workspace import materialize_with_stats

# Neither character can be part of a token.
_SEPARATOR, _LINE_END = b"\f", b"\n"

# One odd multiplier for each row of the sketch.
_HASH_MULTIPLIERS = np.array(
    [[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9]], np.uint64
)


@dataclass(frozen=True)
class CountMinSettings:
    """Sizing options for the count-min sketch.

    The sketch is ``slack`` times as wide as needed to keep its mean counter below the threshold. Each shard has at
    most ``part_width`` counters per row, and each block holds about ``block_bytes`` of text.
    """

    slack: float = 4
    part_width: int = 1 << 22
    block_bytes: int = 4 << 20


class _SketchShape(NamedTuple):
    sizes: Sequence[int]
    min_count: int
    parts: int
    width: int

    def count_type(self) -> np.dtype:
        return np.min_scalar_type(self.min_count)


def count_frequent_ngrams(
    lines: DataFrame,
    sizes: Sequence[int],
    min_count: int,
    settings: CountMinSettings = CountMinSettings(),
) -> DataFrame:
    """Return each ``ngram`` of the given sizes with at least ``min_count`` ``occurrences`` in the ``items`` arrays."""
    joined = lines.select(array_join("items", _SEPARATOR.decode()).cast("binary"))
    texts = joined.mapInArrow(
        partial(_pack_blocks, block_bytes=settings.block_bytes),
        "text BINARY, items BIGINT",
    )
    blocks = materialize_with_stats(
        texts.withColumn("block", monotonically_increasing_id()),
        items="coalesce(sum(items), 0)",
    )

    min_count = max(1, min_count)
    n_partitions = get_parallelism(lines.sparkSession)
    n_counters = int(settings.slack * blocks.totals["items"] * len(sizes) / min_count)
    n_shards = max(n_partitions, n_counters // settings.part_width + 1)
    shape = _SketchShape(
        sorted(set(sizes)), min_count, n_shards, n_counters // n_shards + 1
    )
    # Each shard reads its messages twice: to update, then to query. The sort buffers them, spilling to disk if needed.
    responses = (
        blocks.rows.mapInArrow(
            partial(_build_sketch_queries, shape=shape),
            "part BIGINT, asker BIGINT, prints BINARY, counts BINARY",
        )
        .repartition(n_partitions, "part")
        .withColumn("answering", explode(array(lit(False), lit(True))))
        .sortWithinPartitions("part", "answering")
        .mapInArrow(
            partial(_answer_sketch_queries, shape=shape), "asker BIGINT, keys BINARY"
        )
    )

    def count_block_candidates(block: pa.Table, block_responses: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(block_responses["keys"].to_pylist()), np.uint64)
        return _count_candidate_ngrams(block["text"], keys, shape)

    # Blocks are small but compute-heavy, so their partitions must not be coalesced by size.
    cogrouped = (
        blocks.rows.repartition(n_partitions, "block")
        .groupBy("block")
        .cogroup(responses.groupBy("asker"))
    )
    block_counts = cogrouped.applyInArrow(
        count_block_candidates, "ngram BINARY, occurrences BIGINT"
    )
    totals = block_counts.groupBy(expr("string(ngram) AS ngram")).agg(
        expr("sum(occurrences) AS occurrences")
    )
    return totals.where(f"occurrences >= {min_count}")


def _pack_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    def build_block(lines: list[bytes]) -> pa.RecordBatch:
        text = (_SEPARATOR + _LINE_END + _SEPARATOR).join(lines)
        return pa.record_batch({"text": [text], "items": [text.count(_SEPARATOR) + 1]})

    buffer, buffered_bytes = [], 0
    for batch in batches:
        for line in filter(None, batch.column(0).to_pylist()):
            buffer.append(line)
            if (buffered_bytes := buffered_bytes + len(line)) >= block_bytes:
                yield build_block(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield build_block(buffer)


def _hash_ngrams(
    items: pa.Array, shape: _SketchShape
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each size with its n-grams' start offsets and keys. A key packs a shard id and a fingerprint."""
    encoded = items.dictionary_encode()
    hashes = hash_array(
        encoded.dictionary.to_numpy(zero_copy_only=False), categorize=False
    )[encoded.indices.to_numpy()]
    is_token = pc.not_equal(items, _LINE_END).to_numpy(zero_copy_only=False)
    ngram_hashes, is_valid = hashes, is_token
    for size in range(1, shape.sizes[-1] + 1):
        if size in shape.sizes:
            valid_hashes = ngram_hashes[is_valid]
            yield size, np.flatnonzero(is_valid), (
                valid_hashes >> 32
            ) * shape.parts >> 32 << 32 | valid_hashes.astype(np.uint32)
        ngram_hashes = (
            ngram_hashes[:-1] ^ ngram_hashes[:-1] >> 29
        ) * _HASH_MULTIPLIERS[0] + hashes[size:]
        is_valid = is_valid[:-1] & is_token[size:]


def _split_items(text: pa.Array | pa.ChunkedArray) -> pa.Array:
    return pc.split_pattern(text[0], _SEPARATOR).values


def _build_sketch_queries(
    batches: Iterator[pa.RecordBatch], shape: _SketchShape
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, block_id in enumerate(batch["block"].to_pylist()):
            keys_by_size = [
                keys
                for *_, keys in _hash_ngrams(_split_items(batch["text"][row:]), shape)
            ]
            keys, counts = np.unique(np.concatenate(keys_by_size), return_counts=True)
            shard_ids, starts = np.unique(keys >> 32, return_index=True)
            # Cap counts at the threshold, since higher values do not change the outcome.
            columns = keys.astype(np.uint32), np.minimum(
                counts, shape.min_count
            ).astype(shape.count_type())
            packed = (
                pa.array(
                    [values.tobytes() for values in np.split(column, starts)[1:]],
                    pa.binary(),
                )
                for column in columns
            )
            routing_columns = shard_ids.astype(np.int64), np.full(
                len(shard_ids), block_id
            )
            yield pa.record_batch(
                [*routing_columns, *packed], names=["part", "asker", "prints", "counts"]
            )


def _answer_sketch_queries(
    batches: Iterator[pa.RecordBatch], shape: _SketchShape
) -> Iterator[pa.RecordBatch]:
    messages = (message for batch in batches for message in batch.to_pylist())
    row_starts = np.arange(len(_HASH_MULTIPLIERS))[:, None] * shape.width
    for shard_id, shard_messages in groupby(messages, itemgetter("part")):
        counters = np.zeros(len(_HASH_MULTIPLIERS) * shape.width, np.int64)
        for message in shard_messages:
            fingerprints = np.frombuffer(message["prints"], np.uint32).astype(np.uint64)
            indices = (
                (fingerprints * _HASH_MULTIPLIERS >> 32) * shape.width >> 32
            ).astype(np.int64) + row_starts
            if not message["answering"]:
                counts = np.frombuffer(message["counts"], shape.count_type()).astype(
                    np.int64
                )
                np.add.at(counters, indices.ravel(), np.tile(counts, len(indices)))
            elif len(
                candidates := fingerprints[
                    counters[indices].min(axis=0) >= shape.min_count
                ]
            ):
                yield pa.record_batch(
                    {
                        "asker": [message["asker"]],
                        "keys": [(candidates | shard_id << 32).tobytes()],
                    }
                )


def _count_candidate_ngrams(
    text: pa.ChunkedArray, candidate_keys: np.ndarray, shape: _SketchShape
) -> pa.Table:
    items, ngrams = _split_items(text), []
    for size, starts, keys in _hash_ngrams(items, shape):
        starts = starts[
            pc.is_in(keys, pa.array(candidate_keys)).to_numpy(zero_copy_only=False)
        ]
        ngrams.append(
            pc.binary_join_element_wise(
                *(items.take(starts + offset) for offset in range(size)), b" "
            )
        )
    return pa.table(
        pc.value_counts(pa.concat_arrays(ngrams)).flatten(),
        names=["ngram", "occurrences"],
    )
