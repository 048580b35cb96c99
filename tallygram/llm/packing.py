"""Pack documents into training sequences with shortest-pack-first histogram packing (Krell et al., 2021).

The packing plan uses only the number of chunks of each length, so its size is independent of the corpus size.
It consists of patterns, each a list of lengths and the number of sequences that use it. Chunks are then ranked by
length, and each chunk's rank determines its sequence and slot.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    crc32,
    expr,
    lit,
    monotonically_increasing_id,
    rpad,
    sort_array,
    struct,
    when,
)

from tallygram.llm.tokens import ID_BYTES, WORD_BPE, Vocabulary, tokenize_into_chunks
from tallygram.operators.ordering import number_rows
from tallygram.workspace import materialize

SEQUENCE_TOKENS = 2048


class PackingPattern(NamedTuple):
    """A layout of ``(length, repeats)`` runs, shared by ``sequences`` sequences of ``tokens`` tokens each."""

    tokens: int
    runs: tuple[tuple[int, int], ...]
    sequences: int

    def extended(self, length: int, n_sequences: int) -> PackingPattern:
        *prefix, (last_length, repeats) = self.runs
        runs = (
            (*prefix, (last_length, repeats + 1))
            if last_length == length
            else (*self.runs, (length, 1))
        )
        return PackingPattern(self.tokens + length, runs, n_sequences)


class _SlotRange(NamedTuple):
    """An assignment of equal-length chunks, ranked ``first_rank`` to ``last_rank``, to one run of a pattern."""

    length: int
    first_rank: int
    last_rank: int
    first_sequence: int
    first_offset: int
    repeats: int


def plan_patterns(
    histogram: Mapping[int, int], capacity: int = SEQUENCE_TOKENS
) -> list[PackingPattern]:
    """Assign chunk lengths in descending order to the shortest sequences, adding sequences only when none has room.

    Each length splits at most one pattern or creates at most two, so there are at most ``2 * capacity`` patterns.
    """
    heap: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and heap and heap[0].tokens + length <= capacity:
            pattern = heapq.heappop(heap)
            n_assigned = min(remaining, pattern.sequences)
            heapq.heappush(heap, pattern.extended(length, n_assigned))
            if n_assigned < pattern.sequences:
                heapq.heappush(
                    heap, pattern._replace(sequences=pattern.sequences - n_assigned)
                )
            remaining -= n_assigned
        n_full, remainder = divmod(remaining, capacity // length)
        for repeats, n_sequences in ((capacity // length, n_full), (remainder, 1)):
            if repeats and n_sequences:
                heapq.heappush(
                    heap,
                    PackingPattern(repeats * length, ((length, repeats),), n_sequences),
                )
    return sorted(heap, reverse=True)


def _assign_slots(
    patterns: list[PackingPattern], histogram: Mapping[int, int]
) -> Iterator[_SlotRange]:
    next_rank, n_ranked = {}, 0
    for length, n_chunks in sorted(histogram.items()):
        next_rank[length], n_ranked = n_ranked + 1, n_ranked + n_chunks
    sequence_id = 0
    for pattern in patterns:
        offset = 0
        for length, repeats in pattern.runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * pattern.sequences
            yield _SlotRange(
                length, first_rank, next_rank[length] - 1, sequence_id, offset, repeats
            )
            offset += length * repeats
        sequence_id += pattern.sequences


def pack_pieces(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Assign a ``sequence_id`` and an ``offset`` within it to each row with ``doc_id``, ``start`` and ``length``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Equal-length chunks are assigned in order
    of id and start. Duplicate rows each get a slot, and empty input returns no rows. Other columns are preserved,
    but an existing ``sequence_id`` or ``offset`` is overwritten. Raises ``ValueError`` if a length is not between
    1 and ``capacity``.
    """
    # The last column breaks ties, so that even duplicate rows can be ranked across multiple tasks.
    sort_keys = ["length", "doc_id", "start", "arrival"]
    row_id = monotonically_increasing_id().alias("arrival")
    stored = materialize(
        chunks.select("length", "doc_id", "start", row_id, struct("*").alias("row"))
    )
    histogram = dict(
        stored.groupBy(when(col("length").between(1, capacity), col("length")))
        .count()
        .collect()
    )
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have between 1 and {capacity} tokens"
        )

    # A pattern has fewer than sqrt(2 * capacity) distinct lengths, which bounds the size of the broadcast table.
    slots = [
        slot._asdict()
        for slot in _assign_slots(plan_patterns(histogram, capacity), histogram)
    ]
    slot_table = pa.Table.from_pylist(
        slots, pa.schema((name, pa.int64()) for name in _SlotRange._fields)
    )
    assigned = (
        number_rows(stored, sort_keys)
        .rows.join(broadcast(chunks.sparkSession.createDataFrame(slot_table)), "length")
        .where("position BETWEEN first_rank AND last_rank")
    )
    row = (
        col("row")
        .withField(
            "sequence_id", expr("first_sequence + (position - first_rank) DIV repeats")
        )
        .withField(
            "offset", expr("first_offset + (position - first_rank) % repeats * length")
        )
    )
    return assigned.select(row.alias("row")).select("row.*")


def build_packing_manifest(
    docs: DataFrame, capacity: int = SEQUENCE_TOKENS, vocabulary: Vocabulary = WORD_BPE
) -> DataFrame:
    """Return each token chunk's sequence and offset, with the checksum ``ids_crc32`` in place of its token ids."""
    chunks = tokenize_into_chunks(docs, capacity, vocabulary).withColumn(
        "ids_crc32", crc32("ids")
    )
    return pack_pieces(
        chunks.select("doc_id", "start", "length", "ids_crc32", "doc_tokens"), capacity
    )


def build_training_sequences(
    docs: DataFrame,
    capacity: int = SEQUENCE_TOKENS,
    vocabulary: Vocabulary = WORD_BPE,
    pad_id: int = 0,
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, the padded ``ids``, and its chunks' ``doc_ids`` and ``lengths``.

    Null or empty text produces only the end token, and long text is split into chunks. Null ids pass through,
    duplicate rows are each packed, other columns are ignored, and empty input returns no rows.
    """
    packed = pack_pieces(tokenize_into_chunks(docs, capacity, vocabulary), capacity)
    chunks = sort_array(collect_list(struct("offset", "doc_id", "length", "ids")))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        token_ids, capacity * ID_BYTES, lit(pad_id.to_bytes(ID_BYTES, "little"))
    )
    return (
        packed.groupBy("sequence_id")
        .agg(chunks.alias("pieces"))
        .withColumns(
            {
                "ids": padded,
                "doc_ids": col("pieces.doc_id"),
                "lengths": col("pieces.length"),
            }
        )
        .drop("pieces")
    )
