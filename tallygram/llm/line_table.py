"""On-disk and in-memory representations of corpus lines for the edit distance join."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_set, expr, inline, length, struct

from tallygram.llm.batches import slice_text_batches
from tallygram.operators.joins import lookup
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

# A tag identifies a line until its text is needed: its length, capped to fit 15 bits, followed by 48 bits of its hash.
# A tag collision only adds the colliding lines to each other's buckets.
HASH_BITS = 48
_MAX_TAG_LINE_LENGTH = (1 << 15) - 1

_SLICE_BYTES = 1 << 20
_BYTES_PER_LINE_WEIGHT = 4096

# Small Parquet pages of sorted lines let readers skip pages when filtering by length.
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.enable.dictionary": "false",
    "parquet.page.row.count.limit": "500",
}


class PackedLines(NamedTuple):
    """Concatenated lines that keep only the last UTF-8 byte of each code point. This never increases edit distance."""

    letters: np.ndarray
    lengths: np.ndarray

    def starts(self) -> np.ndarray:
        return np.cumsum(self.lengths) - self.lengths


def with_line_tags(df: DataFrame) -> DataFrame:
    """Add the ``length`` and the ``tag`` of each ``line``."""
    tag_sql = f"shiftleft(bigint(least(length, {_MAX_TAG_LINE_LENGTH})), {HASH_BITS}) | (xxhash64(line) >>> {64 - HASH_BITS})"
    return df.withColumn("length", length("line")).withColumn("tag", expr(tag_sql))


def store_lines(df: DataFrame, path: str) -> DataFrame:
    """Tag the rows, write them to a new Parquet table sorted by tag within each file, and read it back.

    Each ``line`` must be valid, non-empty text.
    """
    with_line_tags(df).sortWithinPartitions("tag").write.options(
        **_TABLE_OPTIONS
    ).parquet(path)
    return df.sparkSession.read.schema(with_line_tags(df).schema).parquet(path)


def with_lines(members: DataFrame, lines: DataFrame) -> DataFrame:
    """Replace the tag in rows of ``tag``, ``key`` and ``indexed`` with its ``line``, fetching each text only once.

    ``earlier`` lists the smaller keys under which the line is indexed.
    """
    matched_lines = lookup(
        lines.select("tag", "line"), group_buckets_by_tag(members), "tag", sparse=True
    )
    earlier_keys_sql = (
        "filter(buckets, other -> other.indexed AND other.key < key).key AS earlier"
    )
    exploded = materialize(matched_lines.drop("tag").distinct()).select(
        "*", inline("buckets")
    )
    return exploded.selectExpr("line", "key", "indexed", earlier_keys_sql)


def group_buckets_by_tag(members: DataFrame) -> DataFrame:
    """Collect the ``buckets`` of each ``tag``. The array size is bounded by the tag's signature count."""
    return members.groupBy("tag").agg(
        collect_set(struct("key", "indexed")).alias("buckets")
    )


def find_large_buckets(members: DataFrame, block_lines: int) -> MaterializedResult:
    """Return the ``key`` and ``size`` of buckets larger than a block. Long lines weigh more to bound the byte size."""
    bucket_sizes = members.groupBy("key").agg(
        expr(f"sum(1 + octet_length(line) DIV {_BYTES_PER_LINE_WEIGHT}) AS size")
    )
    return materialize_with_stats(
        bucket_sizes.where(col("size") > block_lines), lines="sum(size)"
    )


def deduplicate_sorted_lines(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Slice batches of sorted lines and drop consecutive duplicates within each slice."""
    for batch in slice_text_batches(batches, ["line"], _SLICE_BYTES):
        differs_from_previous = pc.not_equal(
            batch["line"][1:], batch["line"][:-1]
        ).to_numpy(zero_copy_only=False)
        yield batch.filter(np.r_[True, differs_from_previous])


def pack_lines(lines: pa.Array) -> PackedLines:
    binary = lines.cast(pa.large_binary())
    _, offsets, data = binary.buffers()
    start, stop = np.frombuffer(offsets, np.int64, binary.offset + len(binary) + 1)[
        [binary.offset, -1]
    ]
    utf8_bytes = np.frombuffer(data, np.uint8)[start:stop]
    ends_code_point = np.r_[utf8_bytes[1:] & 0xC0 != 0x80, True]
    return PackedLines(
        utf8_bytes[ends_code_point], pc.utf8_length(lines).to_numpy().astype(np.int64)
    )
