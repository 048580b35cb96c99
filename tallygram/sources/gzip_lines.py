"""Read multi-member gzip files in parallel, where Spark's built-in reader would use one task per file.

An index is built from the compressed bytes alone. Each task scans a byte range for members and measures their
decompressed text. The resulting segments are then chained from the start of each file to its end, which discards
false-positive members, detects corruption, and gives each segment its byte and line offsets. A reader emits the lines
that start in its segment, reading past the segment's end to complete the last one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from tallygram import files, task_files
from tallygram.sinks.publish import publishing
from tallygram.sources.gzip_members import GzipFile, GzipSegment
from tallygram.workspace import materialize_with_stats

RANGE_BYTES = 32 << 20

_MIN_RANGE_BYTES = 32 << 10
_RANGES_PER_CORE = 2
_INDEX = pa.schema(
    {
        "path": pa.string(),
        "length": pa.int64(),
        "member_starts": pa.list_(pa.int64()),
        "end": pa.int64(),
        "size": pa.int64(),
        "line_feeds": pa.int64(),
        "ends_line": pa.bool_(),
        "bytes_before": pa.int64(),
        "lines_before": pa.int64(),
        "opens_line": pa.bool_(),
    }
)


def ingest_gzip(
    spark: SparkSession,
    folder: str,
    output: str,
    index: str | None = None,
    range_bytes: int | None = None,
) -> DataFrame:
    """Read a folder of gzip files with ``read_indexed`` and publish the lines as a new Parquet table at ``output``.

    The index is stored under ``index``, by default next to the table, and is reused while the files are unchanged.
    """
    digest = task_files.listing_digest(spark, folder).replace(":", "-")
    index_path = f"{index or output.rstrip('/') + '-members'}/{digest}"
    with publishing(spark, output) as staged_table:
        if not files.exists(spark, index_path):
            with publishing(spark, index_path) as staged_index:
                index_members(spark, folder, range_bytes).write.parquet(
                    staged_index.draft
                )
        read_indexed(spark.read.parquet(index_path)).write.parquet(staged_table.draft)
    return spark.read.parquet(output)


def index_members(
    spark: SparkSession, folder: str, range_bytes: int | None = None
) -> DataFrame:
    """Index the gzip members of all files under a folder, in segments of about ``range_bytes``.

    The default is 32 MiB, or less if that would leave cores idle. A single-member file is one segment. A corrupt or
    truncated member, or any unexpected byte between members, fails the job with an error naming the file.
    """
    listing = materialize_with_stats(
        task_files.list_files(spark, folder).select("path", "length"),
        bytes="coalesce(sum(length), 0)",
    )
    balanced_size = listing.totals["bytes"] // (
        _RANGES_PER_CORE * spark.sparkContext.defaultParallelism
    )
    range_size = range_bytes or min(max(balanced_size, _MIN_RANGE_BYTES), RANGE_BYTES)
    ranges = listing.rows.selectExpr(
        "*", f"explode(sequence(0, length - 1, {range_size})) AS low"
    )
    candidates = (
        ranges.selectExpr("*", f"least(low + {range_size}, length) AS high")
        .repartition(listing.totals["bytes"] // range_size + 1)
        .mapInArrow(_scan_byte_ranges, from_arrow_schema(_INDEX))
    )
    return candidates.groupBy("path").applyInArrow(
        _chain_segments, from_arrow_schema(_INDEX)
    )


def read_indexed(index: DataFrame) -> DataFrame:
    """Read ``file_name``, 1-based ``line_number``, decompressed ``byte_offset`` and ``line`` without its line feed.

    Only a line feed terminates a line, and it is optional on the last. Results do not depend on segment boundaries.
    """
    has_line_start = "size > 0 AND line_feeds + int(opens_line) > int(ends_line)"
    compressed_size = "end - member_starts[0]"
    segments = materialize_with_stats(
        index.where(has_line_start),
        tasks=f"coalesce(ceil(sum({compressed_size}) / max({compressed_size})), 1)",
    )
    n_cores = index.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        segments.totals["tasks"], min(segments.count, _RANGES_PER_CORE * n_cores)
    )
    schema = "path STRING, line_number BIGINT, byte_offset BIGINT, line BINARY"
    lines = segments.rows.repartition(n_tasks).mapInArrow(_read_segments, schema)
    return lines.selectExpr(
        "substring_index(path, '/', -1) file_name",
        "line_number",
        "byte_offset",
        "string(line)",
    )


def _scan_byte_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for split in batch.to_pylist():
            with GzipFile(split["path"]) as file:
                candidates = [
                    {**split, **segment._asdict()}
                    for segment in file.stretches_within(split["low"], split["high"])
                ]
            # Emit a row even for a range without members, so that every file is validated.
            yield pa.RecordBatch.from_pylist(candidates or [split], _INDEX)


def _chain_segments(found: pa.Table) -> pa.Table:
    rows = found.to_pylist()
    path, length = rows[0]["path"], rows[0]["length"]
    segments_by_start = {
        row["member_starts"][0]: GzipSegment(*map(row.get, GzipSegment._fields))
        for row in rows
        if row["member_starts"]
    }
    index_rows, offset, bytes_before, lines_before, opens_line = [], 0, 0, 0, True
    while offset < length:
        if offset not in segments_by_start:
            # Either the file is corrupt here and this raises the error, or a false positive masked a real member.
            with GzipFile(path) as file:
                segments_by_start[offset] = file.stretch(
                    offset,
                    min(
                        (start for start in segments_by_start if start > offset),
                        default=length,
                    ),
                )
        segment = segments_by_start[offset]
        index_rows.append(
            dict(
                zip(
                    _INDEX.names,
                    (path, length, *segment, bytes_before, lines_before, opens_line),
                )
            )
        )
        offset, bytes_before, lines_before = (
            segment.end,
            bytes_before + segment.size,
            lines_before + segment.line_feeds,
        )
        opens_line = segment.ends_line if segment.size else opens_line
    return pa.Table.from_pylist(index_rows, _INDEX)


def _read_segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for segment in batch.to_pylist():
            with GzipFile(segment["path"]) as file:
                yield from _extract_segment_lines(
                    segment, _split_lines(file.text_from(segment["member_starts"][0]))
                )


def _extract_segment_lines(
    segment: dict, line_batches: Iterable[list[bytes]]
) -> Iterator[pa.RecordBatch]:
    """Yield the lines that start within a segment, skipping any partial line continued from an earlier segment."""
    line_number = segment["lines_before"] + 1
    offset = segment["bytes_before"]
    first_index = int(not segment["opens_line"])
    end = offset + segment["size"]
    for lines in line_batches:
        offsets = np.cumsum([offset, *map(len, lines)]) + np.arange(len(lines) + 1)
        indices = np.arange(first_index, np.searchsorted(offsets[:-1], end))
        columns = [
            pa.repeat(segment["path"], len(indices)),
            line_number + indices,
            offsets[indices],
            pa.array(lines).take(indices),
        ]
        yield pa.record_batch(
            columns, names=["path", "line_number", "byte_offset", "line"]
        )
        line_number = line_number + len(lines)
        offset = offsets[-1]
        first_index = 0
        if offset >= end:
            return


def _split_lines(chunks: Iterable[bytes]) -> Iterator[list[bytes]]:
    line_buffer = []
    for chunk in chunks:
        *lines, remainder = chunk.split(b"\n")
        if lines:
            yield [b"".join([*line_buffer, lines[0]]), *lines[1:]]
            line_buffer = []
        line_buffer.append(remainder)
    if last_line := b"".join(line_buffer):
        yield [last_line]
