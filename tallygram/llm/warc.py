"""Write pages to WARC archives and read archives, including corrupt ones, into a DataFrame.

Archives are written through Spark's built-in file sink, so failed or retried tasks leave no partial output.
"""

from __future__ import annotations

import gzip
import re
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from io import BytesIO
from string import punctuation
from typing import NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    length,
    lit,
    regexp_extract,
    sha2,
    unhex,
)
from pyspark.sql.pandas.types import from_arrow_schema

from tallygram import files, task_files
from tallygram.llm.batches import SLICE_BYTES, map_texts, slice_text_batches
from tallygram.llm.documents import decodable, null_to_empty
from tallygram.llm.warc_records import (
    MAX_RECORD_BYTES,
    Gap,
    Record,
    format_record,
    salvage_records,
    sha1_label,
)
from tallygram.operators.joins import lookup

ARCHIVE_BYTES = 32 << 20

_BLOCK_BYTES = 1 << 20
_ENTRY_BATCH_SIZE = 10_000
_HTTP_HEADER = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_RECORD_ID = "<urn:tallygram:page:{}:{}>"
_ENTRY_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "reason": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
    }
)


class SalvageResult(NamedTuple):
    """Valid ``records`` recovered from archives, and a log of unreadable ``gaps``: archive, offset, length and reason."""

    records: DataFrame
    gaps: DataFrame


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    archive_bytes: int = ARCHIVE_BYTES,
) -> None:
    """Write one record per ``(page_id, url, html)`` row to ``.warc.gz`` files in a new folder.

    The payload is the UTF-8 encoded HTML, or empty if null. Payloads of at least ``min_revisit_bytes`` are
    deduplicated: the page with the lowest id becomes a response record and the rest become revisit records. Null ids
    sort last, and rows with the same id and payload get the same record type. A null URL is written as ``about:blank``,
    and empty input produces archives with no records. Each file holds at most roughly ``archive_bytes`` of payload.
    On storage that PyArrow cannot access, files keep their Spark part names; the reader detects the format by content.
    """
    payloads = pages.select(
        "page_id",
        decodable("url"),
        null_to_empty("html").cast("binary").alias("payload"),
    )
    # Deduplicate on SHA-256, because the SHA-1 used for WARC digests has known collisions.
    payloads = payloads.withColumn("content", unhex(sha2("payload", 256)))
    originals = (
        payloads.where(length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.min("page_id").alias("original"), count("*").alias("copies"))
        .where("copies > 1")
    )
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    blocks = (
        lookup(payloads, originals, "content", "left", weight="copies", sparse=True)
        .select("page_id", "url", "payload", "original")
        .mapInArrow(partial(_compress, date=date), "members BINARY")
    )
    # The text writer passes bytes through unchanged. Its line separator restores each block's trailing zero byte.
    writer = blocks.select(col("members").cast("string")).write.option("lineSep", "\0")
    writer.option("maxRecordsPerFile", max(1, archive_bytes // _BLOCK_BYTES)).text(
        folder, compression="none"
    )
    if task_files.is_reachable(files.qualify_path(pages.sparkSession, folder)):
        part_files = (
            task_files.list_files(pages.sparkSession, folder)
            .where("endswith(path, '.txt')")
            .select("path")
        )
        map_texts(
            part_files, _rename_part_file, ["path"], "archive STRING"
        ).write.format("noop").mode("append").save()


def _rename_part_file(path: str) -> tuple[str]:
    """Rename a part file to ``.warc.gz``, unless a previous task attempt already did."""
    filesystem, source_path = task_files.resolve_filesystem(path)
    archive_path = source_path.removesuffix(".txt") + ".warc.gz"
    if task_files.is_reachable(path):
        filesystem.move(source_path, archive_path)
    return (archive_path,)


def _compress(batches: Iterator[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """Yield blocks with one gzip member per record, stripping each block's trailing zero byte."""
    for batch in slice_text_batches(batches, ["payload", "url"], _BLOCK_BYTES):
        records = map(
            partial(_format_page_record, date=date),
            *(column.to_pylist() for column in batch.columns),
        )
        members = b"".join(
            gzip.compress(record, compresslevel=3, mtime=0) for record in records
        )
        # A member ends with the high byte of its uncompressed size, so only 16 MiB or more needs an empty member appended.
        if members[-1]:
            members += gzip.compress(b"", mtime=0)
        yield pa.record_batch({"members": pa.array([members[:-1]], pa.binary())})


def _format_page_record(
    page_id: int | None, url: str, payload: bytes, original: int | None, date: str
) -> bytes:
    digest = sha1_label(payload)
    is_revisit = original is not None and original != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _RECORD_ID.format("" if page_id is None else page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": digest,
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields["WARC-Profile"] = (
            "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        )
        fields["WARC-Refers-To"] = _RECORD_ID.format(original, digest)
        fields["Payload-Length"] = str(len(payload))
    return format_record(
        fields,
        _HTTP_HEADER.format(len(payload)).encode() + (b"" if is_revisit else payload),
    )


def scan_archives(
    spark: SparkSession, folder: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Return one row per record or gap in a folder's files, with its ``archive``, ``offset`` and ``length``.

    Gaps have a ``reason``. Records have ``fields``, ``payload``, ``payload_bytes`` and ``payload_digest``. The last
    two are computed from the payload, except for revisit records, where they are read from the header.

    An empty folder or file produces no rows. ``max_record_bytes`` protects memory from invalid lengths and gzip bombs;
    larger records are logged as gaps. PyArrow streams archives of any size. Spark loads whole files into the tasks
    only when PyArrow cannot access the storage.
    """
    archives = task_files.list_files(spark, folder)
    can_stream = task_files.is_reachable(files.qualify_path(spark, folder))
    content = lit(None).cast("binary") if can_stream else col("content")
    scan = partial(_scan, max_record_bytes=max_record_bytes)
    return archives.select("path", content.alias("content")).mapInArrow(
        scan, from_arrow_schema(_ENTRY_SCHEMA)
    )


def _read(
    path: str, content: bytes | None, max_record_bytes: int
) -> Iterator[Record | Gap]:
    with (
        task_files.open_at_offset(path) if content is None else BytesIO(content)
    ) as archive:
        yield from salvage_records(archive, max_record_bytes)


def _scan(
    batches: Iterator[pa.RecordBatch], max_record_bytes: int
) -> Iterator[pa.RecordBatch]:
    entries, buffered_bytes = [], 0
    for batch in batches:
        for path, content in zip(batch["path"].to_pylist(), batch["content"]):
            for entry in _read(path, content.as_py(), max_record_bytes):
                entries.append(
                    {"archive": path, **entry._asdict(), **_get_payload_metadata(entry)}
                )
                buffered_bytes += len(entries[-1].get("payload", b""))
                if buffered_bytes >= SLICE_BYTES or len(entries) >= _ENTRY_BATCH_SIZE:
                    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)
                    entries, buffered_bytes = [], 0
    yield pa.RecordBatch.from_pylist(entries, _ENTRY_SCHEMA)


def _get_payload_metadata(entry: Record | Gap) -> dict[str, object]:
    if isinstance(entry, Gap):
        return {}
    if entry.fields["warc-type"] != "revisit":
        return {
            "payload_bytes": len(entry.payload),
            "payload_digest": sha1_label(entry.payload),
        }
    length_match = re.fullmatch("[0-9]{1,18}", entry.fields.get("payload-length", ""))
    return {
        "payload_bytes": length_match and int(length_match[0]),
        "payload_digest": entry.fields.get("warc-payload-digest"),
    }


def salvage_archives(
    spark: SparkSession,
    folder: str,
    output_path: str,
    *,
    payloads: bool = True,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> SalvageResult:
    """Scan archives once into a new Parquet table, logging gaps in the ``quarantined=true`` partition.

    With ``payloads=False``, the records are only an index of the archives. An empty folder produces an empty table.
    """
    entries = scan_archives(spark, folder, max_record_bytes).withColumn(
        "quarantined", isnotnull("reason")
    )
    entries = entries if payloads else entries.drop("payload")
    entries.write.partitionBy("quarantined").parquet(output_path)
    stored_entries = spark.read.schema(entries.schema).parquet(output_path)
    gaps = stored_entries.where("quarantined").select(
        "archive", "offset", "length", "reason"
    )
    return SalvageResult(
        stored_entries.where("NOT quarantined").drop("reason", "quarantined"), gaps
    )


def extract_page_id(field: str) -> Column:
    """Extract the page id from a header field written by ``write_archives``, or null if it contains none."""
    return regexp_extract(
        col("fields")[field], _RECORD_ID.format("(-?[0-9]+)", ".*"), 1
    ).try_cast("long")
