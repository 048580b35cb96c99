"""Test lossless WARC round trips and record recovery after simulated corruption."""

from __future__ import annotations

import gzip
import hashlib
import random
import time
from base64 import b32encode
from io import BytesIO
from itertools import accumulate
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygram import task_files
from tallygram.llm import queries, warc_records
from tallygram.llm.warc import (
    extract_page_id,
    salvage_archives,
    scan_archives,
    write_archives,
)
from tallygram.llm.warc_records import Gap, Record, format_record, salvage_records
from tests.builders import collect_sorted, read_table_rows
from tests.llm.corpus import make_pages_df, random_prose, with_conflicting_columns

# Each payload contains both markers the reader scans for during recovery: the WARC version line and gzip magic bytes.
PAYLOADS = [
    random_prose(random.Random(n), 1).encode() + b"\r\n\r\nWARC/1.1\r\n\x1f\x8b\x08"
    for n in range(5)
]
UNCOMPRESSED_RECORDS = [
    format_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:test:{n}>",
            "WARC-Date": "2025-01-01",
        },
        payload,
    )
    for n, payload in enumerate(PAYLOADS)
]
GZIP_MEMBERS = [gzip.compress(record, mtime=0) for record in UNCOMPRESSED_RECORDS]


@given(
    st.sampled_from([UNCOMPRESSED_RECORDS, GZIP_MEMBERS]),
    st.integers(0, 4),
    *[st.integers(0, 600)] * 2,
    st.binary(max_size=9),
)
@settings(max_examples=1000, deadline=None, derandomize=True)
def test_corrupt_record_does_not_affect_other_records(
    records, index, start, deleted_length, noise
):
    corrupted = [
        *records[:index],
        records[index][:start] + noise + records[index][start + deleted_length :],
        *records[index + 1 :],
    ]
    actual = list(salvage_records(BytesIO(b"".join(corrupted))))
    with patch.object(warc_records, "_READ_AT_ONCE", 7):
        assert [item[:2] for item in salvage_records(BytesIO(b"".join(corrupted)))] == [
            item[:2] for item in actual
        ]
    payloads = [item.payload for item in actual if isinstance(item, Record)]
    assert payloads in (PAYLOADS, PAYLOADS[:index] + PAYLOADS[index + 1 :])
    boundaries = list(accumulate((item.length for item in actual), initial=0))
    assert [item.offset for item in actual] == boundaries[:-1] and boundaries[
        -1
    ] == sum(map(len, corrupted))


@pytest.mark.parametrize(
    "broken, reason",
    [
        (b"noise", "no version line"),
        (UNCOMPRESSED_RECORDS[1][:60], "malformed header"),
        (
            UNCOMPRESSED_RECORDS[1].replace(b"Content-Length: 2", b"Content-Length: 1"),
            "wrong length",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(
                b"Content-Length: ", b"Content-Length: 9999"
            ),
            "truncated record",
        ),
        (
            UNCOMPRESSED_RECORDS[1].replace(PAYLOADS[1], PAYLOADS[1].swapcase()),
            "wrong digest",
        ),
        (GZIP_MEMBERS[1][:-8] + bytes(8), "corrupt member"),
        (gzip.compress(UNCOMPRESSED_RECORDS[1][:-9]), "truncated record"),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_gap_reports_byte_range_and_failure_reason(broken, reason):
    first, gap, last = salvage_records(
        BytesIO(GZIP_MEMBERS[0] + broken + UNCOMPRESSED_RECORDS[2])
    )
    assert (first.payload, last.payload) == (PAYLOADS[0], PAYLOADS[2])
    assert gap == Gap(len(GZIP_MEMBERS[0]), len(broken), reason)


def test_gaps_are_reported_alongside_records(spark, tmp_path):
    archive_dir = tmp_path / "the archives #1"
    archive_dir.mkdir()
    (archive_dir / "a.warc.gz").write_bytes(
        GZIP_MEMBERS[0] + GZIP_MEMBERS[1][:50] + GZIP_MEMBERS[2] + GZIP_MEMBERS[3][:70]
    )
    (archive_dir / "b.warc.gz").write_bytes(
        gzip.compress(UNCOMPRESSED_RECORDS[3] + UNCOMPRESSED_RECORDS[4])
    )
    (archive_dir / "empty.warc").write_bytes(b"")
    records_df, gaps_df = salvage_archives(
        spark, str(archive_dir), str(tmp_path / "table")
    )
    assert sorted(row.payload for row in records_df.collect()) == sorted(
        PAYLOADS[:1] + PAYLOADS[2:]
    )
    assert [
        row[1:] for row in collect_sorted(gaps_df.where("archive LIKE '%/a.warc.gz'"))
    ] == [
        (len(GZIP_MEMBERS[0]), 50, "corrupt member"),
        (len(GZIP_MEMBERS[0]) + 50 + len(GZIP_MEMBERS[2]), 70, "truncated member"),
    ]
    with patch.object(task_files, "is_reachable", lambda _: False):
        fallback_df = scan_archives(spark, str(archive_dir)).drop("fields")
    assert collect_sorted(
        scan_archives(spark, str(archive_dir)).drop("fields")
    ) == collect_sorted(fallback_df)


@pytest.mark.parametrize(
    "line, ending",
    [
        (b"a", b"\r\n"),
        (
            b"Content-Type",
            UNCOMPRESSED_RECORDS[0][10:].replace(PAYLOADS[0], PAYLOADS[0].swapcase()),
        ),
    ],
    ids=["no fields", "wrong digest"],
)
def test_skips_repeated_version_lines_in_header_within_time_limit(line, ending):
    corrupt_bytes = (line + b": WARC/1.1\r\n") * (
        10_000_000 // (len(line) + 12)
    ) + ending
    start_time = time.monotonic()
    gap, *records = salvage_records(
        BytesIO(corrupt_bytes + UNCOMPRESSED_RECORDS[1] + GZIP_MEMBERS[2])
    )
    assert (
        gap[:2] == (0, len(corrupt_bytes))
        and [record.payload for record in records] == PAYLOADS[1:3]
    )
    assert time.monotonic() - start_time < 30


@pytest.mark.parametrize(
    "flags", [b"", b"\x08", b"\x10"], ids=["all fields", "name", "comment"]
)
def test_skips_repeated_gzip_signatures_within_time_limit(flags):
    corrupt_bytes = (warc_records.GZIP_MAGIC + flags) * 300_000
    start_time = time.monotonic()
    gap, *records = salvage_records(
        BytesIO(corrupt_bytes + GZIP_MEMBERS[1] + UNCOMPRESSED_RECORDS[2])
    )
    assert (
        gap[:2] == (0, len(corrupt_bytes))
        and [record.payload for record in records] == PAYLOADS[1:3]
    )
    assert time.monotonic() - start_time < 30


def test_reads_gzip_member_with_optional_header_fields():
    fields = b"\x07\0ab\x03\0" + warc_records.GZIP_MAGIC + b"a name\0a comment\0"
    member = (
        warc_records.GZIP_MAGIC
        + b"\x1c"
        + GZIP_MEMBERS[0][4:10]
        + fields
        + GZIP_MEMBERS[0][10:]
    )
    assert [
        record.payload for record in salvage_records(BytesIO(member + GZIP_MEMBERS[1]))
    ] == PAYLOADS[:2]


def test_archived_sample_pages_match_reference(spark, data_dir):
    first_id_by_html, expected = {}, []
    for page_id, html in sorted(
        (row["page_id"], row["html"] or "")
        for row in read_table_rows(data_dir, "pages")
    ):
        digest = b32encode(hashlib.sha1(html.encode()).digest()).decode()
        first_id = first_id_by_html.setdefault(html, page_id)
        type_and_ref = (
            ("response", None) if first_id == page_id else ("revisit", first_id)
        )
        expected.append((page_id, len(html.encode()), digest, *type_and_ref))
    assert collect_sorted(queries.archived_pages(spark, data_dir)) == expected


def test_edge_case_pages_round_trip_with_revisit_records(at_scale, tmp_path):
    rows = [
        (3, "u", "é😀\0"),
        (-1, None, "é😀\0"),
        (4, "a\r\n\r\nb", None),
        (5, "", ""),
        (None, "u", ""),
    ]
    rows += [(6, "é" * 500_000, "x")] * 2
    make_pages_df(at_scale, rows).write.parquet(str(tmp_path / "pages.parquet"))

    def make_expected_row(page_id, html, refers_to=None):
        digest = b32encode(hashlib.sha1(html.encode()).digest()).decode()
        return (
            page_id,
            len(html.encode()),
            digest,
            "revisit" if refers_to else "response",
            refers_to,
        )

    assert collect_sorted(queries.archived_pages(at_scale, str(tmp_path))) == [
        make_expected_row(None, "", 4),
        make_expected_row(-1, "é😀\0"),
        make_expected_row(3, "é😀\0", -1),
        make_expected_row(4, ""),
        make_expected_row(5, "", 4),
        *[make_expected_row(6, "x")] * 2,
    ]


def test_archives_are_standard_gzip_files_of_bounded_size(spark, tmp_path):
    rows = [(n, f"http://site.test/{n}", f"{n % 7} " * 300_000) for n in range(8)]
    rows += [(8, "u", "tiny"), (9, "u", "tiny"), (10, "u", "x" * 17_000_000)]
    archive_dir = tmp_path / "archives"
    pages_df = with_conflicting_columns(make_pages_df(spark, rows)).coalesce(1)
    write_archives(
        pages_df, str(archive_dir), min_revisit_bytes=5, archive_bytes=2 << 20
    )

    archives = sorted(archive_dir.glob("*.warc.gz"))
    assert len(archives) >= 3
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n") for path in archives
    ) == len(rows)
    records_df = scan_archives(spark, str(archive_dir)).select(
        extract_page_id("warc-record-id"), "payload", "reason"
    )
    assert collect_sorted(records_df) == [
        (n, b"" if n == 7 else html.encode(), None) for n, _, html in rows
    ]


def test_handles_empty_table(spark, tmp_path):
    make_pages_df(spark, []).write.parquet(str(tmp_path / "pages.parquet"))
    assert queries.archived_pages(spark, str(tmp_path)).isEmpty()


def test_handles_empty_directory(spark, tmp_path):
    assert all(
        df.isEmpty()
        for df in salvage_archives(spark, str(tmp_path), str(tmp_path / "table"))
    )
