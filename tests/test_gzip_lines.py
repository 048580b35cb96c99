"""Test byte-range reads of gzip files against whole-file reads. All corrupt data is synthetic."""

from __future__ import annotations

import gzip
import random
from itertools import accumulate
from unittest.mock import patch

import pytest
from pyspark.errors import PythonException

from tallygram import cli
from tallygram.sources import gzip_lines
from tallygram.sources.gzip_members import GZIP_MAGIC, GzipFile
from tests.builders import collect_sorted

RNG = random.Random(1)
LINES = [
    f"é😀\r{RNG.randbytes(RNG.choice([0, 9, 40, 900])).hex()}" * (i % 7 > 0)
    for i in range(150)
]
TEXT = "".join(f"{line}\n" for line in LINES).encode()


def members(data, size, level=1):
    return [
        gzip.compress(data[start : start + size], level)
        for start in range(0, len(data), size)
    ]


def with_text_flag(member):
    return GZIP_MAGIC + b"\1" + member[4:]


def read_unsplit(folder):
    rows = []
    for path in sorted(folder.iterdir()):
        *lines, last_line = gzip.decompress(path.read_bytes()).split(b"\n")
        lines += [last_line] * bool(last_line)
        offsets = accumulate((len(line) + 1 for line in lines), initial=0)
        rows += [
            (path.name, line_number, *record)
            for line_number, record in enumerate(zip(offsets, lines), 1)
        ]
    return rows


def collect_as_bytes(lines_df):
    return collect_sorted(lines_df.withColumn("line", lines_df.line.cast("binary")))


@pytest.fixture
def delivery(tmp_path):
    nested_gzip = b"".join(members(TEXT[:6000], 300))
    members_by_file = {
        "many #1.gz": members(TEXT, 701),
        "one.gz": members(TEXT, len(TEXT)),
        "by line.gz": [
            gzip.compress(data)
            for line in LINES
            for data in (f"{line}\n".encode(), b"")
        ],
        "bytes.gz": members(TEXT[:200], 1),
        "nested.gz": members(TEXT[:3000] + nested_gzip + TEXT[:3000], 9000, level=0),
        "long line.gz": members(
            b"x" * 3_000_000 + b"\n" + RNG.randbytes(9000).hex().encode(), 2_000_000
        ),
        "signed.gz": [
            member[:4] + GZIP_MAGIC + member[7:]
            for member in map(with_text_flag, members(TEXT, 701))
        ],
        "no text.gz": [gzip.compress(b"")],
        "no bytes.gz": [],
    }
    (folder := tmp_path / "delivery").mkdir()
    for name, file_members in members_by_file.items():
        (folder / name).write_bytes(b"".join(file_members))
    return folder, members_by_file


@pytest.mark.parametrize("range_bytes", [1500, 10**6])
def test_rows_and_member_offsets_are_independent_of_range_size(
    spark, delivery, range_bytes
):
    folder, members_by_file = delivery
    index_df = gzip_lines.index_members(spark, str(folder), range_bytes).cache()
    offsets_df = index_df.selectExpr(
        "substring_index(path, '/', -1)", "explode(member_starts)"
    )
    assert collect_sorted(offsets_df) == sorted(
        (name, offset)
        for name, file_members in members_by_file.items()
        for offset in [0, *accumulate(map(len, file_members))][:-1]
    )
    lines_df = (
        gzip_lines.read_indexed(index_df)
        .selectExpr("*", "spark_partition_id() AS task")
        .cache()
    )
    assert collect_as_bytes(lines_df.drop("task")) == read_unsplit(folder)
    assert (
        lines_df.where("file_name = 'many #1.gz'").select("task").distinct().count() > 5
    ) == (range_bytes == 1500)


def test_stored_index_is_reused_until_files_change(spark, delivery, tmp_path):
    folder = delivery[0]
    index_path = str(tmp_path / "index")
    cli.main(["gunzip", str(folder), str(tmp_path / "first"), "--index", index_path])
    with patch.object(
        gzip_lines,
        "index_members",
        side_effect=AssertionError("the files were searched again"),
    ):
        assert collect_as_bytes(
            gzip_lines.ingest_gzip(spark, str(folder), f"{tmp_path}/second", index_path)
        ) == read_unsplit(folder)
    (folder / "one.gz").write_bytes(b"".join(members(TEXT[:999], 100)))
    assert collect_as_bytes(
        gzip_lines.ingest_gzip(spark, str(folder), f"{tmp_path}/third", index_path)
    ) == read_unsplit(folder)


@pytest.mark.parametrize(
    "damage",
    [
        lambda data: data[:-3],
        lambda data: data[:9000] + b"\0\0" + data[9002:],
        lambda data: b"no gzip at all",
    ],
    ids=["cut short", "corrupt", "plain"],
)
def test_corrupt_input_fails_job_and_reports_file_name(spark, tmp_path, damage):
    (folder := tmp_path / "delivery").mkdir()
    (folder / "broken.gz").write_bytes(damage(b"".join(members(TEXT, 701))))
    with pytest.raises(PythonException, match=r"broken\.gz: the member at byte"):
        gzip_lines.ingest_gzip(
            spark, str(folder), str(tmp_path / "lines"), range_bytes=4000
        )
    assert not (tmp_path / "lines").exists()


def test_empty_folder_returns_no_rows(spark, tmp_path):
    (tmp_path / "delivery").mkdir()
    assert gzip_lines.ingest_gzip(
        spark, str(tmp_path / "delivery"), str(tmp_path / "lines")
    ).isEmpty()


def test_repeated_magic_bytes_do_not_each_trigger_decompression(tmp_path):
    # Each header sets the FNAME flag, but the file name has no null terminator.
    fake_headers = (GZIP_MAGIC + b"\x08") * 250_000
    member = gzip.compress(TEXT)
    (path := tmp_path / "signatures.gz").write_bytes(fake_headers + member)
    with GzipFile(f"file:{path}") as file, patch.object(
        file, "stretch", wraps=file.stretch
    ) as stretch_spy:
        spans = list(file.stretches_within(0, len(fake_headers + member)))
    assert [span.member_starts for span in spans] == [
        [len(fake_headers)]
    ] and stretch_spy.call_count < 3
