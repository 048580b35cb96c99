"""Tests for text reports, write modes and incrementally loaded tables."""

from __future__ import annotations

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallygram.plans import search
from tallygram.sinks.deliveries import AppendTable, SumTable, UpsertTable
from tallygram.sinks.publish import WriteMode, publishing
from tallygram.sinks.text import write_key_values
from tests.builders import make_df, read_report_lines, collect_sorted

KEY_VALUE_SCHEMA = "key BIGINT, value BIGINT"


def publish(spark, path, mode, file_name):
    with publishing(spark, str(path), mode) as folder:
        Path(folder.draft).mkdir(parents=True)
        Path(folder.draft, file_name).touch()
    return Path(folder.path)


def list_file_names(folder):
    return sorted(path.name for path in folder.iterdir())


def test_fail_if_present_mode_leaves_existing_output_unchanged(spark, tmp_path):
    output = publish(spark, tmp_path / "out", WriteMode.FAIL_IF_PRESENT, "first")
    with pytest.raises(FileExistsError):
        publish(spark, output, WriteMode.FAIL_IF_PRESENT, "second")
    assert list_file_names(tmp_path) == ["out"] and list_file_names(output) == ["first"]


def test_timestamped_mode_writes_each_output_to_new_directory(spark, tmp_path):
    first, second = (
        publish(spark, tmp_path / "out", WriteMode.TIMESTAMPED, name)
        for name in ("first", "second")
    )
    assert re.fullmatch(r"out\d{8}_\d{6}", first.name)
    assert (list_file_names(first), list_file_names(second)) == (["first"], ["second"])


def test_replace_mode_swaps_directory_and_keeps_backup(spark, tmp_path):
    for name in ("first", "second"):
        output = publish(spark, tmp_path / "out", WriteMode.REPLACE, name)
    assert list_file_names(output) == ["second"]
    assert [
        list_file_names(backup_dir) for backup_dir in tmp_path.glob("_replaced-*")
    ] == [["first"]]


def test_failed_replace_preserves_previous_output(spark, tmp_path):
    output = publish(spark, tmp_path / "out", WriteMode.REPLACE, "first")
    with pytest.raises(FileNotFoundError):
        publish(spark, output, WriteMode.REPLACE, "no/such/folder")
    assert list_file_names(output) == ["first"]


def test_output_is_sorted_lexicographically_across_part_files(at_scale, tmp_path):
    df = make_df(at_scale, [(key, -key) for key in range(-20, 200)], KEY_VALUE_SCHEMA)
    write_key_values(df, str(tmp_path / "parts"))
    write_key_values(df, str(tmp_path / "single"), single_file=True)
    expected = [f"{key}\t{-key}" for key in sorted(range(-20, 200), key=str)]
    assert (
        read_report_lines(tmp_path / "parts")
        == read_report_lines(tmp_path / "single")
        == expected
    )
    assert (
        len(list(tmp_path.glob("parts/part-*")))
        > 1
        == len(list(tmp_path.glob("single/part-*")))
    )


@pytest.mark.parametrize(
    "query, order",
    [
        (search.term_dictionary, ["term"]),
        (search.positional_index, ["term", "line_id"]),
        (search.segmented_postings, ["term", "segment"]),
    ],
)
def test_index_files_are_sorted_by_term(at_scale, odd_dir, tmp_path, query, order):
    query(at_scale, odd_dir, str(tmp_path / "index"))
    parts = sorted(tmp_path.glob("index/part-*"))
    keys = [
        tuple(row.values())
        for part in parts
        for row in pq.read_table(part, columns=order).to_pylist()
    ]
    assert len(parts) > 1 and keys == sorted(keys)


BATCHES = {"a": [(1, 1), (2, 1)], "b": [(2, 5)], "c": [], "d": [(2, 7), (3, 1)]}


@pytest.mark.parametrize("compact_every", [16, 2])
@pytest.mark.parametrize(
    "kind, keys, before_d, after_d",
    [
        (
            AppendTable,
            (),
            [(1, 1), (2, 1), (2, 5)],
            [(1, 1), (2, 1), (2, 5), (2, 7), (3, 1)],
        ),
        (UpsertTable, (["key"],), [(1, 1), (2, 5)], [(1, 1), (2, 7), (3, 1)]),
        (SumTable, (["key"],), [(1, 1), (2, 6)], [(1, 1), (2, 13), (3, 1)]),
    ],
)
def test_batches_are_merged_idempotently(
    spark, tmp_path, kind, keys, before_d, after_d, compact_every
):
    table = kind(spark, str(tmp_path / "table"), KEY_VALUE_SCHEMA, *keys)
    table.compact_every = compact_every
    assert collect_sorted(table.read()) == []
    for label, rows in BATCHES.items():
        assert table.deliver(label, make_df(spark, rows, KEY_VALUE_SCHEMA))
    assert not table.deliver("a", make_df(spark, [(9, 9)], KEY_VALUE_SCHEMA))
    assert table.labels() == list(BATCHES)
    assert (collect_sorted(table.read(before="d")), collect_sorted(table.read())) == (
        before_d,
        after_d,
    )
    assert collect_sorted(table.delivery("b")) == BATCHES["b"]
    assert bool(list(tmp_path.glob("table/*.snapshot"))) == (compact_every == 2)


def test_failed_batch_is_not_committed(spark, tmp_path):
    table = AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA)
    failing_df = spark.range(8).selectExpr(
        "id AS key", "if(id < 7, id, raise_error('lost')) AS value"
    )
    with pytest.raises(Exception, match="lost"):
        table.deliver("a", failing_df)
    assert table.labels() == [] and collect_sorted(table.read()) == []
    assert table.deliver("a", make_df(spark, [(1, 1)], KEY_VALUE_SCHEMA))


def test_label_with_path_traversal_is_rejected(spark, tmp_path):
    with pytest.raises(ValueError, match="label"):
        AppendTable(spark, str(tmp_path), KEY_VALUE_SCHEMA).deliver(
            "../elsewhere", make_df(spark, [], KEY_VALUE_SCHEMA)
        )
