"""Tests for the text file readers. Names and malformed lines are synthetic."""

from __future__ import annotations

import pytest

from tallygram.sources import dumps
from tallygram.sources.archive import archive_text_files, restore_text_files
from tallygram.sources.faults import MalformedInputError, rejected
from tallygram.sources.lines import read_keyed_lines, read_lines, read_name_lists
from tests.builders import make_lines_df, collect_sorted, write_text_file, make_xml_row


def test_read_lines_handles_files_directories_and_mixed_line_endings(spark, tmp_path):
    (tmp_path / "a.txt").write_bytes("é\r\n\r\nlast".encode())
    (tmp_path / "b.txt").write_bytes(b"b\n")
    assert collect_sorted(read_lines(spark, str(tmp_path / "b.txt"))) == [
        ("b.txt", "b")
    ]
    assert [line for _, line in collect_sorted(read_lines(spark, str(tmp_path)))] == [
        "",
        "last",
        "é",
        "b",
    ]


def test_keyed_text_is_truncated_at_second_colon_unless_full_text_is_set(
    spark, tmp_path
):
    path = write_text_file(tmp_path / "titles", ["04: Intro: the end", "5::x"])
    assert collect_sorted(read_keyed_lines(spark, path)) == [(4, " Intro"), (5, "")]
    full_text_df = read_keyed_lines(spark, path, full_text=True, id_type="string")
    assert collect_sorted(full_text_df) == [("04", " Intro: the end"), ("5", ":x")]


@pytest.mark.parametrize(
    "line, reason", [("no colon", "no_colon"), ("x: a", "bad_id"), ("7::", "no_text")]
)
def test_malformed_keyed_line_raises_in_strict_mode_and_is_skipped_otherwise(
    spark, tmp_path, line, reason
):
    path = write_text_file(tmp_path / "titles", ["1:a", line])
    with pytest.raises(MalformedInputError, match=reason):
        read_keyed_lines(spark, path)
    assert collect_sorted(read_keyed_lines(spark, path, strict=False)) == [(1, "a")]


def test_name_lists_drop_trailing_empty_fields_before_applying_max_fields(
    spark, tmp_path
):
    path = write_text_file(
        tmp_path / "names", ["A Bcd, E Fgh,,", "A,B, ", "A,B,C", ",,", "", ',"X']
    )
    assert [row.names for row in read_name_lists(spark, path).collect()] == [
        ["A Bcd", "E Fgh"],
        [],
        [""],
        ["", '"X'],
    ]
    assert read_name_lists(spark, path, max_fields=3).count() == 6


SCHEMA = (dumps.POST_ID, dumps.SCORE, dumps.TITLE)


def test_xml_attributes_are_parsed_left_to_right(spark, tmp_path):
    lines = [
        "<posts>",
        '<row Id="1" Title="ends in Score=" Tags="9" />',
        '\t<row Id="2" Score="1" Score="2" Title=""/> ',
        '<row ParentId="8" Id="3" Score="" title="lower case" />',
        '<!-- <row Id="4" /> -->',
    ]
    df = dumps.read_xml_rows(spark, write_text_file(tmp_path / "dump", lines), SCHEMA)
    assert collect_sorted(df) == [
        (1, None, "ends in Score="),
        (2, 2, ""),
        (3, None, None),
    ]


def test_xml_entities_are_decoded_only_when_requested(spark, tmp_path):
    path = write_text_file(tmp_path / "dump", [make_xml_row(Title=" a &amp; b")])
    assert dumps.read_xml_rows(spark, path, SCHEMA).first().title == " a &amp; b"
    assert (
        dumps.read_xml_rows(spark, path, SCHEMA, decode=True).first().title == " a & b"
    )


def test_malformed_rows_are_rejected_with_reason(spark):
    lines_df = make_lines_df(
        spark,
        [
            '<row Id="1" Title="cut',
            make_xml_row(Id=2, Score="n/a"),
            make_xml_row(Id=""),
            make_xml_row(Id=4),
        ],
    )
    rejected_df = rejected(
        dumps.parse_rows(lines_df, [dumps.POST_ID.as_required(), dumps.SCORE])
    )
    assert collect_sorted(rejected_df.select("line_id", "reason")) == [
        (1, "cut_short"),
        (2, "bad_number:Score"),
        (3, "missing:Id"),
    ]


def test_post_and_user_dumps_use_separate_schemas(spark, tmp_path):
    posts_path = write_text_file(
        tmp_path / "posts", [make_xml_row(Id=1, OwnerUserId=2)]
    )
    users_path = write_text_file(
        tmp_path / "users", [make_xml_row(Id=2, DisplayName="Ann", UpVotes="")]
    )
    posts_df, users_df = dumps.read_posts_and_users(spark, posts_path, users_path)
    assert posts_df.first().owner_user_id == 2
    assert collect_sorted(users_df) == [(2, "Ann", None)]


def test_attribute_rejects_unsupported_type():
    with pytest.raises(ValueError, match="Score"):
        dumps.Attribute("Score", "score", "float")


def test_archived_lines_are_numbered_in_input_order_across_splits(spark, tmp_path):
    line_counts = {"a": 5, "b": 400, "c": 90}
    lines_by_file = {
        name: [f"{name} line {i}" for i in range(count)]
        for name, count in line_counts.items()
    }
    for name, lines in lines_by_file.items():
        write_text_file(tmp_path / name, lines)
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "700")
    archived = collect_sorted(
        archive_text_files(session, str(tmp_path)).drop("received_at")
    )
    expected = [(name, line) for name, lines in lines_by_file.items() for line in lines]
    assert archived == [(line_id, *row) for line_id, row in enumerate(expected, 1)]


def test_restored_files_match_archived_lines(spark, tmp_path):
    lines = ["\ufeffmarked", "", ' "quoted"\t', "a\x00b\v\x85 "]
    path = restore_text_files(make_lines_df(spark, lines), str(tmp_path / "files"))
    assert sorted(row.line for row in read_lines(spark, path).collect()) == sorted(
        lines
    )
