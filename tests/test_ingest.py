"""Tests that ingestion loads or quarantines every input record. All names and malformed lines are synthetic."""

from __future__ import annotations

import pytest

from tallygram.jobs import ingest
from tallygram.plans import ingestion
from tallygram.sources.dumps import Attribute
from tallygram.sources.faults import MalformedInputError
from tests.builders import make_lines_df, collect_sorted, read_table_rows, make_xml_row


def test_every_xml_row_is_loaded_or_quarantined(spark, odd_dir, tmp_path):
    output = str(tmp_path / "posts")
    loaded = ingestion.ingest_posts(spark, odd_dir, output).collect()
    quarantined = ingest.read_quarantine(spark, output).collect()
    lines_by_id = {row["line_id"]: row for row in read_table_rows(odd_dir, "post_dump")}
    expected_ids = [
        line_id
        for line_id, row in lines_by_id.items()
        if row["line"].strip(" \t").startswith("<row ")
    ]
    assert sorted(row.line_id for row in loaded + quarantined) == expected_ids
    for row in quarantined:
        assert (row.file_name, row.line) == (
            lines_by_id[row.line_id]["file_name"],
            lines_by_id[row.line_id]["line"],
        )
    assert {row.reason.split(":")[0] for row in quarantined} == {
        "cut_short",
        "bad_number",
    }


def test_ingest_dump_accepts_custom_schema(spark, tmp_path):
    lines_df = make_lines_df(
        spark, [make_xml_row(Id="ignored", Tags="&lt;a&gt;", ParentId=7)]
    )
    schema = [Attribute("Tags", "tags"), Attribute("ParentId", "parent_id", "bigint")]
    assert collect_sorted(
        ingest.ingest_dump(lines_df, str(tmp_path / "out"), schema, strict=True)
    ) == [(1, "&lt;a&gt;", 7)]


@pytest.mark.parametrize(
    "load, bad_line, reason",
    [
        (ingest.ingest_dump, make_xml_row(ViewCount="1,204"), "bad_number:ViewCount"),
        (
            ingest.ingest_users,
            make_xml_row(Id=1, DisplayName="", UpVotes=2),
            "missing:DisplayName",
        ),
        (ingest.ingest_numbered_lines, "1.5: title", "bad_id"),
        (ingest.ingest_name_lists, "A,B,C", "too_many_fields"),
    ],
)
def test_malformed_line_is_quarantined_or_raises_in_strict_mode(
    spark, tmp_path, load, bad_line, reason
):
    lines_df = make_lines_df(spark, [bad_line])
    output = str(tmp_path / "out")
    with pytest.raises(MalformedInputError, match=reason):
        load(lines_df, output, strict=True)
    assert load(lines_df, output).isEmpty()
    assert collect_sorted(ingest.read_quarantine(spark, output)) == [
        ("file1.txt", 1, bad_line, reason)
    ]
