"""Tests that replacing a published report deletes only files written by the same run. The dumps are synthetic."""

from __future__ import annotations

import pytest

from tallygram import files
from tallygram.jobs.revisions import StatisticsReport
from tests.builders import (
    read_report_lines,
    collect_sorted,
    write_text_file,
    make_xml_row,
)


@pytest.fixture
def dumps(tmp_path):
    """Write three dumps in which owner 1 has one post and owner 2 has one, two and three posts, respectively."""
    return [
        write_text_file(
            tmp_path / f"dump{post_count}.xml",
            [make_xml_row(OwnerUserId=1), *[make_xml_row(OwnerUserId=2)] * post_count],
        )
        for post_count in (1, 2, 3)
    ]


def collect_post_counts(df):
    return collect_sorted(df.where("metric = 'countPosting'").drop("metric"))


def test_revise_retains_only_latest_version(spark, dumps, tmp_path):
    report = StatisticsReport(spark, str(tmp_path / "out/report"))
    report.publish(dumps[0])
    assert collect_post_counts(report.revise(dumps[1])) == [(2, 1, 2)]
    assert [path.name for path in (tmp_path / "out").iterdir()] == ["report"]
    assert len(read_report_lines(report.path)) == 12


def test_publish_preserves_unrelated_files(spark, dumps, tmp_path):
    report_dir = tmp_path / "report"
    report_dir.mkdir()
    (report_dir / "earlier.txt").write_text("kept")
    report = StatisticsReport(spark, str(report_dir))
    report.publish(dumps[0])
    (report_dir / "note.txt").write_text("kept")
    report.publish(dumps[1])
    assert sorted(path.name for path in tmp_path.glob("_replaced-*/*")) == [
        "earlier.txt",
        "note.txt",
    ]


def test_failure_between_renames_leaves_report_readable(
    spark, dumps, tmp_path, monkeypatch
):
    path = str(tmp_path / "report")
    original_rename = files.rename
    StatisticsReport(spark, path).publish(dumps[0])

    def fail_before_publish(session, source, target):
        if target == path:
            raise OSError("stopped for the test")
        original_rename(session, source, target)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped for the test"
    ):
        patch.setattr(files, "rename", fail_before_publish)
        StatisticsReport(spark, path).revise(dumps[1])
    assert collect_post_counts(StatisticsReport(spark, path).read()) == [(1, 1), (2, 1)]
    assert collect_post_counts(StatisticsReport(spark, path).revise(dumps[2])) == [
        (2, 1, 3)
    ]
