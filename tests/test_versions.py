"""Tests that versioned reports publish atomically: readers see one complete version, whichever step fails."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark import TaskContext

from tallygram import cli, files, task_files
from tallygram.sinks.versions import VersionedReport
from tests.builders import make_df, physical_plan, collect_sorted

FIRST_VERSION_ROWS = [("\ufeffmark", "1")]
SECOND_VERSION_ROWS = [(f"term {i:03}", str(i)) for i in range(200)]


def table(spark, rows):
    return make_df(spark, rows, "key STRING, value STRING")


def snapshot_files(folder):
    return {
        path: (path.stat().st_ino, path.read_bytes())
        for path in folder.rglob("*")
        if path.is_file()
    }


def test_versions_stay_consistent_across_failures_retry_and_rollback(
    at_scale, tmp_path
):
    report = VersionedReport(at_scale, str(tmp_path))
    with pytest.raises(LookupError):
        report.read()
    report.publish(table(at_scale, FIRST_VERSION_ROWS))

    def fail_after_partial_write(spark, path, text, original_write=files.write_text):
        original_write(spark, path, text[:truncate_at])
        raise OSError("stopped for the test")

    with pytest.raises(Exception, match="stopped for the test"):
        report.publish(
            table(at_scale, SECOND_VERSION_ROWS).selectExpr(
                "key", "raise_error('stopped for the test') AS value"
            )
        )
    staged_parts = report.stage(table(at_scale, SECOND_VERSION_ROWS))
    for truncate_at in (0, 20, -1):
        with patch.object(files, "write_text", fail_after_partial_write), pytest.raises(
            OSError, match="stopped for the test"
        ):
            report.commit(staged_parts)
        assert (
            collect_sorted(VersionedReport(at_scale, str(tmp_path)).read())
            == FIRST_VERSION_ROWS
        )

    with patch.object(
        files, "rename", side_effect=AssertionError("this storage cannot rename")
    ):
        second_version = report.publish(table(at_scale, SECOND_VERSION_ROWS))
        before = snapshot_files(tmp_path)
        assert (second_version.number, report.roll_back(1).number) == (2, 3)
    after = snapshot_files(tmp_path)
    assert before.items() <= after.items() and {
        path.parent.name for path in after.keys() - before.keys()
    } == {"_log"}
    assert [collect_sorted(report.read(version)) for version in (1, 2, 3, None)] == [
        FIRST_VERSION_ROWS,
        SECOND_VERSION_ROWS,
        FIRST_VERSION_ROWS,
        FIRST_VERSION_ROWS,
    ]
    text = "".join((tmp_path / part).read_text() for part in second_version.parts)
    assert len(second_version.parts) > 1 and text == "".join(
        f"{key}\t{value}\n" for key, value in SECOND_VERSION_ROWS
    )

    assert report.publish(table(at_scale, [])).number == 4 and report.read().isEmpty()


def test_version_excludes_files_from_failed_task_attempts(spark, tmp_path):
    def create_and_fail_once(folder, name, original_create=task_files.create):
        stream = original_create(folder, name)
        if TaskContext.get().attemptNumber() == 0:
            stream.write(b"half a li")
            raise OSError("lost for the test")
        return stream

    report = VersionedReport(spark, str(tmp_path))
    with patch.object(task_files, "create", create_and_fail_once):
        version = report.publish(table(spark, SECOND_VERSION_ROWS))
    assert collect_sorted(report.read()) == SECOND_VERSION_ROWS and len(
        list(tmp_path.rglob("part-*"))
    ) == 2 * len(version.parts)


def test_truncated_log_entry_is_skipped(spark, tmp_path):
    report = VersionedReport(spark, str(tmp_path))
    report.publish(table(spark, FIRST_VERSION_ROWS))
    report.publish(table(spark, SECOND_VERSION_ROWS))
    # Simulate corruption: the truncated log entry no longer matches its checksum file.
    log_entry = max(tmp_path.glob("_log/*.json"))
    log_entry.write_bytes(log_entry.read_bytes()[:20])
    assert (
        collect_sorted(report.read()) == FIRST_VERSION_ROWS
        and report.publish(table(spark, SECOND_VERSION_ROWS)).number == 2
    )


def test_publish_with_same_label_is_idempotent_and_preserves_rollback(spark, tmp_path):
    report = VersionedReport(spark, str(tmp_path))
    report.publish(table(spark, FIRST_VERSION_ROWS))
    second_version = report.publish(table(spark, SECOND_VERSION_ROWS), label="july")
    report.roll_back(1)
    assert (
        report.publish(table(spark, SECOND_VERSION_ROWS), label="july")
        == second_version
        and report.current().number == 3
    )


def test_changes_returns_row_level_diff_between_versions(spark, tmp_path):
    report = VersionedReport(spark, str(tmp_path / "report"))
    report.publish(
        table(
            spark, [("same", "1"), ("gone", "1"), ("changed", "1"), ("repeated", "1")]
        )
    )
    report.publish(
        table(
            spark,
            [("same", "1"), ("new", "1"), ("changed", "2"), *[("repeated", "1")] * 3],
        )
    )
    cli.main(["changes", report.path, "1", str(tmp_path / "changes")])
    expected = [
        ("changed", "1", -1),
        ("changed", "2", 1),
        ("gone", "1", -1),
        ("new", "1", 1),
        ("repeated", "1", 2),
    ]
    assert collect_sorted(spark.read.parquet(str(tmp_path / "changes"))) == expected
    report.roll_back(1)
    assert collect_sorted(report.changes(2)) == [
        (key, value, -change) for key, value, change in expected
    ]
    assert report.changes(1).isEmpty() and "Scan text" not in physical_plan(
        report.changes(1)
    )
    report.publish(table(spark, []))
    assert [row.change for row in report.changes(3, 4).collect()] == [-1] * 4
