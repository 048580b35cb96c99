"""Tests that intermediate results go to the shared checkpoint directory and broadcasts require a size check."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from tallygram import workspace
from tallygram.operators.joins import BROADCAST_SETTING, fits_broadcast
from tallygram.operators.ordering import number_rows
from tallygram.workspace import (
    CHECKPOINT_SETTING,
    materialize_with_stats,
    new_folder_path,
    get_shared_folder,
)
from tests.builders import collect_sorted


def test_checkpoint_directory_is_read_from_session_config(spark, tmp_path):
    get_shared_folder(spark)
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set(CHECKPOINT_SETTING, str(tmp_path))
    first_path = new_folder_path(session, "test")
    second_path = new_folder_path(session, "test")
    assert first_path != second_path and first_path.startswith(f"{tmp_path}/")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_directory(spark, monkeypatch, master):
    monkeypatch.setattr(type(spark.conf), "get", lambda self, key, default: default)
    monkeypatch.setattr(spark.sparkContext, "master", master)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_shared_folder(spark)


@pytest.mark.parametrize(
    "wide",
    [
        "repeat('é', 5000)",
        "sequence(1, 2000)",
        "array_repeat('abc', 1000)",
        "struct(space(9000))",
    ],
)
def test_wide_rows_exceed_broadcast_threshold_despite_low_row_count(spark, wide):
    session = spark.newSession()
    session.conf.set(BROADCAST_SETTING, "50000")
    table = materialize_with_stats(
        session.range(10).selectExpr("id", f"{wide} AS wide"), highest="max(id)"
    )
    assert (table.count, table.totals) == (10, {"highest": 9})
    assert fits_broadcast(
        materialize_with_stats(session.range(10))
    ) and not fits_broadcast(table)


def test_stats_are_recomputed_when_observed_metrics_are_missing(spark, monkeypatch):
    monkeypatch.setattr(workspace, "_observed", lambda observation: None)
    table = materialize_with_stats(spark.range(10), highest="max(id)")
    assert (table.count, table.totals) == (10, {"highest": 9})


def test_task_retries_do_not_affect_counts_or_row_numbers(at_scale):
    def fail_at_end_of_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("task lost")

    df = at_scale.range(60_000, numPartitions=2).mapInArrow(
        fail_at_end_of_first_attempt, "id BIGINT"
    )
    assert materialize_with_stats(df).count == 60_000
    assert collect_sorted(number_rows(df, ["id"]).rows) == [
        (i, i + 1) for i in range(60_000)
    ]
