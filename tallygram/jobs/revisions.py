"""Replace a published statistics report with a new version and report the differences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallygram import files
from tallygram.jobs.reports import UserPostStats
from tallygram.sinks.layouts import METRIC_LABELS
from tallygram.sinks.publish import WriteMode, resolve_readable_path
from tallygram.sinks.text import read_key_values
from tallygram.workspace import materialize


class StatisticsReport:
    """An owner statistics report at a fixed ``path``, rebuilt as the source dump grows.

    The previous version is deleted once the new one is complete, but only files written by this instance are removed.
    Anything else at the path, including a report from an earlier run, is kept in a sibling ``_replaced-*`` directory.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._written: list[str] = []

    def publish(self, source: str) -> None:
        """Publish statistics for every owner in the dump at ``source``, replacing any existing report."""
        report = UserPostStats(source, id_range=None).run(
            self.spark, self.path, WriteMode.REPLACE
        )
        # Part file names are unique, so a match confirms that this instance wrote the replaced report.
        if self._written and set(self._written) <= set(
            files.list_names(self.spark, report.retired)
        ):
            for name in self._written:
                files.delete_path(self.spark, f"{report.retired}/{name}")
            if not files.list_names(self.spark, report.retired):
                files.delete_path(self.spark, report.retired)
        self._written = files.list_names(self.spark, report.path)

    def read(self) -> DataFrame:
        """Read ``user_id``, ``metric`` and ``value`` from the last complete version, even after a failed overwrite."""
        return read_key_values(
            self.spark, resolve_readable_path(self.spark, self.path)
        ).selectExpr(
            "bigint(substring_index(key, ':', 1)) AS user_id",
            "substring_index(key, ':', -1) AS metric",
            "double(value) AS value",
        )

    def revise(self, source: str) -> DataFrame:
        """Replace the existing report and return the old and new metrics for owners whose post count changed."""
        old_metrics = materialize(self.read().withColumnRenamed("value", "old_value"))
        self.publish(source)
        joined = (
            self.read()
            .withColumnRenamed("value", "new_value")
            .join(old_metrics, ["user_id", "metric"], "left")
        )
        count_changed = expr(
            f"metric = '{METRIC_LABELS[0]}' AND NOT old_value <=> new_value"
        )
        changes = joined.withColumn(
            "changed", F.max(count_changed).over(Window.partitionBy("user_id"))
        ).where("changed")
        return materialize(
            changes.select("user_id", "metric", "old_value", "new_value")
        )
