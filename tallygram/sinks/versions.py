"""Versioned reports for storage that does not support renames.

Tasks write directly to final file names that are unique per attempt. Files become visible only when a log entry lists
them, and writing that small entry is the commit. Files left by an interrupted publish or a failed task attempt
therefore belong to no version. A truncated log entry is skipped and does not consume a version number.
Files are never renamed, copied, modified or deleted. A report supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import uuid
from codecs import BOM_UTF8
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain
from typing import NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tallygram import files, task_files
from tallygram.sinks.commits import CommitLog
from tallygram.sinks.text import format_key_value_line, read_key_values, text_sort_key


class Version(NamedTuple):
    """A committed version: its 1-based ``number``, ordered ``parts``, any version it ``restores``, and any ``label``."""

    number: int
    parts: list[str]
    restores: int | None = None
    label: str | None = None


class VersionedReport:
    """A versioned report of tab-separated ``key`` and ``value`` lines. Its path must be accessible to PyArrow."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = files.qualify_path(spark, path)

    def publish(
        self,
        df: DataFrame,
        order_by: Sequence[Column | str] = (),
        label: str | None = None,
    ) -> Version:
        """Publish ``key`` and ``value`` as a new, possibly empty version, sorted lexicographically by key by default.

        Publishing is idempotent per ``label``, so a job that failed just after its commit can be retried without adding
        a version or undoing a rollback made in the meantime.
        """
        existing = (
            next(
                (version for version in self.history() if version.label == label), None
            )
            if label
            else None
        )
        return existing or self.commit(self.stage(df, order_by), label=label)

    def stage(self, df: DataFrame, order_by: Sequence[Column | str] = ()) -> list[str]:
        """Write a report's part files, which stay invisible to readers until committed."""
        lines = df.orderBy(*(order_by or [text_sort_key("key")])).select(
            format_key_value_line().cast("binary")
        )
        write_partition = partial(
            _write_part, root=self.path, folder=f"data/{uuid.uuid4().hex}"
        )
        return sorted(
            part
            for (part,) in lines.mapInArrow(write_partition, "part STRING").collect()
        )

    def commit(
        self, parts: list[str], restores: int | None = None, label: str | None = None
    ) -> Version:
        """Commit staged part files as the current version."""
        log = self._log()
        version = Version(
            next((entry["number"] for entry in log.entries()), 0) + 1,
            parts,
            restores,
            label,
        )
        log.append(version._asdict())
        return version

    def roll_back(self, number: int) -> Version:
        """Commit a new version that reuses the files of an earlier one."""
        return self.commit(self.version(number).parts, restores=number)

    def history(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return (Version(**entry) for entry in self._log().entries())

    def current(self) -> Version | None:
        """Return the latest version, or ``None`` if there is none."""
        return next(self.history(), None)

    def version(self, number: int | None = None) -> Version:
        """Return the given version, or the current one by default."""
        for version in self.history():
            if number in (None, version.number):
                return version
        raise LookupError(f"the report {self.path} has no version {number or 'yet'}")

    def read(self, number: int | None = None) -> DataFrame:
        """Read ``key`` and ``value`` as strings from the given version, or the current one by default."""
        return read_key_values(
            self.spark, [f"{self.path}/{part}" for part in self.version(number).parts]
        )

    def changes(self, since: int, until: int | None = None) -> DataFrame:
        """Diff the ``key`` and ``value`` lines of two versions. ``until`` defaults to the current version.

        ``change`` is the difference in a line's count: 1 for an added line, -1 for a removed one. A key whose value
        changed therefore has two rows. Versions with the same files, as after a rollback, are not scanned.
        """
        old = self.version(since)
        new = self.version(until)
        old_df, new_df = (
            self.read(version.number).withColumn("change", lit(sign))
            for version, sign in ((old, -1), (new, 1))
        )
        lines = old_df.union(new_df).where(lit(old.parts != new.parts))
        return (
            lines.groupBy("key", "value")
            .agg(F.sum("change").alias("change"))
            .where("change <> 0")
        )

    def _log(self) -> CommitLog:
        return CommitLog(self.spark, f"{self.path}/_log")


def _write_part(
    batches: Iterator[pa.RecordBatch], root: str, folder: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        b"\n".join([*batch.column(0).to_pylist(), b""])
        for batch in batches
        if batch.num_rows
    )
    if first_chunk := next(chunks, None):
        name = f"part-{TaskContext.get().partitionId():08d}-{uuid.uuid4().hex}.txt"
        with task_files.create(f"{root}/{folder}", name) as part_file:
            # Readers strip a leading byte order mark, so prepend an extra one if the first line starts with one.
            part_file.writelines(
                chain(
                    [BOM_UTF8 * first_chunk.startswith(BOM_UTF8), first_chunk], chunks
                )
            )
        yield pa.record_batch({"part": [f"{folder}/{name}"]})
