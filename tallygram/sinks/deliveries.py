"""Parquet tables loaded incrementally in labelled batches.

Each batch is a subfolder ``<number>-<label>`` committed by a single rename. It contains only new or
changed rows, so its cost does not grow with the table. A failed write leaves the table unchanged, and
a label that is already committed is ignored, so merges and streaming batches are safe to retry.
A table supports one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from tallygram import files
from tallygram.operators.joins import filter_by_keys
from tallygram.operators.ordering import top_k
from tallygram.sinks.publish import publishing
from tallygram.workspace import MaterializedResult

_LABEL_PATTERN = r"[A-Za-z0-9_.-]+"
_FOLDER_PATTERN = re.compile(
    rf"(?P<number>[0-9]+)(?:-(?P<label>{_LABEL_PATTERN})|\.snapshot)"
)

# Compact after this many batches regardless of their size, to limit the folders a reader has to list.
_MAX_BATCHES = 512

_RowSelector = Callable[[DataFrame], DataFrame]


class _TablePart(NamedTuple):
    number: int
    label: str | None
    path: str

    @property
    def is_snapshot(self) -> bool:
        return self.label is None


class AppendTable:
    """An append-only table containing the rows of all its batches.

    Rows are sorted by ``keys``, so that selective key lookups avoid a full scan.

    The table is periodically compacted into a snapshot, which later reads start from. Compaction runs after at least
    ``compact_every`` batches, once their total size reaches half that of the last snapshot. This keeps the amortized
    write cost of a batch proportional to its size. Files in earlier folders are no longer read and may be expired;
    the folders themselves record which batches were committed.
    """

    compact_every = 16

    def __init__(
        self, spark: SparkSession, path: str, schema: str, keys: Sequence[str] = ()
    ) -> None:
        self.spark = spark
        self.path = path
        self.schema = schema
        self.keys = list(keys)

    def labels(self) -> list[str]:
        """Return the labels of committed batches, oldest first."""
        return [part.label for part in self._parts() if not part.is_snapshot]

    def deliver(self, label: str, df: DataFrame) -> bool:
        """Commit ``df`` as the batch ``label``. Return ``False`` without writing if that label already exists."""
        if not re.fullmatch(_LABEL_PATTERN, label):
            raise ValueError(
                f"a delivery label consists of letters, digits, '_', '.' and '-': {label!r}"
            )
        parts = self._parts()
        if any(part.label == label for part in parts):
            return False
        batch_number = parts[-1].number + 1 if parts else 0
        self._write(
            df.sortWithinPartitions(*self.keys) if self.keys else df,
            f"{batch_number:08d}-{label}",
        )
        if self._is_scattered():
            self.compact()
        return True

    def delivery(self, label: str) -> DataFrame:
        """Read the rows of a single batch."""
        return self._scan([part for part in self._parts() if part.label == label])

    def read(self, before: str | None = None) -> DataFrame:
        """Read the current table or, if the batch ``before`` is committed, the table's state just before it."""
        return self.matching(None, before)

    def matching(
        self, lookup_keys: MaterializedResult | None, before: str | None = None
    ) -> DataFrame:
        """Return the rows of ``read`` that match ``lookup_keys``. The filter is applied before batches are merged."""
        parts = self._parts()
        labels = [part.label for part in parts]
        if before is not None and before in labels:
            parts = parts[: labels.index(before)]
        parts = _parts_since_snapshot(parts)

        def filter_rows(df: DataFrame) -> DataFrame:
            return filter_by_keys(df, lookup_keys, self.keys) if lookup_keys else df

        return (
            self._combine(parts, filter_rows)
            if len(parts) > 1
            else filter_rows(self._scan(parts))
        )

    def compact(self, df: DataFrame | None = None) -> None:
        """Write a snapshot of the current table, or one that replaces its contents with ``df``."""
        parts = self._parts()
        if parts:
            df = self.read() if df is None else df
            self._write(
                df.orderBy(*self.keys) if self.keys else df,
                f"{parts[-1].number + 1:08d}.snapshot",
            )

    def _is_scattered(self) -> bool:
        parts = _parts_since_snapshot(self._parts())
        if len(parts) <= self.compact_every:
            return False
        base_size, *batch_sizes = (
            files.size_in_bytes(self.spark, part.path) for part in parts
        )
        return 2 * sum(batch_sizes) >= base_size or len(batch_sizes) >= _MAX_BATCHES

    def _combine(self, parts: list[_TablePart], filter_rows: _RowSelector) -> DataFrame:
        return filter_rows(self._scan(parts))

    def _scan(self, parts: list[_TablePart]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *(part.path for part in parts)
        )

    def _write(self, df: DataFrame, name: str) -> None:
        with publishing(self.spark, f"{self.path}/{name}") as staged:
            df.write.parquet(staged.draft)

    def _parts(self) -> list[_TablePart]:
        matches = filter(
            None,
            map(_FOLDER_PATTERN.fullmatch, files.list_names(self.spark, self.path)),
        )
        return [
            _TablePart(int(match["number"]), match["label"], f"{self.path}/{match[0]}")
            for match in matches
        ]


class UpsertTable(AppendTable):
    """A table that upserts each batch by key. Keys must be unique within a batch."""

    def _combine(self, parts: list[_TablePart], filter_rows: _RowSelector) -> DataFrame:
        # Folder names start with the zero-padded batch number, so the paths of newer files sort last.
        base = filter_rows(self._scan(parts[:1]))
        changes = filter_rows(self._scan(parts[1:]).select("*", "_metadata.file_path"))
        if len(parts) > 2:
            changes = top_k(changes, self.keys, [desc("file_path")], 1)
        return (
            base.join(changes, self.keys, "left_anti")
            .unionByName(changes.drop("file_path"))
            .select(*base.columns)
        )


class SumTable(AppendTable):
    """A table that sums its non-key columns by key across batches. Keys must be unique within a batch."""

    def _combine(self, parts: list[_TablePart], filter_rows: _RowSelector) -> DataFrame:
        df = filter_rows(self._scan(parts))
        sums = [
            F.sum(column).alias(column)
            for column in df.columns
            if column not in self.keys
        ]
        return df.groupBy(*self.keys).agg(*sums)


def _parts_since_snapshot(parts: list[_TablePart]) -> list[_TablePart]:
    start = max(
        (index for index, part in enumerate(parts) if part.is_snapshot), default=0
    )
    return parts[start:]
