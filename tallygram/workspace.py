"""Materialize intermediate results in a shared folder that survives executor loss."""

from __future__ import annotations

import atexit
import re
import shutil
import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    MapType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tallygram import files

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SLOT_BYTES = 16
_OBSERVATION_SECONDS = 30

# Parquet v2 uses delta encoding, which stores sorted numbers and strings compactly.
_COMPACT = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.writer.version": "v2",
}


def is_local(spark: SparkSession) -> bool:
    """Return whether the session runs in local (single-process) mode."""
    return bool(re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the shared folder configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where it defaults to a temporary folder that is
    deleted when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or checkpoint_dir
    if not folder:
        if not is_local(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
            )
        folder = tempfile.mkdtemp(prefix="tallygram-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_folder_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared folder, under the current Spark application's subfolder."""
    return f"{get_shared_folder(spark)}/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary folder path and delete it on exit. Nothing that outlives the block may read from it."""
    folder = new_folder_path(spark, purpose)
    try:
        yield folder
    finally:
        files.delete_path(spark, folder)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily make Spark clean up shuffle files when each query ends, instead of at a later garbage collection."""
    previous_value = spark.conf.get(_CLEANUP_SETTING)
    spark.conf.set(_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_CLEANUP_SETTING, previous_value)


def materialize(rows: DataFrame, table: str | None = None) -> DataFrame:
    """Materialize ``rows`` to a reliable checkpoint, or to a new Parquet table if a ``table`` path is given.

    A checkpoint is cheaper, but it inherits the optimizer's size estimate, and each join multiplies estimates.
    Iterative self-joins should use a table, which resets the estimate to the actual size.
    """
    spark = rows.sparkSession
    if table is None:
        get_shared_folder(spark)
        return rows.checkpoint()
    rows.write.parquet(table)
    return spark.read.schema(rows.schema).parquet(table)


def materialize_compact(rows: DataFrame, table: str) -> DataFrame:
    """Materialize a very large result to a new compressed Parquet table, using a fraction of a checkpoint's space."""
    rows.write.options(**_COMPACT).parquet(table)
    return rows.sparkSession.read.schema(rows.schema).parquet(table)


@dataclass(frozen=True)
class MaterializedResult:
    """A materialized DataFrame and the statistics collected while writing it."""

    rows: DataFrame
    count: int
    size_in_bytes: int
    totals: dict[str, Any]

    def project(self, *columns: str) -> MaterializedResult:
        """Select or rename columns (``"term AS term_a"``). The measured size remains an upper bound."""
        return replace(self, rows=self.rows.selectExpr(*columns))

    def where(self, condition: str) -> MaterializedResult:
        """Filter the rows. The measured count and size remain upper bounds."""
        return replace(self, rows=self.rows.where(condition))


def materialize_with_stats(
    rows: DataFrame, table: str | None = None, **totals: str
) -> MaterializedResult:
    """Materialize ``rows``, computing the row count, estimated size and SQL aggregates ``totals`` in the same pass."""
    row_bytes_sql = " + ".join(_estimated_bytes_sql(field) for field in rows.schema)
    metrics = {
        "_count": "count(1)",
        "_bytes": f"coalesce(sum({row_bytes_sql}), 0)",
        **totals,
    }
    aggregates = [expr(f"{sql} AS {name}") for name, sql in metrics.items()]
    observation = Observation()
    materialized = materialize(rows.observe(observation, *aggregates), table)
    stats = _observed(observation) or materialized.agg(*aggregates).first().asDict()
    return MaterializedResult(
        materialized, stats.pop("_count"), stats.pop("_bytes"), stats
    )


def _observed(observation: Observation) -> dict[str, Any] | None:
    """Return the observed metrics, or ``None`` on timeout.

    Metrics arrive as a listener event, which a busy application may drop.
    """
    results = []
    thread = threading.Thread(
        target=lambda: results.append(dict(observation.get)), daemon=True
    )
    thread.start()
    thread.join(_OBSERVATION_SECONDS)
    return results[0] if results else None


def _estimated_bytes_sql(field: StructField) -> str:
    """Return a SQL expression that estimates the in-memory size of one column value, in bytes."""
    column = f"`{field.name}`"
    match field.dataType:
        case StringType() | BinaryType():
            payload = f"octet_length({column})"
        case ArrayType(elementType=NumericType()):
            payload = f"8L * size({column})"
        case ArrayType() | MapType():
            payload = (
                f"{_SLOT_BYTES}L * size({column}) + octet_length(string({column}))"
            )
        case StructType():
            payload = (
                f"{_SLOT_BYTES * len(field.dataType)}L + octet_length(string({column}))"
            )
        case _:
            return f"{_SLOT_BYTES}L"
    return f"{_SLOT_BYTES}L + coalesce({payload}, 0)"
