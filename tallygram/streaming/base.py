"""Base class and shared helpers for streaming jobs.

No job uses a watermark, because late rows must never be dropped. Results are therefore independent of
batch size and arrival order. Each sink is either Spark's built-in exactly-once file sink or a table
whose writes are labelled with the batch id, so reprocessing a batch after a restart is idempotent.
"""

from __future__ import annotations

import threading
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from tallygram.sinks.deliveries import AppendTable
from tallygram.sources.faults import QUARANTINE_SCHEMA, rejected
from tallygram.workspace import is_local

PARTITIONS_SETTING = "spark.tallygram.streamPartitions"

# State that is never evicted outgrows the heap. RocksDB keeps it on disk and checkpoints only the changelog.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}

_QUERY_START_LOCK = threading.Lock()


def get_stream_partition_count(spark: SparkSession) -> int:
    """Return the partition count for a stream, which is fixed when the stream first starts.

    Uses ``spark.tallygram.streamPartitions`` if set, otherwise the session's shuffle partitions. A cluster's current
    core count is ignored because it can change. Only in local mode is the default capped at the number of cores.
    """
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if is_local(spark):
        num_partitions = min(num_partitions, spark.sparkContext.defaultParallelism)
    return int(spark.conf.get(PARTITIONS_SETTING, None) or num_partitions)


def read_parquet_stream(
    spark: SparkSession,
    input_dir: str,
    schema: StructType | str,
    bytes_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive anywhere under ``input_dir``. Each batch contains at least one file."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", True)
    # By default, Spark ignores files more than a week older than the newest one it has seen.
    reader = reader.option("maxFileAge", "36500d")
    if bytes_per_batch:
        reader = reader.option("maxBytesPerTrigger", bytes_per_batch)
    return reader.parquet(input_dir)


class StreamJob(ABC):
    """A streaming job that stores its tables and checkpoints in ``folder`` and resumes from them on restart."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    @abstractmethod
    def writers(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        """Return the job's stream writers, ready to start and keyed by query name."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(self, stream: DataFrame, **trigger: object) -> list[StreamingQuery]:
        """Start the queries, forwarding ``trigger`` to ``DataStreamWriter.trigger``."""
        writers = self.writers(stream)
        with _override_state_settings(self.spark):
            return [
                (writer.trigger(**trigger) if trigger else writer)
                .option("checkpointLocation", f"{self.folder}/checkpoints/{name}")
                .start()
                for name, writer in writers.items()
            ]

    def catch_up(self, stream: DataFrame) -> None:
        """Process all data that has arrived since the last run, then stop."""
        queries = self.start(stream, availableNow=True)
        try:
            for query in queries:
                query.awaitTermination()
        finally:
            for query in queries:
                query.stop()

    def quarantine(self) -> DataFrame:
        """Read the quarantined malformed lines. Applies only to jobs that parse their input."""
        return self.spark.read.schema(QUARANTINE_SCHEMA).parquet(
            f"{self.folder}/quarantine"
        )

    def _set_aside(self, parsed: DataFrame) -> DataStreamWriter:
        return (
            rejected(parsed)
            .writeStream.format("parquet")
            .option("path", f"{self.folder}/quarantine")
        )


@contextmanager
def _override_state_settings(spark: SparkSession) -> Iterator[None]:
    """Temporarily override the session config while queries start; each query keeps its own copy.

    State store settings already configured on the session take precedence.
    """
    with _QUERY_START_LOCK:
        overrides = {
            key: spark.conf.get(key, value) for key, value in STATE_SETTINGS.items()
        }
        # Spark rejects chained stateful operators because a watermark could drop rows between them.
        # These jobs have no watermark, so the check is safe to disable.
        overrides["spark.sql.streaming.statefulOperator.checkCorrectness.enabled"] = (
            "false"
        )
        overrides["spark.sql.shuffle.partitions"] = str(
            get_stream_partition_count(spark)
        )
        previous_settings = {key: spark.conf.get(key, None) for key in overrides}
        _apply_settings(spark, overrides)
        try:
            yield
        finally:
            _apply_settings(spark, previous_settings)


def _apply_settings(spark: SparkSession, settings: Mapping[str, str | None]) -> None:
    for key, value in settings.items():
        if value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, value)


def deduplicate_stream(df: DataFrame, key: str | None = None) -> DataFrame:
    """Deduplicate a stream, emitting each distinct row in the batch where it first appears.

    If ``key`` is given, deduplicate on that column and keep only it in state. All duplicates of a row are shuffled to
    the task that holds its state, so each task deduplicates locally before the shuffle.
    """
    return df.mapInArrow(_deduplicate_batches, df.schema).dropDuplicates(
        [key] if key else None
    )


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from pa.table(batch).group_by(
            batch.column_names, use_threads=False
        ).aggregate([]).to_batches()


def foreach_batch_writer(
    df: DataFrame, write_batch: Callable[[str, DataFrame], None]
) -> DataStreamWriter:
    """Return a writer that calls ``write_batch`` with each batch's label and its new and updated rows.

    If ``df`` is stateful, ``write_batch`` must evaluate the batch even if it has already been written, because
    state is only updated as the rows are computed.
    """
    return df.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: write_batch(f"batch-{batch_id}", batch)
    )


def table_stream_writer(df: DataFrame, table: AppendTable) -> DataStreamWriter:
    """Return a writer that writes each batch's new and updated rows to ``table``."""

    def write_batch(label: str, batch: DataFrame) -> None:
        if not table.deliver(label, batch):
            batch.write.format("noop").mode("append").save()

    return foreach_batch_writer(df, write_batch)
