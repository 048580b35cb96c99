"""Backfill a streaming job from an archived table."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame

from tallygram import files
from tallygram.sinks.publish import publishing
from tallygram.streaming.base import StreamJob, read_parquet_stream

BATCH_BYTES_SETTING = "spark.tallygram.batchBytes"
DEFAULT_BATCH_BYTES_PER_CORE = 128 << 20

# Cap each batch at this fraction of the archive, however small, so that an interruption never loses all progress.
_MAX_BATCH_FRACTION = 0.4
_NUM_SPLIT_FILES = 12


def replay(job: StreamJob, archive_path: str, schema: str) -> DataFrame:
    """Replay a Parquet table through a job in batches of bounded size and return the job's result.

    A folder is streamed in place. Batches consist of whole files, so a single-file table is first split, once, into
    smaller files in the job's folder. Calling this again resumes after the last completed batch. Batches are limited
    to ``spark.tallygram.batchBytes`` (128 MiB per core by default), unless a single file is larger.
    """
    spark = job.spark
    default_bytes = DEFAULT_BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    max_batch_bytes = int(spark.conf.get(BATCH_BYTES_SETTING, str(default_bytes)))
    df = spark.read.schema(schema).parquet(archive_path)
    input_dir = archive_path
    if not files.is_directory(spark, archive_path):
        input_dir = f"{job.folder}/inbox"
        if not files.exists(spark, input_dir):
            num_files = max(
                _NUM_SPLIT_FILES,
                math.ceil(files.size_in_bytes(spark, archive_path) / max_batch_bytes),
            )
            with publishing(spark, input_dir) as folder:
                df.write.option(
                    "maxRecordsPerFile", math.ceil(df.count() / num_files)
                ).parquet(folder.draft)
    max_batch_bytes = min(
        max_batch_bytes,
        math.ceil(_MAX_BATCH_FRACTION * files.size_in_bytes(spark, input_dir)),
    )
    job.catch_up(
        read_parquet_stream(spark, input_dir, schema, bytes_per_batch=max_batch_bytes)
    )
    return job.result()
