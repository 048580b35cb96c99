"""Schemas and readers for the Parquet tables used by the built-in queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygram import files

# A line table stores raw text files as received, one row per line.
LINE_SCHEMA = "line_id BIGINT, file_name STRING, received_at TIMESTAMP, line STRING"

SCHEMAS = {
    "title_lines": LINE_SCHEMA,
    "numbered_titles": LINE_SCHEMA,
    "abstract_lines": LINE_SCHEMA,
    "name_lines": LINE_SCHEMA,
    "post_dump": LINE_SCHEMA,
    "user_dump": LINE_SCHEMA,
    "forum_posts": (
        "post_id BIGINT, owner_user_id BIGINT, score BIGINT, view_count BIGINT, title STRING, body STRING, "
        "created_at TIMESTAMP, active_at TIMESTAMP, loaded_at TIMESTAMP"
    ),
    "forum_users": "user_id BIGINT, display_name STRING, up_votes BIGINT",
    "name_judgements": "pair_id BIGINT, name_a STRING, name_b STRING, same_person BOOLEAN",
    "search_queries": "query_id BIGINT, query_text STRING, exclude_text STRING",
    "name_probes": "probe_id BIGINT, probe_name STRING",
    "documents": "doc_id BIGINT, text STRING, lang STRING",
}

_UNIQUE_ID_COLUMNS = ("line_id", "pair_id", "doc_id", "page_id")

# Below the minimum, a table is not worth repartitioning. Above the per-core maximum, its scan is parallel enough.
_REPARTITION_MIN_BYTES = 1 << 20
_REPARTITION_MAX_BYTES_PER_CORE = 16 << 20


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` using the schema registered for ``name``."""
    return read_parquet(
        spark, f"{data_dir}/{name}.parquet", SCHEMAS[name], spread=spread
    )


def read_parquet(
    spark: SparkSession, path: str, schema: str, *, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or folder.

    Each row group is read by a single task, so a table with few row groups leaves most cores idle. Jobs that do
    expensive, order-independent work per row can set ``spread`` to repartition such a table across all cores.
    Tables with enough files or bytes to use every core are never repartitioned.
    """
    df = spark.read.schema(schema).parquet(path)
    cores = spark.sparkContext.defaultParallelism
    is_small = (
        spread
        and _REPARTITION_MIN_BYTES
        <= files.size_in_bytes(spark, path)
        < cores * _REPARTITION_MAX_BYTES_PER_CORE
    )
    if is_small and len(df.inputFiles()) < cores:
        # Hash partitioning on a unique id is as even as round-robin partitioning, which requires a sort first.
        return df.repartition(
            cores, *(column for column in df.columns if column in _UNIQUE_ID_COLUMNS)
        )
    return df
