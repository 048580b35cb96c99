"""Convert between raw text files and the line tables that archive them."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    format_string,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
    when,
)

from tallygram.functions.arrays import long_array
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows
from tallygram.workspace import materialize

_BYTE_ORDER_MARK = "\ufeff"

# monotonically_increasing_id stores the row number within a partition in its lower 33 bits.
_ROWS_PER_TASK = 1 << 33


def archive_text_files(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into a line table, with a 1-based ``line_id`` that runs across the files in name order.

    ``received_at`` is the file's modification time. Lines are not shuffled: only the file splits are
    sorted, and each split's offset is used to number its lines.
    """
    lines = materialize(
        spark.read.text(path).selectExpr(
            "_metadata.file_path AS file_path",
            "_metadata.file_block_start AS split_start",
            "monotonically_increasing_id() AS row",
            "_metadata.file_name AS file_name",
            "_metadata.file_modification_time AS received_at",
            "value AS line",
        )
    )
    split_keys = ["file_path", "split_start"]
    splits = lines.groupBy(*split_keys).agg(
        expr("min(row) AS first_row"), expr("count(1) AS lines")
    )
    return lookup(
        lines, number_rows(splits, split_keys, "lines").rows, split_keys, weight="lines"
    ).selectExpr(
        "weight_before + row - first_row + 1 AS line_id",
        "file_name",
        "received_at",
        "line",
    )


def restore_text_files(lines: DataFrame, path: str, *, ordered: bool = False) -> str:
    """Write a line table as text files, one per task, for jobs that take text input.

    If ``ordered``, lines are sorted by original file name and line id across the output files in name order.
    This requires a shuffle only if the ranges of the input partitions overlap.
    """
    partition_cols = []
    ranks = _rank_partitions(lines) if ordered else None
    if ranks == [0]:
        lines = lines.sortWithinPartitions("file_name", "line_id")
    elif ranks:
        partition_cols = ["piece"]
        partition_rank = format_string("%09d", long_array(ranks)[spark_partition_id()])
        lines = lines.withColumn("piece", partition_rank).sortWithinPartitions(
            "piece", "file_name", "line_id"
        )
    elif ordered:
        lines = lines.orderBy("file_name", "line_id")
    # Readers strip a leading byte order mark, so prepend an extra one if the first line starts with one.
    is_first_line = monotonically_increasing_id() % _ROWS_PER_TASK == 0
    bom_prefix = when(
        is_first_line & col("line").startswith(_BYTE_ORDER_MARK), _BYTE_ORDER_MARK
    )
    lines.select(*partition_cols, concat_ws("", bom_prefix, "line")).write.partitionBy(
        *partition_cols
    ).text(path)
    return path


def _rank_partitions(lines: DataFrame) -> list[int] | None:
    """Return each partition's rank in the global line order, or ``None`` if any partition ranges overlap."""
    ranks = [0] * lines.rdd.getNumPartitions()
    if len(ranks) > 1:
        sort_key = struct(col("file_name").cast("binary"), "line_id")
        bounds = (
            lines.withColumn("task", spark_partition_id())
            .groupBy("task")
            .agg(F.min(sort_key), F.max(sort_key))
        )
        ranges = sorted(
            (min_key, max_key, partition_id)
            for partition_id, min_key, max_key in bounds.collect()
        )
        if any(previous[1] > current[0] for previous, current in pairwise(ranges)):
            return None
        for rank, (*_, partition_id) in enumerate(ranges):
            ranks[partition_id] = rank
    return ranks
