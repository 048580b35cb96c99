"""Ranks, row numbers and running totals that avoid sorting a whole table or skewed group in a single task."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number

from tallygram.workspace import materialize


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int,
    rank_col: str | None = None,
) -> DataFrame:
    """Return the first ``k`` rows of each group, with a 1-based rank in ``rank_col`` if given.

    Spark plans this pattern as a window group limit: each task keeps its own top ``k`` rows per group before
    the shuffle, so a skewed group shuffles at most ``k`` rows per task.
    """
    column = rank_col or "_rank"
    ranked = df.withColumn(
        column, row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    return ranked.where(f"{column} <= {k}").drop("_rank")


class NumberedRows(NamedTuple):
    """Globally numbered rows, with their row count and total weight."""

    rows: DataFrame
    count: int
    total_weight: int


def number_rows(
    df: DataFrame, order_by: Sequence[Column | str], weight: str | None = None
) -> NumberedRows:
    """Add a 1-based global ``position`` and, if ``weight`` is given, its exclusive running total ``weight_before``.

    The rows are range-partitioned, sorted and checkpointed, which keeps the partitions stable across task
    retries. Only one summary row per partition is collected, to compute each partition's starting offsets.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _row",
        )
    )
    summaries = (
        partitioned.groupBy("_range")
        .agg(F.count("*"), F.min("_row"), F.sum(weight or lit(0)))
        .collect()
    )
    num_partitions = max((summary[0] for summary in summaries), default=0) + 1
    counts = [0] * num_partitions
    first_row_ids = [0] * num_partitions
    weights = [0] * num_partitions
    for partition_id, count, first_row_id, partition_weight in summaries:
        counts[partition_id], first_row_ids[partition_id], weights[partition_id] = (
            count,
            first_row_id,
            partition_weight,
        )

    offsets = [
        start - first_id
        for start, first_id in zip(accumulate(counts, initial=1), first_row_ids)
    ]
    numbered = partitioned.withColumn(
        "position", _lookup_by_range(offsets) + col("_row")
    )
    if weight:
        with_base_weight = numbered.withColumn(
            "weight_before", _lookup_by_range(list(accumulate(weights, initial=0)))
        )
        numbered = with_base_weight.mapInArrow(
            partial(_add_running_weight, weight=weight), with_base_weight.schema
        )
    return NumberedRows(numbered.drop("_range", "_row"), sum(counts), sum(weights))


def _add_running_weight(
    batches: Iterator[pa.RecordBatch], weight: str
) -> Iterator[pa.RecordBatch]:
    """Add the partition's exclusive running total of ``weight`` to ``weight_before``.

    The partition is already sorted; a window function would shuffle and sort it again.
    """
    running_total = 0
    for batch in batches:
        prefix_sums = pc.subtract(
            pc.cumulative_sum(batch[weight].cast(pa.int64()), start=running_total),
            batch[weight],
        )
        yield pa.record_batch(
            [*batch.columns[:-1], pc.add(batch["weight_before"], prefix_sums)],
            schema=batch.schema,
        )
        running_total += pc.sum(batch[weight], min_count=0).as_py()


def _lookup_by_range(values: list[int]) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values)})[_range]")
