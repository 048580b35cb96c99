"""A global sort for large numbers of narrow rows that shuffles compressed runs instead of individual rows.

Each task sorts a slice of its rows and sends one Parquet-encoded run to each range partition. Sorted keys compress
well with delta encoding, so a row takes a fraction of the space it would in a regular shuffle.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tallygram.operators.joins import estimate_task_count

_SAMPLES_PER_RANGE = 100
_SLICE_BYTES = 64 << 20


def map_sorted_ranges(
    df: DataFrame,
    order_by: Sequence[str],
    row_count: int,
    rows_per_task: int,
    function: Callable[[pa.Table, int], pa.Table],
    schema: str,
) -> DataFrame:
    """Sort ``df`` (about ``row_count`` rows) into ordered range partitions and apply ``function`` to each.

    ``function`` receives a sorted range and the number of rows in all preceding ranges. If that is nonzero, the last
    preceding row is prepended, so every adjacent pair of rows is seen once. Columns must be integers or strings.
    ``order_by`` should identify rows uniquely, so that a hot key can be split across ranges. Range boundaries are
    chosen by sampling, which does not affect the result.
    """
    num_ranges = estimate_task_count(df.sparkSession, row_count, rows_per_task)
    keys = [(column, "ascending") for column in order_by]
    sample = (
        df.sample(min(1.0, _SAMPLES_PER_RANGE * num_ranges / max(row_count, 1)), seed=0)
        .toArrow()
        .sort_by(keys)
    )
    num_ranges = max(1, min(num_ranges, len(sample)))
    bounds = sample.take(np.arange(1, num_ranges) * len(sample) // num_ranges)
    return (
        df.mapInArrow(
            partial(_partition_by_range, bounds=bounds, keys=keys, size=rows_per_task),
            "part INT, before BIGINT, run BINARY",
        )
        .repartitionById(num_ranges, "part")
        .mapInArrow(partial(_merge_and_map_runs, keys=keys, function=function), schema)
    )


def _slice_batches(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    buffer, num_rows, num_bytes = [], 0, 0
    for batch in batches:
        buffer.append(batch)
        num_rows = num_rows + len(batch)
        num_bytes = num_bytes + batch.nbytes
        if num_rows >= size or num_bytes >= _SLICE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, num_rows, num_bytes = [], 0, 0
    if num_rows:
        yield pa.Table.from_batches(buffer)


def _partition_by_range(
    batches: Iterator[pa.RecordBatch], bounds: pa.Table, keys: list, size: int
) -> Iterator[pa.RecordBatch]:
    """Sort each slice and split it into one serialized ``run`` per range.

    ``before`` is the number of preceding rows in the slice. The last of those, if any, is prepended to the run.
    """
    for table in _slice_batches(batches, size):
        table = pa.concat_tables([bounds.cast(table.schema), table]).combine_chunks()
        sort_indices = pc.sort_indices(table, keys).to_numpy()
        split_points = np.flatnonzero(sort_indices < len(bounds)) - np.arange(
            len(bounds)
        )
        sort_indices = sort_indices[sort_indices >= len(bounds)]
        spans = list(pairwise([0, *split_points.tolist(), len(sort_indices)]))
        runs = [
            _serialize_run(table.take(sort_indices[max(0, start - 1) : end]))
            for start, end in spans
        ]
        partition_ids = np.arange(len(spans), dtype=np.int32)
        yield pa.record_batch(
            {
                "part": partition_ids,
                "before": [start for start, _ in spans],
                "run": runs,
            }
        )


def _serialize_run(run: pa.Table) -> bytes:
    encodings = {
        field.name: (
            "BYTE_STREAM_SPLIT"
            if pa.types.is_integer(field.type)
            else "DELTA_BYTE_ARRAY"
        )
        for field in run.schema
    }
    sink = pa.BufferOutputStream()
    disabled_options = ["use_dictionary", "write_statistics", "store_schema"]
    pq.write_table(
        run,
        sink,
        compression="zstd",
        column_encoding=encodings,
        **dict.fromkeys(disabled_options, False),
    )
    return sink.getvalue().to_pybytes()


def _merge_and_map_runs(
    batches: Iterator[pa.RecordBatch],
    keys: list,
    function: Callable[[pa.Table, int], pa.Table],
) -> Iterator[pa.RecordBatch]:
    runs, preceding_counts = [], []
    for batch in batches:
        runs += [
            pq.ParquetFile(pa.BufferReader(run.as_buffer())).read(use_threads=False)
            for run in batch["run"]
        ]
        preceding_counts += batch["before"].to_pylist()
    num_prepended = np.count_nonzero(preceding_counts)
    if sum(map(len, runs)) > num_prepended:
        table = pa.concat_tables(runs).combine_chunks()
        runs.clear()
        # The rows prepended to the runs sort first. Keep only the last one, which immediately precedes this range.
        table = table.sort_by(keys).slice(max(0, num_prepended - 1))
        yield from function(table, sum(preceding_counts)).to_batches(1 << 16)
