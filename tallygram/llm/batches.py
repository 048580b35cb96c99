"""Utilities for applying Python functions to Arrow batches in chunks of bounded size."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 4 << 20


def slice_text_batches(
    batches: Iterable[pa.RecordBatch],
    text_columns: Sequence[str],
    target_bytes: int = SLICE_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices with about ``target_bytes`` of data in ``text_columns``."""
    for batch in batches:
        if batch.num_rows:
            row_sizes = sum(
                pc.binary_length(batch[name]).fill_null(0).to_numpy().astype(np.int64)
                for name in text_columns
            )
            split_points = (
                np.flatnonzero(np.diff(np.cumsum(row_sizes) // target_bytes)) + 1
            )
            for start, end in pairwise([0, *split_points, batch.num_rows]):
                yield batch.slice(start, end - start)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int, target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until they reach ``target_bytes`` or ``target_rows``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if (
            sum(part.nbytes for part in buffer) >= target_bytes
            or sum(map(len, buffer)) >= target_rows
        ):
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def map_texts(
    df: DataFrame,
    function: Callable[..., tuple],
    text_columns: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Apply ``function`` to each row's ``text_columns`` and replace them with the result fields in ``result_ddl``."""
    passthrough_fields = [
        field for field in df.schema if field.name not in text_columns
    ]
    schema = StructType([*passthrough_fields, *StructType.fromDDL(result_ddl)])
    result_types = to_arrow_schema(schema).types[len(passthrough_fields) :]

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, text_columns):
            results = zip(
                *map(function, *(batch[name].to_pylist() for name in text_columns))
            )
            result_arrays = [
                pa.array(values, dtype) for values, dtype in zip(results, result_types)
            ]
            yield pa.record_batch(
                [*(batch[field.name] for field in passthrough_fields), *result_arrays],
                names=schema.names,
            )

    return df.mapInArrow(map_batches, schema)


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rechunk batches sorted by numeric ``keys`` so that no group spans batches. Group sizes must be bounded.

    Yields each batch with its group boundary offsets. For many small groups this is far cheaper than a call per group.
    """
    pending = []
    for batch in batches:
        combined = pa.concat_batches([*pending, batch])
        key_columns = [combined[key].to_numpy() for key in keys]
        group_starts = np.flatnonzero(
            np.r_[
                True,
                np.any([column[1:] != column[:-1] for column in key_columns], axis=0),
            ]
        )
        if len(group_starts) > 1:
            yield combined.slice(0, group_starts[-1]), group_starts
        pending = [combined.slice(group_starts[-1])]
    for combined in pending:
        yield combined, np.array([0, combined.num_rows])
