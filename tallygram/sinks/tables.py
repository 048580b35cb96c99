"""Write-once Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallygram.workspace import materialize


def write_table(rows: DataFrame, path: str, order_by: Sequence[str] = ()) -> DataFrame:
    """Write a new table and return a DataFrame that reads it back.

    With ``order_by``, rows are sorted by those columns across files in file name order. Each file then covers a
    narrow key range, so a reader that filters on the first sort column can skip other files using their statistics.
    """
    return materialize(rows.orderBy(*order_by) if order_by else rows, path)
