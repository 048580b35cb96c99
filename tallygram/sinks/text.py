"""Plain text output: no header, no quoting and no trimming."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr


def text_sort_key(key: str) -> Column:
    """Cast the key to a string, so that reports sort by its UTF-8 bytes (43 comes before 5)."""
    return col(key).cast("string")


def format_key_value_line() -> Column:
    """Concatenate ``key`` and ``value`` with a tab, treating nulls as empty strings."""
    return expr(r"concat(coalesce(string(key), ''), '\t', coalesce(string(value), ''))")


def write_key_values(
    df: DataFrame,
    path: str,
    order_by: Sequence[Column | str] = (),
    *,
    single_file: bool = False,
) -> None:
    """Write tab-separated ``key`` and ``value`` lines, sorted lexicographically by key by default.

    Rows are sorted across part files in file name order. Use ``single_file`` only for small reports.
    """
    order_by = order_by or [text_sort_key("key")]
    sorted_df = (
        df.repartition(1).sortWithinPartitions(*order_by)
        if single_file
        else df.orderBy(*order_by)
    )
    sorted_df.select(format_key_value_line()).write.text(path)


def read_key_values(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Read a report as the string columns ``key`` and ``value``. Keys must not contain tabs."""
    return spark.read.text(path).selectExpr(
        r"substring_index(value, '\t', 1) AS key",
        r"substring(value, instr(value, '\t') + 1) AS value",
    )


def write_keys(df: DataFrame, path: str, key: str = "key") -> None:
    """Write one column as lines, preserving input order without a shuffle."""
    df.select(text_sort_key(key)).write.text(path)
