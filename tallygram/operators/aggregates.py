"""Filters and exact grouped statistics shared across jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct

from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows

IdRange = tuple[int, int]


def require_fields(
    df: DataFrame, not_null: Sequence[str] = (), not_empty: Sequence[str] = ()
) -> DataFrame:
    """Keep rows where all ``not_null`` columns are non-null and all ``not_empty`` columns are non-empty strings."""
    conditions = [f"{column} IS NOT NULL" for column in not_null] + [
        f"{column} <> ''" for column in not_empty
    ]
    return df.where(" AND ".join(conditions)) if conditions else df


def in_id_range(df: DataFrame, column: str, id_range: IdRange | None) -> DataFrame:
    """Keep rows whose id is in the inclusive range, or all rows with a non-null id if no range is given."""
    return df.where(
        col(column).between(*id_range) if id_range else col(column).isNotNull()
    )


def distribution_by_key(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    *,
    weight: str | None = None,
    continuous: bool = False,
) -> DataFrame:
    """Compute ``records``, ``present`` (non-null count), ``mean``, ``median``, ``min`` and ``max`` per key.

    The median is exact and averages the two middle values for an even count. Rows are counted per distinct
    value before the shuffle (``weight`` names the count column of pre-aggregated input), and the median is
    derived from the running count. A hot key therefore costs one row per distinct value, which is cheap for
    low-cardinality measures such as lengths, scores and counts. A ``continuous`` measure gains nothing from
    this, so its running count is distributed across all tasks.
    """
    keys = list(keys)
    histogram = (
        df.groupBy(*keys, col(value_column).alias("_value"))
        .agg(F.sum(weight or lit(1)).alias("_records"))
        .selectExpr("*", "if(_value IS NULL, 0, _records) AS _present")
    )
    cumulative = (
        _distributed_running_count(histogram, keys)
        if continuous
        else _running_count(histogram, keys)
    )
    lower_median = "min(_value) FILTER (WHERE 2 * _reached >= _total)"
    upper_median = "min(_value) FILTER (WHERE 2 * _reached > _total)"
    return cumulative.groupBy(*keys).agg(
        expr("sum(_records) AS records"),
        expr("sum(_present) AS present"),
        expr("try_divide(sum(double(_value) * _present), sum(_present)) AS mean"),
        expr(f"(double({lower_median}) + double({upper_median})) / 2 AS median"),
        expr("min(_value) AS min"),
        expr("max(_value) AS max"),
    )


def _running_count(histogram: DataFrame, keys: list[str]) -> DataFrame:
    running_window = Window.partitionBy(*keys).orderBy("_value")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_reached": F.sum("_present").over(running_window),
            "_total": F.sum("_present").over(full_window),
        }
    )


def _distributed_running_count(histogram: DataFrame, keys: list[str]) -> DataFrame:
    # Wrap the keys in a struct to make the join null-safe.
    numbered = number_rows(histogram, [*keys, "_value"], "_present").rows.withColumn(
        "_key", struct(*keys)
    )
    key_stats = numbered.groupBy("_key").agg(
        expr("min(weight_before) AS _start"),
        expr("sum(_present) AS _total"),
        expr("count(1) AS _values"),
    )
    joined = lookup(numbered, key_stats, "_key", weight="_values")
    return joined.selectExpr("*", "weight_before + _present - _start AS _reached")
