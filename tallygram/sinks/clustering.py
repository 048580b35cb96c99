"""Cluster tables by two columns into evenly sized files, so that range queries on either column read few files.

Each column is mapped to its rank to remove skew. Rows are ordered along a Hilbert curve over the grid of ranks and
split into equal ranges. Unlike Z-order, the Hilbert curve is continuous, so every range covers a compact region.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    bitwise_not,
    coalesce,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    struct,
    unix_date,
    unix_micros,
    when,
    xxhash64,
)
from pyspark.sql.types import DateType, IntegralType, StructField, TimestampType

from tallygram import files
from tallygram.functions.arrays import count_below, long_array
from tallygram.operators.ordering import number_rows
from tallygram.sinks.publish import publishing
from tallygram.workspace import materialize_with_stats

DEFAULT_FILE_BYTES = 256 << 20

# Data skipping is ineffective with fewer files, so even small tables get this many unless they would be nearly empty.
MIN_FILES = 64
MIN_ROWS_PER_FILE = 20

# Each axis of the grid has at least 2 ** _EXTRA_BITS cells per file along that axis.
_EXTRA_BITS = 3
_MIN_LONG = -(2**63)


class ClusteredTable:
    """Reader for a table written by ``write_clustered``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark, self.path = spark, path
        self._schema = files.read_text(spark, f"{path}/_SCHEMA")

    def extents(self) -> DataFrame:
        """Return statistics per ``file_id``: the ``rows`` count and both columns' non-null ``min_`` and ``max_``."""
        return self.spark.read.parquet(f"{self.path}/extents")

    def read(
        self, ranges: Mapping[str, tuple[object, object]] | None = None
    ) -> DataFrame:
        """Read rows with their ``file_id``, optionally filtered by inclusive ranges on one or both clustering columns.

        Files whose min/max statistics do not overlap a range are neither listed nor opened.
        """
        data_path = f"{self.path}/rows"
        reader = self.spark.read.schema(self._schema).option("basePath", data_path)
        if not ranges:
            return reader.parquet(data_path)
        matching_files, predicate = self.extents(), lit(True)
        for column, (low, high) in ranges.items():
            matching_files = matching_files.where(
                (col(f"min_{column}") <= high) & (col(f"max_{column}") >= low)
            )
            predicate &= col(column).between(low, high)
        paths = [
            f"{data_path}/file_id={file_id}"
            for (file_id,) in matching_files.select("file_id").collect()
        ]
        return reader.parquet(*paths).where(predicate)


def cluster_table(
    spark: SparkSession,
    source: str,
    path: str,
    columns: tuple[str, str],
    key: str,
    file_bytes: int = DEFAULT_FILE_BYTES,
) -> ClusteredTable:
    """Rewrite the Parquet table ``source`` with ``write_clustered``, into files of up to about ``file_bytes``."""
    n_files = math.ceil(files.size_in_bytes(spark, source) / file_bytes)
    return write_clustered(spark.read.parquet(source), path, columns, key, n_files)


def write_clustered(
    df: DataFrame, path: str, columns: tuple[str, str], key: str, n_files: int = 1
) -> ClusteredTable:
    """Publish ``df`` as at least ``n_files`` files, clustered by two integer, date or timestamp columns.

    Rows that share a ``key`` must be identical, and are deduplicated. Nulls sort first. Rows with a frequent value
    are spread across all the ranks that value spans, which keeps file sizes balanced.
    """
    spark = df.sparkSession
    x, y = (_to_ordinal(df.schema[column]) for column in columns)
    points = df.select(
        col(key).alias("key"), x.alias("x"), y.alias("y"), struct("*").alias("row")
    )
    distinct = materialize_with_stats(
        points.groupBy("key", "x", "y").count(), copies="coalesce(max(count), 0)"
    )
    n_files = max(1, n_files, min(MIN_FILES, distinct.count // MIN_ROWS_PER_FILE))

    bits = math.isqrt(n_files).bit_length() + _EXTRA_BITS
    buckets = (
        _bucket_index(
            axis, _compute_quantile_bounds(distinct.rows, col(axis), 1 << bits)
        )
        for axis in "xy"
    )
    # Break ties within a cell by a hash of the key, so that a file boundary can fall inside a cell.
    sort_key = shiftleft(
        _hilbert_index(*buckets, bits), 62 - 2 * bits
    ) + shiftrightunsigned(xxhash64("key"), 2 + 2 * bits)
    file_bounds = _compute_quantile_bounds(distinct.rows, sort_key, n_files)

    if distinct.totals["copies"] * n_files > distinct.count:
        # This many duplicates would skew one task. Otherwise, deduplicating after the repartition saves this shuffle.
        points = points.dropDuplicates(["key"])
    partitioned = (
        points.withColumn("place", sort_key)
        .select(
            count_below(long_array(file_bounds), col("place"), n_files).alias(
                "file_id"
            ),
            "key",
            "row",
        )
        .repartition("file_id")
        .dropDuplicates(["file_id", "key"])
        .select("row.*", "file_id")
    )
    with publishing(spark, path) as staged:
        partitioned.sortWithinPartitions("file_id", *columns).write.partitionBy(
            "file_id"
        ).parquet(f"{staged.draft}/rows")
        files.write_text(
            spark, f"{staged.draft}/_SCHEMA", partitioned.schema.toNullable().toDDL()
        )
        min_max_exprs = [
            expr(f"{agg}(`{column}`) AS `{agg}_{column}`")
            for column in columns
            for agg in ("min", "max")
        ]
        written = ClusteredTable(spark, staged.draft).read()
        written.groupBy("file_id").agg(
            count("*").alias("rows"), *min_max_exprs
        ).write.parquet(f"{staged.draft}/extents")
    return ClusteredTable(spark, path)


def _to_ordinal(field: StructField) -> Column:
    match field.dataType:
        case TimestampType():
            ordinal = unix_micros(field.name)
        case DateType():
            ordinal = unix_date(field.name)
        case IntegralType():
            ordinal = col(field.name)
        case _:
            raise TypeError(f"cannot cluster by {field.simpleString()}")
    return coalesce(ordinal.cast("long"), lit(_MIN_LONG))


def _compute_quantile_bounds(df: DataFrame, value: Column, parts: int) -> list[int]:
    """Return the upper bounds of ``parts`` equal-frequency buckets, except the last. Only the bounds are collected."""
    histogram = materialize_with_stats(df.groupBy(value.alias("value")).count())
    ranked = number_rows(histogram.rows, ["value"], "count")
    start_bucket, end_bucket = (
        f"(weight_before + {offset}) * {parts} DIV {ranked.total_weight}"
        for offset in (0, "count")
    )
    boundaries = ranked.rows.selectExpr(
        "value", f"{end_bucket} - {start_bucket} AS parts"
    ).where("parts > 0")
    return sorted(
        bound for bound, n_buckets in boundaries.collect() for _ in range(n_buckets)
    )[:-1]


def _bucket_index(axis: str, bounds: list[int]) -> Column:
    first_bucket = count_below(long_array(bounds), col(axis), len(bounds))
    n_above = count_below(
        long_array([~bound for bound in reversed(bounds)]),
        bitwise_not(axis),
        len(bounds),
    )
    return first_bucket + pmod(
        xxhash64(lit(axis), "key"), len(bounds) - n_above - first_bucket + 1
    )


def _hilbert_index(x: Column, y: Column, bits: int) -> Column:
    """Compute a cell's Hilbert index by accumulating its quadrant and rotating the coordinates at each bit."""

    def accumulate_quadrant(acc: Column, bit_mask: Column) -> Column:
        is_right = acc["x"].bitwiseAND(bit_mask) > 0
        is_upper = acc["y"].bitwiseAND(bit_mask) > 0
        rotated = (
            when(is_upper, acc[axis])
            .when(is_right, bitwise_not(acc[other]))
            .otherwise(acc[other])
            .alias(axis)
            for axis, other in ("xy", "yx")
        )
        quadrant = when(is_right, 3 - is_upper.cast("int")).otherwise(
            is_upper.cast("int")
        )
        return struct(*rotated, (acc["distance"] * 4 + quadrant).alias("distance"))

    initial = struct(x, y, lit(0)).cast(
        "struct<x: bigint, y: bigint, distance: bigint>"
    )
    return aggregate(
        long_array([1 << bit for bit in reversed(range(bits))]),
        initial,
        accumulate_quadrant,
    )["distance"]
