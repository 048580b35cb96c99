"""Tests comparing the packed sort, which uses compressed runs, with Python's built-in sort."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id

from tallygram.operators.packed_sort import map_sorted_ranges


def test_adjacent_rows_are_paired_once_and_hot_key_is_split_across_partitions(spark):
    def pair_adjacent_rows(table, offset):
        return pa.table(
            {
                "rank": np.arange(len(table) - 1) + max(offset, 1),
                "a": table["id"][:-1],
                "b": table["id"][1:],
            }
        )

    df = spark.range(3000, numPartitions=3).selectExpr(
        "if(id % 2 = 0, '5', string(id)) AS key", "id"
    )
    pairs_df = map_sorted_ranges(
        df, df.columns, 3000, 300, pair_adjacent_rows, "rank BIGINT, a BIGINT, b BIGINT"
    )
    actual = pairs_df.withColumn("part", spark_partition_id()).collect()
    sorted_ids = sorted(range(3000), key=lambda n: (str(n) if n % 2 else "5", n))
    assert [row[:3] for row in actual] == [
        (rank, *pair) for rank, pair in enumerate(pairwise(sorted_ids), 1)
    ]
    assert np.bincount([row.part for row in actual]).max() < 600
