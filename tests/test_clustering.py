"""Test clustered table reads against a full scan, and check the overlap of per-file value ranges."""

from __future__ import annotations

import random
from collections import Counter
from datetime import timedelta
from itertools import pairwise

import pytest
from pyspark.sql.functions import col

from tallygram.plans.storage import post_file_layout
from tallygram.sinks import clustering
from tests.builders import (
    make_post,
    make_posts_df,
    collect_sorted,
    read_table_rows,
    utc,
)


def assert_even_and_compact(rows):
    row_counts = Counter(row.file_id for row in rows)
    assert (
        len(row_counts) == 64
        and max(row_counts.values()) - min(row_counts.values()) <= 1
    )
    for column in ("owner_user_id", "created_at"):
        values = [(row.file_id, row[column]) for row in rows if row[column] is not None]
        values_per_file = filter(
            None,
            (
                [value for row_file_id, value in values if row_file_id == file_id]
                for file_id in row_counts
            ),
        )
        file_ranges = [
            (min(file_values), max(file_values)) for file_values in values_per_file
        ]
        assert sum(
            low <= value <= high for _, value in values for low, high in file_ranges
        ) < 0.25 * 64 * len(values)


def test_hilbert_curve_visits_every_cell_contiguously(spark):
    cells_df = spark.range(256).selectExpr("id DIV 16 AS x", "id % 16 AS y")
    ordered_cells = collect_sorted(
        cells_df.select(clustering._hilbert_index(col("x"), col("y"), 4), "x", "y")
    )
    assert all(
        b[0] - a[0] == abs(b[1] - a[1]) + abs(b[2] - a[2]) == 1
        for a, b in pairwise(ordered_cells)
    )


def test_sample_posts_are_clustered_into_balanced_files(spark, data_dir):
    layout_rows = post_file_layout(spark, data_dir).collect()
    post_ids = {row["post_id"] for row in read_table_rows(data_dir, "forum_posts")}
    assert sorted(row.post_id for row in layout_rows) == sorted(post_ids)
    assert_even_and_compact(layout_rows)


def test_range_reads_prune_files_and_match_full_scan(at_scale, tmp_path):
    rng, large_id = random.Random(1), 10**18
    owners = (
        [None] * 60
        + [large_id] * 40
        + [large_id + offset for offset in range(-100, 100)]
    )
    days = [utc(1969, 9, 1) + timedelta(day) for day in range(300)]
    posts = [
        make_post(i, rng.choice(owners), body=str(i), created=rng.choice(days))
        for i in range(2500)
    ]
    posts_df = make_posts_df(at_scale, posts + posts[:1] * 1200)
    columns = ("owner_user_id", "created_at")
    table = clustering.write_clustered(
        posts_df, str(tmp_path / "posts"), columns, "post_id"
    )
    assert_even_and_compact(table.read().collect())

    owner_range = {columns[0]: (large_id + 50, large_id + 55)}
    time_range = {columns[1]: (utc(1969, 12, 28), utc(1970, 1, 3))}
    cases = [
        ({}, 64),
        (owner_range, 20),
        (time_range, 20),
        (owner_range | time_range, 6),
        ({columns[0]: (0, 1)}, 0),
    ]
    for ranges, max_files in cases:
        actual_df = table.read(ranges)
        expected_df = posts_df.distinct()
        for column, bounds in ranges.items():
            expected_df = expected_df.where(col(column).between(*bounds))
        assert (
            collect_sorted(actual_df.drop("file_id")) == collect_sorted(expected_df)
            and len(actual_df.inputFiles()) <= max_files
        )


def test_handles_empty_table_and_rejects_string_clustering_column(
    spark, empty_dir, tmp_path
):
    assert post_file_layout(spark, empty_dir).isEmpty()
    with pytest.raises(TypeError, match="title"):
        clustering.write_clustered(
            make_posts_df(spark, []),
            str(tmp_path / "posts"),
            ("score", "title"),
            "post_id",
        )
