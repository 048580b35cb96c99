"""Test n-gram pruning with the partitioned count-min sketch against unpruned counts."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tallygram.operators.count_min import CountMinSettings
from tallygram.operators.ngrams import count_ngrams, sketched_ngrams
from tallygram.sources.tables import read_table
from tests.builders import (
    make_lines_df,
    physical_plan,
    reference_ngrams,
    collect_sorted,
)


def measure_shuffle_bytes(df):
    """Execute the DataFrame and return the number of shuffle bytes written."""
    sc = df.sparkSession.sparkContext._jsc.sc()

    def get_total_shuffle_bytes():
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    bytes_before = get_total_shuffle_bytes()
    df.write.format("noop").mode("append").save()
    return get_total_shuffle_bytes() - bytes_before


@pytest.mark.parametrize(
    "sketch, min_count",
    [
        (CountMinSettings(part_width=64, block_bytes=2000), 5),
        (CountMinSettings(slack=0), 300),
        (CountMinSettings(), 1),
    ],
    ids=["many parts", "all collide", "no threshold"],
)
def test_counts_are_exact_regardless_of_sketch_settings(at_scale, sketch, min_count):
    rng, words = random.Random(1), ["é", "a\0b", "a\0c", "#", *map(str, range(200))]
    weights = [1 / rank for rank in range(1, len(words) + 1)]
    lines = [
        " ".join(rng.choices(words, weights, k=rng.randrange(30))) for _ in range(400)
    ]
    lines += ["", "?", "r1 c2 " * 700, *["one line again"] * 300]
    counts = Counter(
        ngram
        for line in lines
        for n in (2, 3, 5)
        for ngram in reference_ngrams(line, n)
    )
    actual_df = sketched_ngrams(
        make_lines_df(at_scale, lines),
        sizes=[2, 3, 5],
        min_count=min_count,
        sketch=sketch,
    )
    assert "Broadcast" not in physical_plan(actual_df)
    assert collect_sorted(actual_df) == sorted(
        item for item in counts.items() if item[1] >= min_count
    )


def test_pruning_reduces_shuffle_bytes_by_more_than_half(at_scale, data_dir):
    lines_df = read_table(at_scale, data_dir, "abstract_lines")
    pruned_bytes = measure_shuffle_bytes(sketched_ngrams(lines_df, min_count=10))
    unpruned_bytes = measure_shuffle_bytes(count_ngrams(lines_df))
    assert 0 < pruned_bytes < unpruned_bytes / 2
