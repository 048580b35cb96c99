"""Tests for source mixing against reference targets computed with exact fractions."""

from __future__ import annotations

import math
import struct
from collections import Counter
from fractions import Fraction
from itertools import cycle

import pytest
from xxhash import xxh64_intdigest

from tallygram.llm import queries
from tallygram.llm.mixing import MixSettings, mix_sources, plan_mix
from tests.builders import collect_sorted, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    reference_tokenize,
    with_conflicting_columns,
)


def reference_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([5, 2, 1])
        )
    )
    capped = {}
    while True:
        remaining_budget, uncapped_weight = sum(sizes.values()) - sum(
            capped.values()
        ), sum(weights.values())
        targets = {
            source: Fraction(remaining_budget * weight, uncapped_weight)
            for source, weight in weights.items()
        }
        over_cap = [
            source for source, target in targets.items() if target > 3 * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        for source in over_cap:
            capped[source] = 3 * sizes[source]
            del weights[source]


def assert_matches_mixture_targets(plan_rows, rows):
    sizes = Counter()
    for _, text, source in rows:
        sizes[source] += len(reference_tokenize(text))
    targets = reference_targets(sizes)
    assert Counter((row.doc_id, row.size) for row in plan_rows) == Counter(
        (i, len(reference_tokenize(t))) for i, t, _ in rows
    )
    for row in plan_rows:
        assert row.source_size == sizes[row.source] and row.target == pytest.approx(
            float(targets[row.source])
        )
        assert math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3
    return targets


def test_sample_corpus_matches_reference_targets(spark, data_dir):
    plan_rows = queries.source_mix(spark, data_dir).collect()
    rows = [
        (row["doc_id"], row["text"], row["source"])
        for row in read_table_rows(data_dir, "documents")
    ]
    assert_matches_mixture_targets(plan_rows, rows)
    assert all(row.taken == row.copies * row.size for row in plan_rows)


def test_sampled_sizes_approximate_targets_regardless_of_partitioning(spark, at_scale):
    counts = {"B": 300, "a": 9000, "": 1500, "\uff5e": 2000, "😀": 1000, None: 4000}
    sources = list(Counter(counts).elements())
    rows = [
        (doc_id, "w " * (1 + doc_id % 9), source)
        for doc_id, source in enumerate(sources)
    ]
    plan_df = plan_mix(make_documents_df(spark, rows))
    sampled_sizes = dict(
        plan_df.selectExpr("source", "copies * size AS taken")
        .groupBy("source")
        .sum("taken")
        .collect()
    )
    targets = assert_matches_mixture_targets(plan_df.collect(), rows)
    assert sampled_sizes == {
        source: pytest.approx(float(target), rel=0.06)
        for source, target in targets.items()
    }
    assert collect_sorted(
        plan_mix(make_documents_df(at_scale, rows[::-1]).repartition(7))
    ) == collect_sorted(plan_df)


def test_edge_case_rows_are_emitted_as_planned(at_scale):
    rows = [
        (1, None, "empty"),
        (2, "", "a"),
        (None, "x y", None),
        *[(3, "x y z", "b")] * 2,
        (4, "w " * 300_000, "c"),
    ]
    docs = with_conflicting_columns(make_documents_df(at_scale, rows))
    plan_rows = plan_mix(docs).collect()
    mixed_df = mix_sources(docs)
    assert_matches_mixture_targets(plan_rows, rows)
    assert mixed_df.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == Counter(
        r.doc_id for r in plan_rows for _ in range(r.copies)
    )


def test_weights_keyed_by_source(spark):
    docs = make_documents_df(
        spark, [(1, "w w", "a"), (2, "w w", None), (3, "w w", "unnamed")]
    )
    assert collect_sorted(
        plan_mix(docs, MixSettings({"a": 2, None: 1})).select("doc_id", "copies")
    ) == [(1, 2), (2, 1), (3, 0)]


def test_empty_input(spark):
    assert (
        plan_mix(make_documents_df(spark, [])).isEmpty()
        and mix_sources(make_documents_df(spark, [])).isEmpty()
    )


def test_copy_counts_match_reference_sampling(spark):
    def chained_hash(*parts):
        return xxh64_intdigest(parts[-1], chained_hash(*parts[:-1])) if parts else 42

    rows = [
        (doc_id, "word " * (1 + doc_id % 7), "abcd"[doc_id % 4])
        for doc_id in range(400)
    ]
    sizes = Counter(
        source for _, text, source in rows for _ in reference_tokenize(text)
    )
    rates = {
        source: target / sizes[source]
        for source, target in reference_targets(sizes).items()
    }
    expected = []
    for doc_id, text, source in rows:
        key = struct.pack("<q", doc_id), struct.pack(
            "<Q", chained_hash(text.encode(), bytes(4))
        )
        draw = chained_hash(struct.pack("<i", MixSettings().seed), *key) / 2**64
        expected.append(
            (doc_id, math.floor(rates[source]) + (draw < rates[source] % 1))
        )
    assert (
        collect_sorted(
            plan_mix(make_documents_df(spark, rows)).select("doc_id", "copies")
        )
        == expected
    )
