"""Test bitmap containers against Python sets, and index searches against independently computed results."""

from __future__ import annotations

import random

import numpy as np
import pytest
from tallygram.operators.bitmaps import (
    BITMAP_BYTES,
    combine,
    decode,
    encode,
    search_bitmaps,
    write_bitmap_index,
)
from tallygram.sources.tables import SCHEMAS
from tests.builders import make_df, collect_sorted

TEXTS_SCHEMA = "doc_id BIGINT, text STRING"
SEARCHES = [(0, "a", None), (1, "a b", "c"), (2, "d", "a e"), (3, "unseen", None)]


def reference_hits(documents):
    return sorted(
        (query_id, doc_id)
        for query_id, query_text, exclude_text in SEARCHES
        for doc_id, terms in documents.items()
        if terms.issuperset(query_text.split())
        and terms.isdisjoint((exclude_text or "").split())
    )


def collect_hits(index):
    return collect_sorted(
        index.search(make_df(index.spark, SEARCHES, SCHEMAS["search_queries"]))
    )


def test_array_and_bitmap_containers_match_set_operations():
    rng = random.Random(1)
    sets = [
        set(rng.sample(range(65_536), size))
        for size in (1, 900, 4095, 4096, 30_000, 60_000, 65_536)
    ]
    containers = [encode(np.array(sorted(positions))) for positions in sets]
    assert list(map(len, containers)) == [2, 1800, 8190, *[BITMAP_BYTES] * 4]
    assert [set(decode(container)) for container in containers] == sets
    for _ in range(150):
        required, excluded = (
            rng.sample(range(len(sets)), rng.randint(min_size, min_size + 2))
            for min_size in (1, 0)
        )
        expected = set.intersection(*(sets[i] for i in required)).difference(
            *(sets[i] for i in excluded)
        )
        assert list(
            combine(
                [containers[i] for i in required], [containers[i] for i in excluded]
            )
        ) == sorted(expected)


def test_search_across_multiple_chunks_with_stop_word(spark, tmp_path):
    text = "concat_ws(' ', 'the', if(id % 2 = 0, 'two', ''), if(id % 3 = 0, 'three', ''), if(id % 101 = 0, 'rare', ''))"
    texts_df = spark.range(140_000).selectExpr(
        "(id - 9) * 1000000007 AS doc_id", f"{text} AS text"
    )
    edge_cases_df = make_df(
        spark,
        [(0, "the again"), (None, "again"), (0, None)],
        "doc_id BIGINT, text STRING",
    )
    write_bitmap_index(texts_df.union(edge_cases_df), str(tmp_path / "index"))
    stop_word_df = spark.read.parquet(str(tmp_path / "index/containers")).where(
        "term = 'the'"
    )
    assert [len(row.container) for row in stop_word_df.collect()] == [BITMAP_BYTES] * 3

    searches = {
        ("two three THE two", "rare"): lambda number: number % 6 == 0 and number % 101,
        ("rare the", "two unseen"): lambda number: number % 101 == 0 and number % 2,
        ("again three", None): lambda number: number == 9,
        ("two", "two"): lambda _: False,
        ("unseen the", None): lambda _: False,
        (None, "two"): lambda _: False,
    }
    queries_df = make_df(
        spark,
        [(query_id, *search) for query_id, search in enumerate(searches)],
        SCHEMAS["search_queries"],
    )
    assert collect_sorted(
        search_bitmaps(spark, str(tmp_path / "index"), queries_df)
    ) == [
        (query_id, (number - 9) * 1000000007)
        for query_id, predicate in enumerate(searches.values())
        for number in filter(predicate, range(140_000))
    ]


def test_updates_and_compaction_match_in_memory_reference(mid_scale, tmp_path):
    rng, documents = random.Random(2), {}

    def generate_batch(n_rows):
        rows = [
            (rng.randrange(-20, 20), " ".join(rng.sample("abcde", 2)))
            for _ in range(n_rows)
        ]
        rows += [
            (rng.randrange(-20, 20), rng.choice([None, ""])) for _ in range(n_rows // 3)
        ]
        documents.update({doc_id: set() for doc_id, _ in rows})
        for doc_id, text in rows:
            documents[doc_id].update((text or "").split())
        return make_df(mid_scale, [*rows, (None, "a")], TEXTS_SCHEMA)

    initial_index = index = write_bitmap_index(
        generate_batch(40), str(tmp_path / "index")
    )
    initial_hits = reference_hits(documents)
    for label, n_rows in ("some", 20), ("none", 0), ("more", 20):
        index = index.update(label, generate_batch(n_rows))
    compacted = index.compact(str(tmp_path / "compacted"))
    assert (
        collect_hits(index)
        == collect_hits(compacted)
        == reference_hits(documents)
        != initial_hits
        == collect_hits(initial_index)
    )
    assert len(compacted.segments) == 1 and compacted.labels == {"some", "none", "more"}
    assert collect_hits(compacted.update("later", generate_batch(9))) == reference_hits(
        documents
    )
