"""Tests for SimHash against a bit-by-bit reference, and the trie join against an all-pairs comparison."""

from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64_intdigest

from tallygram.llm import queries
from tallygram.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint,
    link_fingerprints,
    near_duplicate_groups,
)
from tests.builders import make_df, collect_sorted, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    reference_connected_components,
    reference_tokenize,
    random_prose,
    with_conflicting_columns,
)


def reference_fingerprint(text):
    words = reference_tokenize(re.sub("[A-Z]", lambda match: match[0].lower(), text))
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0"
        + "".join(str(int(2 * bits.count("1") > len(hashes))) for bits in zip(*hashes)),
        2,
    )


def hamming_distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


@pytest.mark.parametrize(
    "text",
    ["", " \n", "One", "É two", "a b c d", "A\x0bb\u00a0c\x1cd e", "a b c " * 20_000],
    ids=len,
)
def test_fingerprint_matches_reference(text):
    assert fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


@pytest.mark.parametrize(
    "settings",
    [
        SimHashSettings(),
        SimHashSettings(max_distance=0),
        SimHashSettings(max_distance=4),
        SimHashSettings(task_leaves=60),
    ],
    ids=str,
)
def test_trie_join_components_match_all_pairs_reference(spark, settings):
    rng = random.Random(1)
    centres = [0, -1, *(rng.getrandbits(64) - 2**63 for _ in range(3))]
    # These share a 24-bit prefix, which forces Spark to descend into their trie node.
    centres += [0x1234_5600_0000_0000 | rng.getrandbits(40) for _ in range(40)]
    fingerprints = set()
    for centre in centres * 12:
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        fingerprints |= {
            ((centre ^ flip_mask) + 2**63) % 2**64 - 2**63,
            centre if centre % 2 else 0,
        }
    edges = set(
        collect_sorted(
            link_fingerprints(
                make_df(spark, zip([*fingerprints] * 2), "fingerprint BIGINT"), settings
            )
        )
    )
    components = reference_connected_components(
        fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
    )
    assert components == reference_connected_components(
        fingerprints, lambda a, b: hamming_distance(a, b) <= settings.max_distance
    )


def test_sample_corpus_groups_match_reference(spark, data_dir):
    fingerprints = {
        row["doc_id"]: reference_fingerprint(row["text"])
        for row in read_table_rows(data_dir, "documents")
    }
    groups = reference_connected_components(
        fingerprints,
        lambda a, b: hamming_distance(fingerprints[a], fingerprints[b]) <= 3,
    )
    expected = [
        (doc_id, f"{fingerprints[doc_id]:016x}", min(groups[doc_id]))
        for doc_id in sorted(fingerprints)
    ]
    assert collect_sorted(queries.simhash_groups(spark, data_dir)) == expected


def test_groups_and_deduplicates_edge_case_rows(at_scale):
    long_text = random_prose(random.Random(2), 2000)
    short_text = random_prose(random.Random(3))
    rows = [
        (5, None),
        (4, ""),
        (7, long_text),
        (6, long_text + " more"),
        *[(8, short_text)] * 3,
        (None, short_text),
        (None, "alone"),
    ]
    docs = with_conflicting_columns(make_documents_df(at_scale, rows))
    assert collect_sorted(
        near_duplicate_groups(docs).select("doc_id", "component_id")
    ) == [
        (None, None),
        (None, 8),
        (4, 4),
        (5, 4),
        (6, 6),
        (7, 6),
        (8, 8),
        (8, 8),
        (8, 8),
    ]
    deduped_df = drop_near_duplicates(docs)
    assert deduped_df.columns == docs.columns and collect_sorted(
        deduped_df.select("doc_id")
    ) == [(None,), (4,), (6,), (8,)]


def test_keeps_min_id_per_group_when_duplicates_exceed_broadcast_threshold(mid_scale):
    texts = [random_prose(random.Random(seed)) for seed in range(60)]
    rows = [*enumerate(texts + texts[:20]), *enumerate(texts[:10])]
    deduped_df = drop_near_duplicates(
        with_conflicting_columns(make_documents_df(mid_scale, rows))
    )
    assert collect_sorted(deduped_df.select("doc_id", "text")) == list(enumerate(texts))


def test_empty_input(spark):
    assert near_duplicate_groups(make_documents_df(spark, [])).isEmpty()
