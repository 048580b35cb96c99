"""Tests for Merkle tree fingerprints, using texts with known edits."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygram.llm import merkle
from tallygram.llm.merkle import compare_trees, build_merkle_tree
from tests.builders import make_df, collect_sorted, read_table_rows
from tests.llm.corpus import make_documents_df, random_prose, with_conflicting_columns

TEXTS = st.text("ab.!\n 😀", max_size=30)
PARAGRAPHS = random_prose(random.Random(1), 200).splitlines(keepends=True)
TEXT = "".join(PARAGRAPHS)


def sorted_chars_outside_spans(text, spans):
    covered = {pos for start, length in spans for pos in range(start, start + length)}
    return sorted(char for pos, char in enumerate(text) if pos not in covered)


def split_into_chunks(items, is_boundary):
    """Split items into consecutive chunks, ending each where ``is_boundary(chunk, next_item)`` is true."""
    chunks, start = [], 0
    for end in range(1, len(items) + 1):
        if end == len(items) or is_boundary(items[start:end], items[end]):
            chunks.append(items[start:end])
            start = end
    return chunks


def reference_root_and_chunks(text):
    """Return the expected root hash and chunk counts, scanning the text one character at a time."""

    def hash_node(level, content):
        return hashlib.blake2s(bytes([level]) + b"".join(content)).digest()[:16]

    paragraphs, chunk_counts = [], Counter()
    for line in split_into_chunks(text, lambda run, _: run[-1] == "\n"):
        sentence_hashes = []
        for sentence in split_into_chunks(
            line,
            lambda run, next_char: next_char == "\n"
            or (run[-1] in ".!?。" and next_char not in ".!?。"),
        ):
            chunks = split_into_chunks(
                sentence,
                lambda run, _: len(run) == 64
                or (len(run) > 11 and ord(run[-1]) % 8 == 1),
            )
            sentence_hashes.append(
                hash_node(1, [hash_node(0, [chunk.encode()]) for chunk in chunks])
            )
            chunk_counts.update(chunks)
        paragraphs.append((hash_node(2, sentence_hashes), line))
    sections = split_into_chunks(
        paragraphs, lambda run, _: run[-1][1].isspace() or run[-1][0][0] % 8 == 0
    )
    return (
        hash_node(
            4, [hash_node(3, [digest for digest, _ in section]) for section in sections]
        ).hex(),
        chunk_counts,
    )


def test_sample_roots_and_similarity_match_reference(spark, data_dir):
    texts = [row["text"] for row in read_table_rows(data_dir, "documents")][:150]
    rows = [
        (n, text, text[: len(text) // 2] + other)
        for n, (text, other) in enumerate(zip(texts, texts[1:]))
    ]
    expected = []
    for doc_id, text, other in rows:
        (root, chunks), (other_root, other_chunks) = reference_root_and_chunks(
            text
        ), reference_root_and_chunks(other)
        shared_chars = sum(map(len, (chunks & other_chunks).elements()))
        expected.append(
            (
                doc_id,
                root,
                other_root,
                pytest.approx(2 * shared_chars / (len(text) + len(other))),
            )
        )
    result_df = merkle.compare_versions(
        make_df(spark, rows, "doc_id BIGINT, text STRING, other STRING"), ["other"]
    )
    assert (
        collect_sorted(
            result_df.select(
                "doc_id", "fingerprint", "other.fingerprint", "other.likeness"
            )
        )
        == expected
    )


def test_unpunctuated_text_gets_partial_similarity():
    text, other = (
        random_prose(random.Random(seed), 1, 200).replace(".", "") for seed in (3, 4)
    )
    half = len(text) // 2
    tree = build_merkle_tree(text)
    assert compare_trees(
        tree, build_merkle_tree(text[:half] + other[:half])
    ).likeness == pytest.approx(0.5, abs=0.02)
    assert (
        compare_trees(
            tree, build_merkle_tree(f"{text[:100]}inserted{text[100:]}")
        ).likeness
        > 0.98
    )


@given(TEXTS, TEXTS)
@settings(max_examples=500, deadline=None)
def test_roots_match_only_for_equal_texts_and_spans_cover_all_differences(a, b):
    tree = build_merkle_tree(a)
    other_tree = build_merkle_tree(b)
    diff = compare_trees(tree, other_tree)
    assert (tree[0] == other_tree[0]) == (a == b) and tree[1] == len(a)
    assert sorted_chars_outside_spans(a, diff.removed) == sorted_chars_outside_spans(
        b, diff.added
    )
    assert (
        0
        <= diff.likeness
        == compare_trees(other_tree, tree).likeness
        <= compare_trees(tree, tree).likeness
        == 1
    )
    assert (
        compare_trees(
            merkle.load(merkle.store(tree)), merkle.load(merkle.store(other_tree))
        )
        == diff
    )


def test_inserted_paragraph_is_located_and_other_sections_are_unchanged():
    prefix = "".join(PARAGRAPHS[:90])
    inserted = "Something new"
    tree = build_merkle_tree(TEXT)
    edited_tree = build_merkle_tree(f"{prefix}{inserted}\n{TEXT[len(prefix):]}")
    diff = compare_trees(tree, edited_tree)
    assert diff.removed == [] and diff.added == [(len(prefix), len(inserted) + 1)]
    assert (
        len(tree[2]) > 10
        and len(
            {section[0] for section in tree[2]}
            - {section[0] for section in edited_tree[2]}
        )
        <= 1
    )


def test_edit_within_paragraph_is_localized_to_its_sentence():
    diff = compare_trees(
        build_merkle_tree("One. Two. Three."), build_merkle_tree("One. Too. Three.")
    )
    assert diff.removed == diff.added == [(4, 5)] and diff.likeness == pytest.approx(
        11 / 16
    )


def test_similarity_tracks_unchanged_fraction():
    other = random_prose(random.Random(2), 200)
    for fraction in (0, 0.25, 0.5, 1):
        prefix_length = int(fraction * len(TEXT))
        edited = TEXT[:prefix_length] + other[: len(TEXT) - prefix_length]
        assert compare_trees(
            build_merkle_tree(TEXT), build_merkle_tree(edited)
        ).likeness == pytest.approx(fraction, abs=0.02)


def test_stored_tree_comparison_matches_text_comparison_for_edge_case_rows(spark):
    rows = [
        (None, "a", "b"),
        (1, None, ""),
        *[(2, "One. Two.", "One.")] * 2,
        (3, TEXT * 30, TEXT),
    ]
    pairs_df = with_conflicting_columns(
        make_df(spark, rows, "doc_id BIGINT, text STRING, other STRING")
    )
    comparisons = collect_sorted(
        merkle.compare_versions(pairs_df, ["other"]).select("doc_id", "other.*")
    )
    assert [(row[0], round(row[2], 2)) for row in comparisons] == [
        (None, 0),
        (1, 1),
        (2, 0.62),
        (2, 0.62),
        (3, 0.06),
    ]

    fingerprints = collect_sorted(merkle.fingerprint_documents(pairs_df))
    other_fingerprints = collect_sorted(
        merkle.fingerprint_documents(pairs_df.selectExpr("doc_id", "other AS text"))
    )
    trees = [
        (a[0], a[2], b[2])
        for a, b in zip(fingerprints, other_fingerprints, strict=True)
    ]
    stored_df = spark.createDataFrame(
        trees, "doc_id BIGINT, tree BINARY, other_tree BINARY"
    )
    assert collect_sorted(merkle.compare_stored_trees(stored_df)) == comparisons
    assert [row[1] for row in other_fingerprints] == [row[1] for row in comparisons]
    assert merkle.fingerprint_documents(make_documents_df(spark, [])).isEmpty()
