"""Tests for sequence packing against direct tokenizer output and packing invariants."""

from __future__ import annotations

import random
import struct
import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallygram.llm import queries
from tallygram.llm.packing import (
    pack_pieces,
    build_packing_manifest,
    plan_patterns,
    build_training_sequences,
)
from tallygram.llm.tokens import WORD_BPE, Vocabulary
from tests.builders import make_df, read_table_rows
from tests.llm.corpus import make_documents_df, random_prose, with_conflicting_columns

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "It's  ΟΔΟΣ İ e\u0301 \u0301x 😀 12 a\u00a0b\u2003c\x0bd\x1fe <|endoftext|> \x00",
    "x" * 3000,
    "it's. it's, a., ^ ^^ a^ é. e\u0301, .. , 7. <|endoftext|>. 'll,",
    random_prose(random.Random(1), 300),
]


def reference_token_ids(vocabulary, texts):
    tokenizer = Tokenizer.from_str(vocabulary.definition())
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [[*encoding.ids, vocabulary.end_id] for encoding in encodings]


def assert_valid_packing(pieces, rows, capacity, vocabulary=WORD_BPE):
    """Assert the packing invariants and return the fraction of sequence capacity used."""
    expected = Counter(
        (
            doc_id,
            start,
            len(chunk),
            zlib.crc32(struct.pack(f"<{len(chunk)}I", *chunk)),
            len(token_ids),
        )
        for (doc_id, _), token_ids in zip(
            rows, reference_token_ids(vocabulary, [text for _, text in rows])
        )
        for start in range(0, len(token_ids), capacity)
        for chunk in [token_ids[start : start + capacity]]
    )
    assert Counter(tuple(piece)[:5] for piece in pieces) == expected
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert (
        sorted(sequence_lengths) == list(range(len(sequence_lengths)))
        and max(sequence_lengths.values()) <= capacity
    )
    return sum(sequence_lengths.values()) / (capacity * len(sequence_lengths))


def test_piece_is_assigned_to_shortest_pack():
    patterns = plan_patterns({7: 1, 6: 2, 3: 1, 2: 1}, capacity=10)
    assert {(p.runs, p.sequences) for p in patterns} == {
        (((7, 1),), 1),
        (((6, 1), (3, 1)), 1),
        (((6, 1), (2, 1)), 1),
    }


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
@settings(deadline=None)
def test_patterns_match_reference_worst_fit_decreasing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        if packs and min(packs) + length <= 30:
            packs[packs.index(min(packs))] += length
        else:
            packs.append(length)
    patterns = plan_patterns(histogram, 30)
    assert sorted(p.tokens for p in patterns for _ in range(p.sequences)) == sorted(
        packs
    )
    assert len(patterns) <= 2 * len(histogram)


def test_plan_size_is_bounded_for_large_corpus():
    patterns = plan_patterns({length: 10**12 // length for length in range(1, 2049)})
    assert len(patterns) <= 4096
    assert sum(p.tokens * p.sequences for p in patterns) > 0.99 * 2048 * sum(
        p.sequences for p in patterns
    )


def test_sample_corpus_is_packed_with_little_padding(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(data_dir, "documents")
    ]
    assert (
        assert_valid_packing(
            queries.packed_documents(spark, data_dir).collect(), rows, 2048
        )
        > 0.99
    )


@pytest.mark.parametrize(
    "vocabulary", [WORD_BPE, Vocabulary("byte_bpe_50k.json", end_id=50256)]
)
def test_packs_edge_case_rows(at_scale, vocabulary):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        *[(9, "a row that repeats")] * 200,
    ]
    docs = with_conflicting_columns(make_documents_df(at_scale, rows))
    assert (
        assert_valid_packing(
            build_packing_manifest(docs, 64, vocabulary).collect(), rows, 64, vocabulary
        )
        > 0.95
    )


def test_sequences_contain_document_token_ids(spark):
    texts = [random_prose(random.Random(seed), 1, seed % 4) for seed in range(30)]
    token_ids = reference_token_ids(WORD_BPE, texts)
    sequences = build_training_sequences(
        make_documents_df(spark, enumerate(texts)), 256, pad_id=7
    ).collect()
    assert sorted(doc_id for row in sequences for doc_id in row.doc_ids) == list(
        range(30)
    )
    for row in sequences:
        expected_ids = [token for doc_id in row.doc_ids for token in token_ids[doc_id]]
        assert list(struct.unpack("<256I", row.ids)) == expected_ids + [7] * (
            256 - sum(row.lengths)
        )


def test_builds_sequences_from_edge_case_rows(spark):
    docs = with_conflicting_columns(
        make_documents_df(spark, [(None, None), (1, ""), (1, "")])
    )
    (sequence,) = build_training_sequences(
        docs.selectExpr("*", "0 AS ids", "0 AS pieces"), 4
    ).collect()
    assert struct.unpack("<4I", sequence.ids) == (1, 1, 1, 0) and sequence.doc_ids == [
        None,
        1,
        1,
    ]
    assert build_training_sequences(make_documents_df(spark, [])).isEmpty()


def test_handles_empty_input_and_rejects_invalid_piece_lengths(spark):
    assert build_packing_manifest(make_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            make_df(
                spark,
                [(1, 0, 9), (2, 0, None)],
                "doc_id BIGINT, start BIGINT, length BIGINT",
            ),
            8,
        )
