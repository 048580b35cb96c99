"""Tests for spelling normalization against a pure-Python reference, using synthetic misspellings."""

from __future__ import annotations

import re

import pytest

from tallygram.llm.respelling import normalize_spelling
from tallygram.llm.spelling import group_spellings, extract_words
from tests.builders import make_df, collect_sorted
from tests.llm.corpus import make_documents_df, with_conflicting_columns

ROOTS = {"colour": "color", "colours": "color", "cafés": "cafes", "same": "same"}
GROUPS_SCHEMA = "word STRING, root STRING, n BIGINT"


def reference_respelling(text):
    def replace(match):
        word_bytes = match[0].encode()
        word = word_bytes.lower().decode()
        if ROOTS.get(word, word) == word:
            return match[0]
        return (
            ROOTS[word].upper()
            if word_bytes.isupper()
            else ROOTS[word].title() if word_bytes[:1].isupper() else ROOTS[word]
        )

    return text and re.sub("[A-Za-zÀ-ÿ]+", replace, text)


@pytest.mark.parametrize("session", ["spark", "mid_scale"])
def test_only_spelling_variants_change_in_edge_case_rows(request, session):
    spark = request.getfixturevalue(session)
    texts = [
        None,
        "",
        "?!",
        "colour",
        " Colours, COLOUR😀coLour9\ndiscolour Cafés CAFÉS sAme.",
        "a colour " * 40_000,
    ]
    rows = [
        *enumerate(texts),
        (3, "colour"),
        (3, "no colours"),
        (None, "colour me"),
        (None, "plain"),
    ]
    groups_df = make_df(
        spark,
        [(*pair, 3) for pair in [*ROOTS.items(), ("colour", "later"), ("plain", None)]],
        GROUPS_SCHEMA,
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows)).selectExpr(
        "*", "1 AS runs", "2 AS fixes", "3 AS at"
    )
    normalized_df = normalize_spelling(docs, groups_df)
    assert normalized_df.columns == docs.columns
    expected = [(doc_id, reference_respelling(text), 2) for doc_id, text in rows]
    assert sorted(
        map(tuple, normalized_df.select("doc_id", "text", "fixes").collect()), key=repr
    ) == sorted(expected, key=repr)
    assert normalize_spelling(docs.limit(0), groups_df).isEmpty()


def test_normalizes_spelling_with_groups_derived_from_corpus(spark):
    docs = make_documents_df(
        spark, [(1, "Letter " * 12), (2, "Leter " * 6), (3, "leted " * 3)]
    )
    normalized_df = normalize_spelling(
        docs, group_spellings(extract_words(docs))
    ).select("doc_id", "text")
    assert collect_sorted(normalized_df) == [
        (1, "Letter " * 12),
        (2, "Letter " * 6),
        (3, "letter " * 3),
    ]
