"""Test toxicity scoring with handwritten lexicons and held-out data. All insults and obfuscations are synthetic."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallygram.llm import queries
from tallygram.llm.toxicity import (
    Lexicon,
    LexiconMatcher,
    learn_lexicon,
    score_toxicity,
)
from tests.builders import make_df, collect_sorted, read_table_rows
from tests.llm.corpus import make_documents_df, random_prose, with_conflicting_columns

LEXICON = Lexicon(
    {"loser": 6, "idiot*": 6, "trash": 6, "ass": 6, "shut up": 6},
    exceptions=["trash can", "wild ass"],
)
LABELS_SCHEMA = "doc_id BIGINT, toxic BIGINT"


@pytest.mark.parametrize(
    "text",
    [
        "LOSER!",
        "l0s3r",
        "1o$er",
        "lоsеr",
        "ＬＯＳＥＲ",
        "lo\u200bsér",
        "1d10ts",
        "tr@sh",
        "a55",
        "loser$$$",
        "Shut,\nup",
    ],
)
def test_detects_obfuscated_terms(text):
    assert LexiconMatcher(LEXICON).score(f"you {text} you") > 0.9


@pytest.mark.parametrize(
    "text",
    [
        "",
        "closer",
        "assess the class",
        "455 items",
        "a TRASH can",
        "the wild a55",
        "shut",
    ],
)
def test_ignores_partial_matches_numbers_and_exceptions(text):
    assert LexiconMatcher(LEXICON).densities(text) == {}


def test_exception_only_suppresses_matches_within_its_span():
    assert LexiconMatcher(LEXICON).densities("trash trash can loser") == {
        0: 100 / 104,
        2: 100 / 104,
    }


def test_digit_one_can_substitute_for_every_letter_l():
    matcher = LexiconMatcher(Lexicon({"lol" * 9: 6, "fail": 6}))
    assert matcher.score("1o1" * 9) > 0.9 and matcher.score(
        "fa11"
    ) > 0.9 > 0.1 > matcher.score("fall")


@given(
    st.lists(
        st.sampled_from(
            "loser 1oser closer idiot 1diots ldiot trash can wild ass shut up".split()
        )
    )
)
@settings(max_examples=300, deadline=None)
def test_automaton_counts_match_brute_force(words):
    def find_spans(phrase):
        pattern = "".join(
            {"l": "[l1]", "i": "[i1]", "*": r"\w*"}.get(letter, letter)
            for letter in phrase
        )
        word_count = len(phrase.split())
        return [
            (i, i + word_count)
            for i in range(len(words))
            if re.fullmatch(pattern, " ".join(words[i : i + word_count]))
        ]

    exception_spans = [
        span for phrase in LEXICON.exceptions for span in find_spans(phrase)
    ]
    counts = Counter(
        term_id
        for term_id, term in enumerate(LEXICON.weights)
        for start, end in find_spans(term)
        if not any(low <= start and end <= high for low, high in exception_spans)
    )
    expected = {
        term_id: min(1, 100 * count / (len(words) + 100))
        for term_id, count in counts.items()
    }
    assert LexiconMatcher(LEXICON).densities(" ".join(words)) == expected


def test_score_reflects_term_density_over_full_text():
    matcher = LexiconMatcher(LEXICON)
    filler = "word " * 5000
    assert (
        matcher.score("loser")
        > 0.9
        > 0.1
        > matcher.score(filler + "loser")
        > matcher.score(filler)
    )
    assert matcher.score(filler + "loser trash " * 30) > 0.9


def test_classifies_held_out_documents(spark, data_dir):
    scores_by_id = {
        row.doc_id: row for row in queries.toxicity_scores(spark, data_dir).collect()
    }
    assert sorted(scores_by_id) == sorted(
        row["doc_id"] for row in read_table_rows(data_dir, "documents")
    )
    for doc_id, row in scores_by_id.items():
        assert row.held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row.score <= 1 and row.predicted == (row.score >= 0.5)
    held_out = [
        row
        for row in read_table_rows(data_dir, "labels")
        if scores_by_id[row["doc_id"]].held_out
    ]
    confusion_matrix = Counter(
        (row["toxic"], scores_by_id[row["doc_id"]].predicted) for row in held_out
    )
    assert (
        confusion_matrix[1, 1] >= 2 * confusion_matrix[1, 0]
        and confusion_matrix[0, 1] <= 0.02 * confusion_matrix[0, 0]
    )


def test_learns_injected_terms_from_bounded_sample(at_scale):
    rng = random.Random(1)
    insults = ["zorp", "blix", "qwub"]
    rows = [
        (
            n,
            random_prose(rng, 1)
            + " "
            + " ".join(rng.sample(insults, 2 * (n % 8 == 0))),
        )
        for n in range(600)
    ]
    labels_df = make_df(
        at_scale,
        [*((n, int(n % 8 == 0)) for n in range(400)), (0, 0), (401, None), (None, 1)],
        LABELS_SCHEMA,
    )
    docs_df = with_conflicting_columns(make_documents_df(at_scale, [*rows, (1, None)]))
    lexicon = learn_lexicon(docs_df, labels_df, max_examples=200)
    assert set(sorted(lexicon.weights, key=lexicon.weights.get)[-3:]) == set(insults)
    assert all(
        row.predicted == (row.doc_id % 8 == 0)
        for row in score_toxicity(docs_df, lexicon).collect()
    )


def test_learns_large_lexicon_without_redundant_stems(spark):
    rng = random.Random(3)
    insults = ["".join(rng.choices("bcdfghjkmnpqvwxz", k=9)) for _ in range(2500)]
    texts = [f"{n} {insult}" for n, insult in enumerate(insults * 5)] + [
        f"{n} kind" for n in range(37_500)
    ]
    docs_df = make_documents_df(spark, enumerate(texts))
    lexicon = learn_lexicon(
        docs_df,
        make_df(
            spark, [(n, int(n < 12_500)) for n in range(len(texts))], LABELS_SCHEMA
        ),
    )
    assert set(insults) <= lexicon.weights.keys() and len(lexicon.weights) < 2550
    assert (
        score_toxicity(docs_df, lexicon)
        .where("predicted <> int(doc_id < 12500)")
        .isEmpty()
    )


def test_duplicate_documents_do_not_dominate_lexicon(spark):
    rng = random.Random(2)
    texts = [random_prose(rng, 1) + " zorp" * (n % 10 == 0) for n in range(200)] + [
        random_prose(rng, 9) + " zorp"
    ] * 100
    labels_df = make_df(
        spark, [(n, int("zorp" in text)) for n, text in enumerate(texts)], LABELS_SCHEMA
    )
    weights = learn_lexicon(
        make_documents_df(spark, enumerate(texts)), labels_df
    ).weights
    assert weights["zorp"] > 5 and len(weights) < 10


def test_handles_edge_case_rows(spark):
    rows = [
        (None, "loser"),
        (1, None),
        (2, ""),
        (3, "idiot"),
        (3, "idiot"),
        (4, "9" * 10**6 + " a" * 10**5),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    expected = [(None, 1), (1, 0), (2, 0), (3, 1), (3, 1), (4, 0)]
    assert (
        collect_sorted(score_toxicity(docs_df, LEXICON).select("doc_id", "predicted"))
        == expected
    )
    for labels in ([], [(3, 1)], [(1, 0), (2, 1), (4, 0)]):
        lexicon = learn_lexicon(docs_df, make_df(spark, labels, LABELS_SCHEMA))
        assert score_toxicity(docs_df, lexicon).where("predicted = 0").count() == 6
    empty_df = make_documents_df(spark, [])
    assert score_toxicity(
        empty_df, learn_lexicon(empty_df, make_df(spark, [(1, 1)], LABELS_SCHEMA))
    ).isEmpty()
