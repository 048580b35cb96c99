"""Test spelling groups against exhaustive single edits, and the k-d tree against brute-force search."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import combinations, permutations

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit

from tallygram.llm.documents import read_corpus
from tallygram.llm.kd_tree import KdTree
from tallygram.llm.near_words import CellSettings, find_similar_word_pairs
from tallygram.llm.spelling import SpellingSettings, group_spellings, extract_words
from tests.builders import edit_distance, make_df, collect_sorted, read_table_rows
from tests.llm.corpus import make_documents_df, with_conflicting_columns


def reference_words(text):
    return [
        word.encode().lower().decode()
        for word in re.findall("[A-Za-z\xc0-\xff]+", text or "")
    ]


def reference_spelling_groups(occurrences, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in Counter(occurrences).items()
        if len(word) >= min_length and n >= min_count
    }
    alphabet = set("".join(counts))
    neighbors = defaultdict(set)
    for word in counts:
        for i in range(len(word)):
            for candidate in (
                word[:i] + letter + word[i + 1 :] for letter in ["", *alphabet]
            ):
                if candidate != word and candidate in counts:
                    neighbors[word].add(candidate)
                    neighbors[candidate].add(word)
    top_neighbor = {
        word: min(candidates, key=lambda candidate: (-counts[candidate], candidate))
        for word, candidates in neighbors.items()
    }
    preferred_forms = {
        word: form
        for word, form in top_neighbor.items()
        if counts[form] >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(preferred_forms[word]) if word in preferred_forms else word

    return [
        (
            word,
            preferred_forms.get(word),
            find_root(word),
            n,
            len(neighbors[word]),
            counts.get(preferred_forms.get(word)),
        )
        for word, n in sorted(counts.items())
    ]


@pytest.mark.parametrize("surplus, deficit", [(0, 0), (1, 0), (1, 1), (2, 3)])
@pytest.mark.parametrize("tight", [True, False])
def test_range_search_matches_brute_force_and_prunes_most_leaves(
    surplus, deficit, tight
):
    points, queries = (
        np.random.default_rng(1).poisson(1, size=(2, 1500, 8)).astype(np.int8)
    )
    tree = KdTree(points, 4, tight=tight)
    diffs = queries[:, None] - points
    expected = np.argwhere(
        (diffs.clip(0).sum(axis=2) <= surplus)
        & ((-diffs).clip(0).sum(axis=2) <= deficit)
    )
    assert sorted(zip(*tree.points_in_range(queries, surplus, deficit))) == list(
        map(tuple, expected)
    )
    unpruned_count = len(tree.leaves_in_range(queries, 1000, 1000)[0])
    assert len(tree.leaves_in_range(queries, 1, 1)[0]) < unpruned_count / 10


@pytest.mark.parametrize(
    "session, cells",
    [
        ("spark", CellSettings()),
        ("at_scale", CellSettings(cell_words=8, max_sample=300)),
    ],
)
def test_finds_pairs_at_edit_distance_one(request, session, cells):
    rng = random.Random(2)
    # a, A and á map to the same axis, and anagrams make up a third of the words.
    words = {"".join(rng.choices("aAábc😀", k=rng.randint(1, 5))) for _ in range(400)}
    words = sorted(
        words | {*map("".join, permutations("abcde")), "abcdf", "bcde", "aabcde"}
    )
    expected = [
        (a, b)
        for a, b in combinations(range(len(words)), 2)
        if edit_distance(words[a], words[b]) == 1
    ]
    words_df = make_df(
        request.getfixturevalue(session), enumerate(words), "id BIGINT, word STRING"
    )
    assert (
        sorted(
            tuple(sorted(pair))
            for pair in find_similar_word_pairs(words_df, len(words), cells).collect()
        )
        == expected
    )


def test_sample_corpus_matches_reference(spark, data_dir):
    words_df = extract_words(read_corpus(spark, data_dir, "documents"))
    expected = reference_spelling_groups(
        word
        for row in read_table_rows(data_dir, "documents")
        for word in reference_words(row["text"])
    )
    assert (
        collect_sorted(
            group_spellings(
                words_df, SpellingSettings(cells=CellSettings(cell_words=500))
            )
        )
        == expected
    )


def test_handles_form_chains_ties_and_frequency_ratio(at_scale):
    counts = {"x" * (5 + step): 3 << step for step in range(7)}
    counts |= {
        "house": 3,
        "mouse": 6,
        "louse": 6,
        "plant": 3,
        "plank": 5,
        "rarer": 2,
        "tiny": 9,
    }
    words = list(Counter(counts).elements())
    actual = collect_sorted(
        group_spellings(make_df(at_scale, zip([*words, None]), "word STRING"))
    )
    assert actual == reference_spelling_groups(words)
    assert ("house", "louse", "louse", 3, 2, 6) in actual and (
        "x" * 5,
        "x" * 6,
        "x" * 11,
        3,
        1,
        6,
    ) in actual


def test_handles_edge_case_rows(spark):
    long_word = "ab" * 400
    texts = [
        None,
        "",
        "12 ... 34",
        "ÉCOLE école Écoles écoles×y " * 3,
        f"{long_word} {long_word[1:]} {long_word[:-1]}a " * 3,
    ]
    rows = [
        *enumerate(texts),
        (None, f"{long_word} " * 3),
        (9, "Again again"),
        (9, "Again again"),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows)).withColumns(
        dict.fromkeys(["word", "run"], lit("extra"))
    )
    words_df = extract_words(docs_df).withColumns(
        dict.fromkeys(["n", "id", "form"], lit("extra"))
    )
    assert collect_sorted(group_spellings(words_df)) == reference_spelling_groups(
        word for _, text in rows for word in reference_words(text)
    )


def test_handles_very_long_words(spark):
    long_word = "abcdefghij" * 10_000
    groups_df = group_spellings(
        extract_words(
            make_documents_df(
                spark,
                [(1, f"{long_word} " * 6 + f"{long_word[:500]}{long_word[501:]} " * 3)],
            )
        )
    )
    assert collect_sorted(
        groups_df.select(length("word"), col("root") == long_word)
    ) == [(99_999, True), (100_000, True)]


def test_handles_empty_table(spark):
    assert group_spellings(extract_words(make_documents_df(spark, []))).isEmpty()
