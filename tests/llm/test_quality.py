"""Tests for quality signals against reference counts, and the label model against known accuracies and held-out labels."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from tallygram.llm import queries
from tallygram.llm.quality import (
    RULES,
    LabelingRule,
    fit_label_model,
    score_quality,
    keep_good_documents,
    compute_text_signals,
)
from tests.builders import physical_plan, collect_sorted, read_table_rows
from tests.llm.corpus import (
    make_documents_df,
    reference_tokenize,
    random_prose,
    with_conflicting_columns,
)

BASE_COLUMNS = [
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def reference_base_metrics(doc_id, text):
    words = reference_tokenize(text)
    lines = [line for line in (text or "").split("\n") if reference_tokenize(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    n_repeat_words = len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(8)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_base_signals_match_reference_for_edge_case_rows(spark):
    rng = random.Random(1)
    texts = [
        None,
        "",
        " \n \n",
        "a\r\na\na\n\n",
        "😀\u00a0<é>\x0b#\x1c|",
        "w " * 8,
        "w " * 9,
        random_prose(rng, 3000) * 2,
    ]
    texts += [
        "".join(rng.choices(["a ", "b ", "a\n"], [8, 2, 1], k=size))
        for size in range(5, 90)
    ]
    rows = [(None, "no id"), *enumerate(texts), (len(texts) - 1, texts[-1])]
    scored_df = score_quality(with_conflicting_columns(make_documents_df(spark, rows)))
    assert collect_sorted(scored_df.select(BASE_COLUMNS)) == [
        reference_base_metrics(*row) for row in rows
    ]
    assert scored_df.where("base_failed AND kept OR kept IS NULL").isEmpty()


def test_predictions_agree_with_held_out_labels(spark, data_dir):
    scored_df = queries.document_quality(spark, data_dir)
    docs = read_table_rows(data_dir, "documents")
    labels = read_table_rows(data_dir, "labels")
    assert collect_sorted(scored_df.select(BASE_COLUMNS)) == [
        reference_base_metrics(row["doc_id"], row["text"]) for row in docs
    ]
    predictions = dict(
        scored_df.where("n_words >= 20").select("doc_id", "kept").collect()
    )
    confusion = Counter(
        (row["quality"], predictions[row["doc_id"]])
        for row in labels
        if row["doc_id"] in predictions
    )
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_accuracies_are_recovered_from_votes_alone():
    rng = random.Random(2)
    accuracies = [(0.95, 0.9), (0.9, 0.6), (0.7, 0.85), (0.55, 0.55), (0.8, 0.8)]
    pattern_counts = Counter()
    for _ in range(40_000):
        true_label = 1 if rng.random() < 0.7 else -1
        votes = (
            true_label if rng.random() < rule[true_label < 0] else -true_label
            for rule in accuracies
        )
        pattern_counts[tuple(vote * (rng.random() < 0.8) for vote in votes)] += 1
    model = fit_label_model(list(pattern_counts.items()), len(accuracies))
    assert model.good_share == pytest.approx(0.7, abs=0.02)
    assert list(model.accuracies) == [
        pytest.approx(rule, abs=0.03) for rule in accuracies
    ]


@pytest.mark.parametrize("session", ["mid_scale", "at_scale"])
def test_noisy_rule_is_outvoted(request, session):
    rng = random.Random(3)
    good_texts = [random_prose(rng) for _ in range(80)]
    # Synthetic low-quality documents.
    bad_texts = [random_prose(rng).upper().replace(" ", "$$!! ") for _ in range(20)]
    rules = [
        *RULES,
        LabelingRule("careless", "word_chars % 2 = 0", "word_chars % 2 = 1"),
    ]
    rows = [
        *enumerate(good_texts + bad_texts),
        (0, good_texts[0]),
        (0, bad_texts[0]),
        (None, None),
    ]
    docs = with_conflicting_columns(
        make_documents_df(request.getfixturevalue(session), rows)
    )
    filtered_df = keep_good_documents(docs, rules)
    assert filtered_df.columns == docs.columns
    assert collect_sorted(filtered_df.select("doc_id", "text")) == [
        (0, good_texts[0]),
        *enumerate(good_texts),
    ]


def test_retains_all_clean_documents_and_handles_empty_input(spark):
    rng = random.Random(4)
    assert (
        keep_good_documents(
            make_documents_df(
                spark, [(n, random_prose(rng, 1 + n % 5)) for n in range(60)]
            )
        ).count()
        == 60
    )
    assert score_quality(make_documents_df(spark, [])).isEmpty()


def test_signals_plan_has_no_python_udf_or_shuffle(spark, data_dir):
    plan = physical_plan(
        compute_text_signals(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
    assert not any(node in plan for node in ("Python", "Arrow", "Exchange"))


def test_fit_on_vote_patterns_matches_per_document_em():
    rng = random.Random(7)
    vote_weights = [(9, 1, 1)] * 150 + [(2, 1, 7)] * 50
    votes = [tuple(rng.choices([1, 0, -1], weights, k=4)) for weights in vote_weights]
    good_share, good_accuracies, bad_accuracies = 0.5, [0.98] * 4, [0.4] * 4

    def likelihood(doc_votes, accuracies, label):
        return math.prod(
            p_correct if vote == label else 1 - p_correct
            for vote, p_correct in zip(doc_votes, accuracies)
            if vote
        )

    def estimate_accuracy(doc_weights, rule, label, prior):
        correct_weight = sum(
            weight
            for weight, doc_votes in zip(doc_weights, votes)
            if doc_votes[rule] == label
        )
        return (correct_weight + 5 * prior) / (
            sum(
                weight
                for weight, doc_votes in zip(doc_weights, votes)
                if doc_votes[rule]
            )
            + 5
        )

    for _ in range(200):
        joint = [
            (
                good_share * likelihood(doc_votes, good_accuracies, 1),
                (1 - good_share) * likelihood(doc_votes, bad_accuracies, -1),
            )
            for doc_votes in votes
        ]
        posteriors = [good / (good + bad) for good, bad in joint]
        good_share = (sum(posteriors) + 1) / (len(votes) + 2)
        good_accuracies = [
            estimate_accuracy(posteriors, rule, 1, 0.98) for rule in range(4)
        ]
        bad_accuracies = [
            estimate_accuracy(
                [1 - posterior for posterior in posteriors], rule, -1, 0.4
            )
            for rule in range(4)
        ]
    model = fit_label_model(list(Counter(votes).items()), 4)
    assert model.good_share == pytest.approx(good_share, abs=1e-5)
    assert list(model.accuracies) == [
        pytest.approx(pair, abs=1e-5) for pair in zip(good_accuracies, bad_accuracies)
    ]


def test_character_and_sentence_counts_match_regex_reference(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("ab  \n.?!AÉé1#", k=size)) for size in range(200)]
    patterns = {
        "n_capitals": "[AÉ]",
        "n_non_letters": "[.?!1#]",
        "n_sentences": r"(?<![.?!])[.?!](?!\S)",
    }
    expected = [
        (n, *(len(re.findall(pattern, text)) for pattern in patterns.values()))
        for n, text in enumerate(texts)
    ]
    assert (
        collect_sorted(
            compute_text_signals(make_documents_df(spark, enumerate(texts))).select(
                "doc_id", *patterns
            )
        )
        == expected
    )
