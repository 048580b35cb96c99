"""Tests for evaluation metrics against a brute-force comparison of all good/bad document pairs."""

from __future__ import annotations

import random
from statistics import mean

import pytest

from tallygram.llm.rating import EvaluationMetrics, evaluate_scores
from tests.builders import make_df

SCORES = "doc_id BIGINT, score DOUBLE, predicted BIGINT"
LABELS = "doc_id BIGINT, quality BIGINT"


@pytest.mark.parametrize("session", ["spark", "at_scale"])
def test_metrics_handle_ties_nulls_and_duplicate_rows(request, session):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    quality = {doc_id: rng.choice([0, 1, 1, None, 2]) for doc_id in range(300)}
    score_rows = [
        (doc_id, rng.choice([0.5, round(rng.random(), 1), rng.random(), None]))
        for doc_id in range(320)
    ]
    score_rows += [*score_rows[:50], (None, 0.9)]
    scores_df = spark.createDataFrame(
        [(doc_id, score, int((score or 0) >= 0.3)) for doc_id, score in score_rows],
        SCORES,
    )
    labels = [
        *quality.items(),
        (None, 1),
        *((doc_id, 1) for doc_id in quality if quality[doc_id] == 0),
    ]

    bad_scores, good_scores = (
        [
            s
            for doc_id, s in score_rows
            if s is not None and quality.get(doc_id) == label
        ]
        for label in (0, 1)
    )
    pair_accuracy = mean(
        (good > bad) + (good == bad) / 2 for good in good_scores for bad in bad_scores
    )
    expected = (
        len(good_scores),
        len(bad_scores),
        pair_accuracy,
        mean(s >= 0.3 for s in good_scores),
        mean(s < 0.3 for s in bad_scores),
    )
    conflicting_df = scores_df.selectExpr(
        "*", "0 AS quality", "0 AS good", "0 AS position"
    )
    assert tuple(
        evaluate_scores(conflicting_df, make_df(spark, labels, LABELS))
    ) == pytest.approx(expected)


def test_metrics_handle_single_class_and_empty_input(spark):
    scores_df = spark.createDataFrame([(1, 0.5, 1)], SCORES)
    assert evaluate_scores(
        scores_df, make_df(spark, [(1, 1)], LABELS)
    ) == EvaluationMetrics(1, 0, None, 1.0, None)
    assert evaluate_scores(
        scores_df.limit(0), make_df(spark, [], LABELS)
    ) == EvaluationMetrics(0, 0, None, None, None)
