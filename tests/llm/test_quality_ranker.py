"""Tests for the quality ranker against a reference fit, known utilities and held-out labels."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from tallygram.llm.bradley_terry import fit_utilities, preferences_from_labels
from tallygram.llm.quality_ranker import (
    QualityRanker,
    rank_by_labels,
    rank_by_preferences,
)
from tallygram.llm.queries import quality_scores
from tallygram.llm.text_features import FEATURES, TextFeatureExtractor
from tests.builders import make_df, collect_sorted, read_table_rows
from tests.llm.corpus import make_documents_df, random_prose, with_conflicting_columns

LABELS_SCHEMA = "doc_id BIGINT, quality BIGINT"
PREFERENCES_SCHEMA = "winner BIGINT, loser BIGINT"


def add_symbol_noise(text, noise_rate, rng):
    """Build synthetic low-quality text by appending symbols to each word with probability ``noise_rate``."""
    return " ".join(
        word + "$$$" * (rng.random() < noise_rate) for word in text.split(" ")
    )


def test_feature_values_match_feature_names():
    features = dict(
        zip(
            FEATURES,
            TextFeatureExtractor().describe("Go go go 7.\nab\nab"),
            strict=True,
        )
    )
    assert (
        features["upper_lower"] ** 2
        == features["digit_stop"] ** 2
        == pytest.approx(1 / 18)
    )
    assert (
        features["stutters"]
        == features["repeated_words"]
        == features["repeated_lines"]
        == pytest.approx(1 / 3)
    )
    assert features["sign_sign"] == features["repeated_phrases"] == 0


def test_fit_matches_reference_gradient_descent_and_recovers_true_weights(at_scale):
    rng = np.random.default_rng(1)
    true_weights = np.array([2.0, -1.0, 0.0])
    features, (a, b) = rng.normal(size=(200, 3)), rng.integers(200, size=(2, 3000))
    a[:1000] = 0
    a_wins = rng.random(len(a)) < 1 / (
        1 + np.exp((features[b] - features[a]) @ true_weights)
    )
    winners = np.where(a_wins, a, b)
    losers = np.where(a_wins, b, a)
    differences = features[winners] - features[losers]
    reference_weights = np.zeros(3)
    for _ in range(3000):
        reference_weights -= (
            reference_weights
            - differences.T @ (1 / (1 + np.exp(differences @ reference_weights)))
        ) / 2000

    features_df = at_scale.createDataFrame(
        pa.table({"doc_id": range(200), "features": features.tolist()})
    )
    pairs_df = make_df(
        at_scale,
        [*zip(winners.tolist(), losers.tolist()), (None, 1), (1, 999)],
        PREFERENCES_SCHEMA,
    )
    weights = fit_utilities(features_df, pairs_df, 3, ridge=1.0)
    assert weights == pytest.approx(
        reference_weights, abs=0.01
    ) and weights == pytest.approx(true_weights, abs=0.2)


@pytest.mark.parametrize("good, bad", [(40, 7), (3, 20), (5, 0)])
def test_pairs_cover_every_label_and_grow_linearly(spark, good, bad):
    labels = [(doc_id, int(doc_id < good)) for doc_id in range(good + bad)] + [
        (None, 1),
        (99, None),
        (0, 1),
    ]
    pairs = preferences_from_labels(
        make_df(spark, labels, LABELS_SCHEMA), "quality"
    ).collect()
    assert len(pairs) == (2 * max(good, bad) if bad else 0)
    assert all(winner < good <= loser for winner, loser in pairs)
    assert {doc_id for pair in pairs for doc_id in pair} == set(
        range(good + bad) if bad else []
    )


def test_preference_ranking_generalizes_and_rejects_bottom_quantile(spark):
    rng = random.Random(2)
    docs = make_documents_df(
        spark,
        [
            (doc_id, add_symbol_noise(random_prose(rng), 1 - doc_id / 200, rng))
            for doc_id in range(200)
        ],
    )
    pairs = [sorted(rng.sample(range(0, 200, 2), 2), reverse=True) for _ in range(400)]
    ranking = rank_by_preferences(
        docs, make_df(spark, pairs, PREFERENCES_SCHEMA), reject_share=0.25
    )
    _, scores, predicted, utilities = map(
        np.array, zip(*collect_sorted(ranking.scores))
    )
    assert np.corrcoef(utilities[1::2], range(100))[0, 1] > 0.95
    assert predicted.sum() == 150 and list(predicted) == list(
        utilities > np.quantile(utilities, 0.25)
    )
    assert list(predicted) == list(scores >= 0.3)
    assert collect_sorted(ranking.ranker.score(docs)) == collect_sorted(ranking.scores)


def test_sample_predictions_agree_with_held_out_labels(spark, data_dir):
    labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(data_dir, "labels")
    }
    scored_rows = quality_scores(spark, data_dir).collect()
    confusion = Counter(
        (labels[row.doc_id], row.predicted)
        for row in scored_rows
        if row.held_out and row.doc_id in labels
    )
    assert len(scored_rows) == len(read_table_rows(data_dir, "documents"))
    assert (
        confusion[1, 1] >= 0.95 * (confusion[1, 1] + confusion[1, 0])
        and confusion[0, 0] >= 0.8 * (confusion[0, 0] + confusion[0, 1]) > 0
    )


def test_scores_edge_case_rows(spark):
    rng = random.Random(3)
    good_text = random_prose(rng)
    bad_text = add_symbol_noise(random_prose(rng), 1, rng)
    rows = [
        (1, good_text),
        (1, good_text),
        (2, bad_text),
        (3, None),
        (4, ""),
        (None, good_text),
        (5, random_prose(rng, 3000)),
        (6, "😀"),
    ]
    labels_df = make_df(
        spark, [(1, 1), (2, 0), (2, 1), (3, None), (None, 0), (99, 0)], LABELS_SCHEMA
    )
    extra_columns = dict.fromkeys(
        ["features", "utility", "bin", "quality"], lit("extra")
    )
    docs = with_conflicting_columns(make_documents_df(spark, rows)).withColumns(
        extra_columns
    )
    scored_rows = collect_sorted(
        rank_by_labels(docs, with_conflicting_columns(labels_df)).scores
    )
    scores = {doc_id: score for doc_id, score, *_ in scored_rows}
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[None] == scores[1] >= 0.3 > scores[2] and scores[3] == scores[4]


@pytest.mark.parametrize("labels, predicted", [([], 1), ([(1, 0)], 0)])
def test_all_documents_tie_without_training_pairs(spark, labels, predicted):
    scores_df = rank_by_labels(
        make_documents_df(spark, [(1, "one"), (2, "T W O")]),
        make_df(spark, labels, LABELS_SCHEMA),
    ).scores
    assert (
        collect_sorted(scores_df.select("predicted", "utility")) == [(predicted, 0)] * 2
    )


def test_empty_input(spark):
    assert rank_by_labels(
        make_documents_df(spark, []), make_df(spark, [(1, 1), (2, 0)], LABELS_SCHEMA)
    ).scores.isEmpty()


def test_saved_ranker_round_trips_and_load_rejects_mismatched_features(spark, tmp_path):
    rng = random.Random(1)
    path = str(tmp_path / "ranker.json")
    mismatched_path = str(tmp_path / "other.json")
    ranker = QualityRanker({name: rng.gauss() for name in FEATURES}, border=0.25)
    ranker.save(spark, path)
    docs = make_documents_df(spark, [(1, random_prose(rng, 2)), (2, ""), (3, None)])
    assert collect_sorted(
        QualityRanker.load(spark, path).score(docs)
    ) == collect_sorted(ranker.score(docs))
    QualityRanker({**ranker.weights, "colour": 1.0}).save(spark, mismatched_path)
    with pytest.raises(ValueError, match="colour"):
        QualityRanker.load(spark, mismatched_path)
