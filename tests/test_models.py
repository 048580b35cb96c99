"""Tests of trained models against held-out data, known structure or reference results. All names are synthetic."""

from __future__ import annotations

import json
import math
import random
from collections import Counter

import numpy as np
import pytest

from tallygram.models import authors, embeddings, language, name_match, regression
from tallygram.models.neighbours import nearest_terms
from tallygram.sources.tables import read_table
from tallygram.workspace import materialize_with_stats
from tests.builders import make_df, make_lines_df, collect_sorted


def area_under_roc(predictions):
    positives, negatives = (
        np.array([p for label, p in predictions if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def read_reported_auc(folder):
    return json.loads((folder / "quality.json").read_text())["area_under_roc"]


@pytest.fixture(scope="module")
def model(spark, data_dir, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("names") / "model.json")
    name_match.train(read_table(spark, data_dir, "name_judgements"), path)
    return path


def test_each_ambiguous_mention_is_resolved_by_its_coauthor(spark, model):
    lines = (
        ["Anabela Costa, Eva Lund"] * 3
        + ["Augusto Costa, Wei Zhang"] * 2
        + ["Amadeu Costa, Olga Berg"]
    )
    lines += ["Wei Wang 0001, Ivo Prat", "Wei Wang 0002, Rita Moser"]
    expected = {
        "A. Costa, Wei Zhang": "Augusto Costa",
        "A. Costa, Eva Lund": "Anabela Costa",
        "A. Costa, O. Berg": "Amadeu Costa",
        "Wei Wang, Ivo Prat": "Wei Wang 0001",
        "W. Wang, Rita Moser": "Wei Wang 0002",
    }
    mentions_df, names_df = authors.resolve_authors(
        make_lines_df(spark, [*expected, *lines]), model
    )
    resolved_df = mentions_df.where(
        f"position = 1 AND line_id <= {len(expected)}"
    ).select("line_id", "canonical_name")
    assert collect_sorted(resolved_df) == list(enumerate(expected.values(), 1))
    assert all(
        row.name == row.canonical_name
        for row in names_df.collect()
        if row.name in expected.values()
    )


def test_ambiguous_name_is_resolved_by_coauthors_without_merging_distinct_authors(
    spark, model
):
    variants = [
        "Anabela Costa",
        "ANABELA COSTA",
        "Anabéla Costa",
        "Anabela Cotsa",
        "Costa Anabela",
    ]
    lines = [f"{name}, Eva Lund" for name in variants + variants[:1] * 5]
    lines += ["Augusto Costa, Wei Zhang"] * 2 + ["A. Costa, W. Zhang", "", "A,B,C"]
    lines += ["Anabela Moreira, Eva Lund", "Rodrigo Costa, Eva Lund"]
    mentions_df, names_df = authors.resolve_authors(make_lines_df(spark, lines), model)

    canonical_names = {row.name: row.canonical_name for row in names_df.collect()}
    assert {canonical_names[name] for name in variants} == {"Anabela Costa"}
    assert (
        canonical_names["A. Costa"]
        == canonical_names["Augusto Costa"]
        == "Augusto Costa"
    )
    assert all(
        canonical_names[name] == name for name in ("Anabela Moreira", "Rodrigo Costa")
    )
    assert Counter(row.person_id for row in mentions_df.collect()) == {
        1: 10,
        2: 1,
        3: 3,
        4: 12,
        5: 1,
        6: 3,
    }


@pytest.mark.parametrize("second", ["0.1D", "3 * id + 0.1D"])
def test_rank_deficient_fit_returns_no_coefficients(spark, second):
    df = spark.range(196, numPartitions=4).selectExpr(
        "id AS a", f"{second} AS b", "id % 7 AS y"
    )
    assert regression.least_squares(df, ["a", "b"], "y") == (None, 196)


def test_trigram_probabilities_sum_to_one_for_each_context(spark, tmp_path):
    language.train(
        make_lines_df(spark, ["a b c a b d", "b c a", "a b c", "", "d # a"]),
        str(tmp_path),
    )
    contexts = ["a b", "# a", "d c", "unknown b", "a unknown"]
    queries = [
        (context, f"{context} {word}")
        for context in contexts
        for word in ["a", "b", "c", "d", "#", "unknown"]
    ]
    scored = language.score(
        make_df(spark, queries, "context STRING, ngram STRING"), str(tmp_path)
    ).collect()
    for context in contexts:
        assert sum(
            row.probability for row in scored if row.context == context
        ) == pytest.approx(1)
    assert all((row.probability > 0) != row.ngram.endswith("unknown") for row in scored)


SUBJECTS = "abcd"


@pytest.fixture(scope="module")
def planted(spark):
    """Return a corpus of 400 single-topic texts, with topics assigned by ID modulo 4, followed by a few edge cases."""
    rng = random.Random(5)
    texts = [
        "the "
        + " ".join(f"{SUBJECTS[line_id % 4]}{rng.randrange(30)}" for _ in range(15))
        for line_id in range(1, 401)
    ]
    return make_lines_df(spark, [*texts, texts[0], "", "the", "the rare"]).coalesce(1)


def test_related_terms_belong_to_same_topic(planted):
    related = (
        nearest_terms(embeddings.term_vectors(planted)).where("term <> 'the'").collect()
    )
    assert Counter(row.term for row in related) == {
        f"{topic}{word}": 5 for topic in SUBJECTS for word in range(30)
    }
    assert np.mean([row.term[0] == row.related_term[0] for row in related]) >= 0.9


def neighbour_recall(spark, matrix, block_size):
    matrix /= np.linalg.norm(matrix, axis=1, keepdims=True)
    expected = {
        (str(a), str(b))
        for a, row in enumerate(np.argsort(-matrix @ matrix.T))
        for b in row[1:6]
    }
    rows = [(str(term), vector) for term, vector in enumerate(matrix.tolist())]
    vectors_df = spark.createDataFrame(
        [*rows, ("unplaced", None)], "term STRING, vector ARRAY<DOUBLE>"
    )
    actual = [
        (row.term, row.related_term)
        for row in nearest_terms(vectors_df, block_size=block_size).collect()
    ]
    assert (
        len(set(actual)) == len(actual) == len(expected) + 1
        and ("unplaced", None) in actual
    )
    return len(expected.intersection(actual)) / len(expected)


@pytest.mark.parametrize("block_size, least_recall", [(10_000, 1.0), (100, 0.9)])
def test_nearest_neighbour_recall_against_brute_force(spark, block_size, least_recall):
    rng = np.random.default_rng(1)
    matrix = np.repeat(rng.normal(size=(100, 32)), 10, axis=0) + 0.4 * rng.normal(
        size=(1000, 32)
    )
    assert neighbour_recall(spark, matrix, block_size) >= least_recall


@pytest.mark.parametrize("terms", [500, 5000])
def test_recall_stays_high_as_vocabulary_grows(spark, terms):
    rng = np.random.default_rng(2)
    assert (
        neighbour_recall(
            spark, rng.normal(size=(terms, 12)) @ rng.normal(size=(12, 32)), 32
        )
        >= 0.99
    )


def test_common_coauthors_avoids_join_fan_out_for_high_degree_node(spark, monkeypatch):
    row_counts, original_lookup = [], authors.lookup

    def record_row_count(df, *args, **kwargs):
        row_counts.append(df.count())
        return original_lookup(df, *args, **kwargs)

    monkeypatch.setattr(authors, "lookup", record_row_count)
    coauthors = [
        *((0, f"c{n}") for n in range(200)),
        *((n, f"c{2 * n}") for n in range(1, 200)),
    ]
    pairs_df = spark.range(1, 200).selectExpr("0L AS node_a", "id AS node_b")
    common_df = authors._common_coauthors(
        pairs_df,
        materialize_with_stats(
            make_df(spark, coauthors, "node BIGINT, coauthor STRING")
        ),
    )
    assert (
        collect_sorted(common_df) == [(0, n, 200, f"c{2 * n}") for n in range(1, 100)]
        and max(row_counts) < 200
    )
