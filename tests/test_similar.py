"""Tests for nearest-neighbor search over abstracts, checked against brute-force pairwise cosine similarity."""

from __future__ import annotations

from collections import Counter, defaultdict

import numpy as np
import pytest
from tallygram.plans.search import similar_abstracts
from tests.builders import plain_tokens, read_table_rows


def compute_pairwise_cosines(rows):
    min_id_by_line = {
        row["line"]: row["line_id"]
        for row in sorted(rows, key=lambda row: -row["line_id"])
    }
    term_counts = {
        line_id: Counter(plain_tokens(line))
        for line, line_id in min_id_by_line.items()
        if plain_tokens(line)
    }
    doc_freqs = Counter(term for terms in term_counts.values() for term in terms)
    vocabulary = {
        term: index
        for index, term in enumerate(
            term for term, n in doc_freqs.items() if 3 < n < len(term_counts)
        )
    }
    ids = [
        line_id
        for line_id, terms in term_counts.items()
        if terms.keys() & vocabulary.keys()
    ]
    vectors = np.zeros((len(ids), len(vocabulary)))
    for vector, line_id in zip(vectors, ids):
        for term in term_counts[line_id].keys() & vocabulary.keys():
            vector[vocabulary[term]] = term_counts[line_id][term] * np.log(
                len(term_counts) / doc_freqs[term]
            )
        vector /= np.linalg.norm(vector)
    return ids, vectors @ vectors.T - np.eye(len(ids))


@pytest.mark.parametrize(
    "session, folder", [("spark", "data_dir"), ("at_scale", "odd_dir")]
)
def test_cosine_similarities_are_exact_and_neighbors_are_near_optimal(
    request, session, folder
):
    session = request.getfixturevalue(session)
    folder = request.getfixturevalue(folder)
    ids, cosines = compute_pairwise_cosines(read_table_rows(folder, "abstract_lines"))
    index_by_id = {line_id: index for index, line_id in enumerate(ids)}
    neighbors_by_id = defaultdict(list)
    for line_id, similar_id, similarity, rank in similar_abstracts(
        session, folder
    ).collect():
        assert (
            0
            < similarity
            == pytest.approx(cosines[index_by_id[line_id], index_by_id[similar_id]])
        )
        neighbors_by_id[line_id].append((-round(similarity, 6), similar_id, rank))
    assert neighbors_by_id.keys() == index_by_id.keys()
    assert all(
        [rank for *_, rank in sorted(neighbors)] == [1, 2, 3, 4, 5][: len(neighbors)]
        for neighbors in neighbors_by_id.values()
    )
    assert (
        -sum(row[0] for neighbors in neighbors_by_id.values() for row in neighbors)
        > 0.95 * np.sort(cosines)[:, -5:].sum()
    )


def test_empty_tables(spark, empty_dir):
    assert similar_abstracts(spark, empty_dir).isEmpty()
