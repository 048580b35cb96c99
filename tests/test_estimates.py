"""Test that approximate queries stay within their error bounds, using brute-force counts as the reference."""

from __future__ import annotations

from collections import Counter, defaultdict

import pytest

from tallygram.operators import sketches
from tallygram.plans import estimates
from tallygram.sources.tables import SCHEMAS
from tests.builders import (
    make_df,
    reference_clean_body,
    reference_ngrams,
    plain_tokens,
    collect_sorted,
    read_table_rows,
)


def get_posts_with_owner_and_body(tables):
    return [
        row
        for row in read_table_rows(tables, "forum_posts")
        if None not in (row["owner_user_id"], row["body"])
    ]


def test_monthly_and_cumulative_distinct_ngrams(spark, tables):
    ngrams = defaultdict(list)
    for row in read_table_rows(tables, "abstract_lines"):
        for n in (1, 2, 3, 4):
            for ngram in reference_ngrams(row["line"], n):
                ngrams[row["received_at"].date().replace(day=1), n].append(ngram)

    actual = collect_sorted(estimates.approx_distinct_ngrams(spark, tables))
    assert [row[:2] for row in actual] == sorted(ngrams)
    seen = defaultdict(set)
    for month, n, occurrences, monthly_distinct, cumulative_distinct in actual:
        seen[n].update(ngrams[month, n])
        assert occurrences == len(ngrams[month, n])
        assert monthly_distinct == pytest.approx(
            len(set(ngrams[month, n])), rel=0.05, abs=3
        )
        assert cumulative_distinct == pytest.approx(len(seen[n]), rel=0.05, abs=3)


def test_heavy_ngrams_have_no_false_negatives(spark, tables, monkeypatch):
    monkeypatch.setattr(sketches, "_MERGE_FAN_IN", 2)
    lines_df = spark.read.parquet(f"{tables}/abstract_lines.parquet").repartition(6)
    for actual in (
        estimates.approx_heavy_ngrams(spark, tables).collect(),
        sketches.heavy_ngrams(lines_df).collect(),
    ):
        for n in (2, 3, 4):
            texts = (row["line"] for row in read_table_rows(tables, "abstract_lines"))
            counts = Counter(
                ngram for text in texts for ngram in reference_ngrams(text, n)
            )
            total, heavy_hitters = counts.total(), [row for row in actual if row.n == n]
            assert {
                ngram for ngram, count in counts.items() if count > total / 1000
            } <= {row.ngram for row in heavy_hitters}
            for row in heavy_hitters:
                assert row.total == total and counts[row.ngram] >= total / 2000
                assert 0 <= row.estimate - counts[row.ngram] <= total / 2000


def test_quantiles_are_observed_lengths_within_rank_error(spark, tables):
    lengths_by_user = defaultdict(list)
    for row in get_posts_with_owner_and_body(tables):
        lengths_by_user[row["owner_user_id"]].append(
            len(reference_clean_body(row["body"]))
        )

    actual = collect_sorted(estimates.approx_user_quantiles(spark, tables))
    assert [row[0] for row in actual] == sorted(lengths_by_user)
    for user_id, n_posts, *quantiles in actual:
        lengths = lengths_by_user[user_id]
        assert n_posts == len(lengths) and quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            assert estimate in lengths
            assert (
                sum(length < estimate for length in lengths)
                <= (probability + 0.005) * n_posts + 1
            )
            assert (
                sum(length <= estimate for length in lengths)
                >= (probability - 0.005) * n_posts
            )


def test_term_reach(spark, tables):
    posts_by_term = defaultdict(set)
    owners_by_term = defaultdict(set)
    for row in get_posts_with_owner_and_body(tables):
        for term in plain_tokens(reference_clean_body(row["body"])):
            posts_by_term[term].add(row["post_id"])
            owners_by_term[term].add(row["owner_user_id"])

    actual = estimates.approx_term_reach(spark, tables).collect()
    assert {row.term: row.posts for row in actual} == {
        term: len(ids) for term, ids in posts_by_term.items() if len(ids) > 3
    }
    for row in actual:
        assert 1 <= row.owners <= row.posts
        assert row.owners == pytest.approx(
            len(owners_by_term[row.term]), rel=0.05, abs=1
        )


def test_file_skipping_has_no_false_negatives(spark, tables, tmp_path):
    terms_by_file = defaultdict(set)
    for row in read_table_rows(tables, "abstract_lines"):
        terms_by_file[row["file_name"]].update(plain_tokens(row["line"]))
    terms_by_query = {
        row["query_id"]: set(plain_tokens(row["query_text"]))
        for row in read_table_rows(tables, "search_queries")
    }
    pairs = [
        (query_id, name)
        for query_id, query_terms in terms_by_query.items()
        if query_terms
        for name in terms_by_file
    ]
    relevant = {
        (query_id, name)
        for query_id, name in pairs
        if terms_by_query[query_id] <= terms_by_file[name]
    }

    actual = collect_sorted(
        estimates.file_skipping_filters(spark, tables, str(tmp_path / "summaries"))
    )
    assert relevant <= set(actual) and len(actual) - len(relevant) <= 0.02 * (
        len(pairs) - len(relevant)
    )
    summaries = spark.read.parquet(str(tmp_path / "summaries")).collect()
    assert sorted(row.file_name for row in summaries) == sorted(terms_by_file)
    assert all(
        len(row.fingerprints) <= 3 * len(terms_by_file[row.file_name])
        for row in summaries
    )


def test_large_vocabulary_summary_is_split_into_pages(spark):
    lines_df = spark.range(100_000).selectExpr(
        "'big' AS file_name", "concat('w', id) AS line"
    )
    summaries_df = sketches.file_summaries(lines_df)
    queries = [(number, f"w{number} w7", None) for number in range(99_000, 101_000)]
    queries_df = make_df(spark, queries, SCHEMAS["search_queries"])
    matched_ids = {
        row.query_id
        for row in sketches.files_to_read(summaries_df, queries_df).collect()
    }
    assert summaries_df.count() == 4
    assert set(range(99_000, 100_000)) <= matched_ids and len(matched_ids) <= 1010
