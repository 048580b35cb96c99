"""Tests for the physical plan properties that operators rely on at scale."""

from __future__ import annotations

import re

import pytest

from tallygram.operators import ngrams, search, terms
from tallygram.plans import forum, steps
from tallygram.plans.search import boolean_search, proximity_search
from tallygram.sinks.deliveries import SumTable, UpsertTable
from tallygram.sources.dumps import POST_SCHEMA, parse_rows
from tallygram.sources.faults import filter_valid_rows
from tallygram.sources.lines import extract_numbered_texts
from tallygram.sources.tables import read_table
from tallygram.workspace import materialize_with_stats
from tests.builders import make_df, physical_plan


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def test_word_search_does_not_shuffle(spark, odd_dir):
    titles_df = extract_numbered_texts(read_table(spark, odd_dir, "numbered_titles"))
    assert (
        count_shuffles(physical_plan(search.filter_by_word(titles_df, "text", "the")))
        == 0
    )


@pytest.mark.parametrize(
    "count, expected_shuffles",
    [
        (terms.document_frequency, 1),
        (terms.term_counts, 1),
        (ngrams.count_ngrams, 1),
        (terms.term_frequencies, 0),
    ],
)
def test_counting_tokenizes_once_and_aggregates_before_shuffle(
    spark, odd_dir, count, expected_shuffles
):
    plan = physical_plan(count(read_table(spark, odd_dir, "abstract_lines")))
    assert count_shuffles(plan) == expected_shuffles and ("partial_" in plan) == bool(
        expected_shuffles
    )
    assert (
        plan.count("regexp_extract_all") == 1
        and "received_at" not in plan
        and "Python" not in plan
    )


def test_dump_lines_are_parsed_once_regardless_of_filters(spark, odd_dir):
    posts_df = filter_valid_rows(
        parse_rows(read_table(spark, odd_dir, "post_dump"), POST_SCHEMA)
    )
    assert (
        physical_plan(posts_df.where("score > 0 AND owner_user_id < 100")).count(
            "regexp_extract_all"
        )
        == 1
    )


def test_id_range_filter_is_pushed_down(spark, odd_dir):
    assert "GreaterThanOrEqual(owner_user_id,-99)" in physical_plan(
        steps.filter_id_range(spark, odd_dir)
    )


def test_top_posts_applies_partial_limit_before_shuffle(spark, odd_dir):
    assert re.search(
        r"row_number\(\), 3, Partial",
        physical_plan(forum.top_posts_per_user(spark, odd_dir)),
    )


@pytest.mark.parametrize(
    "query",
    [
        forum.all_user_activity,
        forum.observed_user_post_stats,
        forum.post_stats_rollup,
        forum.top_posts_per_user,
    ],
)
def test_statistics_prune_body_column_and_avoid_buffering_groups(spark, odd_dir, query):
    plan = physical_plan(query(spark, odd_dir))
    assert not re.search(
        "body|collect_list|percentile|SinglePartition|Cartesian|NestedLoop", plan
    )


@pytest.mark.parametrize("query", [boolean_search, proximity_search])
def test_search_pushes_term_filter_down_to_stored_index(spark, odd_dir, query):
    plan = physical_plan(query(spark, odd_dir))
    assert "In(term, [" in plan and odd_dir not in plan


@pytest.mark.parametrize("kind, value", [(UpsertTable, 3), (SumTable, 6)])
def test_small_key_set_is_pushed_down_to_every_table_scan(spark, tmp_path, kind, value):
    table = kind(spark, str(tmp_path), "key STRING, n BIGINT", ["key"])
    for n in (1, 2, 3):
        table.deliver(f"d{n}", make_df(spark, [("a", n), ("b", n)], table.schema))
    matched_df = table.matching(
        materialize_with_stats(make_df(spark, [("a",), ("c",)], "key STRING"))
    )
    plan = physical_plan(matched_df)
    assert matched_df.collect() == [("a", value)] and plan.count(
        "In(key, [a,c])"
    ) == plan.count("PushedFilters")
