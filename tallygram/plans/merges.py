"""Incremental maintenance: each query runs an initial load, merges in later batches and returns the result."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallygram.jobs.merges import (
    IndexStore,
    NgramStore,
    OwnerStatisticsStore,
    PostStore,
    UserStore,
)
from tallygram.plans import sql
from tallygram.sources.tables import read_table
from tallygram.workspace import new_folder_path

# Batch boundaries: each timestamp ends one batch (exclusive) and starts the next (inclusive).
INDEX_CUTOFFS = (datetime(2025, 10, 1, tzinfo=UTC),)
NGRAM_CUTOFFS = (datetime(2025, 7, 1, tzinfo=UTC), datetime(2025, 10, 1, tzinfo=UTC))
STATISTICS_CUTOFFS = (datetime(2023, 12, 1, tzinfo=UTC),)


def _split_into_batches(
    rows: DataFrame, arrival_col: str, cutoffs: tuple[datetime, ...]
) -> list[tuple[DataFrame, str]]:
    """Split the rows by arrival timestamp at each cutoff and return ``(batch, label)`` pairs."""
    batches = []
    for cutoff in cutoffs:
        batches.append(rows.where(col(arrival_col) < cutoff))
        rows = rows.where(col(arrival_col) >= cutoff)
    return [
        (batch, f"delivery-{number}")
        for number, batch in enumerate([*batches, rows], start=1)
    ]


def merge_post_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest post dump and return the stored posts. Stale versions do not overwrite newer ones."""
    store = PostStore(spark, output or new_folder_path(spark, "post-store"))
    store.load(read_table(spark, data_dir, "forum_posts", spread=True))
    merged = store.merge(
        read_table(spark, data_dir, "post_dump", spread=True), "newest-dump"
    )
    return merged.select(
        "post_id",
        "action",
        "owner_user_id",
        "score",
        "view_count",
        "title",
        "body",
        "active_at",
    )


MERGE_POST_DUMP_SQL = f"""
WITH versions AS (
    SELECT post_id, owner_user_id, score, view_count, title, body, active_at::TIMESTAMP AS active_at,
           true AS stored, 0 AS line_id FROM {sql.POSTS}
    UNION ALL
    SELECT post_id, owner_user_id, score, view_count, title, body, active_at, false, line_id
    FROM {sql.DUMP_POSTS} WHERE post_id IS NOT NULL AND NOT bad_content)
SELECT post_id, CASE WHEN stored THEN 'kept' WHEN bool_or(stored) OVER (PARTITION BY post_id) THEN 'updated'
                     ELSE 'inserted' END AS action, owner_user_id, score, view_count, title, body, active_at
FROM versions
QUALIFY row_number() OVER (PARTITION BY post_id ORDER BY active_at DESC NULLS LAST, stored DESC, line_id DESC) = 1
"""


def merge_user_dump(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Upsert the latest user dump and return the changes for each existing or new user."""
    store = UserStore(spark, output or new_folder_path(spark, "user-store"))
    store.load(read_table(spark, data_dir, "forum_users"))
    return store.merge(
        read_table(spark, data_dir, "user_dump", spread=True), "newest-dump"
    )


MERGE_USER_DUMP_SQL = f"""
SELECT user_id,
       CASE WHEN s.records IS NULL THEN 'inserted' WHEN d.records IS NULL THEN 'absent'
            WHEN (s.display_name, s.up_votes) = (d.display_name, d.up_votes) THEN 'unchanged'
            ELSE 'updated' END AS action,
       coalesce(d.display_name, s.display_name) AS display_name, coalesce(d.up_votes, s.up_votes) AS up_votes,
       s.display_name AS old_name, s.up_votes AS old_up_votes
FROM {sql.USERS} s FULL JOIN {sql.deduplicate_users(sql.DUMP_USERS)} d USING (user_id)
"""


def inverted_index_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored inverted index after applying the last quarter's title inserts, updates and deletes."""
    store = IndexStore(spark, output or new_folder_path(spark, "index-store"))
    for batch, label in _split_into_batches(
        read_table(spark, data_dir, "numbered_titles"), "received_at", INDEX_CUTOFFS
    ):
        store.merge(batch, label)
    return store.read()


INVERTED_INDEX_UPSERT_SQL = f"""
WITH latest AS (
    SELECT doc_id, text FROM {sql.NUMBERED_TITLES}
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY received_at DESC, line_id DESC) = 1)
SELECT term, doc_id FROM (SELECT unnest({sql.distinct_terms("text")}) AS term, doc_id FROM latest)
QUALIFY count(*) OVER (PARTITION BY term) > 3
"""


def ngram_counts_merge(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge three batches of abstracts and return each frequent n-gram with the batch in which it became frequent."""
    store = NgramStore(spark, output or new_folder_path(spark, "ngram-store"))
    abstracts = read_table(spark, data_dir, "abstract_lines", spread=True)
    for batch, label in _split_into_batches(abstracts, "received_at", NGRAM_CUTOFFS):
        store.merge(batch, label)
    return store.frequent()


NGRAM_COUNTS_MERGE_SQL = f"""
SELECT ngram, count(*) AS occurrences,
       CASE WHEN count(*) FILTER (received_at < TIMESTAMPTZ '2025-07-01 00:00:00+00') > 1000 THEN 1
            WHEN count(*) FILTER (received_at < TIMESTAMPTZ '2025-10-01 00:00:00+00') > 1000 THEN 2
            ELSE 3 END AS frequent_since
FROM {sql.ngrams("abstract_lines", "line_id, received_at")} GROUP BY ngram HAVING count(*) > 1000
"""


def user_stats_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the stored title statistics per owner after refreshing the owners with posts in the latest batch."""
    store = OwnerStatisticsStore(
        spark, output or new_folder_path(spark, "statistics-store")
    )
    initial_batch, latest_batch = _split_into_batches(
        read_table(spark, data_dir, "forum_posts"), "loaded_at", STATISTICS_CUTOFFS
    )
    store.merge(*initial_batch)
    return store.merge(*latest_batch)


USER_STATS_REFRESH_SQL = f"""
SELECT user_id, count(*) AS posts, avg(title_len) AS title_mean, median(title_len) AS title_median,
       min(title_len) AS title_min, max(title_len) AS title_max,
       CASE WHEN bool_and(fresh) THEN 'inserted' WHEN bool_or(fresh) THEN 'updated' ELSE 'kept' END AS action
FROM (SELECT user_id, coalesce(length(title)::DOUBLE, 0.5) AS title_len,
             loaded_at >= TIMESTAMPTZ '2023-12-01 00:00:00+00' AS fresh FROM {sql.POSTS})
WHERE user_id IS NOT NULL GROUP BY user_id
"""
