"""Streaming jobs, each backfilled from an archived table in several micro-batches.

Rerunning a query with the same ``output`` resumes from where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygram.plans import sql
from tallygram.sources.tables import SCHEMAS, read_table
from tallygram.streaming.base import StreamJob
from tallygram.streaming.forum import DailyPostStream, UserActivityStream
from tallygram.streaming.names import NameBlockStream
from tallygram.streaming.replay import replay
from tallygram.streaming.text import (
    DocumentFrequencyStream,
    InvertedIndexStream,
    SearchAlertStream,
    WindowedNgramStream,
)
from tallygram.workspace import new_folder_path


def _replay_table(job: StreamJob, data_dir: str, table: str) -> DataFrame:
    return replay(job, f"{data_dir}/{table}.parquet", SCHEMAS[table])


def stream_document_frequency(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each term's document frequency and first- and last-seen timestamps from a stream of titles."""
    job = DocumentFrequencyStream(
        spark, output or new_folder_path(spark, "frequency-stream")
    )
    return _replay_table(job, data_dir, "title_lines")


STREAM_DOCUMENT_FREQUENCY_SQL = f"""
SELECT term, count(*) AS doc_freq, min(received_at) AS first_seen, max(received_at) AS last_seen
FROM (SELECT received_at, unnest({sql.distinct_terms("line")}) AS term FROM title_lines) GROUP BY term
"""


def stream_search_alerts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Emit an alert when an incoming numbered title matches a saved search, deduplicated by query and document ID."""
    queries_df = read_table(spark, data_dir, "search_queries")
    job = SearchAlertStream(
        spark, output or new_folder_path(spark, "alert-stream"), queries_df
    )
    return _replay_table(job, data_dir, "numbered_titles")


STREAM_SEARCH_ALERTS_SQL = f"""
WITH titles AS MATERIALIZED (SELECT doc_id, {sql.distinct_terms("full_text")} AS terms FROM {sql.NUMBERED_TITLES})
SELECT DISTINCT query_id, doc_id
FROM titles JOIN {sql.SEARCHES} ON list_has_all(terms, wanted) AND NOT list_has_any(terms, unwanted)
"""


def stream_inverted_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Incrementally index incoming numbered titles, publishing a term once it occurs in more than three documents."""
    job = InvertedIndexStream(spark, output or new_folder_path(spark, "index-stream"))
    return _replay_table(job, data_dir, "numbered_titles")


STREAM_INVERTED_INDEX_SQL = f"SELECT term, doc_id FROM {sql.POSTINGS} QUALIFY count(*) OVER (PARTITION BY term) > 3"


def stream_windowed_ngrams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find frequent n-grams in incoming titles over four-week windows that slide by two weeks."""
    job = WindowedNgramStream(spark, output or new_folder_path(spark, "ngram-stream"))
    return _replay_table(job, data_dir, "title_lines")


STREAM_WINDOWED_NGRAMS_SQL = f"""
WITH windowed AS (
    SELECT line_id, line,
           DATE '1970-01-01' + 14 * (floor(epoch(received_at) / 86400 / 14)::INTEGER - unnest([0, 1])) AS window_start
    FROM title_lines)
SELECT window_start, ngram, count(*) AS occurrences
FROM {sql.ngrams("windowed", "line_id, window_start")} GROUP BY window_start, ngram HAVING count(*) > 3
"""


def stream_name_blocks(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each name block's member count, mention count and first-seen time from a stream of author lists."""
    job = NameBlockStream(spark, output or new_folder_path(spark, "block-stream"))
    return _replay_table(job, data_dir, "name_lines")


STREAM_NAME_BLOCKS_SQL = f"""
SELECT block_key, count(DISTINCT name) AS members, count(*) AS mentions, min(received_at) AS first_seen
FROM {sql.blocks(sql.MENTIONS)} GROUP BY block_key
"""


def stream_user_activity(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain each owner's post count and mean score from incoming dump lines, using each post's latest version."""
    users_df = read_table(spark, data_dir, "forum_users")
    job = UserActivityStream(
        spark, output or new_folder_path(spark, "activity-stream"), users_df
    )
    return _replay_table(job, data_dir, "post_dump")


STREAM_USER_ACTIVITY_SQL = f"""
WITH latest AS (
    SELECT * FROM {sql.DUMP_POSTS} WHERE post_id IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY post_id))
SELECT * EXCLUDE (report_line) FROM {sql.activity("latest", "forum_users")}
"""


def stream_daily_post_stats(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deduplicate redelivered posts and compute daily statistics, counting posts over a day late separately."""
    job = DailyPostStream(spark, output or new_folder_path(spark, "daily-stream"))
    return _replay_table(job, data_dir, "forum_posts")


STREAM_DAILY_POST_STATS_SQL = f"""
SELECT created_at::DATE AS post_day, count(*) FILTER (NOT late) AS posts, count(*) FILTER (late) AS late_posts,
       avg(score) FILTER (NOT late) AS avg_score, min(score) FILTER (NOT late) AS min_score,
       max(score) FILTER (NOT late) AS max_score
FROM (SELECT *, loaded_at > created_at + INTERVAL 24 HOURS AS late FROM {sql.POSTS}) GROUP BY post_day
"""
