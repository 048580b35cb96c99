"""Tables and reports with storage layouts optimized for their access patterns."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallygram.jobs.standing import (
    extend_history,
    rank_posts_against_history,
    store_history,
)
from tallygram.operators import terms
from tallygram.plans import sql
from tallygram.sinks.clustering import cluster_table
from tallygram.sinks.versions import VersionedReport
from tallygram.sources.tables import read_table
from tallygram.workspace import new_folder_path

FIRST_VERSION_UNTIL = datetime(2025, 7, 1, tzinfo=UTC)
ABANDONED_VERSION_UNTIL = datetime(2025, 10, 1, tzinfo=UTC)
HISTORY_UNTIL = datetime(2023, 12, 1, tzinfo=UTC)
LOAD_STARTS = (
    datetime(2023, 10, 1, tzinfo=UTC),
    datetime(2023, 11, 1, tzinfo=UTC),
    HISTORY_UNTIL,
)


def report_versions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish a document frequency report twice, roll it back, and return every version.

    A third write is staged between the two publishes but never committed, so it creates no version.
    """
    report = VersionedReport(
        spark, output or new_folder_path(spark, "frequency-versions")
    )
    titles_df = read_table(spark, data_dir, "title_lines", spread=True)
    received_at = col("received_at")

    def compute_frequencies(lines_df: DataFrame) -> DataFrame:
        return terms.document_frequency(lines_df).toDF("key", "value")

    first_version = report.publish(
        compute_frequencies(titles_df.where(received_at < FIRST_VERSION_UNTIL))
    )
    report.stage(
        compute_frequencies(titles_df.where(received_at < ABANDONED_VERSION_UNTIL))
    )
    report.publish(compute_frequencies(titles_df))
    report.roll_back(first_version.number)

    current_number = report.version().number
    version_dfs = (
        report.read(number).selectExpr(
            f"{number} AS version",
            "key AS term",
            "bigint(value) AS doc_freq",
            f"{number == current_number} AS is_current",
        )
        for number, *_ in report.history()
    )
    return reduce(DataFrame.union, version_dfs)


REPORT_VERSIONS_SQL = f"""
SELECT version, term, count(*) AS doc_freq, version = 3 AS is_current
FROM (SELECT received_at, unnest({sql.distinct_terms("line")}) AS term FROM title_lines)
JOIN (VALUES (1), (2), (3)) AS versions(version) ON version = 2 OR received_at < TIMESTAMP '2025-07-01'
GROUP BY version, term
"""


def new_post_standing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each post loaded from December 2023 onward against its owner's stored post history."""
    posts_df = read_table(spark, data_dir, "forum_posts")
    is_new = col("loaded_at") >= HISTORY_UNTIL
    users_df = read_table(spark, data_dir, "forum_users")
    history = store_history(
        posts_df.where(~is_new),
        users_df,
        output or new_folder_path(spark, "owner-history"),
    )
    return rank_posts_against_history(history, posts_df.where(is_new))


NEW_POST_STANDING_SQL = f"""
SELECT new.post_id, new.user_id, display_name AS name, up_votes, count(old.score) AS earlier_posts,
       avg(old.score) AS earlier_mean,
       CASE WHEN new.score IS NOT NULL THEN count(*) FILTER (old.score < new.score) END AS beaten
FROM (SELECT * FROM {sql.POSTS} WHERE loaded_at >= TIMESTAMP '2023-12-01') AS new
LEFT JOIN (SELECT * FROM {sql.SCORED_POSTS} WHERE loaded_at < TIMESTAMP '2023-12-01') AS old USING (user_id)
LEFT JOIN {sql.USERS} USING (user_id)
GROUP BY new.post_id, new.user_id, new.score, display_name, up_votes
"""


def monthly_post_standing(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank each post against its owner's posts from all earlier loads, updating the stored history incrementally.

    There are three batches, labeled in the ``load`` column: October 2023, November, and December onward. Each is ranked
    against the history and then appended to it.
    """
    posts_df = read_table(spark, data_dir, "forum_posts")
    loaded_at = col("loaded_at")
    users_df = read_table(spark, data_dir, "forum_users")
    history = store_history(
        posts_df.where(loaded_at < LOAD_STARTS[0]),
        users_df,
        output or new_folder_path(spark, "owner-history"),
    )
    ranked_dfs = []
    for start, end in pairwise([*LOAD_STARTS, None]):
        batch_df = posts_df.where(
            (loaded_at >= start) & (loaded_at < end if end else True)
        )
        label = f"{start:%Y-%m}"
        ranked_dfs.append(
            rank_posts_against_history(history, batch_df).withColumn("load", lit(label))
        )
        history = extend_history(history, batch_df, label)
    return reduce(DataFrame.union, ranked_dfs)


MONTHLY_POST_STANDING_SQL = f"""
SELECT new.post_id, new.user_id, display_name AS name, up_votes, count(old.score) AS earlier_posts,
       avg(old.score) AS earlier_mean,
       CASE WHEN new.score IS NOT NULL THEN count(*) FILTER (old.score < new.score) END AS beaten,
       strftime(new.start, '%Y-%m') AS "load"
FROM (SELECT post_id, user_id, score, max(start) AS start
      FROM {sql.POSTS}
      JOIN (VALUES (TIMESTAMP '2023-10-01'), (TIMESTAMP '2023-11-01'), (TIMESTAMP '2023-12-01')) AS loads(start)
        ON loaded_at >= start
      GROUP BY post_id, user_id, score) AS new
LEFT JOIN {sql.USERS} USING (user_id)
LEFT JOIN {sql.SCORED_POSTS} AS old ON old.user_id = new.user_id AND old.loaded_at < new.start
GROUP BY new.post_id, new.user_id, new.score, new.start, display_name, up_votes
"""


def post_file_layout(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cluster the posts table by owner and creation time for data skipping, and return each post's file ID."""
    source_path = f"{data_dir}/forum_posts.parquet"
    cluster_cols = ("owner_user_id", "created_at")
    table = cluster_table(
        spark,
        source_path,
        output or new_folder_path(spark, "clustered-posts"),
        cluster_cols,
        "post_id",
    )
    return table.read().selectExpr(
        "post_id", *cluster_cols, "bigint(file_id) AS file_id"
    )
