"""Statistics over the post and user tables of a Q&A forum."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygram.operators import posts, users
from tallygram.plans import sql
from tallygram.sources.tables import read_table


def _read_posts(
    spark: SparkSession, data_dir: str, *, spread: bool = False
) -> DataFrame:
    return read_table(spark, data_dir, "forum_posts", spread=spread)


def _read_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "forum_users")


def post_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each post's cleaned body, plus the title length, score and body length used in the owner statistics."""
    features = posts.post_features(_read_posts(spark, data_dir, spread=True))
    return features.select(
        "post_id", "user_id", "clean_body", "title_len", "score", "body_len"
    ).distinct()


POST_FEATURES_SQL = f"SELECT * FROM {sql.features(sql.POSTS)}"


def all_user_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six post statistics in wide format, with one row per owner."""
    return posts.owner_statistics(_read_posts(spark, data_dir))


ALL_USER_POST_STATS_SQL = f"SELECT * FROM {sql.owner_statistics('forum_posts')}"


def observed_user_post_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute owner statistics over non-null values only, including the correlation between score and view count."""
    return posts.observed_owner_statistics(_read_posts(spark, data_dir))


OBSERVED_USER_POST_STATS_SQL = f"""
SELECT user_id, count(*) AS posts, count(title) AS titled_posts, avg(length(title)) AS title_mean,
       median(length(title)) AS title_median, min(length(title)) AS title_min, max(length(title)) AS title_max,
       count(*) FILTER (score IS NOT NULL AND view_count IS NOT NULL) AS pairs,
       {sql.pearson("score", "view_count")} AS corr_score_views
FROM {sql.POSTS} WHERE user_id IS NOT NULL GROUP BY user_id
"""


def all_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the post count and mean score per owner, joined with the user's name and up-votes."""
    return users.user_activity(
        _read_posts(spark, data_dir), _read_users(spark, data_dir)
    ).select(*users.ACTIVITY_COLUMNS)


ALL_USER_ACTIVITY_SQL = (
    f"SELECT * EXCLUDE (report_line) FROM {sql.activity('forum_posts', 'forum_users')}"
)


def user_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all owners by the total score of their posts."""
    return users.rank_owners(_read_posts(spark, data_dir), _read_users(spark, data_dir))


USER_RANKING_SQL = f"""
SELECT user_id, display_name AS name, posts, total_score, rank() OVER (ORDER BY total_score DESC) AS score_rank,
       (rank() OVER (ORDER BY total_score) - 1) / count(*) OVER () AS share_below
FROM (SELECT user_id, count(*) AS posts, sum(score)::BIGINT AS total_score FROM {sql.SCORED_POSTS} GROUP BY user_id)
LEFT JOIN {sql.USERS} USING (user_id)
"""


def top_posts_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's top three posts by score, along with that owner's median score."""
    return posts.top_posts(_read_posts(spark, data_dir))


TOP_POSTS_PER_USER_SQL = f"""
SELECT user_id,
       row_number() OVER (PARTITION BY user_id ORDER BY score DESC, view_count DESC NULLS LAST, post_id) AS post_rank,
       post_id, score, title, median(score) OVER (PARTITION BY user_id) AS median_score
FROM {sql.SCORED_POSTS} QUALIFY post_rank <= 3
"""


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the posts-to-users join for missing, incomplete or conflicting user records and users with no posts."""
    return users.join_coverage(
        _read_posts(spark, data_dir), _read_users(spark, data_dir)
    )


JOIN_COVERAGE_SQL = f"""
WITH counted AS (
    SELECT user_id, count(post_id) AS posts, count(*) - count(post_id) AS user_rows,
           count(DISTINCT (display_name, up_votes)) FILTER (display_name <> '' AND up_votes IS NOT NULL) AS versions
    FROM (SELECT user_id, post_id FROM {sql.POSTS} UNION ALL BY NAME SELECT * FROM forum_users)
    WHERE user_id IS NOT NULL GROUP BY user_id)
SELECT *, CASE WHEN user_rows = 0 THEN 'no_user' WHEN versions = 0 THEN 'incomplete_user'
               WHEN posts = 0 THEN 'no_posts' ELSE 'matched' END AS status
FROM counted
"""


def post_feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between score, view count, title length and body length."""
    return posts.feature_correlations(_read_posts(spark, data_dir, spread=True))


POST_FEATURE_CORRELATIONS_SQL = f"""
WITH cells AS (
    SELECT post_id, unnest(['body_len', 'score', 'title_len', 'view_count']) AS feature,
           unnest([length({sql.cleaned("body")}), score, length(title), view_count]) AS value
    FROM {sql.POSTS}
), points AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, a.value AS x, b.value AS y
    FROM cells a JOIN cells b USING (post_id) WHERE a.feature < b.feature AND x IS NOT NULL AND y IS NOT NULL
), ranked AS (
    SELECT *, (rank() OVER by_x + count(*) OVER by_x) / 2 AS rank_x,
           (rank() OVER by_y + count(*) OVER by_y) / 2 AS rank_y
    FROM points WINDOW by_x AS (PARTITION BY feature_a, feature_b ORDER BY x),
                       by_y AS (PARTITION BY feature_a, feature_b ORDER BY y))
SELECT feature_a, feature_b, count(x) AS posts, {sql.pearson("x", "y")} AS pearson,
       {sql.pearson("rank_x", "rank_y")} AS spearman
FROM (VALUES ('body_len', 'score'), ('body_len', 'title_len'), ('body_len', 'view_count'),
             ('score', 'title_len'), ('score', 'view_count'), ('title_len', 'view_count')) pairs(feature_a, feature_b)
LEFT JOIN ranked USING (feature_a, feature_b) GROUP BY feature_a, feature_b
"""


def monthly_user_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's post count and mean score by month, with running totals."""
    return posts.monthly_activity(_read_posts(spark, data_dir))


MONTHLY_USER_ACTIVITY_SQL = f"""
SELECT user_id, date_trunc('month', created_at)::DATE AS month_start, count(*) AS posts, avg(score) AS avg_score,
       (sum(count(*)) OVER w)::BIGINT AS posts_to_date, (sum(sum(score)) OVER w)::BIGINT AS score_to_date
FROM {sql.SCORED_POSTS} GROUP BY user_id, month_start WINDOW w AS (PARTITION BY user_id ORDER BY month_start)
"""


def post_stats_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up forum-wide score statistics by month, year and all time, for titled and untitled posts."""
    return posts.score_rollup(_read_posts(spark, data_dir))


POST_STATS_ROLLUP_SQL = f"""
SELECT coalesce(month, year, 'all') AS period, coalesce(titling, 'all') AS kind, count(*) AS posts,
       count(DISTINCT user_id) AS owners, avg(score) AS score_mean, median(score) AS score_median,
       min(score) AS score_min, max(score) AS score_max
FROM (SELECT *, strftime(created_at, '%Y') AS year, strftime(created_at, '%Y-%m') AS month,
             if(title IS NULL, 'untitled', 'titled') AS titling FROM {sql.POSTS})
GROUP BY ROLLUP (year, month), ROLLUP (titling) HAVING count(*) > 0
"""


def scores_by_upvote_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute score statistics bucketed by the number of up-votes the post's owner has cast."""
    return users.scores_by_upvote_band(
        _read_posts(spark, data_dir), _read_users(spark, data_dir)
    )


SCORES_BY_UPVOTE_BAND_SQL = f"""
SELECT coalesce(CASE WHEN up_votes <= 0 THEN 0 ELSE length(up_votes::VARCHAR) END, -1) AS band,
       count(DISTINCT user_id) AS owners, count(*) AS posts, avg(score) AS score_mean, median(score) AS score_median
FROM {sql.SCORED_POSTS} LEFT JOIN {sql.USERS} USING (user_id) GROUP BY band
"""


def user_top_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each owner's five most distinctive title terms, ranked by TF-IDF weight."""
    return posts.owner_top_terms(_read_posts(spark, data_dir, spread=True))


USER_TOP_TERMS_SQL = f"""
WITH used AS (
    SELECT user_id, term, count(*) AS posts, count(*) OVER (PARTITION BY term) AS owners
    FROM (SELECT user_id, unnest({sql.distinct_terms("title")}) AS term FROM {sql.POSTS} WHERE user_id IS NOT NULL)
    GROUP BY user_id, term)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY round(weight, 6) DESC, term) AS term_rank,
       term, posts, weight
FROM (SELECT *, posts * ln((SELECT count(DISTINCT user_id) FROM used) / owners) AS weight FROM used)
QUALIFY term_rank <= 5
"""


def search_experts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five owners for each saved search, ranked by the total score of their matching posts."""
    searches = read_table(spark, data_dir, "search_queries")
    return users.find_experts(
        _read_posts(spark, data_dir, spread=True),
        _read_users(spark, data_dir),
        searches,
    )


SEARCH_EXPERTS_SQL = f"""
WITH bodies AS MATERIALIZED (SELECT user_id, score, {sql.distinct_terms(sql.cleaned("body"))} AS terms FROM {sql.SCORED_POSTS}
), totals AS (
    SELECT query_id, user_id, count(*) AS posts, sum(score)::BIGINT AS total_score
    FROM bodies JOIN {sql.SEARCHES} ON list_has_all(terms, wanted) GROUP BY query_id, user_id)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY total_score DESC, user_id) AS expert_rank,
       user_id, posts, total_score, display_name AS name
FROM totals LEFT JOIN {sql.USERS} USING (user_id) QUALIFY expert_rank <= 5
"""
