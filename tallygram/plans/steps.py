"""Queries that expose the intermediate tables of the report jobs, for tracing how a result was computed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tallygram.functions.markup import clean_body
from tallygram.functions.names import prefix_key, surname_key
from tallygram.functions.numbers import correlation
from tallygram.jobs.reports import PROBE_NAME, SEARCH_WORD, STATISTICS_OWNER_RANGE
from tallygram.operators import (
    aggregates,
    blocking,
    index,
    ngrams,
    posts,
    search,
    terms,
    users,
)
from tallygram.plans import sql
from tallygram.plans.reports import NAME_BLOCKING_SQL
from tallygram.sources.lines import (
    extract_name_lists,
    extract_name_mentions,
    extract_numbered_texts,
)
from tallygram.sources.tables import read_table


def _read_numbered_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_numbered_texts(
        read_table(spark, data_dir, "numbered_titles", spread=True)
    )


def _read_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_name_mentions(
        read_table(spark, data_dir, "name_lines"), keep_empty=True
    )


def _features(spark: SparkSession, data_dir: str) -> DataFrame:
    return posts.post_features(
        aggregates.require_fields(
            read_table(spark, data_dir, "forum_posts"), ["owner_user_id"]
        )
    )


_FEATURES = f"(SELECT * FROM {sql.features('forum_posts')} WHERE user_id IS NOT NULL)"


def distinct_terms_per_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each title into one row per distinct term."""
    return terms.explode_distinct_terms(
        read_table(spark, data_dir, "title_lines", spread=True), keep=["line_id"]
    )


DISTINCT_TERMS_PER_RECORD_SQL = (
    f"SELECT DISTINCT line_id, unnest({sql.tokens('line')}) AS term FROM title_lines"
)


def expand_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each title into its 2-, 3- and 4-grams, without aggregating."""
    return ngrams.expand_ngrams(
        read_table(spark, data_dir, "title_lines", spread=True), keep=["line_id"]
    )


EXPAND_NGRAMS_SQL = f"SELECT * FROM {sql.ngrams('title_lines')}"


def filter_by_word(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the titles with a whole-word match for the search word."""
    titles_df = read_table(spark, data_dir, "title_lines")
    return search.filter_by_word(titles_df, "line", SEARCH_WORD).select(
        "line_id", "line"
    )


FILTER_BY_WORD_SQL = "SELECT line_id, line FROM title_lines WHERE contains(' ' || upper(line) || ' ', ' THE ')"


def distinct_ids_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the posting lists of the numbered titles in bounded-size chunks, with an ID count per chunk."""
    return index.chunk_posting_lists(
        index.postings(_read_numbered_titles(spark, data_dir))
    )


DISTINCT_IDS_BY_KEY_SQL = f"""
SELECT term, piece, string_agg(doc_id::VARCHAR, ',' ORDER BY doc_id) AS ids, count(*) AS id_count
FROM (SELECT *, (row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1) // {index.MAX_IDS_PER_CHUNK} AS piece
      FROM {sql.POSTINGS})
GROUP BY term, piece
"""


def sort_within_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank document IDs in ascending order within each term, starting at zero."""
    return index.rank_within_key(
        index.postings(_read_numbered_titles(spark, data_dir)), "term", "doc_id"
    )


SORT_WITHIN_GROUP_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY term ORDER BY doc_id) - 1 AS place FROM {sql.POSTINGS}
"""


def filter_min_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the terms that meet the minimum document frequency for indexing."""
    return index.posting_counts(
        index.postings(_read_numbered_titles(spark, data_dir)), index.MIN_DOCUMENTS
    )


FILTER_MIN_SUPPORT_SQL = f"SELECT term, count(*) AS doc_freq FROM {sql.POSTINGS} GROUP BY term HAVING count(*) > 3"


def filter_by_field_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID and field count of each name line with at most two fields."""
    return extract_name_lists(read_table(spark, data_dir, "name_lines")).selectExpr(
        "line_id", "size(names) AS fields"
    )


FILTER_BY_FIELD_COUNT_SQL = (
    f"SELECT line_id, len(names) AS fields FROM {sql.NAME_LISTS}"
)


def block_by_surname(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a surname blocking key to each name mention."""
    return _read_mentions(spark, data_dir).select(
        surname_key("name").alias("block_key"), "name"
    )


BLOCK_BY_SURNAME_SQL = (
    f"SELECT surname_key AS block_key, name FROM {sql.with_block_keys(sql.MENTIONS)}"
)


def block_by_initial_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Block name mentions by first initial and surname prefix, dropping those whose surname is too short."""
    keyed_df = _read_mentions(spark, data_dir).select(
        prefix_key("name").alias("block_key"), "name"
    )
    return keyed_df.where("block_key IS NOT NULL")


BLOCK_BY_INITIAL_PREFIX_SQL = f"""
SELECT prefix_key AS block_key, name FROM {sql.with_block_keys(sql.MENTIONS)} WHERE prefix_key IS NOT NULL
"""


def distinct_block_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct names in each block."""
    return blocking.block_members(_read_mentions(spark, data_dir))


DISTINCT_BLOCK_MEMBERS_SQL = (
    f"SELECT DISTINCT block_key, name FROM {sql.blocks(sql.MENTIONS)}"
)


def blocks_containing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the members of every block containing the probe name, reading directly from the line table."""
    return blocking.blocks_containing(_read_mentions(spark, data_dir), PROBE_NAME)


BLOCKS_CONTAINING_SQL = NAME_BLOCKING_SQL


def require_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user rows that have the fields required for the join."""
    return aggregates.require_fields(
        read_table(spark, data_dir, "forum_users"), ["up_votes"], ["display_name"]
    )


REQUIRE_FIELDS_SQL = (
    "SELECT * FROM forum_users WHERE length(display_name) > 0 AND up_votes IS NOT NULL"
)


def filter_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter posts to the owner ID range of the statistics report."""
    in_range_df = aggregates.in_id_range(
        read_table(spark, data_dir, "forum_posts"),
        "owner_user_id",
        STATISTICS_OWNER_RANGE,
    )
    return in_range_df.select("post_id", "owner_user_id", "score")


FILTER_ID_RANGE_SQL = "SELECT post_id, owner_user_id, score FROM forum_posts WHERE abs(owner_user_id) < 100"


def clean_post_bodies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip escaped markup from the body of each post row."""
    posts_df = read_table(spark, data_dir, "forum_posts", spread=True)
    return posts_df.select("post_id", clean_body("body").alias("clean_body"))


CLEAN_POST_BODIES_SQL = (
    f"SELECT post_id, {sql.cleaned('body')} AS clean_body FROM forum_posts"
)


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count post rows per owner."""
    return _features(spark, data_dir).groupBy("user_id").agg(expr("count(1) AS posts"))


COUNT_BY_KEY_SQL = (
    f"SELECT user_id, count(*) AS posts FROM {_FEATURES} GROUP BY user_id"
)


def mean_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean title length per owner."""
    return (
        _features(spark, data_dir)
        .groupBy("user_id")
        .agg(expr("avg(title_len) AS mean"))
    )


MEAN_BY_KEY_SQL = f"SELECT user_id, sum(title_len) / count(*) AS mean FROM {_FEATURES} GROUP BY user_id"


def median_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact median title length per owner."""
    length_stats_df = aggregates.distribution_by_key(
        _features(spark, data_dir), ["user_id"], "title_len"
    )
    return length_stats_df.select("user_id", "median")


MEDIAN_BY_KEY_SQL = (
    f"SELECT user_id, median(title_len) AS median FROM {_FEATURES} GROUP BY user_id"
)


def min_max_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the minimum and maximum title length per owner."""
    agg_exprs = expr("min(title_len) AS min"), expr("max(title_len) AS max")
    return _features(spark, data_dir).groupBy("user_id").agg(*agg_exprs)


MIN_MAX_BY_KEY_SQL = f"SELECT user_id, min(title_len) AS min, max(title_len) AS max FROM {_FEATURES} GROUP BY user_id"


def correlation_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Pearson correlation between score and body length per owner."""
    return (
        _features(spark, data_dir)
        .groupBy("user_id")
        .agg(correlation("score", "body_len").alias("r"))
    )


CORRELATION_BY_KEY_SQL = f"SELECT user_id, {sql.pearson('score', 'body_len')} AS r FROM {_FEATURES} GROUP BY user_id"


def one_row_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate users by ID and include the number of valid source rows for each."""
    return users.deduplicate_users(read_table(spark, data_dir, "forum_users"))


ONE_ROW_PER_USER_SQL = f"SELECT * FROM {sql.USERS}"


def join_totals_to_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and sum post scores per owner, then left join the user attributes."""
    totals_df = users.aggregate_owner_totals(read_table(spark, data_dir, "forum_posts"))
    joined_df = users.join_users(totals_df, read_table(spark, data_dir, "forum_users"))
    return joined_df.withColumn("total_score", expr("bigint(total_score)"))


JOIN_TOTALS_TO_USERS_SQL = f"""
SELECT owner_user_id AS user_id, count(*) AS posts, sum(score)::BIGINT AS total_score, display_name AS name, up_votes
FROM forum_posts LEFT JOIN {sql.USERS} ON user_id = owner_user_id
WHERE owner_user_id IS NOT NULL AND score IS NOT NULL GROUP BY owner_user_id, display_name, up_votes
"""
