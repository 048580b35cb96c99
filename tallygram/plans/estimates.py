"""Approximate queries with stated error bounds, for aggregations that are too expensive to compute exactly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, length

from tallygram.functions.dates import utc_period_start
from tallygram.functions.markup import clean_body
from tallygram.operators import sketches
from tallygram.operators.aggregates import require_fields
from tallygram.operators.posts import deduplicate_posts
from tallygram.sinks.tables import write_table
from tallygram.sources.tables import read_table
from tallygram.workspace import new_folder_path


def _read_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abstract_lines", spread=True)


def _read_posts_with_owner_and_body(spark: SparkSession, data_dir: str) -> DataFrame:
    return require_fields(
        read_table(spark, data_dir, "forum_posts", spread=True),
        ["owner_user_id", "body"],
    )


def approx_distinct_ngrams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Estimate the monthly growth in distinct terms and n-grams, to within 5%, from stored sketches."""
    abstracts = _read_abstracts(spark, data_dir).withColumn(
        "month_start", utc_period_start("received_at", "month")
    )
    monthly_sketches = sketches.distinct_ngram_sketches(abstracts, "month_start")
    stored_sketches = write_table(
        monthly_sketches, output or new_folder_path(spark, "sketches")
    )
    growth = sketches.distinct_ngram_growth(stored_sketches, "month_start")
    return growth.withColumnRenamed("distinct_in_period", "distinct_in_month")


def approx_heavy_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter n-grams (over 0.1% of occurrences for their n-gram size) without counting every n-gram."""
    return sketches.heavy_ngrams(_read_abstracts(spark, data_dir))


def approx_user_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 of cleaned body length per owner, with a rank error of at most 0.1%."""
    body_length = length(clean_body("body")).alias("length")
    lengths = _read_posts_with_owner_and_body(spark, data_dir).select(
        expr("owner_user_id AS user_id"), body_length
    )
    quantiles = sketches.quantiles_by_key(
        lengths, "user_id", "length", {"p50": 0.5, "p90": 0.9, "p99": 0.99}
    )
    return quantiles.withColumnRenamed("records", "posts")


def approx_term_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct owners using each term, to distinguish common terms from user-specific ones."""
    posts = deduplicate_posts(
        _read_posts_with_owner_and_body(spark, data_dir).selectExpr(
            "post_id", "owner_user_id AS user_id", "body"
        )
    )
    return sketches.term_reach(posts, clean_body("body"), "user_id").withColumnRenamed(
        "texts", "posts"
    )


def file_skipping_filters(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """List the abstract files that each saved search must scan, using only the stored per-file term summaries."""
    summaries = sketches.file_summaries(_read_abstracts(spark, data_dir))
    stored_summaries = write_table(
        summaries, output or new_folder_path(spark, "file-summaries")
    )
    return sketches.files_to_read(
        stored_summaries, read_table(spark, data_dir, "search_queries")
    )
