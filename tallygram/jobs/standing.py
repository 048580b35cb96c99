"""Rank new posts against their owners' score history.

The score and user tables are written once and co-bucketed by user id. Each batch reads only its owners' buckets,
and only the batch is shuffled. Merging the batch into the history afterwards rewrites only those buckets.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    element_at,
    expr,
    get,
    isnotnull,
    lag,
    lead,
    when,
)

from tallygram.functions.arrays import count_below
from tallygram.operators.joins import lookup, get_parallelism
from tallygram.operators.ordering import number_rows
from tallygram.operators.posts import distinct_posts, scored_posts
from tallygram.operators.users import deduplicate_users
from tallygram.sinks.buckets import MAX_BUCKETS, BucketedTable, write_bucketed
from tallygram.sinks.publish import publishing
from tallygram.workspace import materialize

SCORES_PER_ROW = 1023

_MIN_BUCKETS = 16


class OwnerHistory(NamedTuple):
    """Bucketed tables of per-owner score distributions (``scores``) and user records (``users``)."""

    scores: BucketedTable
    users: BucketedTable


def open_history(spark: SparkSession, path: str) -> OwnerHistory:
    """Open the tables published by ``store_history``."""
    return OwnerHistory(
        BucketedTable(spark, f"{path}/scores"), BucketedTable(spark, f"{path}/users")
    )


def store_history(
    posts: DataFrame, users: DataFrame, path: str, buckets: int | None = None
) -> OwnerHistory:
    """Publish the score distributions of deduplicated posts that have an owner, and one valid row per user.

    ``buckets`` defaults to a value based on the session's shuffle partitions. With more, a small batch reads less data.
    """
    spark = posts.sparkSession
    buckets = buckets or min(max(get_parallelism(spark), _MIN_BUCKETS), MAX_BUCKETS)
    with publishing(spark, path) as target:
        write_bucketed(
            _build_score_distributions(_count_scores(posts)),
            f"{target.draft}/scores",
            "user_id",
            buckets,
        )
        write_bucketed(
            _deduplicate_users(users), f"{target.draft}/users", "user_id", buckets
        )
    return open_history(spark, path)


def extend_history(history: OwnerHistory, batch: DataFrame, label: str) -> OwnerHistory:
    """Merge a batch of new posts into the history, giving the same result as a full rebuild.

    Earlier posts are not needed. Posts are deduplicated within the batch only. Each ``label`` is applied at most
    once, so an interrupted load can be retried.
    """
    if label in history.scores.labels:
        return history
    new_counts = materialize(_count_scores(batch))
    counts = _distributions_to_counts(history.scores.matching(new_counts)).unionByName(
        new_counts
    )
    merged = counts.groupBy("user_id", "score").agg(F.sum("count").alias("count"))
    return history._replace(
        scores=history.scores.update(label, _build_score_distributions(merged))
    )


def upsert_users(history: OwnerHistory, users: DataFrame, label: str) -> OwnerHistory:
    """Upsert one valid row per user in ``users`` and return the updated history. Other users are unchanged."""
    return history._replace(
        users=history.users.update(label, _deduplicate_users(users))
    )


def compact_history(
    history: OwnerHistory, path: str, buckets: int | None = None
) -> OwnerHistory:
    """Publish a copy of the history without obsolete files, rebucketing it if ``buckets`` is given."""
    spark = history.scores.spark
    with publishing(spark, path) as target:
        for name, table in history._asdict().items():
            table.compact(f"{target.draft}/{name}", buckets)
    return open_history(spark, path)


def rank_posts_against_history(history: OwnerHistory, batch: DataFrame) -> DataFrame:
    """Return each post in the batch with its owner's details, ``earlier_posts``, ``earlier_mean`` and ``beaten``.

    ``beaten`` counts the owner's earlier posts with a lower score, and is null if the post has no score. A new or null
    owner has no earlier posts. Posts in the batch are deduplicated and ranked independently of each other.
    """
    posts = materialize(distinct_posts(batch, "score"))
    # Pre-aggregate so each (owner, score) pair is looked up once, however many posts the owner has in the batch.
    batch_counts = history.scores.align(
        posts.dropna(subset="user_id").groupBy("user_id", "score").count()
    )
    batch_buckets = history.scores.touched_by(posts)
    scores = history.scores.read(batch_buckets).withColumnRenamed("user_id", "owner")
    join_condition = "owner = user_id AND (above IS NULL OR score > above) AND coalesce(score <= up_to, true)"
    num_lower = count_below(col("scores"), col("score"), SCORES_PER_ROW)
    # Array equality is null-safe for elements, so posts with a null score still match on this key.
    join_key = array("user_id", "score").alias("question")
    rankings = (
        batch_counts.join(scores, expr(join_condition), "left")
        .join(history.users.read(batch_buckets), "user_id", "left")
        .select(
            join_key,
            "count",
            "name",
            "up_votes",
            "posts",
            "mean",
            get("at_most", num_lower - 1).alias("beaten"),
        )
    )
    keyed_posts = posts.withColumn("question", when(isnotnull("user_id"), join_key))
    return lookup(keyed_posts, rankings, "question", "left", weight="count").selectExpr(
        "post_id",
        "user_id",
        "name",
        "up_votes",
        "coalesce(posts, 0) AS earlier_posts",
        "mean AS earlier_mean",
        "if(score IS NULL, NULL, coalesce(beaten, 0)) AS beaten",
    )


def _deduplicate_users(users: DataFrame) -> DataFrame:
    return deduplicate_users(users).selectExpr(
        "user_id", "display_name AS name", "up_votes"
    )


def _count_scores(posts: DataFrame) -> DataFrame:
    return scored_posts(posts).groupBy("user_id", "score").count()


def _distributions_to_counts(distributions: DataFrame) -> DataFrame:
    """Convert stored cumulative distributions back to the per-score counts produced by ``_count_scores``."""
    owner_window = Window.partitionBy("user_id").orderBy("above")
    with_offsets = distributions.withColumn(
        "below", lag(element_at("at_most", -1), 1, 0).over(owner_window)
    )
    counts_expr = "transform(scores, (score, i) -> (score AS score, at_most[i] - nvl(get(at_most, i - 1), below) AS count))"
    return with_offsets.selectExpr("user_id", f"inline({counts_expr})")


def _build_score_distributions(counts: DataFrame) -> DataFrame:
    """Collect each owner's distinct ``scores`` and cumulative post counts (``at_most``) into rows of bounded size.

    Each row covers the score range (``above``, ``up_to``] and repeats the owner's totals.
    """
    ranked_counts = number_rows(materialize(counts), ["user_id", "score"], "count").rows
    owner_stats = ranked_counts.groupBy("user_id").agg(
        expr("min(position) AS first"),
        expr("min(weight_before) AS others"),
        expr("count(1) AS levels"),
        expr("sum(count) AS posts"),
        expr(
            "double(sum(CAST(score AS DECIMAL(19, 0)) * CAST(count AS DECIMAL(18, 0)))) / sum(count) AS mean"
        ),
    )
    cumulative_expr = "(score, weight_before + count - others AS at_most)"
    chunks = (
        lookup(ranked_counts, owner_stats, "user_id", weight="levels")
        .groupBy(
            "user_id",
            expr(f"(position - first) DIV {SCORES_PER_ROW} AS piece"),
            "posts",
            "mean",
        )
        .agg(
            expr(f"sort_array(collect_list({cumulative_expr})) AS steps"),
            expr("min(score) AS least"),
        )
        .withColumn(
            "up_to", lead("least").over(Window.partitionBy("user_id").orderBy("piece"))
        )
    )
    bounds = "if(piece > 0, least, NULL) AS above", "up_to"
    return chunks.selectExpr(
        "user_id", *bounds, "steps.score AS scores", "steps.at_most", "posts", "mean"
    )
