"""Join posts to their users.

Posts are always pre-aggregated to one row or a small histogram per owner before joining to users, so an
owner with a large share of the posts does not skew the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, desc, expr

from tallygram.functions.markup import clean_body
from tallygram.functions.numbers import exact_sum
from tallygram.functions.text import tokens
from tallygram.operators.aggregates import (
    IdRange,
    distribution_by_key,
    in_id_range,
    require_fields,
)
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows, top_k
from tallygram.operators.posts import distinct_posts, scored_posts
from tallygram.operators.search import match_searches, prepare_searches
from tallygram.workspace import materialize

VALID_USER_CONDITION = "display_name <> '' AND up_votes IS NOT NULL"

ACTIVITY_COLUMNS = ("user_id", "name", "posts", "avg_score", "up_votes")


def deduplicate_users(users: DataFrame) -> DataFrame:
    """Keep the max valid row per ``user_id`` by ``display_name``, then ``up_votes``, and count the valid ``records``.

    Selecting a whole row makes the result independent of input order.
    """
    return (
        users.where(VALID_USER_CONDITION)
        .groupBy("user_id")
        .agg(
            expr("max(struct(display_name, up_votes)) AS chosen"),
            expr("count(1) AS records"),
        )
        .select("user_id", "chosen.*", "records")
    )


def join_users(owners: DataFrame, users: DataFrame) -> DataFrame:
    """Add ``name`` and ``up_votes`` to per-owner rows; both are null for owners with no valid user record."""
    deduplicated_users = deduplicate_users(users).selectExpr(
        "user_id", "display_name AS name", "up_votes"
    )
    return owners.join(deduplicated_users, "user_id", "left")


def aggregate_owner_totals(posts: DataFrame) -> DataFrame:
    """Count scored ``posts`` and compute their exact ``total_score`` per ``user_id``, including duplicates."""
    valid_posts = require_fields(posts, ["owner_user_id", "score"])
    return valid_posts.groupBy(expr("owner_user_id AS user_id")).agg(
        expr("count(1) AS posts"), exact_sum("score").alias("total_score")
    )


def activity_from_totals(totals: DataFrame, users: DataFrame) -> DataFrame:
    """Return ``ACTIVITY_COLUMNS`` and ``total_score`` for the output of ``aggregate_owner_totals``."""
    with_avg_score = totals.selectExpr(
        "*", "try_divide(double(total_score), posts) AS avg_score"
    )
    return join_users(with_avg_score, users).select(*ACTIVITY_COLUMNS, "total_score")


def user_activity(
    posts: DataFrame, users: DataFrame, id_range: IdRange | None = None
) -> DataFrame:
    """Compute the post count and mean score per owner. Users with no scored posts are omitted."""
    totals = aggregate_owner_totals(in_id_range(posts, "owner_user_id", id_range))
    return activity_from_totals(totals, in_id_range(users, "user_id", id_range))


def _aggregate_scores(posts: DataFrame, *keys: str) -> DataFrame:
    return posts.groupBy(*keys).agg(
        expr("count(1) AS posts"), expr("sum(score) AS total_score")
    )


def rank_owners(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Rank owners by ``total_score``. Ties share a ``score_rank``; ``share_below`` is the fraction scoring lower."""
    totals = materialize(_aggregate_scores(scored_posts(posts), "user_id"))
    score_histogram = number_rows(
        totals.groupBy("total_score").count(), [desc("total_score")], "count"
    )
    score_ranks = score_histogram.rows.selectExpr(
        "total_score",
        "count",
        "weight_before + 1 AS score_rank",
        f"({score_histogram.total_weight}L - weight_before - count) / {score_histogram.total_weight}L AS share_below",
    )
    ranked_owners = join_users(
        lookup(totals, score_ranks, "total_score", weight="count"), users
    )
    return ranked_owners.select(
        "user_id", "name", "posts", "total_score", "score_rank", "share_below"
    )


def join_coverage(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Report ``posts``, ``user_rows``, valid ``versions`` and join ``status`` for every user ID in either table."""
    post_counts = (
        distinct_posts(require_fields(posts, ["owner_user_id"]))
        .groupBy("user_id")
        .agg(expr("count(1) AS posts"))
    )
    user_counts = (
        users.groupBy("user_id", "display_name", "up_votes")
        .count()
        .groupBy("user_id")
        .agg(
            expr("sum(count) AS user_rows"),
            expr(f"count_if({VALID_USER_CONDITION}) AS versions"),
        )
    )
    status_expr = (
        "CASE WHEN user_rows = 0 THEN 'no_user' WHEN versions = 0 THEN 'incomplete_user'"
        " WHEN posts = 0 THEN 'no_posts' ELSE 'matched' END AS status"
    )
    return (
        post_counts.join(user_counts, "user_id", "full")
        .fillna(0)
        .selectExpr("*", status_expr)
    )


def scores_by_upvote_band(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Compute score statistics by ``band``: the digit count of the owner's upvotes, 0 if none, -1 if no valid user."""
    histogram = scored_posts(posts).groupBy("user_id", "score").count()
    band_expr = "CASE WHEN up_votes IS NULL THEN -1 WHEN up_votes <= 0 THEN 0 ELSE length(string(up_votes)) END"
    banded_scores = materialize(
        join_users(histogram, users).selectExpr(
            f"{band_expr} AS band", "user_id", "score", "count"
        )
    )
    owner_counts = banded_scores.groupBy("band").agg(
        count_distinct("user_id").alias("owners")
    )
    score_stats = distribution_by_key(banded_scores, ["band"], "score", weight="count")
    return owner_counts.join(score_stats, "band").selectExpr(
        "band",
        "owners",
        "records AS posts",
        "mean AS score_mean",
        "median AS score_median",
    )


def find_experts(
    posts: DataFrame, users: DataFrame, searches: DataFrame, k: int = 5
) -> DataFrame:
    """Return the top ``k`` owners per search, by total score of their posts whose body contains every search term."""
    tokenized_posts = require_fields(posts, ["owner_user_id", "score", "body"]).select(
        "post_id",
        expr("owner_user_id AS user_id"),
        "score",
        tokens(clean_body("body")).alias("terms"),
    )
    matches = match_searches(
        tokenized_posts, "post_id", prepare_searches(searches, exclusions=False)
    ).distinct()
    totals = _aggregate_scores(matches, "query_id", "user_id")
    top_owners = top_k(
        totals, ["query_id"], [desc("total_score"), "user_id"], k, "expert_rank"
    )
    return join_users(top_owners, users).select(
        "query_id", "expert_rank", "user_id", "posts", "total_score", "name"
    )
