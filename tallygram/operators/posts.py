"""Features and statistics of forum posts.

The input has the ``forum_posts`` schema. Rows with the same ``post_id`` are exact duplicates.
Functions that deduplicate posts first project the few columns they need, to avoid shuffling
post bodies.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_distinct,
    desc,
    desc_nulls_last,
    expr,
    length,
    lit,
)

from tallygram.functions.dates import utc_period_start
from tallygram.functions.markup import clean_body
from tallygram.functions.numbers import correlation
from tallygram.operators.aggregates import (
    IdRange,
    distribution_by_key,
    in_id_range,
    require_fields,
)
from tallygram.operators.joins import fits_broadcast, lookup
from tallygram.operators.ordering import number_rows, top_k
from tallygram.operators.terms import explode_distinct_terms, top_terms_by_weight
from tallygram.workspace import materialize, materialize_with_stats

# Default fill value for a null title length, score or body length in the owner statistics.
MISSING_VALUE = 0.5

TITLE_STATISTICS = (
    "mean AS title_mean",
    "median AS title_median",
    "min AS title_min",
    "max AS title_max",
)


def distinct_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per post with ``post_id``, its owner as ``user_id``, and ``columns``."""
    return posts.select(
        "post_id", expr("owner_user_id AS user_id"), *columns
    ).distinct()


def deduplicate_posts(posts: DataFrame) -> DataFrame:
    """Deduplicate posts, keeping all columns. If the duplicate ids can be broadcast, only their rows are shuffled."""
    duplicate_ids = materialize_with_stats(
        posts.groupBy("post_id").count().where("count > 1").select("post_id")
    )
    if not fits_broadcast(duplicate_ids):
        return posts.distinct()
    unique_posts, duplicates = (
        lookup(posts, duplicate_ids, "post_id", how)
        for how in ("left_anti", "left_semi")
    )
    return unique_posts.union(duplicates.distinct())


def scored_posts(posts: DataFrame, *columns: Column | str) -> DataFrame:
    """Return ``distinct_posts`` with ``score``, excluding posts without an owner or a score."""
    return distinct_posts(
        require_fields(posts, ["owner_user_id", "score"]), "score", *columns
    )


def post_features(posts: DataFrame, fill: float | None = MISSING_VALUE) -> DataFrame:
    """Add ``user_id`` and ``clean_body``, and ``title_len``, ``score``, ``body_len``, ``view_count`` as doubles.

    Body length is computed only if the post has a view count. Null numeric features are replaced with ``fill``.
    """
    feature_exprs = {
        "title_len": "length(title)",
        "score": "score",
        "body_len": "if(view_count IS NULL, NULL, length(clean_body))",
        "view_count": "view_count",
    }
    filled_cols = {
        name: coalesce(expr(f"double({sql})"), lit(fill))
        for name, sql in feature_exprs.items()
    }
    cleaned = posts.withColumnRenamed("owner_user_id", "user_id").withColumn(
        "clean_body", clean_body("body")
    )
    return cleaned.withColumns(filled_cols)


def owner_statistics(
    posts: DataFrame,
    id_range: IdRange | None = None,
    *,
    fill: float | None = MISSING_VALUE,
    against: str = "body_len",
) -> DataFrame:
    """Compute each owner's post count, title length statistics (mean, median, min, max) and score correlation.

    Posts are not deduplicated. The score is correlated ``against`` either ``body_len`` or ``view_count``.
    A ``fill`` of ``None`` skips nulls instead of replacing them.
    """
    return feature_statistics(
        post_features(in_id_range(posts, "owner_user_id", id_range), fill), against
    )


def feature_statistics(features: DataFrame, against: str = "body_len") -> DataFrame:
    """Compute ``owner_statistics`` using only the numeric columns of ``post_features``."""
    if against not in ("body_len", "view_count"):
        raise ValueError("the score is correlated against body_len or view_count")
    title_stats = distribution_by_key(features, ["user_id"], "title_len")
    correlations = features.groupBy("user_id").agg(
        correlation("score", against).alias(f"corr_score_{against}")
    )
    return title_stats.selectExpr(
        "user_id", "records AS posts", *TITLE_STATISTICS
    ).join(correlations, "user_id")


def observed_owner_statistics(posts: DataFrame) -> DataFrame:
    """Compute owner statistics over deduplicated posts, ignoring nulls and correlating score with view count."""
    owned_posts = require_fields(posts, ["owner_user_id"])
    features = distinct_posts(
        owned_posts, expr("length(title) AS title_len"), "score", "view_count"
    )
    title_stats = distribution_by_key(features, ["user_id"], "title_len").selectExpr(
        "user_id", "records AS posts", "present AS titled_posts", *TITLE_STATISTICS
    )
    correlations = features.groupBy("user_id").agg(
        expr("count(score, view_count) AS pairs"),
        correlation("score", "view_count").alias("corr_score_views"),
    )
    return title_stats.join(correlations, "user_id")


def top_posts(posts: DataFrame, k: int = 3) -> DataFrame:
    """Return each owner's top ``k`` posts by score, then views, with the owner's ``median_score``."""
    scored = scored_posts(posts, "view_count", "title")
    order_by = [desc("score"), desc_nulls_last("view_count"), "post_id"]
    medians = distribution_by_key(scored, ["user_id"], "score").selectExpr(
        "user_id", "median AS median_score"
    )
    ranked = top_k(scored, ["user_id"], order_by, k, "post_rank").join(
        medians, "user_id"
    )
    return ranked.select(
        "user_id", "post_rank", "post_id", "score", "title", "median_score"
    )


def monthly_activity(posts: DataFrame) -> DataFrame:
    """Aggregate scored posts by owner and UTC month, then compute running totals over the monthly rows."""
    monthly_totals = (
        scored_posts(
            posts, utc_period_start("created_at", "month").alias("month_start")
        )
        .groupBy("user_id", "month_start")
        .agg(expr("count(1) AS posts"), expr("sum(score) AS total_score"))
    )
    cumulative_window = Window.partitionBy("user_id").orderBy("month_start")
    return monthly_totals.select(
        "user_id",
        "month_start",
        "posts",
        expr("total_score / posts AS avg_score"),
        F.sum("posts").over(cumulative_window).alias("posts_to_date"),
        F.sum("total_score").over(cumulative_window).alias("score_to_date"),
    )


def score_rollup(posts: DataFrame) -> DataFrame:
    """Compute score statistics by ``period`` (month, year, ``all``) and ``kind`` (``titled``, ``untitled``, ``all``).

    Posts are pre-aggregated at the finest grain; only those aggregates are exploded to the coarser levels.
    """
    month = utc_period_start("created_at", "month").alias("month")
    post_scores = distinct_posts(
        posts, month, expr("title IS NOT NULL AS titled"), "score"
    )

    def explode_rollup_levels(summary: DataFrame) -> DataFrame:
        period_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period"
        kind_expr = "explode(array(if(titled, 'titled', 'untitled'), 'all')) AS kind"
        return summary.selectExpr("*", period_expr).selectExpr("*", kind_expr)

    keys = ["period", "kind"]
    histogram = explode_rollup_levels(
        post_scores.groupBy("month", "titled", "score").count()
    )
    score_stats = distribution_by_key(histogram, keys, "score", weight="count")
    active_owners = explode_rollup_levels(
        post_scores.select("month", "titled", "user_id").distinct()
    )
    owner_counts = active_owners.groupBy(*keys).agg(
        count_distinct("user_id").alias("owners")
    )
    stat_exprs = [
        f"{name} AS score_{name}" for name in ("mean", "median", "min", "max")
    ]
    return score_stats.join(owner_counts, keys).selectExpr(
        *keys, "records AS posts", "owners", *stat_exprs
    )


def feature_correlations(posts: DataFrame) -> DataFrame:
    """Compute Pearson and Spearman correlations between body length, score, title length and views.

    Ranks are derived from value counts, which gives ties their average rank and avoids sorting the posts.
    All rankings share one global sequence, since a constant rank offset does not affect correlation.
    """
    body_len = length(clean_body("body")).alias("body_len")
    features = materialize(
        distinct_posts(
            posts, body_len, "score", expr("length(title) AS title_len"), "view_count"
        )
    )
    pairs = list(combinations(("body_len", "score", "title_len", "view_count"), 2))
    stack_args = ", ".join(
        f"{pair_id}, bigint({a}), bigint({b})" for pair_id, (a, b) in enumerate(pairs)
    )
    points = require_fields(
        features.selectExpr(
            "post_id", f"stack({len(pairs)}, {stack_args}) AS (pair, x, y)"
        ),
        "xy",
    )

    values = points.selectExpr("pair", "stack(2, 'x', x, 'y', y) AS (axis, value)")
    ordered = number_rows(
        values.groupBy("pair", "axis", "value").count(),
        ["pair", "axis", "value"],
        "count",
    )
    ranks = materialize_with_stats(
        ordered.rows.selectExpr(
            "pair", "axis", "value", "count", "weight_before + count / 2 AS rank"
        )
    )
    for axis in "xy":
        axis_ranks = ranks.where(f"axis = '{axis}'").project(
            "pair", f"value AS {axis}", "count", f"rank AS rank_{axis}"
        )
        points = lookup(points, axis_ranks, ["pair", axis], weight="count").drop(
            "count"
        )
    correlations = points.groupBy("pair").agg(
        expr("count(1) AS posts"),
        correlation("x", "y").alias("pearson"),
        correlation("rank_x", "rank_y").alias("spearman"),
    )
    labels = ", ".join(
        f"({pair_id}, '{a}', '{b}')" for pair_id, (a, b) in enumerate(pairs)
    )
    all_pairs = posts.sparkSession.sql(
        f"VALUES {labels} AS pairs(pair, feature_a, feature_b)"
    )
    return all_pairs.join(correlations, "pair", "left").drop("pair").fillna(0)


def owner_top_terms(posts: DataFrame, k: int = 5) -> DataFrame:
    """Return each owner's top ``k`` title terms by TF-IDF: titles with the term * ln(owners / owners using it)."""
    titles = distinct_posts(require_fields(posts, ["owner_user_id", "title"]), "title")
    term_counts = materialize(
        explode_distinct_terms(titles, "title", ["user_id"])
        .groupBy("user_id", "term")
        .agg(expr("count(1) AS posts"))
    )
    num_owners = term_counts.select("user_id").distinct().count()
    owners_per_term = term_counts.groupBy("term").agg(expr("count(1) AS owners"))
    weighted_terms = lookup(
        term_counts, owners_per_term, "term", weight="owners"
    ).selectExpr(
        "user_id", "term", "posts", f"posts * ln({num_owners}L / owners) AS weight"
    )
    return top_terms_by_weight(weighted_terms, "user_id", k).select(
        "user_id", "term_rank", "term", "posts", "weight"
    )
