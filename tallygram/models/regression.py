"""Ordinary least squares in one aggregation pass, and the regression of post scores."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, count, covar_pop, expr, length

from tallygram.functions.markup import clean_body
from tallygram.operators.aggregates import require_fields
from tallygram.operators.joins import lookup
from tallygram.operators.posts import distinct_posts
from tallygram.operators.users import deduplicate_users

# Features are treated as linearly dependent if their correlation matrix has an eigenvalue below this.
_RANK_TOLERANCE = 1e-12


def least_squares(
    df: DataFrame, features: Sequence[str], target: str
) -> tuple[list[float] | None, int]:
    """Return the OLS coefficients (intercept first, or ``None`` if the fit is not unique) and the row count.

    Spark computes the means and covariances, which are numerically stable, unlike raw sums of squares. Only
    that one row is collected. MLlib's solver is not used because it returns an arbitrary solution for a
    singular problem.
    """
    columns = [*features, target]
    index_pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row_count, all_features_vary, means, moments = df.agg(
        count("*"),
        expr(" AND ".join(f"min({feature}) < max({feature})" for feature in features)),
        array(*map(avg, columns)),
        array(*(covar_pop(columns[i], columns[j]) for i, j in index_pairs)),
    ).first()
    if row_count <= len(features) or not all_features_vary:
        return None, row_count

    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), moment in zip(index_pairs, moments):
        covariance[i, j] = covariance[j, i] = moment
    stddevs = np.sqrt(np.diag(covariance)[:-1])
    correlation = covariance[:-1, :-1] / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _RANK_TOLERANCE:
        return None, row_count
    slopes = np.linalg.solve(correlation, covariance[:-1, -1] / stddevs) / stddevs
    return [float(means[-1] - slopes @ means[:-1]), *slopes.tolist()], row_count


def score_regression(posts: DataFrame, users: DataFrame) -> DataFrame:
    """Regress score on text lengths, views and owner up-votes. Return ``feature``, ``coefficient`` and ``posts``."""
    complete_posts = require_fields(posts, ["score", "title", "body"]).where(
        "view_count >= 0"
    )
    post_features = distinct_posts(
        complete_posts,
        "score",
        expr("length(title) AS title_len"),
        length(clean_body("body")).alias("body_len"),
        expr("log1p(view_count) AS log_views"),
    )
    joined = lookup(
        post_features,
        deduplicate_users(users).select("user_id", "up_votes"),
        "user_id",
        "left",
    )
    features = ["title_len", "body_len", "log_views", "log_up_votes"]
    coefficients, row_count = least_squares(
        joined.selectExpr("*", "log1p(greatest(0, up_votes)) AS log_up_votes"),
        features,
        "score",
    )
    names = ["intercept", *features]
    table = {
        "feature": names,
        "coefficient": pa.array(coefficients or [None] * len(names), pa.float64()),
        "posts": [row_count] * len(names),
    }
    return posts.sparkSession.createDataFrame(pa.table(table))
