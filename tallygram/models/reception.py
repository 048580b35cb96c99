"""Predict from a post's text whether it will be well received.

The model has two stages. The first target-encodes terms, using a table of total and well-received training
posts per term. It is built by one aggregation and applied by a join, so the vocabulary size needs no limit.
The second is a logistic regression on a post's summed term log odds and its text lengths. Training uses
leave-one-out term counts, because rare terms would otherwise leak the post's own label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    concat_ws,
    explode,
    expr,
    inline,
    struct,
)

from tallygram.functions.markup import clean_body
from tallygram.functions.text import distinct_tokens
from tallygram.models import logistic
from tallygram.operators.joins import lookup
from tallygram.operators.posts import deduplicate_posts
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

GOOD_SCORE = 3

# Pseudo-count that smooths each term's positive rate towards the overall rate.
_PRIOR_POSTS = 10

_FEATURES = {
    "evidence": "evidence",
    "damped_evidence": "evidence / sqrt(terms)",
    "title_length": "ln(1 + title_len)",
    "body_length": "ln(1 + body_len)",
    "titled": "title_len > 0",
}

# The empty term is added to every post, so its row holds the overall counts.
_OVERALL_AGGREGATES = {
    "posts": "sum(if(term = '', posts, 0))",
    "good": "sum(if(term = '', good, 0))",
}


def train(posts: DataFrame, path: str, good_score: int = GOOD_SCORE) -> None:
    """Train on the deduplicated posts that have a score, and save the model."""
    post_terms = _terms(
        materialize(
            _prepare_labelled_texts(posts.where("score IS NOT NULL"), good_score)
        )
    )
    counts = post_terms.groupBy("term").agg(
        expr("count(1) AS posts"), expr("count_if(well_received) AS good")
    )
    term_stats = materialize_with_stats(counts, f"{path}/terms", **_OVERALL_AGGREGATES)
    examples = _with_log_odds(
        post_terms, term_stats, posts="posts - 1", good="good - int(well_received)"
    )
    logistic.fit(examples, _FEATURES, "well_received", f"{path}/weights.json")


def score(posts: DataFrame, path: str, good_score: int = GOOD_SCORE) -> DataFrame:
    """Apply the saved model and return ``post_id``, the ``well_received`` label and its predicted ``probability``."""
    term_stats = materialize_with_stats(
        posts.sparkSession.read.parquet(f"{path}/terms"), **_OVERALL_AGGREGATES
    )
    examples = _with_log_odds(
        _terms(_prepare_labelled_texts(posts, good_score)),
        term_stats,
        posts="posts",
        good="good",
    )
    predictions = logistic.predict(examples, _FEATURES, f"{path}/weights.json")
    return predictions.select("post_id", "well_received", "probability")


def _prepare_labelled_texts(posts: DataFrame, good_score: int) -> DataFrame:
    label_expr = f"score >= {good_score} AS well_received"
    return deduplicate_posts(
        posts.selectExpr("post_id", label_expr, "title", "body").fillna("")
    )


def _terms(texts: DataFrame) -> DataFrame:
    terms = array_append(
        distinct_tokens(concat_ws(" ", "title", clean_body("body"))), ""
    )
    features = struct(
        expr("length(title) AS title_len"),
        expr("length(body) AS body_len"),
        terms.alias("terms"),
    )
    # Emit the lengths from a generator so they are computed once per post rather than once per term.
    with_features = texts.select("post_id", "well_received", inline(array(features)))
    return with_features.withColumn("term", explode("terms")).drop("terms")


def _with_log_odds(
    post_terms: DataFrame, term_stats: MaterializedResult, posts: str, good: str
) -> DataFrame:
    """Count each post's ``terms`` and sum their log odds, relative to the overall odds, as ``evidence``."""
    base_rate = ((term_stats.totals["good"] or 0) + 1) / (
        (term_stats.totals["posts"] or 0) + 2
    )
    positive_expr = f"({good}) / {base_rate!r}D + {_PRIOR_POSTS}"
    negative_expr = f"(({posts}) - ({good})) / {1 - base_rate!r}D + {_PRIOR_POSTS}"
    # Sum in fixed point so identical texts get exactly the same evidence regardless of row order.
    evidence_expr = f"sum(bigint(1e9 * ln(({positive_expr}) / ({negative_expr})))) / 1e9 AS evidence"
    return (
        lookup(post_terms, term_stats, "term", "left", weight="posts")
        .groupBy("post_id", "well_received", "title_len", "body_len")
        .agg(expr("count(1) AS terms"), expr(evidence_expr))
    )
