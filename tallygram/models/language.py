"""An interpolated Kneser-Ney trigram model (Chen and Goodman, 1998), stored as three tables.

``trigrams`` stores each observed trigram with its probability. ``bigrams`` and ``unigrams`` store each
lower-order n-gram's continuation ``probability`` and the ``backoff`` weight applied to the next lower
order when that n-gram is the context.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from tallygram.operators.joins import lookup
from tallygram.operators.ngrams import count_ngrams
from tallygram.sinks.tables import write_table
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats

DISCOUNT = 0.75


def _context(n: int) -> str:
    return f"substring_index(ngram, ' ', {n - 1})"


def _tail(n: int) -> str:
    return f"substring_index(ngram, ' ', {1 - n})"


def train(
    texts: DataFrame, path: str, text_column: str = "line", discount: float = DISCOUNT
) -> DataFrame:
    """Train and save the model, returning ``ngram``, ``occurrences`` and ``probability`` for each observed trigram."""
    trigrams = materialize(
        count_ngrams(texts, text_column, [3]).selectExpr(
            "ngram", "occurrences AS count"
        )
    )
    bigrams = materialize(_aggregate_lower_order(trigrams, 3))
    unigrams = materialize_with_stats(
        _aggregate_lower_order(bigrams.where("count > 0"), 2),
        count="coalesce(sum(count), 0)",
    )

    backoff_expr = f"try_divide({discount!r}D * followers, total) AS backoff"
    unigram_probs = unigrams.rows.selectExpr(
        "*", f"count / {unigrams.totals['count']}L AS probability", backoff_expr
    )
    bigram_probs = _interpolate(
        bigrams, 2, materialize_with_stats(unigram_probs, f"{path}/unigrams"), discount
    ).selectExpr("*", backoff_expr)
    trigram_probs = _interpolate(
        trigrams, 3, materialize_with_stats(bigram_probs, f"{path}/bigrams"), discount
    )
    return write_table(
        trigram_probs.withColumnRenamed("count", "occurrences"), f"{path}/trigrams"
    )


def _aggregate_lower_order(ngrams: DataFrame, n: int) -> DataFrame:
    """Aggregate suffix and context statistics for each (n-1)-gram in a single shuffle.

    ``count`` is the continuation count: the number of distinct n-grams ending with it. ``total`` and
    ``followers`` are the summed count and the number of distinct n-grams starting with it.
    """
    stack_expr = f"stack(2, {_tail(n)}, 1L, 0L, 0L, {_context(n)}, 0L, count, 1L) AS (ngram, count, total, followers)"
    sums = (F.sum(column).alias(column) for column in ("count", "total", "followers"))
    return ngrams.selectExpr(stack_expr).groupBy("ngram").agg(*sums)


def _interpolate(
    ngrams: DataFrame, n: int, lower_order: MaterializedResult, discount: float
) -> DataFrame:
    """Add ``probability``: the discounted estimate plus the lower-order probability weighted by the discounted mass."""
    joined = ngrams.selectExpr("*", f"{_context(n)} AS context")
    contexts = lower_order.project(
        "ngram AS context", "total AS context_total", "followers AS context_followers"
    )
    joined = lookup(
        joined, contexts, "context", "left", weight="context_followers"
    ).drop("context")
    suffixes = lower_order.project(
        "ngram AS tail", "count AS tail_count", "probability AS tail_probability"
    )
    joined = lookup(
        joined.selectExpr("*", f"{_tail(n)} AS tail"),
        suffixes,
        "tail",
        "left",
        weight="tail_count",
    )
    numerator = (
        f"count - {discount!r}D + {discount!r}D * context_followers * tail_probability"
    )
    return joined.selectExpr(
        *ngrams.columns,
        f"if(count > 0, ({numerator}) / context_total, NULL) AS probability",
    )


def score(trigrams: DataFrame, path: str) -> DataFrame:
    """Add the ``probability`` of each three-word ``ngram``, seen or unseen. It is 0 if the last word is out of vocabulary."""
    spark = trigrams.sparkSession
    unigram_probs, bigram_probs, trigram_probs = (
        materialize_with_stats(
            spark.read.parquet(f"{path}/{table_name}").drop(
                "count", "total", "followers", "occurrences"
            )
        )
        for table_name in ("unigrams", "bigrams", "trigrams")
    )
    lookup_specs = (
        ("ngram", trigram_probs, "probability AS seen_3"),
        (_context(3), bigram_probs, "backoff AS backoff_3"),
        (_tail(3), bigram_probs, "probability AS seen_2"),
        ("split_part(ngram, ' ', 2)", unigram_probs, "backoff AS backoff_2"),
        (_tail(2), unigram_probs, "probability AS seen_1"),
    )
    joined = trigrams
    for key_expr, table, value_expr in lookup_specs:
        keyed = joined.withColumn("_part", expr(key_expr))
        joined = materialize(
            lookup(keyed, table.project("ngram AS _part", value_expr), "_part", "left")
        )
    bigram_expr = "coalesce(seen_2, coalesce(backoff_2, 1) * coalesce(seen_1, 0))"
    return joined.selectExpr(
        *trigrams.columns,
        f"coalesce(seen_3, coalesce(backoff_3, 1) * {bigram_expr}) AS probability",
    )
