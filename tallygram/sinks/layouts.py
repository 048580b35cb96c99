"""Format results as the ``key`` and ``value`` columns of text reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array_position, col, expr, format_string, lit

from tallygram.functions.numbers import format_mean

# The labels of the six post statistics, in report order.
METRIC_LABELS = (
    "countPosting",
    "average",
    "median",
    "minimal",
    "maximal",
    "corScoreViewCount",
)

NGRAM_WIDTH = 30


def metrics_long(stats: DataFrame) -> DataFrame:
    """Unpivot each row of ``owner_statistics`` into six rows of ``user_id``, ``metric`` and ``value``."""
    columns = [column for column in stats.columns if column != "user_id"]
    stack_args = ", ".join(
        f"'{label}', double({column})"
        for label, column in zip(METRIC_LABELS, columns, strict=True)
    )
    return stats.selectExpr(
        "user_id", f"stack({len(columns)}, {stack_args}) AS (metric, value)"
    )


def metric_order() -> Column:
    """Return the sort position of a row's ``metric`` in the report."""
    return array_position(lit(list(METRIC_LABELS)), col("metric"))


def format_metrics(metrics: DataFrame) -> DataFrame:
    """Add the key ``<user>:<metric>`` to the rows of ``metrics_long``."""
    return metrics.selectExpr("*", "concat(string(user_id), ':', metric) AS key")


def format_postings(chunks: DataFrame) -> DataFrame:
    """Select the term as ``key`` and a chunk of its comma-separated ids as ``value``, keeping ``piece``."""
    return chunks.selectExpr("term AS key", "ids AS value", "piece")


def format_ngrams(counts: DataFrame, width: int = NGRAM_WIDTH) -> DataFrame:
    """Add the n-gram as ``key``, right-padded to ``width`` code points but not truncated, and its count as ``value``."""
    return counts.selectExpr(
        "*",
        f"rpad(ngram, greatest({width}, length(ngram)), ' ') AS key",
        "occurrences AS value",
    )


def format_activity(activity: DataFrame) -> DataFrame:
    """Format one labelled line per owner. Name and up-votes are omitted, with their labels, if no user matches."""
    value = format_string(
        "%s Posts: %d AVGScore:%s  %s",
        expr("coalesce('Name:' || name, '')"),
        "posts",
        format_mean("total_score", "posts"),
        expr("coalesce('UpVotes:' || string(up_votes), '')"),
    )
    return activity.withColumns(
        {"key": expr("'id: ' || string(user_id)"), "value": value}
    )
