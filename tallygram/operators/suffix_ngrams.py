"""Count n-grams of any length from a stored suffix array without enumerating their occurrences.

Suffixes that start with the same n-gram have consecutive ranks, and each but the first has a longest common prefix
(LCP) of at least n tokens with its predecessor. Counting therefore needs only ranks, and an n-gram's text is built
once, only if it appears in the output.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_size, col, desc, explode, expr, lit, min_by

from tallygram.functions.arrays import long_array
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows
from tallygram.operators.suffixes import SuffixArray
from tallygram.workspace import materialize


def repeated_ngrams(
    suffix_array: SuffixArray, sizes: Sequence[int], min_count: int = 2
) -> DataFrame:
    """Return ``n``, ``ngram`` and ``occurrences`` for n-grams of the given sizes seen at least ``min_count`` times.

    Overlapping occurrences are counted, and n-grams never cross line boundaries. The data shuffled per repeat does
    not grow with ``n``, and suffixes that repeat no n-gram are filtered out during the scan.
    """
    if min_count < 2 or min(sizes, default=0) < 1:
        raise ValueError("a repeated n-gram has at least one token and two occurrences")
    repeats = (
        suffix_array.suffixes.where(col("shared") >= min(sizes))
        .withColumn("n", explode(long_array(sorted(set(sizes)))))
        .where("shared >= n")
        .select("n", "suffix_rank", "line_id", col("position").alias("start"))
    )
    location_aggs = (
        min_by(column, "suffix_rank").alias(column) for column in ("line_id", "start")
    )
    # Gaps and islands: rank minus row number is constant within a run of consecutive ranks.
    runs = (
        number_rows(repeats, ["n", "suffix_rank"])
        .rows.groupBy("n", col("suffix_rank") - col("position"))
        .agg(expr("count(1) + 1 AS occurrences"), *location_aggs)
        .where(col("occurrences") >= min_count)
    )
    # The collected list is bounded: for each n-gram size, a line has at most one run per token.
    runs_by_line = runs.groupBy("line_id").agg(
        expr("collect_list((n, start, occurrences)) AS runs"), lit(1).alias("load")
    )
    ngram_expr = "(run.n AS n, array_join(slice(tokens, run.start, int(run.n)), ' ') AS ngram, run.occurrences)"
    lines_with_runs = lookup(
        suffix_array.lines, runs_by_line, "line_id", weight="load", sparse=True
    )
    return lines_with_runs.selectExpr(
        f"inline(transform(runs, run -> {ngram_expr})) AS (n, ngram, occurrences)"
    )


def ngram_variety(suffix_array: SuffixArray) -> DataFrame:
    """Count n-gram ``occurrences`` and ``distinct_ngrams`` for every ``n`` up to the maximum line length.

    Each suffix of at least n tokens contributes one occurrence, and one distinct n-gram if its LCP with the
    previous suffix is shorter than n. Only the histograms of those two lengths are shuffled.
    """
    length_histogram = (
        suffix_array.lines.groupBy(array_size("tokens").alias("length"))
        .count()
        .where("length > 0")
    )
    suffix_counts = length_histogram.selectExpr(
        "explode(sequence(1, length)) AS n", "count AS seen", "count AS new"
    )
    lcp_deltas = suffix_array.suffixes.where("shared > 0").selectExpr(
        "shared AS n", "0L AS seen", "-1L AS new"
    )
    totals = materialize(
        suffix_counts.union(lcp_deltas)
        .groupBy("n")
        .agg(expr("sum(seen) AS seen"), expr("sum(new) AS new"))
    )
    for weight_col, total_col in ("seen", "occurrences"), ("new", "distinct_ngrams"):
        prefix_sums = number_rows(totals, [desc("n")], weight_col).rows
        totals = prefix_sums.withColumn(
            total_col, col("weight_before") + col(weight_col)
        ).drop("position", "weight_before")
    return totals.selectExpr("bigint(n) AS n", "occurrences", "distinct_ngrams")
