"""Approximate aggregations using mergeable sketches, whose size is independent of the input row count."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    sort_array,
    unhex,
)

from tallygram.functions.text import distinct_tokens
from tallygram.operators.joins import lookup
from tallygram.operators.ngrams import expand_ngrams
from tallygram.operators.terms import explode_distinct_terms
from tallygram.workspace import materialize

# HyperLogLog with 2^14 registers has a standard error of 0.8%; small sets take less space and are near exact.
_HLL_BITS = 14

# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

_MERGE_FAN_IN = 256

# With 2^15 fingerprints of 24 bits per page, the false positive rate is 0.2%.
_TERMS_PER_PAGE = 1 << 15
_FINGERPRINT_BYTES = 3


def distinct_ngram_sketches(
    texts: DataFrame, period: str, text: str = "line"
) -> DataFrame:
    """Compute exact ``occurrences`` and a HyperLogLog ``sketch`` per period and n-gram size ``n`` from 1 to 4."""
    ngrams = expand_ngrams(texts, text, (1, 2, 3, 4), keep=[period])
    return ngrams.groupBy(period, "n").agg(
        expr("count(1) AS occurrences"),
        expr(f"hll_sketch_agg(xxhash64(ngram), {_HLL_BITS}) AS sketch"),
    )


def distinct_ngram_growth(sketches: DataFrame, period: str) -> DataFrame:
    """Estimate the n-gram cardinalities ``distinct_in_period`` and ``distinct_to_date`` from sketches alone.

    Multiple sketches for the same period, such as those from late-arriving files, are merged.
    """
    merged = sketches.groupBy(period, "n").agg(
        expr("sum(occurrences) AS occurrences"), expr("hll_union_agg(sketch) AS sketch")
    )
    cumulative_sketch = hll_union_agg("sketch").over(
        Window.partitionBy("n").orderBy(period)
    )
    return merged.select(
        period,
        "n",
        "occurrences",
        expr("least(occurrences, hll_sketch_estimate(sketch)) AS distinct_in_period"),
        hll_sketch_estimate(cumulative_sketch).alias("distinct_to_date"),
    )


def heavy_ngrams(
    texts: DataFrame, inverse_support: int = 1000, text: str = "line"
) -> DataFrame:
    """Find heavy hitters: n-grams exceeding ``1 / inverse_support`` of the ``total`` occurrences of their size.

    There are no false negatives. An ``estimate`` never undercounts, and overcounts by less than
    ``total / (2 * inverse_support)``. Each task keeps one frequent-items sketch per size, and only sketches
    are shuffled. They are merged in a two-level tree, so no single task receives a sketch from every other task.
    """
    max_items_tracked = 10 * inverse_support
    task_group = expr(f"spark_partition_id() div {_MERGE_FAN_IN}")
    partial_sketches = (
        expand_ngrams(texts, text)
        .withColumn("task_group", task_group)
        .groupBy("n", "task_group")
        .agg(
            expr("count(1) AS total"),
            expr(f"approx_top_k_accumulate(ngram, {max_items_tracked}) AS sketch"),
        )
    )
    return (
        partial_sketches.groupBy("n")
        .agg(
            expr("sum(total) AS total"),
            expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
        )
        .selectExpr(
            "n",
            "total",
            f"inline(approx_top_k_estimate(sketch, {2 * inverse_support})) AS (ngram, estimate)",
        )
        .where(f"estimate * {inverse_support} > total")
        .select("ngram", "n", "estimate", "total")
    )


def quantiles_by_key(
    rows: DataFrame, key: str, value: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the exact ``records`` count and approximate quantiles per key, with one column per named quantile."""
    estimates = percentile_approx(value, list(quantiles.values()), _QUANTILE_ACCURACY)
    summary = rows.groupBy(key).agg(
        expr("count(1) AS records"), estimates.alias("estimates")
    )
    return summary.selectExpr(
        key,
        "records",
        *(f"estimates[{i}] AS {name}" for i, name in enumerate(quantiles)),
    )


def term_reach(
    texts: DataFrame, text: Column | str, owner: str, min_texts: int = 4
) -> DataFrame:
    """Compute the exact count of ``texts`` containing each ``term`` and an approximate count of distinct ``owners``."""
    return (
        explode_distinct_terms(texts, text, [owner])
        .groupBy("term")
        .agg(
            expr("count(1) AS texts"), hll_sketch_agg(owner, _HLL_BITS).alias("sketch")
        )
        .where(f"texts >= {min_texts}")
        .selectExpr(
            "term",
            "texts",
            "greatest(1L, least(texts, hll_sketch_estimate(sketch))) AS owners",
        )
    )


def file_summaries(lines: DataFrame, text: str = "line") -> DataFrame:
    """Build three-byte ``fingerprints`` of the distinct terms for each ``file_name``.

    A typical file produces one row. A very large vocabulary is hash-partitioned into several ``pages``, which
    bounds both the row size and the false positive rate.
    """
    hashes = materialize(
        explode_distinct_terms(lines, text, ["file_name"])
        .selectExpr("file_name", "xxhash64(term) AS hash")
        .distinct()
    )
    page_counts = hashes.groupBy("file_name").agg(
        expr(f"int(ceil(count(1) / {_TERMS_PER_PAGE})) AS pages")
    )
    return (
        lookup(hashes, page_counts, "file_name", weight="pages")
        .groupBy("file_name", "pages", _page().alias("page"))
        .agg(
            unhex(array_join(sort_array(collect_set(_fingerprint())), "")).alias(
                "fingerprints"
            )
        )
    )


def files_to_read(summaries: DataFrame, searches: DataFrame) -> DataFrame:
    """Return ``query_id`` and each candidate ``file_name`` whose fingerprints match all query terms.

    Fingerprints support an equi-join, unlike Bloom filters, which each search would have to probe one by one.
    """
    query_fingerprints = (
        searches.select("query_id", distinct_tokens("query_text").alias("terms"))
        .selectExpr(
            "query_id",
            "size(terms) AS wanted",
            "explode(transform(terms, t -> xxhash64(t))) AS hash",
        )
        .withColumn("fingerprint", _fingerprint())
    )
    unpack_expr = f"explode(regexp_extract_all(hex(fingerprints), '.{{{2 * _FINGERPRINT_BYTES}}}', 0)) AS fingerprint"
    return (
        lookup(
            summaries.selectExpr("file_name", "pages", "page", unpack_expr),
            query_fingerprints,
            "fingerprint",
        )
        .where(_page() == col("page"))
        .groupBy("query_id", "file_name", "wanted")
        .count()
        .where("count = wanted")
        .select("query_id", "file_name")
    )


def _fingerprint() -> Column:
    return expr(f"right(lpad(hex(hash), 16, '0'), {2 * _FINGERPRINT_BYTES})")


def _page() -> Column:
    return expr(f"int(shiftrightunsigned(hash, {8 * _FINGERPRINT_BYTES}) % pages)")
