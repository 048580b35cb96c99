"""Single-term statistics. Each input row is one document, and duplicate rows are counted separately."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, desc, explode, expr, posexplode, sort_array

from tallygram.functions.numbers import to_millionths
from tallygram.functions.text import distinct_tokens, tokens
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows, top_k
from tallygram.workspace import MaterializedResult, materialize, materialize_with_stats


def tokenize(texts: DataFrame, text: str = "line", key: str = "line_id") -> DataFrame:
    """Return each text's space-separated ``tokens``, ``token_count`` and number of ``distinct_tokens``."""
    return texts.select(key, tokens(text).alias("terms")).selectExpr(
        key,
        "array_join(terms, ' ') AS tokens",
        "size(terms) AS token_count",
        "size(array_distinct(terms)) AS distinct_tokens",
    )


def explode_distinct_terms(
    texts: DataFrame, text: Column | str = "line", keep: Sequence[str] = ()
) -> DataFrame:
    """Explode each document into one row per distinct ``term``, without a shuffle."""
    return texts.select(*keep, explode(distinct_tokens(text)).alias("term"))


def document_frequency(
    texts: DataFrame, text: str = "line", *, per_record: bool = True
) -> DataFrame:
    """Return ``doc_freq`` for each ``term``, or its total ``occurrences`` if ``per_record`` is false."""
    terms, count_col = (
        (distinct_tokens(text), "doc_freq")
        if per_record
        else (tokens(text), "occurrences")
    )
    return (
        texts.select(explode(terms).alias("term"))
        .groupBy("term")
        .agg(count("*").alias(count_col))
    )


def term_counts(texts: DataFrame, text: str = "line") -> DataFrame:
    """Compute ``occurrences`` and ``doc_freq`` per ``term`` with one scan and one shuffle of partial aggregates."""
    exploded = texts.select(tokens(text).alias("terms")).selectExpr(
        "size(terms) AS length",
        "posexplode(concat(terms, array_distinct(terms))) AS (place, term)",
    )
    return exploded.groupBy("term").agg(
        expr("count_if(place < length) AS occurrences"),
        expr("count_if(place >= length) AS doc_freq"),
    )


def rank_terms(counts: DataFrame) -> DataFrame:
    """Add ``freq_rank`` by descending ``occurrences`` and the cumulative corpus ``coverage`` at each rank."""
    ranked = number_rows(counts, [desc("occurrences"), "term"], "occurrences")
    return ranked.rows.selectExpr(
        *counts.columns,
        "position AS freq_rank",
        f"(weight_before + occurrences) / {ranked.total_weight}L AS coverage",
    )


def build_vocabulary(texts: DataFrame, text: str = "line") -> MaterializedResult:
    """Materialize ``term`` and ``doc_freq``. The ``documents`` total counts documents with at least one token."""
    term_stats = materialize_with_stats(
        _count_doc_freq_and_first_terms(texts, text),
        documents="coalesce(sum(firsts), 0)",
    )
    return term_stats.project("term", "doc_freq")


def _count_doc_freq_and_first_terms(
    texts: DataFrame, text: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute document frequencies. Non-empty documents have one first term each, so ``firsts`` sums to their count."""
    terms = texts.select(
        *group_cols, posexplode(distinct_tokens(text)).alias("place", "term")
    )
    return terms.groupBy(*group_cols, "term").agg(
        expr("count(1) AS doc_freq"), expr("count_if(place = 0) AS firsts")
    )


def term_frequencies(
    texts: DataFrame, text: str = "line", key: str = "line_id"
) -> DataFrame:
    """Compute ``term_freq`` per document and ``term`` by run-length encoding the sorted tokens, avoiding a shuffle."""
    # End position of each run of identical tokens.
    run_ends_expr = "filter(sequence(1, size(terms) + 1), at -> NOT get(terms, at - 1) <=> get(terms, at)) AS ends"
    return (
        texts.select(key, sort_array(tokens(text)).alias("terms"))
        .selectExpr("*", run_ends_expr)
        .selectExpr("*", "posexplode_outer(ends) AS (run, end)")
        .where("end IS NOT NULL")
        .selectExpr(
            key,
            "terms[end - 1] AS term",
            "end - coalesce(get(ends, run - 1), 0) AS term_freq",
        )
    )


def tfidf_keywords(
    texts: DataFrame, k: int = 5, text: str = "line", key: str = "line_id"
) -> DataFrame:
    """Return the top ``k`` terms per document by TF-IDF ``weight``: term_freq * ln(N / doc_freq)."""
    vocabulary = build_vocabulary(texts, text)
    weighted_terms = lookup(
        term_frequencies(texts, text, key), vocabulary, "term", weight="doc_freq"
    ).selectExpr(
        key,
        "term",
        f"term_freq * ln({vocabulary.totals['documents']}L / doc_freq) AS weight",
    )
    return top_terms_by_weight(weighted_terms, key, k).select(
        key, "term_rank", "term", "weight"
    )


def top_terms_by_weight(weighted_terms: DataFrame, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows per key by ``weight``, ranked in ``term_rank`` with ties broken by ``term``."""
    return top_k(
        weighted_terms, [key], [to_millionths("weight").desc(), "term"], k, "term_rank"
    )


def find_stop_words(
    texts: DataFrame,
    group_col: str,
    text: str = "text",
    threshold: Fraction = Fraction(1, 5),
) -> DataFrame:
    """Return terms whose ``share`` of a group's documents exceeds ``threshold``, with their ``doc_freq``."""
    counts = materialize(_count_doc_freq_and_first_terms(texts, text, [group_col]))
    group_totals = counts.groupBy(group_col).agg(
        expr("sum(firsts) AS documents"), expr("count(1) AS terms")
    )
    return (
        lookup(counts, group_totals, group_col, weight="terms")
        .where(
            f"doc_freq * {threshold.denominator} > documents * {threshold.numerator}"
        )
        .selectExpr(group_col, "term", "doc_freq", "doc_freq / documents AS share")
    )
