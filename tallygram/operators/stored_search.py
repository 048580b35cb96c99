"""Searches that run against stored indexes without reading the source texts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr, sort_array

from tallygram.functions.text import distinct_tokens, tokens
from tallygram.operators.index import MIN_DOCUMENTS, decode_segments
from tallygram.operators.joins import lookup, filter_by_keys
from tallygram.operators.ordering import top_k
from tallygram.workspace import materialize_with_stats

SLACK = 5


def proximity_search(
    index: DataFrame, searches: DataFrame, slack: int = SLACK, key: str = "line_id"
) -> DataFrame:
    """Find texts in a ``positional_index`` that contain all n distinct query terms within n + ``slack`` tokens.

    Return the ``span`` and ``first_position`` of the shortest window per ``query_id`` and text, the earliest if tied.
    """
    query_terms = materialize_with_stats(
        searches.select(
            "query_id", distinct_tokens("query_text").alias("terms")
        ).selectExpr(
            "query_id", "size(terms) AS size", "posexplode(terms) AS (slot, term)"
        )
    )
    hits = lookup(filter_by_keys(index, query_terms, ["term"]), query_terms, "term")
    events_expr = "transform(split(positions, ','), position -> (int(position) AS position, slot AS slot))"
    candidates = (
        hits.groupBy("query_id", key, "size")
        .agg(
            expr("count(1) AS held"),
            expr(f"flatten(collect_list({events_expr})) AS events"),
        )
        .where("held = size")
        .withColumn("events", sort_array("events"))
    )
    # A valid window has at most size + slack term occurrences, and ends as soon as every query term has appeared.
    lookahead_expr = (
        f"transform(events, (event, i) -> slice(events, i + 1, size + {slack}))"
    )
    last_event_expr = "get(ahead, int(array_position(ahead.slot, get(array_distinct(ahead.slot), size - 1))) - 1)"
    span_expr = f"({last_event_expr}.position - ahead[0].position + 1 AS span, ahead[0].position AS first_position)"
    windows_expr = f"filter(transform({lookahead_expr}, ahead -> {span_expr}), window -> window.span <= size + {slack})"
    return candidates.selectExpr(
        "query_id", key, f"inline(slice(sort_array({windows_expr}), 1, 1))"
    )


def complete_searches(
    dictionary: DataFrame,
    segments: DataFrame,
    searches: DataFrame,
    k: int = 5,
    min_docs: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Autocomplete each prefix (``typed``) of a query's last word with the top ``k`` terms by ``documents`` count.

    Only documents containing all preceding query words are counted. ``dictionary`` is a ``term_dictionary``, and
    ``segments`` are the ``segmented_postings`` of its terms with at least ``min_docs`` documents.
    """
    queries = materialize_with_stats(
        searches.select("query_id", tokens("query_text").alias("words"))
        .where("size(words) > 0")
        .selectExpr(
            "query_id",
            "element_at(words, -1) AS last",
            "left(element_at(words, -1), 1) AS initial",
            "array_distinct(slice(words, 1, size(words) - 1)) AS earlier",
        )
    )
    initial = expr("left(term, 1)")
    indexed_terms = dictionary.where(f"doc_freq >= {min_docs}").withColumn(
        "initial", initial
    )
    single_word_candidates = lookup(
        indexed_terms, queries.where("size(earlier) = 0"), "initial"
    )

    multi_word_queries = queries.where("size(earlier) > 0")
    required_terms = materialize_with_stats(
        multi_word_queries.rows.selectExpr(
            "query_id",
            "last",
            "initial",
            "size(earlier) AS size",
            "explode(earlier) AS term",
        )
    )
    hits = (
        lookup(
            decode_segments(filter_by_keys(segments, required_terms, ["term"])),
            required_terms,
            "term",
        )
        .groupBy("query_id", "last", "initial", "size", "doc_id")
        .count()
        .where("count = size")
    )
    postings = decode_segments(
        lookup(
            segments.withColumn("initial", initial),
            multi_word_queries,
            "initial",
            "left_semi",
        )
    )
    multi_word_candidates = hits.join(
        postings.withColumn("initial", initial), ["doc_id", "initial"]
    )

    completions = (
        single_word_candidates.selectExpr(
            "query_id", "last", "term", "doc_freq AS documents"
        )
        .union(multi_word_candidates.groupBy("query_id", "last", "term").count())
        .selectExpr(
            "*", "explode(sequence(1, least(length(last), length(term)))) AS letters"
        )
        .withColumn("typed", expr("left(last, letters)"))
        .where("startswith(term, typed)")
    )
    ranked = top_k(
        completions, ["query_id", "typed"], [desc("documents"), "term"], k, "choice"
    )
    return ranked.select("query_id", "typed", "choice", "term", "documents")
