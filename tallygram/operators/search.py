"""Full-text search for a single word, or for many saved searches in one pass.

Saved searches are rows of ``query_id``, ``query_text`` and ``exclude_text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_distinct, desc, explode, expr

from tallygram.functions.edits import MAX_EDITS, edit_join_keys
from tallygram.functions.numbers import to_millionths
from tallygram.functions.text import distinct_tokens, has_word, tokens, words
from tallygram.operators.index import MIN_DOCUMENTS
from tallygram.operators.joins import fits_broadcast, lookup, filter_by_keys
from tallygram.operators.ordering import top_k
from tallygram.operators.terms import explode_distinct_terms, document_frequency
from tallygram.workspace import MaterializedResult, materialize_with_stats

# Okapi BM25 parameters: term frequency saturation (k1) and document length normalization (b).
BM25_K1 = 1.2
BM25_B = 0.75


def filter_by_word(
    df: DataFrame, text: str, word: str, *, tokenized: bool = False
) -> DataFrame:
    """Filter rows by a case-insensitive whole-word match. There is no shuffle, so row order is preserved."""
    return df.where(has_word(text, word, tokenized=tokenized))


def search_words(texts: DataFrame, searches: DataFrame) -> DataFrame:
    """Count the ``lines`` of ``(line_id, doc_id, text)`` that contain any query word, per search and ``doc_id``."""
    query_words = searches.select(
        "query_id", explode(words("query_text")).alias("word")
    )
    line_words = texts.select("line_id", "doc_id", explode(words("text")).alias("word"))
    return (
        lookup(line_words, query_words, "word")
        .groupBy("query_id", "doc_id")
        .agg(count_distinct("line_id").alias("lines"))
    )


def prepare_searches(
    searches: DataFrame, *, exclusions: bool = True
) -> MaterializedResult:
    """Tokenize searches into ``query_id``, ``wanted``, ``unwanted`` and ``anchor``, dropping empty queries.

    The anchor is the join key: a text is tested only against searches whose anchor it contains. It is the
    longest required token, since long words tend to be rare and choosing one needs no corpus statistics.
    """
    excluded_terms = distinct_tokens(
        expr("coalesce(exclude_text, '')" if exclusions else "''")
    )
    return materialize_with_stats(
        searches.select(
            "query_id",
            tokens("query_text").alias("wanted"),
            excluded_terms.alias("unwanted"),
        )
        .where("size(wanted) > 0")
        .selectExpr(
            "*",
            "array_max(transform(wanted, term -> struct(length(term), term))).term AS anchor",
        )
    )


def _join_on_anchors(
    records: DataFrame, key: str, searches: MaterializedResult, anchor_expr: str
) -> DataFrame:
    """Join records, which have a ``terms`` array, to searches on the anchors generated by ``anchor_expr``."""
    # Make terms non-nullable, or the optimizer would add a null filter that computes them a second time.
    records = records.withColumn("terms", expr("coalesce(terms, array())"))
    if fits_broadcast(searches) or records.isStreaming:
        return lookup(records.selectExpr("*", anchor_expr), searches, "anchor")
    # Shuffle only the keys and join the terms back, to avoid copying the whole array once per term.
    records = records.dropDuplicates([key])
    return lookup(records.selectExpr(key, anchor_expr), searches, "anchor").join(
        records.hint("merge"), key
    )


def match_searches(
    records: DataFrame, key: str, searches: MaterializedResult
) -> DataFrame:
    """Return one row per record and search where ``terms`` contains all ``wanted`` and no ``unwanted`` tokens."""
    matched = _join_on_anchors(
        records, key, searches, "explode(array_distinct(terms)) AS anchor"
    ).where(
        "(size(wanted) = 1 OR size(array_intersect(terms, wanted)) = size(array_distinct(wanted)))"
        " AND NOT arrays_overlap(unwanted, terms)"
    )
    return matched.drop("terms", "anchor", "wanted", "unwanted")


def boolean_search(postings: DataFrame, searches: DataFrame) -> DataFrame:
    """Return the matching ``(query_id, doc_id)`` pairs from ``(term, doc_id)`` postings."""
    prepared = prepare_searches(searches)
    query_terms = materialize_with_stats(
        prepared.rows.selectExpr("explode(concat(wanted, unwanted)) AS term")
    )
    # Filter to the query terms first, so the collected set is bounded regardless of document size.
    documents = (
        filter_by_keys(postings, query_terms, ["term"])
        .groupBy("doc_id")
        .agg(expr("collect_set(term) AS terms"))
    )
    return match_searches(documents, "doc_id", prepared).select("query_id", "doc_id")


def phrase_search(
    texts: DataFrame,
    searches: DataFrame,
    context_size: int = 3,
    text: str = "line",
    key: str = "line_id",
) -> DataFrame:
    """Find phrase matches, returning ``hits``, ``first_position`` and a ``snippet`` around each text's first match."""
    records = texts.select(key, tokens(text).alias("terms"))
    prepared = prepare_searches(searches, exclusions=False)
    start_expr = f"greatest(1, start - {context_size})"
    end_expr = f"start + size(wanted) - 1 + {context_size}"
    hits = (
        _join_on_anchors(
            records, key, prepared, "posexplode_outer(terms) AS (place, anchor)"
        )
        .selectExpr("*", "place + 2 - int(array_position(wanted, anchor)) AS start")
        .where("start > 0 AND slice(terms, greatest(1, start), size(wanted)) = wanted")
        .selectExpr(
            "*",
            f"array_join(slice(terms, {start_expr}, {end_expr} - {start_expr} + 1), ' ') AS snippet",
        )
    )
    return hits.groupBy("query_id", key).agg(
        expr("int(count(1)) AS hits"),
        expr("min(start) AS first_position"),
        expr("min_by(snippet, start) AS snippet"),
    )


def ranked_search(
    texts: DataFrame,
    searches: DataFrame,
    k: int = 10,
    text: str = "line",
    key: str = "line_id",
) -> DataFrame:
    """Return the top ``k`` texts for each search by BM25 ``score``, with their ``hit_rank``.

    The corpus is tokenized once and filtered to the query terms, plus one sentinel row (the empty term)
    per document. The sentinel rows provide the document count and average document length.
    """
    query_terms = materialize_with_stats(
        explode_distinct_terms(searches, "query_text", ["query_id"])
    )
    filter_terms = query_terms.rows.selectExpr(
        "explode(array(term, '')) AS term"
    ).distinct()
    occurrences = texts.select(key, tokens(text).alias("terms")).selectExpr(
        key,
        "size(terms) AS length",
        "explode(concat(terms, array_repeat('', least(1, size(terms))))) AS term",
    )
    term_freqs = materialize_with_stats(
        lookup(occurrences, filter_terms, "term", "left_semi")
        .groupBy(key, "length", "term")
        .agg(expr("count(1) AS term_freq")),
        documents="count_if(term = '')",
        mean_length="coalesce(avg(if(term = '', length, NULL)), 1D)",
    )
    num_docs = term_freqs.totals["documents"]
    avg_doc_length = term_freqs.totals["mean_length"]
    hits = term_freqs.rows.where("term <> ''")
    idf_weights = lookup(
        hits.groupBy("term").agg(expr("count(1) AS doc_freq")), query_terms, "term"
    ).selectExpr(
        "*", f"ln(1 + ({num_docs}L - doc_freq + 0.5D) / (doc_freq + 0.5D)) AS idf"
    )
    length_norm_expr = (
        f"{BM25_K1}D * ({1 - BM25_B}D + {BM25_B}D * length / {avg_doc_length!r}D)"
    )
    # Repartition by document before the join fans out to the searches, so the sum needs no further shuffle.
    scores = (
        lookup(hits.repartition(key), idf_weights, "term", weight="doc_freq")
        .groupBy("query_id", key)
        .agg(
            expr(
                f"sum(idf * {BM25_K1 + 1}D * term_freq / (term_freq + {length_norm_expr})) AS score"
            )
        )
    )
    ranked = top_k(
        scores, ["query_id"], [to_millionths("score").desc(), key], k, "hit_rank"
    )
    return ranked.select("query_id", "hit_rank", key, "score")


def spelling_suggestions(
    texts: DataFrame,
    searches: DataFrame,
    k: int = 3,
    min_docs: int = MIN_DOCUMENTS,
    max_edits: int = MAX_EDITS,
    text: str = "line",
) -> DataFrame:
    """Suggest the top ``k`` indexed terms per unindexed query ``word``, by edit distance, then document frequency."""
    indexed_terms = document_frequency(texts, text).where(f"doc_freq >= {min_docs}")
    vocabulary = materialize_with_stats(indexed_terms).rows
    query_terms = explode_distinct_terms(searches, "query_text").distinct()
    unknown_words = query_terms.join(vocabulary, "term", "left_anti").toDF("word")
    candidates = lookup(
        vocabulary.withColumn("edit_key", explode(edit_join_keys("term", max_edits))),
        unknown_words.withColumn(
            "edit_key", explode(edit_join_keys("word", max_edits))
        ),
        "edit_key",
    )
    suggestions = (
        candidates.selectExpr(
            "word",
            "term",
            f"levenshtein(word, term, {max_edits}) AS distance",
            "doc_freq",
        )
        .where("distance >= 0")
        .distinct()
    )
    ranked = top_k(
        suggestions, ["word"], ["distance", desc("doc_freq"), "term"], k, "choice"
    )
    return ranked.select("word", "choice", "term", "distance", "doc_freq")
