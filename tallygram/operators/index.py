"""Inverted indexes over ``(doc_id, text)`` rows. Rows that share an id form one document."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, expr, posexplode

from tallygram.functions.text import tokens
from tallygram.operators.joins import lookup
from tallygram.operators.ordering import number_rows
from tallygram.operators.terms import explode_distinct_terms
from tallygram.workspace import materialize, materialize_with_stats

# Minimum document frequency for a term to be indexed.
MIN_DOCUMENTS = 4

SEGMENT_LENGTH = 128
MAX_IDS_PER_CHUNK = 50_000


def postings(texts: DataFrame) -> DataFrame:
    """Return the distinct ``(term, doc_id)`` pairs."""
    return (
        explode_distinct_terms(texts, "text", ["doc_id"])
        .select("term", "doc_id")
        .distinct()
    )


def posting_counts(postings_df: DataFrame, min_docs: int = 1) -> DataFrame:
    """Return ``term`` and ``doc_freq`` for terms with at least ``min_docs`` postings."""
    return (
        postings_df.groupBy("term")
        .agg(expr("count(1) AS doc_freq"))
        .where(f"doc_freq >= {min_docs}")
    )


def indexed_postings(
    postings_df: DataFrame, min_docs: int = MIN_DOCUMENTS
) -> DataFrame:
    """Return the index in long format: one row per posting, for terms in at least ``min_docs`` documents."""
    return lookup(
        postings_df,
        posting_counts(postings_df, min_docs),
        "term",
        "left_semi",
        weight="doc_freq",
    )


def chunk_posting_lists(
    postings_df: DataFrame, min_docs: int = 1, piece_ids: int = MAX_IDS_PER_CHUNK
) -> DataFrame:
    """Group distinct postings into chunks of at most ``piece_ids`` ids, whether the ids are dense or sparse.

    Returns one row per ``term`` and zero-based ``piece``, with sorted, comma-separated ``ids`` and their ``id_count``.
    """
    return (
        _concat_doc_ids(_assign_chunks(postings_df, min_docs, piece_ids))
        .where(f"is_long OR id_count >= {min_docs}")
        .drop("is_long")
    )


def _assign_chunks(postings_df: DataFrame, min_docs: int, piece_ids: int) -> DataFrame:
    """Add each posting's chunk index as ``piece``. Only multi-chunk lists, flagged ``is_long``, need to be ranked."""
    postings_df = materialize(postings_df)
    frequent_terms = materialize_with_stats(
        posting_counts(postings_df, max(min_docs, piece_ids + 1))
    )
    single_chunk_exprs = ["term", "doc_id", "0L AS piece", "false AS is_long"]
    if not frequent_terms.count:
        return postings_df.selectExpr(*single_chunk_exprs)
    with_doc_freq = lookup(
        postings_df, frequent_terms, "term", "left", weight="doc_freq"
    )
    ranked = rank_within_key(
        with_doc_freq.where("doc_freq IS NOT NULL").select("term", "doc_id"),
        "term",
        "doc_id",
    )
    chunked = ranked.selectExpr("term", "doc_id", f"place div {piece_ids}", "true")
    return (
        with_doc_freq.where("doc_freq IS NULL")
        .selectExpr(*single_chunk_exprs)
        .union(chunked)
    )


def _concat_doc_ids(chunked: DataFrame) -> DataFrame:
    return chunked.groupBy("term", "piece", "is_long").agg(
        expr("array_join(sort_array(collect_list(doc_id)), ',') AS ids"),
        expr("count(1) AS id_count"),
    )


def inverted_index(
    texts: DataFrame, min_docs: int = MIN_DOCUMENTS, piece_ids: int = MAX_IDS_PER_CHUNK
) -> DataFrame:
    """Return each ``term`` in at least ``min_docs`` documents with its comma-separated ``doc_ids``, sorted by term.

    The chunks of a long posting list are sorted and serialized in parallel, then concatenated after the last shuffle,
    so the result can be written directly. Each list is a single value, which Spark limits to 2 GB; use
    ``chunk_posting_lists`` for larger lists.
    """
    chunked = _assign_chunks(postings(texts), min_docs, piece_ids)
    short_list_postings = chunked.where("NOT is_long").selectExpr(
        "term", "doc_id AS piece", "string(doc_id) AS ids", "1L id_count"
    )
    return (
        short_list_postings.union(
            _concat_doc_ids(chunked.where("is_long")).drop("is_long")
        )
        .repartitionByRange("term")
        .groupBy("term")
        .agg(
            expr(
                "array_join(sort_array(collect_list(struct(piece, ids))).ids, ',') AS doc_ids"
            ),
            F.sum("id_count"),
        )
        .where(col("sum(id_count)") >= min_docs)
        .select("term", "doc_ids")
        .sortWithinPartitions("term")
    )


def term_dictionary(texts: DataFrame) -> DataFrame:
    """Return each term with its ``doc_freq``, a dense ``term_id`` in lexicographic order and its postings offset."""
    numbered = number_rows(posting_counts(postings(texts)), ["term"], "doc_freq").rows
    return numbered.selectExpr(
        "term", "doc_freq", "position AS term_id", "weight_before AS first_posting"
    )


def rank_within_key(
    rows: DataFrame, key_col: str, value_col: str, min_rows: int = 1
) -> DataFrame:
    """Add each value's zero-based rank within its key as ``place``, keeping keys with at least ``min_rows`` rows.

    A window partitioned by key would sort a hot key in one task. Instead, rows are numbered globally with a
    range-partitioned sort, and each key's first row number is subtracted.
    """
    numbered = number_rows(rows, [key_col, value_col]).rows
    key_ranges = numbered.groupBy(key_col).agg(
        expr("min(position) AS first_position"), expr("count(1) AS span")
    )
    with_offsets = lookup(
        numbered, key_ranges.where(f"span >= {min_rows}"), key_col, weight="span"
    )
    return with_offsets.selectExpr(*rows.columns, "position - first_position AS place")


def segmented_postings(
    texts: DataFrame,
    min_docs: int = MIN_DOCUMENTS,
    segment_length: int = SEGMENT_LENGTH,
) -> DataFrame:
    """Build the index in segments of at most ``segment_length`` sorted ids, delta-encoded as a first id and ``gaps``."""
    ranked = rank_within_key(postings(texts), "term", "doc_id", min_docs)
    segments = ranked.groupBy(
        "term", expr(f"place div {segment_length} AS segment")
    ).agg(expr("sort_array(collect_list(doc_id)) AS ids"))
    return segments.selectExpr(
        "term",
        "segment",
        "size(ids) AS id_count",
        "ids[0] AS first_id",
        "element_at(ids, -1) AS last_id",
        "array_join(transform(slice(ids, 2, size(ids)), (id, before) -> id - ids[before]), ',') AS gaps",
    )


def decode_segments(segments: DataFrame) -> DataFrame:
    """Decode the output of ``segmented_postings`` into ``(term, doc_id)`` pairs."""
    append_id_sql = "(ids, gap) -> array_append(ids, element_at(ids, -1) + bigint(gap))"
    ids_sql = f"aggregate(array_remove(split(gaps, ','), ''), array(first_id), {append_id_sql})"
    return segments.selectExpr("term", f"explode({ids_sql}) AS doc_id")


def positional_index(
    texts: DataFrame, text_col: str = "line", key_col: str = "line_id"
) -> DataFrame:
    """Return ``term_freq`` and comma-separated, one-based ``positions``, grouped and sorted by ``term`` and document.

    One range shuffle and one sort handle both grouping and ordering, and a frequent term is split across
    tasks. Positions are collected with a window because, unlike an aggregation, it preserves the sort order.
    """
    occurrences = texts.select(
        key_col, posexplode(tokens(text_col)).alias("place", "term")
    )
    posting_window = Window.partitionBy("term", key_col).orderBy("place")
    positions = collect_list(expr("place + 1")).over(
        posting_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    return (
        occurrences.repartitionByRange("term", key_col)
        .withColumn("places", positions)
        .where("place + 1 = places[0]")
        .selectExpr(
            "term",
            key_col,
            "size(places) AS term_freq",
            "array_join(places, ',') AS positions",
        )
        .sortWithinPartitions("term", key_col)
    )
