"""Queries for indexing, saved searches and title record linkage."""

from __future__ import annotations

from datetime import UTC, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, max_by, struct, when

from tallygram.operators import bitmaps, index, linkage, search, similar, stored_search
from tallygram.plans import sql
from tallygram.sinks.tables import write_table
from tallygram.sources.lines import extract_numbered_texts, parse_numbered_lines
from tallygram.sources.tables import read_table
from tallygram.workspace import new_folder_path

UPDATE_STARTS = (datetime(2025, 7, 1, tzinfo=UTC), datetime(2025, 10, 1, tzinfo=UTC))


def _read_full_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_numbered_texts(
        read_table(spark, data_dir, "numbered_titles", spread=True), full_text=True
    )


def _read_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abstract_lines", spread=True)


def _read_search_queries(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "search_queries")


def term_dictionary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the term dictionary of the numbered titles, sorted by term, with dense IDs and posting offsets."""
    dictionary_df = index.term_dictionary(_read_full_titles(spark, data_dir))
    return write_table(
        dictionary_df, output or new_folder_path(spark, "dictionary"), ["term"]
    )


TERM_DICTIONARY_SQL = f"""
SELECT term, count(*) AS doc_freq, row_number() OVER (ORDER BY term) AS term_id,
       (sum(count(*)) OVER (ORDER BY term) - count(*))::BIGINT AS first_posting
FROM {sql.FULL_TEXT_POSTINGS} GROUP BY term
"""


def positional_index(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an index of the abstracts with term frequencies and positions, clustered by term."""
    return write_table(
        index.positional_index(_read_abstracts(spark, data_dir)),
        output or new_folder_path(spark, "positions"),
    )


POSITIONAL_INDEX_SQL = f"""
SELECT term, line_id, count(*) AS term_freq, string_agg(place::VARCHAR, ',' ORDER BY place) AS positions
FROM {sql.ABSTRACT_TOKENS} GROUP BY term, line_id
"""


def segmented_postings(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the numbered titles' postings in delta-encoded segments of 128 IDs, bounding row size for any corpus."""
    segments_df = index.segmented_postings(_read_full_titles(spark, data_dir))
    return write_table(
        segments_df, output or new_folder_path(spark, "segments"), ["term", "segment"]
    )


SEGMENTED_POSTINGS_SQL = f"""
WITH placed AS (
    SELECT *, row_number() OVER w - 1 AS place, doc_id - lag(doc_id) OVER w AS gap FROM {sql.FULL_TEXT_POSTINGS}
    WINDOW w AS (PARTITION BY term ORDER BY doc_id) QUALIFY count(*) OVER (PARTITION BY term) > 3)
SELECT term, place // 128 AS segment, count(*) AS id_count, min(doc_id) AS first_id, max(doc_id) AS last_id,
       coalesce(string_agg(gap::VARCHAR, ',' ORDER BY place) FILTER (place % 128 > 0), '') AS gaps
FROM placed GROUP BY term, segment
"""


def proximity_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find abstracts where all terms of a saved search occur close together, using the stored positional index."""
    return stored_search.proximity_search(
        positional_index(spark, data_dir, output), _read_search_queries(spark, data_dir)
    )


def search_completions(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the top five completions per prefix of a query's last word, using the stored dictionary and postings."""
    output = output or new_folder_path(spark, "title-index")
    dictionary_df = term_dictionary(spark, data_dir, f"{output}/dictionary")
    segments_df = segmented_postings(spark, data_dir, f"{output}/segments")
    return stored_search.complete_searches(
        dictionary_df, segments_df, _read_search_queries(spark, data_dir)
    )


def batch_word_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved searches as one batch of whole-word searches over the full text of the numbered titles."""
    return search.search_words(
        _read_full_titles(spark, data_dir), _read_search_queries(spark, data_dir)
    )


BATCH_WORD_SEARCH_SQL = f"""
SELECT query_id, doc_id, count(DISTINCT line_id) AS lines
FROM (SELECT *, unnest(string_split(upper(replace(full_text, 'ß', 'ss')), ' ')) AS word FROM {sql.NUMBERED_TITLES})
JOIN (SELECT query_id, unnest(string_split(upper(replace(query_text, 'ß', 'ss')), ' ')) AS word FROM search_queries)
USING (word) WHERE word <> '' GROUP BY query_id, doc_id
"""


def boolean_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Query stored postings for numbered titles with all required and no excluded terms of each saved search."""
    postings_df = index.postings(_read_full_titles(spark, data_dir))
    stored_df = write_table(
        postings_df, output or new_folder_path(spark, "postings"), ["term", "doc_id"]
    )
    return search.boolean_search(stored_df, _read_search_queries(spark, data_dir))


BOOLEAN_SEARCH_SQL = f"""
SELECT query_id, doc_id
FROM (SELECT doc_id, list(term) AS terms FROM {sql.FULL_TEXT_POSTINGS} GROUP BY doc_id)
JOIN {sql.SEARCHES} ON list_has_all(terms, wanted) AND NOT list_has_any(terms, unwanted)
"""


def bitmap_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the boolean searches against a stored index of compressed bitmaps without decoding posting lists."""
    output = output or new_folder_path(spark, "bitmap-index")
    bitmaps.write_bitmap_index(_read_full_titles(spark, data_dir), output)
    return bitmaps.search_bitmaps(spark, output, _read_search_queries(spark, data_dir))


BITMAP_SEARCH_SQL = BOOLEAN_SEARCH_SQL


def updated_bitmap_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Run the boolean searches over the latest title per ID, using an incrementally updated bitmap index.

    The initial index covers titles received before July 2025. Later titles are upserted in two batches: the third
    quarter, then the rest. An ID with no text is a tombstone that deletes its title.
    """
    lines_df = parse_numbered_lines(read_table(spark, data_dir, "numbered_titles"))
    received_at = col("received_at")
    valid_id_df = lines_df.where("fault IS NULL OR fault = 'no_text'")
    titles_df = valid_id_df.withColumn("text", when(isnull("fault"), col("full_text")))

    def get_latest_titles(df: DataFrame) -> DataFrame:
        return df.groupBy("doc_id").agg(
            max_by("text", struct(received_at, "line_id")).alias("text")
        )

    output = output or new_folder_path(spark, "bitmap-index")
    bitmap_index = bitmaps.write_bitmap_index(
        get_latest_titles(titles_df.where(received_at < UPDATE_STARTS[0])), output
    )
    for start, end in pairwise([*UPDATE_STARTS, None]):
        batch_df = titles_df.where(
            (received_at >= start) & (received_at < end if end else True)
        )
        bitmap_index = bitmap_index.update(
            f"{start:%Y-%m}", get_latest_titles(batch_df)
        )
    return bitmap_index.search(_read_search_queries(spark, data_dir))


UPDATED_BITMAP_SEARCH_SQL = f"""
SELECT query_id, doc_id
FROM (SELECT doc_id, {sql.distinct_terms("full_text")} AS terms FROM {sql.NUMBERED_TITLES}
      QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY received_at DESC, line_id DESC) = 1)
JOIN {sql.SEARCHES} ON list_has_all(terms, wanted) AND NOT list_has_any(terms, unwanted)
"""


def similar_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five nearest neighbors of each abstract by weighted term similarity."""
    return similar.similar_documents(read_table(spark, data_dir, "abstract_lines"))


def phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find abstracts that contain each saved search as an exact phrase, with a snippet of the first match."""
    return search.phrase_search(
        _read_abstracts(spark, data_dir), _read_search_queries(spark, data_dir)
    )


PHRASE_SEARCH_SQL = f"""
WITH hits AS (
    SELECT query_id, line_id, size, place - step + 1 AS start
    FROM {sql.ABSTRACT_TOKENS}
    JOIN (SELECT query_id, len(wanted) AS size, unnest(wanted) AS term, generate_subscripts(wanted, 1) AS step
          FROM {sql.SEARCHES}) USING (term)
    GROUP BY ALL HAVING count(*) = size)
SELECT query_id, line_id, hits, first_position,
       array_to_string({sql.tokens("line")}[greatest(1, first_position - 3):first_position + size + 2], ' ') AS snippet
FROM (SELECT query_id, line_id, size, count(*) AS hits, min(start) AS first_position FROM hits GROUP BY ALL)
JOIN abstract_lines USING (line_id)
"""


def ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten abstracts for each saved search, ranked by BM25."""
    return search.ranked_search(
        _read_abstracts(spark, data_dir), _read_search_queries(spark, data_dir)
    )


RANKED_SEARCH_SQL = f"""
WITH counts AS (
    SELECT line_id, term, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df,
           sum(count(*)) OVER (PARTITION BY line_id) AS len
    FROM {sql.ABSTRACT_TOKENS} GROUP BY line_id, term
), corpus AS (SELECT count(DISTINCT line_id) AS n, sum(tf) / count(DISTINCT line_id) AS mean FROM counts
), scores AS (
    SELECT query_id, line_id, sum(ln(1 + ((SELECT n FROM corpus) - df + 0.5) / (df + 0.5)) * 2.2 * tf
                                  / (tf + 1.2 * (0.25 + 0.75 * len / (SELECT mean FROM corpus)))) AS score
    FROM counts JOIN (SELECT DISTINCT query_id, unnest(wanted) AS term FROM {sql.SEARCHES}) USING (term) GROUP BY ALL)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY round(score, 6) DESC, line_id) AS hit_rank,
       line_id, score
FROM scores QUALIFY hit_rank <= 10
"""


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the three closest indexed terms by edit distance for each query word missing from the abstract index."""
    return search.spelling_suggestions(
        _read_abstracts(spark, data_dir), _read_search_queries(spark, data_dir)
    )


SPELLING_SUGGESTIONS_SQL = f"""
WITH indexed AS (
    SELECT term, count(DISTINCT line_id) AS doc_freq FROM {sql.ABSTRACT_TOKENS} GROUP BY term HAVING doc_freq > 3
), words AS (SELECT unnest(wanted) AS word FROM {sql.SEARCHES} EXCEPT SELECT term FROM indexed
), near AS (
    SELECT word, term, {sql.edit_distance("word", "term")} AS distance, doc_freq
    FROM words JOIN indexed ON abs(length(word) - length(term)) <= 2)
SELECT word, row_number() OVER (PARTITION BY word ORDER BY distance, doc_freq DESC, term) AS choice,
       term, distance, doc_freq
FROM near WHERE distance <= 2 QUALIFY choice <= 3
"""


def title_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each unnumbered title to the best-matching numbered title with token Jaccard similarity of at least 0.8."""
    titles_df = read_table(spark, data_dir, "title_lines", spread=True)
    return linkage.link_texts(titles_df, _read_full_titles(spark, data_dir))


TITLE_LINKAGE_SQL = f"""
WITH asked AS (SELECT line_id, len({sql.distinct_terms("line")}) AS size, unnest({sql.distinct_terms("line")}) AS term FROM title_lines
), listed AS (
    SELECT line_id, doc_id, len({sql.distinct_terms("full_text")}) AS size, unnest({sql.distinct_terms("full_text")}) AS term
    FROM {sql.NUMBERED_TITLES})
SELECT a.line_id, doc_id, count(*) / (a.size + b.size - count(*)) AS similarity
FROM asked a JOIN listed b USING (term) GROUP BY a.line_id, b.line_id, doc_id, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
QUALIFY row_number() OVER (PARTITION BY a.line_id ORDER BY similarity DESC, doc_id) = 1
"""
