"""Queries for term, n-gram and phrase statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallygram.functions.dates import utc_period_start
from tallygram.operators import (
    ngrams,
    phrases,
    suffix_ngrams,
    suffixes,
    term_sets,
    terms,
)
from tallygram.plans import sql
from tallygram.sinks.tables import write_table
from tallygram.sources.tables import read_table
from tallygram.workspace import new_folder_path


def _read_abstracts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "abstract_lines", spread=True)


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents", spread=True).fillna(
        {"lang": "unknown"}
    )


def tokenize_corpus(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Tokenize the abstracts and write the result for downstream jobs."""
    return write_table(
        terms.tokenize(_read_abstracts(spark, data_dir)),
        output or new_folder_path(spark, "tokens"),
    )


TOKENIZE_CORPUS_SQL = f"""
SELECT line_id, coalesce(array_to_string(terms, ' '), '') AS tokens, len(terms) AS token_count,
       len(list_distinct(terms)) AS distinct_tokens
FROM (SELECT line_id, {sql.tokens("line")} AS terms FROM abstract_lines)
"""


def term_occurrences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each term's occurrence count in the abstracts, frequency rank and cumulative corpus coverage."""
    return terms.rank_terms(terms.term_counts(_read_abstracts(spark, data_dir)))


TERM_OCCURRENCES_SQL = f"""
SELECT *, row_number() OVER w AS freq_rank, sum(occurrences) OVER w / sum(occurrences) OVER () AS coverage
FROM (SELECT term, count(*) AS occurrences, count(DISTINCT line_id) AS doc_freq
      FROM {sql.ABSTRACT_TOKENS} GROUP BY term)
WINDOW w AS (ORDER BY occurrences DESC, term)
"""


def tfidf_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five terms per abstract by TF-IDF."""
    return terms.tfidf_keywords(_read_abstracts(spark, data_dir))


TFIDF_KEYWORDS_SQL = f"""
WITH counts AS (SELECT line_id, term, count(*) AS tf FROM {sql.ABSTRACT_TOKENS} GROUP BY ALL)
SELECT line_id, row_number() OVER (PARTITION BY line_id ORDER BY round(weight, 6) DESC, term) AS term_rank, term, weight
FROM (SELECT *, tf * ln((SELECT count(DISTINCT line_id) FROM counts) / count(*) OVER (PARTITION BY term)) AS weight
      FROM counts)
QUALIFY term_rank <= 5
"""


def stop_words_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each language's stop words: terms that appear in more than 20% of its documents."""
    return terms.find_stop_words(_documents(spark, data_dir), "lang")


STOP_WORDS_BY_LANGUAGE_SQL = f"""
WITH texts AS (
    SELECT *, count(*) OVER (PARTITION BY lang) AS total
    FROM (SELECT coalesce(lang, 'unknown') AS lang, {sql.distinct_terms("text")} AS terms FROM documents) WHERE len(terms) > 0)
SELECT lang, term, count(*) AS doc_freq, count(*) / total AS share
FROM (SELECT lang, total, unnest(terms) AS term FROM texts) GROUP BY lang, term, total HAVING 5 * count(*) > total
"""


def term_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return term pairs that co-occur in more than three titles, with their lift."""
    return term_sets.cooccurrence(
        read_table(spark, data_dir, "title_lines", spread=True)
    )


TERM_COOCCURRENCE_SQL = f"""
WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY term) AS df
    FROM (SELECT line_id, unnest({sql.distinct_terms("line")}) AS term FROM title_lines))
SELECT a.term AS term_a, b.term AS term_b, count(*) AS lines,
       count(*) * (SELECT count(DISTINCT line_id) FROM held) / (a.df * b.df) AS lift
FROM held a JOIN held b ON a.line_id = b.line_id AND a.term < b.term
GROUP BY a.term, b.term, a.df, b.df HAVING count(*) > 3
"""


def frequent_term_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all term sets that appear in at least 1% of distinct titles, with a minimum of ten titles."""
    return term_sets.frequent_term_sets(
        read_table(spark, data_dir, "title_lines", spread=True)
    )


FREQUENT_TERM_SETS_SQL = f"""
WITH RECURSIVE baskets AS (
    SELECT min(line_id) AS id, list_sort({sql.distinct_terms("line")}) AS basket FROM title_lines
    GROUP BY basket HAVING len(basket) > 0
), needed AS (SELECT greatest(10, (count(*) + 99) // 100) AS n FROM baskets
), items AS (
    SELECT term, list(id) AS ids FROM (SELECT id, unnest(basket) AS term FROM baskets)
    GROUP BY term HAVING count(*) >= (SELECT n FROM needed)
), sets(terms, ids) AS (
    SELECT [term], ids FROM items
    UNION ALL
    SELECT list_append(terms, term), list_intersect(sets.ids, items.ids) FROM sets JOIN items ON term > terms[-1]
    WHERE len(list_intersect(sets.ids, items.ids)) >= (SELECT n FROM needed))
SELECT array_to_string(terms, ' ') AS terms, len(terms) AS set_size, len(ids) AS baskets FROM sets
WHERE len(sets.terms) > 1
"""


def ngram_spectrum(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write n-gram counts for the abstracts and return the number of n-grams that meet each frequency threshold."""
    counts = ngrams.count_ngrams(_read_abstracts(spark, data_dir))
    return ngrams.frequency_spectrum(
        write_table(counts, output or new_folder_path(spark, "ngrams"))
    )


NGRAM_SPECTRUM_SQL = f"""
SELECT n, occurrences, count(*) AS ngrams,
       (sum(count(*)) OVER (PARTITION BY n ORDER BY occurrences DESC))::BIGINT AS ngrams_at_least
FROM (SELECT n, count(*) AS occurrences FROM {sql.ngrams("abstract_lines")} GROUP BY n, ngram) GROUP BY n, occurrences
"""


def bigram_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bigram collocations in the abstracts using pointwise mutual information (PMI)."""
    return ngrams.collocations(_read_abstracts(spark, data_dir))


BIGRAM_COLLOCATIONS_SQL = f"""
WITH pairs AS (
    SELECT term AS first_term, lead(term) OVER (PARTITION BY line_id ORDER BY place) AS second_term
    FROM {sql.ABSTRACT_TOKENS} QUALIFY second_term IS NOT NULL
), counts AS (
    SELECT first_term, second_term, count(*) AS occurrences, count(*) * sum(count(*)) OVER () AS observed,
           sum(count(*)) OVER (PARTITION BY first_term) * sum(count(*)) OVER (PARTITION BY second_term) AS expected
    FROM pairs GROUP BY first_term, second_term)
SELECT first_term, second_term, occurrences, log2(observed / expected) AS pmi
FROM counts WHERE occurrences >= 5 AND observed > 8 * expected
"""


def ngram_continuations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an autocomplete table of the three most likely next words for each context of one to three words."""
    return ngrams.continuations(
        ngrams.count_ngrams(
            _read_abstracts(spark, data_dir), min_context=ngrams.MIN_CONTEXT
        )
    )


NGRAM_CONTINUATIONS_SQL = f"""
SELECT context, row_number() OVER (PARTITION BY context ORDER BY occurrences DESC, next_term) AS choice,
       next_term, occurrences, occurrences / sum(occurrences) OVER (PARTITION BY context) AS probability
FROM (SELECT regexp_replace(ngram, ' [^ ]*$', '') AS context, string_split(ngram, ' ')[-1] AS next_term,
             count(*) AS occurrences FROM {sql.ngrams("abstract_lines")} GROUP BY ngram)
QUALIFY choice <= 3 AND sum(occurrences) OVER (PARTITION BY context) > 3
"""


def ngram_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute quarterly n-gram frequencies in post titles."""
    titled_posts = read_table(spark, data_dir, "forum_posts", spread=True).where(
        "title IS NOT NULL"
    )
    quarter = utc_period_start("created_at", "quarter").alias("quarter_start")
    return ngrams.trends(
        titled_posts.select("post_id", "title", quarter).distinct(),
        "quarter_start",
        "title",
    )


NGRAM_TRENDS_SQL = f"""
WITH titles AS (
    SELECT post_id, title AS line, date_trunc('quarter', created_at)::DATE AS quarter_start FROM {sql.POSTS})
SELECT ngram, quarter_start, count(*) AS occurrences,
       count(*) / sum(count(*)) OVER (PARTITION BY quarter_start, n) AS share
FROM {sql.ngrams("titles", "post_id, quarter_start")} GROUP BY ngram, n, quarter_start
QUALIFY sum(count(*)) OVER (PARTITION BY ngram) > 3
"""


def top_ngrams_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent n-grams per length and language in the multi-line documents."""
    return ngrams.top_ngrams(_documents(spark, data_dir), "lang")


TOP_NGRAMS_BY_LANGUAGE_SQL = f"""
WITH lines AS (
    SELECT doc_id, coalesce(lang, 'unknown') AS lang, unnest(parts) AS line, generate_subscripts(parts, 1) AS part
    FROM (SELECT *, regexp_split_to_array(text, '[\\r\\n]') AS parts FROM documents))
SELECT lang, n, row_number() OVER (PARTITION BY lang, n ORDER BY count(*) DESC, ngram) AS freq_rank, ngram,
       count(*) AS occurrences, count(DISTINCT doc_id) AS doc_freq
FROM {sql.ngrams("lines", "doc_id, part, lang")} GROUP BY lang, n, ngram QUALIFY freq_rank <= 100
"""


def maximal_frequent_phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phrases of any length that occur in at least ten distinct abstracts and have no frequent extension."""
    return phrases.maximal_frequent_phrases(
        read_table(spark, data_dir, "abstract_lines")
    )


MAXIMAL_FREQUENT_PHRASES_SQL = f"""
WITH RECURSIVE places AS MATERIALIZED (
    SELECT * FROM {sql.ABSTRACT_TOKENS} WHERE line_id IN (SELECT min(line_id) FROM abstract_lines GROUP BY line)
), grown(line_id, place, phrase, n, lines) AS (
    SELECT line_id, place, term, 1, 0::BIGINT FROM places
    UNION ALL
    SELECT g.line_id, p.place, phrase || ' ' || term, n + 1,
           count(DISTINCT g.line_id) OVER (PARTITION BY phrase, term) AS holding
    FROM grown g JOIN places p ON p.line_id = g.line_id AND p.place = g.place + 1 QUALIFY holding >= 10
), frequent AS (SELECT DISTINCT phrase, n, lines FROM grown WHERE n > 1)
SELECT * FROM frequent
WHERE phrase NOT IN (SELECT regexp_replace(phrase, ' [^ ]*$', '') FROM frequent)
  AND phrase NOT IN (SELECT regexp_replace(phrase, '^[^ ]* ', '') FROM frequent)
"""


def recurring_ngrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find 2-, 3- and 4-grams that occur at least ten times in the abstracts, without broadcasting."""
    return ngrams.sketched_ngrams(_read_abstracts(spark, data_dir), min_count=10)


RECURRING_NGRAMS_SQL = f"""
SELECT ngram, count(*) AS occurrences FROM {sql.ngrams("abstract_lines")} GROUP BY ngram HAVING count(*) >= 10
"""


def _build_suffix_array(
    spark: SparkSession, data_dir: str, output: str | None
) -> suffixes.SuffixArray:
    return suffixes.write_suffix_array(
        _read_abstracts(spark, data_dir),
        output or new_folder_path(spark, "suffix-array"),
    )


def corpus_suffix_array(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the abstracts' token suffix array and return each suffix's rank and LCP length with the previous suffix."""
    return _build_suffix_array(spark, data_dir, output).suffixes.select(
        "line_id", "position", "suffix_rank", "shared"
    )


def title_quotations(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count exact phrase matches of each distinct title in the abstracts, using their stored suffix array."""
    titles = read_table(spark, data_dir, "title_lines").selectExpr("line AS phrase")
    return suffixes.count_phrases(
        _build_suffix_array(spark, data_dir, output), titles
    ).toDF("title", "quotations")


def long_frequent_ngrams(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Find 5-, 10-, 20- and 40-grams that occur at least three times in the abstracts, using their suffix array."""
    return suffix_ngrams.repeated_ngrams(
        _build_suffix_array(spark, data_dir, output), (5, 10, 20, 40), min_count=3
    )


LONG_FREQUENT_NGRAMS_SQL = f"""
SELECT n, array_to_string(ahead[1:n], ' ') AS ngram, count(*) AS occurrences
FROM (SELECT list(term) OVER (PARTITION BY line_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 39 FOLLOWING) AS ahead
      FROM {sql.ABSTRACT_TOKENS})
JOIN (VALUES (5::BIGINT), (10), (20), (40)) AS sizes(n) ON len(ahead) >= n
GROUP BY n, ngram HAVING count(*) >= 3
"""


def ngram_variety(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count total and distinct n-grams of each length in the abstracts, for exact sizing of count tables."""
    return suffix_ngrams.ngram_variety(_build_suffix_array(spark, data_dir, output))
