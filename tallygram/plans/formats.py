"""Queries that run each reader, report layout and writer in isolation, to verify job inputs and outputs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from tallygram.jobs.reports import SEARCH_WORD
from tallygram.operators import index, ngrams, posts, search, terms, users
from tallygram.operators.ordering import number_rows
from tallygram.plans import sql
from tallygram.plans.reports import (
    DOCUMENT_FREQUENCY_SQL,
    FREQUENT_NGRAMS_SQL,
    WORD_SEARCH_SQL,
    ensure_text_files,
)
from tallygram.plans.steps import DISTINCT_IDS_BY_KEY_SQL
from tallygram.sinks import layouts, text
from tallygram.sinks.publish import WriteMode, publishing
from tallygram.sources import dumps, lines
from tallygram.sources.tables import read_table
from tallygram.workspace import materialize, new_folder_path


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the title files as one row per line."""
    return lines.read_lines(
        spark, ensure_text_files(spark, data_dir, "title_lines")
    ).select("line")


READ_LINES_SQL = "SELECT line FROM title_lines"


def read_keyed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the numbered title files into id and text columns, dropping malformed lines."""
    return lines.read_keyed_lines(
        spark, ensure_text_files(spark, data_dir, "numbered_titles"), strict=False
    )


READ_KEYED_LINES_SQL = f"SELECT doc_id, text FROM {sql.NUMBERED_TITLES} WHERE replace(full_text, ':', '') <> ''"


def read_name_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the first and second author name from each line that lists at most two names."""
    name_lists = lines.read_name_lists(
        spark, ensure_text_files(spark, data_dir, "name_lines")
    )
    return name_lists.selectExpr(
        "get(names, 0) AS first_name", "get(names, 1) AS second_name"
    )


READ_NAME_LISTS_SQL = (
    f"SELECT names[1] AS first_name, names[2] AS second_name FROM {sql.NAME_LISTS}"
)


def read_xml_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the post dump files into a typed DataFrame, dropping invalid rows."""
    return dumps.read_xml_rows(
        spark,
        ensure_text_files(spark, data_dir, "post_dump"),
        dumps.POST_SCHEMA,
        strict=False,
    )


READ_XML_ROWS_SQL = f"""
SELECT post_id, owner_user_id, score, view_count, title, body, created_at
FROM {sql.DUMP_POSTS} WHERE NOT bad_id AND NOT bad_content
"""


def read_posts_and_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read both dumps with their respective schemas and count the post and user records per user id."""
    paths = (
        ensure_text_files(spark, data_dir, table)
        for table in ("post_dump", "user_dump")
    )
    posts_df, users_df = dumps.read_posts_and_users(spark, *paths, strict=False)
    records = posts_df.selectExpr("owner_user_id AS user_id", "true AS is_post").union(
        users_df.selectExpr("user_id", "false")
    )
    return records.groupBy("user_id").agg(
        expr("count_if(is_post) AS post_records"),
        expr("count_if(NOT is_post) AS user_records"),
    )


READ_POSTS_AND_USERS_SQL = f"""
SELECT user_id, count(*) FILTER (is_post) AS post_records, count(*) FILTER (NOT is_post) AS user_records
FROM (SELECT owner_user_id AS user_id, true AS is_post FROM ({READ_XML_ROWS_SQL})
      UNION ALL SELECT user_id, false FROM {sql.DUMP_USERS} WHERE NOT bad)
GROUP BY user_id
"""


def metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot each owner's statistics into six ``<user>:<metric>`` rows."""
    statistics = posts.owner_statistics(read_table(spark, data_dir, "forum_posts"))
    return layouts.format_metrics(layouts.metrics_long(statistics)).select(
        "key", "value"
    )


METRICS_LONG_SQL = f"""
SELECT user_id || ':' || metric AS key, value FROM {sql.unpivot_metrics(sql.owner_statistics("forum_posts"))}
"""


def postings_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the inverted index as report rows, splitting very long posting lists into chunks numbered by ``piece``."""
    titles = lines.extract_numbered_texts(
        read_table(spark, data_dir, "numbered_titles", spread=True)
    )
    return layouts.format_postings(
        index.chunk_posting_lists(index.postings(titles), index.MIN_DOCUMENTS)
    )


POSTINGS_REPORT_SQL = f"""
SELECT term AS key, ids AS value, piece FROM ({DISTINCT_IDS_BY_KEY_SQL})
QUALIFY sum(id_count) OVER (PARTITION BY term) > 3
"""


def ngram_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the frequent n-grams as key-value report rows."""
    frequent_ngrams = ngrams.frequent_ngrams(
        read_table(spark, data_dir, "abstract_lines", spread=True)
    )
    return layouts.format_ngrams(frequent_ngrams).select("key", "value")


NGRAM_REPORT_SQL = f"""
SELECT ngram || repeat(' ', 30 - length(ngram)) AS key, occurrences AS value FROM ({FREQUENT_NGRAMS_SQL})
"""


def user_activity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each owner's activity as a key-value report row."""
    activity = users.user_activity(
        *(
            read_table(spark, data_dir, table)
            for table in ("forum_posts", "forum_users")
        )
    )
    return layouts.format_activity(activity).select("key", "value")


USER_ACTIVITY_REPORT_SQL = f"""
SELECT split_part(report_line, chr(9), 1) AS key, report_line[strpos(report_line, chr(9)) + 1:] AS value
FROM {sql.activity("forum_posts", "forum_users")}
"""


def order_by_text_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each owner's ``position`` in a report, where ids are sorted lexicographically."""
    totals = users.aggregate_owner_totals(read_table(spark, data_dir, "forum_posts"))
    return number_rows(
        totals.select("user_id", "posts"), [text.text_sort_key("user_id")]
    ).rows


ORDER_BY_TEXT_KEY_SQL = """
SELECT owner_user_id AS user_id, count(*) AS posts, row_number() OVER (ORDER BY owner_user_id::VARCHAR) AS position
FROM forum_posts WHERE owner_user_id IS NOT NULL AND score IS NOT NULL GROUP BY owner_user_id
"""


def _title_document_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    return terms.document_frequency(
        read_table(spark, data_dir, "title_lines", spread=True)
    ).toDF("key", "value")


def write_key_values(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the title document frequencies as sorted, tab-separated lines and read them back."""
    output = output or new_folder_path(spark, "key-values")
    text.write_key_values(_title_document_frequencies(spark, data_dir), output)
    return lines.read_lines(spark, output).select("line")


WRITE_KEY_VALUES_SQL = (
    f"SELECT term || chr(9) || doc_freq AS line FROM ({DOCUMENT_FREQUENCY_SQL})"
)


def write_keys(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the document ids matched by the word search, one per line, and read them back."""
    output = output or new_folder_path(spark, "keys")
    titles = lines.extract_numbered_texts(
        read_table(spark, data_dir, "numbered_titles")
    )
    text.write_keys(
        search.filter_by_word(titles, "text", SEARCH_WORD), output, "doc_id"
    )
    return lines.read_lines(spark, output).select("line")


WRITE_KEYS_SQL = f"SELECT doc_id::VARCHAR AS line FROM ({WORD_SEARCH_SQL})"


def write_modes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish the title document frequencies in each write ``mode`` and read them back."""
    output = output or new_folder_path(spark, "modes")
    frequencies = materialize(_title_document_frequencies(spark, data_dir))
    published_dfs = []
    for mode in WriteMode:
        with publishing(spark, f"{output}/{mode.value}", mode) as folder:
            text.write_key_values(frequencies, folder.draft)
        published_dfs.append(
            lines.read_lines(spark, folder.path).select(
                lit(mode.value).alias("mode"), "line"
            )
        )
    return reduce(DataFrame.union, published_dfs)


WRITE_MODES_SQL = f"SELECT unnest(['fail', 'timestamped', 'replace']) AS mode, line FROM ({WRITE_KEY_VALUES_SQL})"
