"""Corpus table schemas, word tokenization, and the key for joining per-document results back to their rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    isnull,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    struct,
    xxhash64,
)

from tallygram.sources.tables import read_parquet

SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "labels": "doc_id BIGINT, quality BIGINT, toxic BIGINT",
}

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Rows with the same id and text are treated as one document. Neither key column is ever null.
DOCUMENT_KEY = ["key_id", "key_text"]

_NULL_ID_SENTINEL = 2**63 - 1


def read_corpus(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the table ``<data_dir>/<table_name>.parquet``."""
    return read_parquet(
        spark, f"{data_dir}/{table_name}.parquet", SCHEMAS[table_name], spread=True
    )


def null_to_empty(column: str) -> Column:
    """Replace nulls with empty strings, preserving the column name."""
    return coalesce(column, lit("")).alias(column)


def decodable(column: str) -> Column:
    """Apply ``null_to_empty`` and replace invalid UTF-8 with U+FFFD so that Python can decode the text."""
    return make_valid_utf8(null_to_empty(column)).alias(column)


def words(column: str) -> Column:
    """Split text into words on ASCII whitespace. Null produces an empty array."""
    return regexp_extract_all(null_to_empty(column), lit(WORD_PATTERN), 0)


def document_key() -> list[Column]:
    """Return the ``DOCUMENT_KEY`` columns. They sort by ``doc_id``, with null ids last."""
    return [
        coalesce("doc_id", lit(_NULL_ID_SENTINEL)).alias("key_id"),
        xxhash64(null_to_empty("text"), isnull("doc_id")).alias("key_text"),
    ]


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOCUMENT_KEY`` and nest the original columns in a ``row`` struct to avoid name collisions."""
    return docs.select(*document_key(), struct("*").alias("row"))
