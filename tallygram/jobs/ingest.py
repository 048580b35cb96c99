"""Ingest line tables into typed tables.

Each job writes ``<output>/table`` and returns the stored table. Invalid lines are written to
``<output>/quarantine`` with their file, line id and rejection reason, or fail the job if ``strict`` is set.
Both directories are published together.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from tallygram.functions.markup import decode_entities
from tallygram.functions.names import prefix_key, surname_key
from tallygram.operators.users import deduplicate_users
from tallygram.sinks.publish import publishing
from tallygram.sources.dumps import POST_SCHEMA, USER_SCHEMA, Attribute, parse_rows
from tallygram.sources.faults import QUARANTINE_SCHEMA, validate_rows
from tallygram.sources.lines import (
    explode_fields,
    parse_name_lists,
    parse_numbered_lines,
)

REQUIRED_USER_SCHEMA = tuple(attribute.as_required() for attribute in USER_SCHEMA)


def ingest_dump(
    lines: DataFrame,
    output: str,
    schema: Sequence[Attribute] = POST_SCHEMA,
    *,
    strict: bool = False,
) -> DataFrame:
    """Ingest an XML dump as one row per record, with ``line_id`` and the ``schema`` attributes. Keeps duplicates."""
    columns = ["line_id", *(attribute.column for attribute in schema)]
    return _ingest_records(
        parse_rows(lines, schema), lambda df: df.select(*columns), output, strict
    )


def ingest_users(lines: DataFrame, output: str, *, strict: bool = False) -> DataFrame:
    """Ingest a user dump as one complete row per user, decoding XML entities in the display name."""

    def deduplicate_and_decode(df: DataFrame) -> DataFrame:
        return deduplicate_users(df).withColumn(
            "display_name", decode_entities("display_name")
        )

    return _ingest_records(
        parse_rows(lines, REQUIRED_USER_SCHEMA), deduplicate_and_decode, output, strict
    )


def ingest_numbered_lines(
    lines: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Ingest ``id:text`` lines. ``status`` is ``cut`` if ``text`` was truncated at a second colon, otherwise ``ok``."""
    status = "if(contains(full_text, ':'), 'cut', 'ok') AS status"
    columns = ["line_id", status, "doc_id", "text", "full_text"]
    return _ingest_records(
        parse_numbered_lines(lines), lambda df: df.selectExpr(*columns), output, strict
    )


def ingest_name_lists(
    lines: DataFrame, output: str, *, strict: bool = False
) -> DataFrame:
    """Ingest name lists as one row per mention, with both blocking keys. Keeps empty names."""

    def explode_mentions(df: DataFrame) -> DataFrame:
        blocking_keys = [
            surname_key("name").alias("surname_key"),
            prefix_key("name").alias("prefix_key"),
        ]
        return explode_fields(df).select("line_id", "position", "name", *blocking_keys)

    return _ingest_records(parse_name_lists(lines), explode_mentions, output, strict)


def read_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Read the lines quarantined during ingestion into ``output``."""
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(f"{output}/quarantine")


def _ingest_records(
    parsed_df: DataFrame,
    shape: Callable[[DataFrame], DataFrame],
    output: str,
    strict: bool,
) -> DataFrame:
    spark = parsed_df.sparkSession
    with publishing(spark, output) as publication:
        output_df = shape(
            validate_rows(parsed_df, f"{publication.draft}/quarantine", strict=strict)
        )
        output_df.write.parquet(f"{publication.draft}/table")
    return spark.read.schema(output_df.schema).parquet(f"{publication.path}/table")
