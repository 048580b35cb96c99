"""Profiling and data quality checks for XML dumps. Inputs are line tables with a ``dump`` column naming the source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, exists, expr, when

from tallygram.functions.numbers import parse_integer
from tallygram.operators.joins import lookup
from tallygram.sources.dumps import (
    explode_attributes,
    is_row_end,
    is_row_start,
    with_attribute_texts,
)
from tallygram.workspace import materialize

NUMERIC_ATTRIBUTES = ("OwnerUserId", "Score", "ViewCount", "UpVotes")


def attribute_profile(lines: DataFrame) -> DataFrame:
    """Count the records and the empty, integer and distinct values for each dump and attribute."""
    # Shuffle long values as SHA-256 digests. A digest is longer than any unhashed value, so the two cannot collide.
    value_key_sql = "if(octet_length(value) < 64, value, sha2(value, 256)) AS stand_in"
    value_counts = (
        explode_attributes(lines, ["dump"])
        .groupBy(
            "dump",
            "attribute",
            expr(value_key_sql),
            expr("length(value) AS length"),
            parse_integer(col("value")).isNotNull().alias("is_integer"),
        )
        .agg(expr("count(1) AS records"), expr("count_if(first) AS firsts"))
    )
    attribute_stats = materialize(
        value_counts.groupBy("dump", "attribute").agg(
            expr("sum(firsts) AS firsts"),
            expr("sum(records) AS records"),
            expr("sum(if(length = 0, records, 0)) AS empty_values"),
            expr("sum(if(is_integer, records, 0)) AS integer_values"),
            expr("count(1) AS distinct_values"),
            expr("max(length) AS max_length"),
        )
    )
    dump_totals = attribute_stats.groupBy("dump").agg(
        expr("sum(firsts) AS all_records")
    )
    return lookup(
        attribute_stats.where("attribute IS NOT NULL"), dump_totals, "dump"
    ).selectExpr(
        "dump",
        "attribute",
        "records",
        "all_records - records AS absent",
        "empty_values",
        "integer_values",
        "distinct_values",
        "max_length",
    )


def validate(
    lines: DataFrame, numeric_attributes: Sequence[str] = NUMERIC_ATTRIBUTES
) -> DataFrame:
    """Count the lines of each file by ``verdict``, assigning each line the first verdict that applies.

    The verdicts are ``not_row``, ``cut_short``, ``bad_number`` (in ``Id`` or one of ``numeric_attributes``),
    ``no_id``, ``repeated_id`` (an earlier valid line in the dump has the same id) and ``ok``.
    """
    attribute_columns = {
        name: f"number_{i}" for i, name in enumerate(("Id", *numeric_attributes))
    }
    raw_values = array(*attribute_columns.values())
    row_id = parse_integer(col(attribute_columns["Id"]))
    verdict = (
        when(~is_row_start("line"), "not_row")
        .when(~is_row_end("line"), "cut_short")
        .when(
            exists(
                raw_values, lambda text: (text != "") & parse_integer(text).isNull()
            ),
            "bad_number",
        )
        .when(row_id.isNull(), "no_id")
        .otherwise("ok")
    )
    classified_lines = materialize(
        with_attribute_texts(lines, attribute_columns).select(
            "dump",
            "file_name",
            "line_id",
            verdict.alias("verdict"),
            when(verdict == "ok", row_id).alias("id"),
        )
    )
    duplicate_ids = (
        classified_lines.where("id IS NOT NULL")
        .groupBy("dump", "id")
        .agg(expr("min(line_id) AS original"), expr("count(1) AS copies"))
        .where("copies > 1")
    )
    return (
        lookup(classified_lines, duplicate_ids, ["dump", "id"], "left", weight="copies")
        .groupBy(
            "dump",
            "file_name",
            expr("if(line_id > original, 'repeated_id', verdict) AS verdict"),
        )
        .agg(expr("count(1) AS lines"), expr("min(line_id) AS first_line_id"))
    )
