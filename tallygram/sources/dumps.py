"""Parse XML dumps that contain one ``<row Name="value" ... />`` element per line.

They are read as text rather than with Spark's XML source: text files split across tasks, a malformed
row cannot corrupt adjacent rows, and values can stay escaped.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    col,
    expr,
    get,
    inline,
    lit,
    regexp_extract_all,
    reverse,
    rlike,
    rtrim,
    split,
    struct,
    when,
)

from tallygram.functions.dates import parse_timestamp
from tallygram.functions.markup import decode_entities
from tallygram.functions.numbers import parse_integer
from tallygram.sources.faults import validate_rows
from tallygram.sources.lines import read_lines

# Pairs are matched from left to right, so text such as ` Score=` inside a value is never parsed as an attribute.
_ATTRIBUTE_NAME_PATTERN = r'[^ \t="]+'
_PAIR_PATTERN = r'(?<![^ \t="])(?:((?:{wanted})="[^"]*")|{other}="[^"]*")'
_PARSERS = {
    "string": lambda text: text,
    "bigint": parse_integer,
    "timestamp": parse_timestamp,
}


@dataclass(frozen=True)
class Attribute:
    """A mapping from an XML attribute to a column. A row is invalid if a ``required`` attribute is missing or empty."""

    name: str
    column: str
    type: str = "string"
    required: bool = False

    def __post_init__(self) -> None:
        if self.type not in _PARSERS:
            raise ValueError(
                f"the type of {self.name} must be one of {', '.join(_PARSERS)}"
            )

    def as_required(self) -> Attribute:
        return replace(self, required=True)


POST_ID = Attribute("Id", "post_id", "bigint")
OWNER = Attribute("OwnerUserId", "owner_user_id", "bigint")
SCORE = Attribute("Score", "score", "bigint")
VIEW_COUNT = Attribute("ViewCount", "view_count", "bigint")
TITLE = Attribute("Title", "title")
BODY = Attribute("Body", "body")
CREATED_AT = Attribute("CreationDate", "created_at", "timestamp")
ACTIVE_AT = Attribute("LastActivityDate", "active_at", "timestamp")

POST_CONTENT = (OWNER, SCORE, VIEW_COUNT, TITLE, BODY)
POST_SCHEMA = (POST_ID, *POST_CONTENT, CREATED_AT)
USER_SCHEMA = (
    Attribute("Id", "user_id", "bigint"),
    Attribute("DisplayName", "display_name"),
    Attribute("UpVotes", "up_votes", "bigint"),
)


def is_row_start(line: Column | str) -> Column:
    """Check whether a line starts a row element, as opposed to a declaration, a root tag or a comment."""
    return rlike(line, lit(r"\A[ \t]*<row [ \t]*[^ \t]"))


def is_row_end(line: Column | str) -> Column:
    """Check whether a line closes its element."""
    return rtrim(line, lit(" \t")).endswith("/>")


def with_attribute_texts(lines: DataFrame, columns: dict[str, str]) -> DataFrame:
    """Add a string column for each attribute in ``columns``, with its last value in the line or null if missing."""
    values = [
        _last_attribute_value(lit(name)).alias(column)
        for name, column in columns.items()
    ]
    # Filters are not pushed down through a generator, so each line is scanned once regardless of downstream filters.
    pairs = _with_attribute_pairs(lines, "|".join(map(re.escape, columns)))
    return pairs.select(*lines.columns, inline(array(struct(*values))))


def explode_attributes(lines: DataFrame, keep_columns: Sequence[str] = ()) -> DataFrame:
    """Explode each complete row element into one row per distinct ``attribute``, with its last ``value``.

    Exactly one row per element is flagged as ``first``. An element without attributes
    produces a single row with a null ``attribute``.
    """
    return (
        _with_attribute_pairs(lines.where(is_row_start("line") & is_row_end("line")))
        .selectExpr(
            "*", "posexplode_outer(array_distinct(_names)) AS (_place, attribute)"
        )
        .select(
            *keep_columns,
            "attribute",
            _last_attribute_value(col("attribute")).alias("value"),
            expr("coalesce(_place, 0) = 0 AS first"),
        )
    )


def parse_rows(
    lines: DataFrame, schema: Sequence[Attribute], *, decode: bool = False
) -> DataFrame:
    """Parse the lines that start a row element, adding one typed column per attribute and a ``fault`` column.

    Missing attributes, empty numbers and invalid timestamps become null. Text is not trimmed, and stays escaped
    unless ``decode`` is set. The error codes are ``cut_short``, ``bad_number:<name>`` and ``missing:<name>``.
    """
    df = with_attribute_texts(
        lines.where(is_row_start("line")), {a.name: a.column for a in schema}
    )
    values = {}
    error_code = when(~is_row_end("line"), "cut_short")
    for attribute in schema:
        text = col(attribute.column)
        parse = (
            decode_entities
            if decode and attribute.type == "string"
            else _PARSERS[attribute.type]
        )
        values[attribute.column] = value = parse(text)
        if attribute.type == "bigint":
            error_code = error_code.when(
                (text != "") & value.isNull(), f"bad_number:{attribute.name}"
            )
        if attribute.required:
            error_code = error_code.when(
                value.isNull() | (text == ""), f"missing:{attribute.name}"
            )
    return df.withColumns({"fault": error_code, **values})


def read_xml_rows(
    spark: SparkSession,
    path: str,
    schema: Sequence[Attribute],
    *,
    decode: bool = False,
    strict: bool = True,
) -> DataFrame:
    """Read an XML dump into a typed DataFrame. Invalid rows raise an error if ``strict`` and are skipped otherwise."""
    parsed = parse_rows(read_lines(spark, path), schema, decode=decode)
    return validate_rows(parsed, strict=strict).select(
        *(attribute.column for attribute in schema)
    )


def read_posts_and_users(
    spark: SparkSession, posts_path: str, users_path: str, *, strict: bool = True
) -> tuple[DataFrame, DataFrame]:
    """Read a forum's posts and users dumps, each with its own schema."""
    return (
        read_xml_rows(spark, posts_path, POST_SCHEMA, strict=strict),
        read_xml_rows(spark, users_path, USER_SCHEMA, strict=strict),
    )


def _with_attribute_pairs(
    lines: DataFrame, name_pattern: str = _ATTRIBUTE_NAME_PATTERN
) -> DataFrame:
    """Add arrays of the ``Name="value"`` pairs matching ``name_pattern`` and of their names, both in reverse order."""
    matches = regexp_extract_all(
        "line",
        lit(_PAIR_PATTERN.format(wanted=name_pattern, other=_ATTRIBUTE_NAME_PATTERN)),
        1,
    )
    pairs = reverse(array_remove(matches, ""))
    names = expr("transform(_pairs, pair -> substring_index(pair, '=', 1))")
    return lines.withColumn("_pairs", pairs).withColumn("_names", names)


def _last_attribute_value(name: Column) -> Column:
    pair = get("_pairs", array_position("_names", name).cast("int") - 1)
    return get(split(pair, '"'), 1)
