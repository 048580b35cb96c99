"""Read and parse text files: plain lines, ``id:text`` lines and comma-separated name lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    rtrim,
    size,
    substring_index,
    transform,
    when,
)

from tallygram.functions.names import trim_name
from tallygram.functions.numbers import INTEGER_PATTERN
from tallygram.sources.faults import validate_rows, filter_valid_rows

# A line names one author or two co-authors.
MAX_NAMES_PER_LINE = 2


def read_lines(
    spark: SparkSession, path: str, *, with_splits: bool = False
) -> DataFrame:
    """Read a UTF-8 text file, or a folder of them, into ``file_name`` and ``line`` columns.

    ``with_splits`` adds a ``split`` column identifying the input split, the byte range that one task reads
    sequentially. Splits sort by file path, then by offset.
    """
    split_exprs = [
        "struct(_metadata.file_path, _metadata.file_block_start) AS split"
    ] * with_splits
    return spark.read.text(path).selectExpr(
        "_metadata.file_name AS file_name", "value AS line", *split_exprs
    )


def parse_numbered_lines(lines: DataFrame, id_type: str = "bigint") -> DataFrame:
    """Parse ``id:text`` lines, adding ``doc_id``, ``full_text``, ``text`` and ``fault`` columns.

    ``full_text`` is everything after the first colon; ``text`` stops at the second colon. Values are not
    trimmed. The ``fault`` codes are ``no_colon``, ``bad_id`` and ``no_text``. Set ``id_type`` to ``string`` to
    preserve ids verbatim, including leading zeros.
    """
    raw_id = substring_index("line", ":", 1)
    full_text = expr("substring(line, instr(line, ':') + 1)")
    error_code = (
        when(~col("line").contains(":"), "no_colon")
        .when(~raw_id.rlike(INTEGER_PATTERN), "bad_id")
        .when(rtrim("line", lit(":")) == raw_id, "no_text")
    )
    return lines.withColumns(
        {
            "doc_id": raw_id.try_cast(id_type),
            "text": substring_index(full_text, ":", 1),
            "full_text": full_text,
            "fault": error_code,
        }
    )


def extract_numbered_texts(lines: DataFrame, *, full_text: bool = False) -> DataFrame:
    """Return the valid ``id:text`` lines with ``doc_id`` and ``text`` columns.

    If ``full_text`` is set, the text is not truncated at a second colon.
    """
    return _select_text_column(
        filter_valid_rows(parse_numbered_lines(lines)), full_text
    )


def read_keyed_lines(
    spark: SparkSession,
    path: str,
    *,
    full_text: bool = False,
    id_type: str = "bigint",
    strict: bool = True,
) -> DataFrame:
    """Read ``doc_id`` and ``text`` from files of ``id:text`` lines. Malformed lines are skipped unless ``strict``."""
    parsed = parse_numbered_lines(read_lines(spark, path), id_type)
    return _select_text_column(validate_rows(parsed, strict=strict), full_text).select(
        "doc_id", "text"
    )


def _select_text_column(df: DataFrame, full_text: bool) -> DataFrame:
    return (df.withColumn("text", col("full_text")) if full_text else df).drop(
        "full_text"
    )


def parse_name_lists(
    lines: DataFrame, max_fields: int = MAX_NAMES_PER_LINE
) -> DataFrame:
    """Parse lines of comma-separated names, adding ``fields`` (untrimmed) and ``fault`` columns.

    Quoting is not supported. Trailing empty fields are dropped, so a line of only commas has no fields, while an
    empty line has one empty field. Lines with more than ``max_fields`` fields are flagged as ``too_many_fields``.
    """
    stripped_sql = "trim(TRAILING ',' FROM line)"
    fields = expr(
        f"if(line <> '' AND {stripped_sql} = '', array(), split({stripped_sql}, ','))"
    )
    return lines.withColumns(
        {"fields": fields, "fault": when(size(fields) > max_fields, "too_many_fields")}
    )


def extract_name_lists(
    lines: DataFrame, max_fields: int = MAX_NAMES_PER_LINE
) -> DataFrame:
    """Extract an array of trimmed ``names`` from each line with at most ``max_fields`` fields."""
    valid_lines = filter_valid_rows(parse_name_lists(lines, max_fields))
    return valid_lines.withColumn("names", transform("fields", trim_name)).drop(
        "fields"
    )


def explode_fields(name_lists: DataFrame) -> DataFrame:
    """Explode parsed name lists into one row per field, with a 1-based ``position`` and the trimmed ``name``."""
    # With an inner explode, the optimizer would add a filter that splits each line two more times.
    fields = name_lists.selectExpr(
        "*", "posexplode_outer(fields) AS (position, name)"
    ).where("name IS NOT NULL")
    return fields.drop("fields").withColumns(
        {"position": expr("position + 1"), "name": trim_name("name")}
    )


def extract_name_mentions(lines: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """Return one row per ``name`` in each line within the field limit, preserving the line's other columns."""
    mentions = explode_fields(filter_valid_rows(parse_name_lists(lines)))
    return mentions if keep_empty else mentions.where("name <> ''")


def read_name_lists(
    spark: SparkSession, path: str, max_fields: int = MAX_NAMES_PER_LINE
) -> DataFrame:
    """Read files of comma-separated names into a ``names`` array column."""
    return extract_name_lists(read_lines(spark, path), max_fields).select("names")
