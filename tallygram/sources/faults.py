"""Error handling for lines that cannot be parsed.

Every parser keeps all input lines and adds a ``fault`` column, which is null for valid lines. The caller
then decides whether to skip invalid lines, quarantine them or fail the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

QUARANTINE_SCHEMA = "file_name STRING, line_id BIGINT, line STRING, reason STRING"

_ORIGIN_COLUMNS = ("file_name", "line_id", "line")


class MalformedInputError(ValueError):
    """Raised when a job encounters an invalid line in strict mode."""


def filter_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the rows that parsed without errors."""
    return parsed.where("fault IS NULL").drop("fault", "line")


def rejected(parsed: DataFrame) -> DataFrame:
    """Return the raw invalid lines with their source location and rejection ``reason``."""
    origin_columns = [column for column in _ORIGIN_COLUMNS if column in parsed.columns]
    return parsed.where("fault IS NOT NULL").selectExpr(
        *origin_columns, "fault AS reason"
    )


def validate_rows(
    parsed: DataFrame, quarantine_path: str | None = None, *, strict: bool = False
) -> DataFrame:
    """Return the valid rows. Raise on invalid lines if ``strict``, or else write them to ``quarantine_path`` if set."""
    if strict:
        invalid_row = rejected(parsed).first()
        if invalid_row:
            raise MalformedInputError(f"malformed input: {invalid_row.asDict()}")
    elif quarantine_path:
        rejected(parsed).write.parquet(quarantine_path)
    return filter_valid_rows(parsed)
