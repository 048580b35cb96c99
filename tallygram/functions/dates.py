"""UTC date and timestamp functions that are independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    floor,
    lit,
    trunc,
    unix_seconds,
    when,
)

_TIMESTAMP_PATTERN = (
    r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}\z"
)
_SECONDS_PER_DAY = 86_400


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-ddTHH:mm:ss.SSS`` as UTC. Returns null for any other format and for invalid dates."""
    return when(
        text.rlike(_TIMESTAMP_PATTERN), concat(text, lit("Z")).try_cast("timestamp")
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(
        floor(unix_seconds(timestamp) / _SECONDS_PER_DAY).cast("int")
    )


def utc_period_start(timestamp: Column | str, period: str) -> Column:
    """Truncate a timestamp to the first day of its UTC ``month``, ``quarter`` or ``year``."""
    return trunc(utc_date(timestamp), period)
