"""Functions for parsing, aggregating and formatting numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr, when

# Eighteen digits always fit in a BIGINT.
INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"

# Correlations below this magnitude are treated as floating-point noise.
NEGLIGIBLE_CORRELATION = 1e-9


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and 1 to 18 ASCII digits as a BIGINT. Returns null for any other input."""
    return when(text.rlike(INTEGER_PATTERN), text.try_cast("bigint"))


def to_millionths(column: str) -> Column:
    """Round a non-negative number to integer millionths, so that floating-point noise does not break ranking ties."""
    return expr(f"floor({column} * 1e6 + 0.5D)")


def exact_sum(column: str) -> Column:
    """Sum a BIGINT column as a decimal to avoid overflow."""
    return expr(f"sum(CAST({column} AS DECIMAL(38, 0)))")


def correlation(x: str, y: str) -> Column:
    """Compute Pearson's r over rows where both columns are non-null. Returns 0 if it is undefined or negligible.

    ``corr`` raises on a constant column in ANSI mode, and merging partial aggregates can leave such a
    column with a tiny variance. Comparing the minimum and maximum detects constant columns exactly.
    """
    not_null = f"FILTER (WHERE {x} IS NOT NULL AND {y} IS NOT NULL)"
    r = f"try_divide(covar_pop({x}, {y}), stddev_pop({x}) {not_null} * stddev_pop({y}) {not_null})"
    has_variance = f"min({x}) {not_null} < max({x}) {not_null} AND min({y}) {not_null} < max({y}) {not_null}"
    return expr(
        f"if({has_variance} AND abs({r}) >= {NEGLIGIBLE_CORRELATION}, greatest(-1D, least(1D, {r})), 0D)"
    )


def format_mean(total: str, count: str) -> Column:
    """Format ``total / count`` to two decimals, rounding half away from zero, without floating-point arithmetic."""
    hundredths = f"((200 * bigint(abs({total}) % {count}) + {count}) div (2 * {count}))"
    integer_part = f"abs({total}) div {count} + {hundredths} div 100"
    return expr(
        f"format_string('%s%d.%02d', if({total} < 0, '-', ''), {integer_part}, {hundredths} % 100)"
    )
