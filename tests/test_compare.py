"""Test that the row comparison used by the SQL tests detects each kind of mismatch."""

from __future__ import annotations

import pytest

from tests.builders import make_arrow_table
from tests.compare import assert_same_rows

SCHEMA = "key STRING, value DOUBLE"
ROWS = [("a", 1.0), ("a", 1.0), ("", None)]


def test_ignores_row_order_and_float_rounding_error():
    assert_same_rows(
        make_arrow_table(ROWS, SCHEMA),
        make_arrow_table([("", None), ("a", 1 + 1e-13), ("a", 1.0)], SCHEMA),
    )


@pytest.mark.parametrize(
    "other",
    [
        ROWS[1:],
        [("a", 1.0), ("", None), ("", None)],
        [("a", 1.0), ("a", 1.000001), ("", None)],
        [("a", 1.0), ("a", 1.0), (None, None)],
        [("a", 1.0), ("a", 1.0), ("", float("nan"))],
    ],
)
def test_detects_mismatched_rows(other):
    with pytest.raises(AssertionError):
        assert_same_rows(
            make_arrow_table(ROWS, SCHEMA), make_arrow_table(other, SCHEMA)
        )
