"""Tests that queries match their Python reference implementations on tables with many ties, nulls and duplicates."""

from __future__ import annotations

import pytest

from tallygram.plans.catalogue import discover_queries, get_reference_sql
from tests.compare import REFERENCE_IMPLEMENTATIONS, assert_matches_reference

# Queries with reference SQL are checked against their Python implementations in test_queries_match_sql.py.
WITHOUT_SQL = [
    name
    for name, query in discover_queries().items()
    if name in REFERENCE_IMPLEMENTATIONS and not get_reference_sql(query)
]


def test_every_reference_implementation_has_a_query():
    assert REFERENCE_IMPLEMENTATIONS.keys() <= discover_queries().keys()


@pytest.mark.parametrize("name", WITHOUT_SQL)
@pytest.mark.parametrize(
    "session, folder",
    [("spark", "odd_dir"), ("at_scale", "odd_dir"), ("spark", "empty_dir")],
)
def test_query_matches_reference_implementation(request, name, session, folder):
    session = request.getfixturevalue(session)
    folder = request.getfixturevalue(folder)
    assert_matches_reference(
        discover_queries()[name](session, folder).toArrow(), name, folder
    )
