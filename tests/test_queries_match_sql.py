"""Tests that every query with reference SQL matches it on sample, edge-case and empty tables.

On the edge-case tables, the result is also checked against the query's Python reference implementation, if any.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark import inheritable_thread_target

from tallygram.plans.catalogue import discover_queries, get_reference_sql
from tests.compare import (
    REFERENCE_IMPLEMENTATIONS,
    assert_matches_reference,
    assert_same_rows,
    run_sql,
)

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

# Names of the Spark session and data directory fixtures for each case.
CASES = {
    "sample": ("spark", "data_dir"),
    "odd": ("spark", "odd_dir"),
    "odd_at_scale": ("at_scale", "odd_dir"),
    "empty": ("spark", "empty_dir"),
}


def compare(name, case, session, folder):
    actual = QUERIES[name](session, folder).toArrow()
    assert_same_rows(actual, run_sql(get_reference_sql(QUERIES[name]), folder))
    if name in REFERENCE_IMPLEMENTATIONS and case == "odd":
        assert_matches_reference(actual, name, folder)


@pytest.fixture(scope="module")
def comparisons(request):
    """Run the selected comparisons in a thread pool, since a single one leaves most cores idle on tables this small."""
    selected_params = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    futures = {}
    for params in selected_params:
        session, folder = map(request.getfixturevalue, CASES[params["case"]])
        task = inheritable_thread_target(session)(compare)
        futures[params["name"], params["case"]] = pool.submit(
            task, params["name"], params["case"], session, folder
        )
    yield futures
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES)
@pytest.mark.parametrize("case", CASES)
def test_query_matches_reference_sql(comparisons, name, case):
    comparisons[name, case].result()
