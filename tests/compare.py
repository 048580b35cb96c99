"""Assertions that compare a DataFrame with a DuckDB query or pure-Python reference run on the same tables."""

from __future__ import annotations

import inspect
from types import SimpleNamespace

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallygram.sources.tables import SCHEMAS
from tests.builders import read_table_rows
from tests.plain import forum, names, text

REFERENCE_IMPLEMENTATIONS = {
    name: function
    for module in (text, names, forum)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        conn.execute("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            conn.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{data_dir}/{table}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    assert_same_rows(df.toArrow(), run_sql(sql, data_dir))


def assert_matches_reference(actual: pa.Table, query_name: str, data_dir: str) -> None:
    table_names = inspect.signature(REFERENCE_IMPLEMENTATIONS[query_name]).parameters
    tables = [
        [SimpleNamespace(**row) for row in read_table_rows(data_dir, table)]
        for table in table_names
    ]
    expected = [
        dict(zip(actual.column_names, row, strict=True))
        for row in REFERENCE_IMPLEMENTATIONS[query_name](*tables)
    ]
    assert expected or not tables[0], "these tables do not exercise the query"
    assert_same_rows(actual, pa.Table.from_pylist(expected, actual.schema))


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and allowing a small floating-point tolerance."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    schema = pa.schema(field.with_nullable(True) for field in actual.schema)
    float_columns = [field.name for field in schema if pa.types.is_floating(field.type)]
    sort_keys = [
        (name, "ascending")
        for name in sorted(schema.names, key=float_columns.__contains__)
    ]
    actual, expected = actual.cast(schema).sort_by(sort_keys), expected.cast(
        schema
    ).sort_by(sort_keys)
    for name in schema.names:
        if name in float_columns:
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual[name].equals(expected[name]):
            row_pairs = zip(actual.to_pylist(), expected.to_pylist())
            actual_row, expected_row = next(
                (a, b) for a, b in row_pairs if a[name] != b[name]
            )
            raise AssertionError(
                f"{name} differs: {actual_row} instead of {expected_row}"
            )
