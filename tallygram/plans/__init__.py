"""Built-in queries over a directory of Parquet tables.

Each query is a function that takes ``(spark, data_dir)`` and returns a DataFrame. Queries that write
data also accept an ``output`` directory, which defaults to a new directory in the shared workspace.
If a query has a reference SQL implementation (DuckDB dialect), it is defined next to the query as
``<NAME>_SQL``, and the tests compare the two results.
"""
