"""Named queries over a directory of tables.

A query is a function ``(spark, data_dir) -> DataFrame``, where ``data_dir`` holds ``NAME.parquet``
for the tables in :mod:`tillwatch.sources.schemas`. Queries that run a job write its output to the
shared directory managed by :mod:`tillwatch.workspace`.

Queries that can be expressed in plain SQL are followed by a DuckDB reference statement named
``NAME_SQL``. These statements are written for readability and single-node execution, and the tests
compare each query's result with its reference SQL.
"""
