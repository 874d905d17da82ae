"""Compare Spark results with expected rows, or with DuckDB over the same tables."""

import math
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from tillwatch.sources.readers import table_path
from tillwatch.sources.schemas import TABLES

DUCKDB_TYPES = {
    "bigint": "BIGINT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "double": "DOUBLE",
    "int": "INTEGER",
    "string": "VARCHAR",
    "timestamp_ntz": "TIMESTAMP",
}


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
    return connection


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, selecting only ``columns`` if any are given."""
    table = (df.select(*columns) if columns else df).toArrow()
    return _sort_rows(zip(*[column.to_pylist() for column in table.columns]))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match in any order, within floating-point tolerance."""
    actual_rows = (
        collect_sorted_rows(actual)
        if isinstance(actual, DataFrame)
        else _sort_rows(actual)
    )
    expected_rows = _sort_rows(expected)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_is_close, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> list[tuple]:
    """Assert that ``df`` matches the DuckDB query's schema and rows, and return those rows."""
    expected = connect_duckdb(data_dir).sql(query)
    actual_schema = [(name, DUCKDB_TYPES[dtype]) for name, dtype in df.dtypes]
    expected_schema = list(zip(expected.columns, map(str, expected.types)))
    assert actual_schema == expected_schema, f"{actual_schema} is not {expected_schema}"
    rows = expected.fetchall()
    assert_same_rows(df, rows)
    return rows


def _sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    """Sort by non-float columns first, so that rounding errors cannot change the order."""
    rows = [tuple(row) for row in rows]
    float_indices = {
        index
        for row in rows
        for index, value in enumerate(row)
        if isinstance(value, float)
    }
    key_indices = sorted(
        range(len(rows[0]) if rows else 0), key=float_indices.__contains__
    )
    return sorted(
        rows,
        key=lambda row: [(0,) if row[i] is None else (1, row[i]) for i in key_indices],
    )


def _is_close(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, int | float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=1e-7)
    return one == other
