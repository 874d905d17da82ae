"""Registry of named queries and their reference SQL."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillwatch.queries import (
    accounts,
    dashboards,
    drilldowns,
    estimates,
    fraud,
    loads,
    losses,
    marketing,
    models,
    networks,
    regions,
    risk,
    sales,
    streams,
    transactions,
)
from tillwatch.sources.writers import write_table

Query = Callable[[SparkSession, str], DataFrame]

_MODULES = (
    accounts,
    dashboards,
    drilldowns,
    estimates,
    fraud,
    loads,
    losses,
    marketing,
    models,
    networks,
    regions,
    risk,
    sales,
    streams,
    transactions,
)

QUERIES: dict[str, Query] = {
    name: function
    for module in _MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def get_reference_sql(query: Query) -> str | None:
    """Return the query's DuckDB reference SQL, or None if it has none."""
    return getattr(inspect.getmodule(query), f"{query.__name__.upper()}_SQL", None)


def run_query(
    spark: SparkSession, name: str, data_path: str, output_path: str
) -> DataFrame:
    """Run a named query over a directory of tables and write its result as Parquet."""
    if name not in QUERIES:
        raise ValueError(
            f"unknown query {name}; choose from {', '.join(sorted(QUERIES))}"
        )
    return write_table(QUERIES[name](spark, data_path), output_path)
