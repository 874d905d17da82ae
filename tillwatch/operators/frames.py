"""Helpers for joining, unioning and repartitioning DataFrames."""

import functools
from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, first


def lookup(
    rows: DataFrame, table: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose join keys may be skewed, to a lookup ``table`` with one row per key.

    Spark broadcasts the table if its runtime size allows. Otherwise it splits a skewed key across
    tasks, but only if no upstream or downstream operator shares the join's partitioning. A
    null-safe join is partitioned differently from any aggregation or window, so skew join
    optimization can always apply. It also means that null keys match each other.
    """
    key_aliases = {key: f"_{key}_looked_up" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return rows.join(table.withColumnsRenamed(key_aliases), join_conditions, how).drop(
        *key_aliases.values()
    )


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a small scan to use the whole cluster before expensive per-row processing.

    A single row group of compressed text can be costly to parse. Large scans are not shuffled.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() <= parallelism else df
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs
    )


def cross_join_single_rows(*single_row_dfs: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    unioned = union_by_name(single_row_dfs)
    return unioned.agg(
        *[first(name, ignorenulls=True).alias(name) for name in unioned.columns]
    )
