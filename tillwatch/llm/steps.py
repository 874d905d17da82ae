"""DataFrame helpers shared by the corpus operators."""

import itertools
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, arrow_udf, coalesce, explode, struct

from tillwatch.functions.columns import alias_columns
from tillwatch.llm.arrays import iter_chunks
from tillwatch.operators.frames import lookup
from tillwatch.operators.graph import with_component
from tillwatch.workspace import temporary_folder, new_work_path

Materializer = Callable[[DataFrame], DataFrame]

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BROADCAST_THRESHOLD_KEYS = (
    "spark.sql.autoBroadcastJoinThreshold",
    "spark.sql.adaptive.autoBroadcastJoinThreshold",
)
# Rows can be megabytes each. Small row groups limit memory use for both writers and readers.
_WIDE_ROW_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": 16 << 20,
    "parquet.page.size.row.check.min": 1,
    "parquet.enable.dictionary": "false",
}


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a table in the shared checkpoint directory and read it back.

    Downstream steps recover from that table if an executor is lost, so the upstream shuffle files,
    which can be as large as the corpus, are cleaned up immediately.
    """
    return _write(df, new_work_path(df.sparkSession, "corpus-step"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a variant of :func:`materialize` whose tables are deleted when the context exits."""
    table_ids = itertools.count()
    with temporary_folder(spark) as temp_dir:
        yield lambda df: _write(df, f"{temp_dir}/{next(table_ids)}")


@contextmanager
def shuffled_joins(spark: SparkSession) -> Iterator[None]:
    """Disable automatic broadcasting for joins executed inside the context.

    Spark estimates a stored table's size from its compressed files and counts an array as a single
    element, even after an explode. It can therefore mistake millions of rows for a small table and
    collect them on the driver to broadcast them.
    """
    previous_conf = {
        key: spark.conf.get(key, None) for key in _BROADCAST_THRESHOLD_KEYS
    }
    for key in previous_conf:
        spark.conf.set(key, "-1")
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def chunked_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, chunk_bytes: int = 2 << 20
) -> Callable[[Column], Column]:
    """Create a UDF that applies ``func`` to Arrow arrays of bounded size."""

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        yield from map(func, iter_chunks(batches, chunk_bytes))
        # The worker outlives this task and would otherwise hold its peak memory while idle.
        pa.default_memory_pool().release_unused()

    # Mark as nondeterministic so the optimizer does not re-evaluate it in every downstream filter.
    return arrow_udf(apply, return_type).asNondeterministic()


def join_results(
    rows: DataFrame, results_df: DataFrame, **join_keys: Column
) -> DataFrame:
    """Left join ``results_df``, which has one row per join key, onto ``rows``.

    ``join_keys`` maps each key column of ``results_df`` to an expression over ``rows``. The input
    columns are packed into a struct so their names cannot collide with the keys. Result columns
    replace input columns of the same name and are null for unmatched rows.
    """
    result_columns = [name for name in results_df.columns if name not in join_keys]
    input_columns = [
        rows[_quote_identifier(name)] for name in rows.drop(*result_columns).columns
    ]
    packed_df = rows.select(
        struct(*input_columns).alias("row"), *alias_columns(**join_keys)
    )
    return lookup(packed_df, results_df, *join_keys).select("row.*", *result_columns)


def label_connected_components(edges_df: DataFrame) -> DataFrame:
    """Return ``node`` and ``component`` for every node in the edge list (``a``, ``b``)."""
    nodes_df = edges_df.select(explode(array("a", "b")).alias("node")).distinct()
    return materialize(with_component(nodes_df, "node", edges_df))


def with_component_id(nodes_df: DataFrame, labels_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each node's connected component.

    ``labels_df`` is the output of :func:`label_connected_components`. Nodes missing from it are
    treated as singleton components.
    """
    labeled_df = labels_df.join(nodes_df.select("node", "first_id"), "node")
    min_ids_df = labeled_df.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    node_components_df = lookup(labels_df, min_ids_df, "component").drop("component")
    joined_df = nodes_df.join(node_components_df, "node", "left")
    return joined_df.withColumn("component_id", coalesce("component_id", "first_id"))


def _write(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        df.write.options(**_WIDE_ROW_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_value)
    return spark.read.schema(df.schema).parquet(path)


def _quote_identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"
