"""Connected components and iterative edge traversal, using only joins and aggregations."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillwatch.functions.columns import make_struct
from tillwatch.operators.frames import lookup
from tillwatch.operators.slicing import SLICE_COL, rows_per_slice
from tillwatch.workspace import cached, materialize


@contextmanager
def edges_by(
    edges: DataFrame, source: str
) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that joins node values (one row per ``source``) to their outgoing ``edges``.

    The edges are partitioned, sorted and cached once, so each call shuffles only the values.
    The edges of a high-degree node are salted into slices, and its value is replicated to each.
    """
    slices_needed = ceil(count("*") / rows_per_slice(edges)).alias("_slices")
    skewed_keys = materialize(
        edges.groupBy(source).agg(slices_needed).filter("_slices > 1")
    )
    num_slices = coalesce("_slices", lit(1))
    join_keys = [source, SLICE_COL]

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            lookup(df, skewed_keys, source).withColumn(SLICE_COL, salt).drop("_slices")
        )

    salted_edges = add_salt(edges, pmod(xxhash64(*edges.columns), num_slices))
    all_salts = explode(sequence(lit(0), num_slices - 1))
    with cached(
        salted_edges.repartition(*join_keys).sortWithinPartitions(*join_keys)
    ) as cached_edges:
        yield lambda values: cached_edges.join(
            add_salt(values, all_salts), join_keys
        ).drop(SLICE_COL)


def with_component(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Add ``component``, each node's connected component id given ``edges`` (``a``, ``b``).

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). Each iteration merges every node into a nearby one chosen by hash, so the
    graph shrinks by a constant factor and even a long chain takes O(log n) iterations.
    """
    mappings = []
    edges = _simplify_edges(edges)
    while not edges.isEmpty():
        mapping = materialize(_choose_representatives(edges, seed=len(mappings)))
        edges = _simplify_edges(
            _map_to_representatives(
                _map_to_representatives(edges, "a", mapping), "b", mapping
            )
        )
        mappings.append(mapping)

    labelled = nodes.withColumn("component", col(node))
    if not mappings:
        return labelled
    # Composing the mappings in reverse order keeps all but the final joins small.
    composed_mapping = mappings.pop()
    for mapping in reversed(mappings):
        composed_mapping = _map_to_representatives(mapping, "leader", composed_mapping)
    return _map_to_representatives(labelled, "component", composed_mapping)


def _simplify_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops and duplicate edges."""
    normalized = edges.select(least("a", "b").alias("a"), greatest("a", "b").alias("b"))
    return materialize(normalized.filter(col("a") != col("b")).distinct())


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Choose a representative for each node by hash.

    The candidates are the node's lowest-hash neighbour and that neighbour's lowest-hash neighbour;
    the one with the lower hash is used. Looking two hops ahead contracts a star graph of any size
    in a single iteration.
    """

    def hash_sort_key(column: str) -> Column:
        return make_struct(draw=xxhash64(lit(seed), column), id=column)

    both_directions = array(
        make_struct(node="a", other="b"), make_struct(node="b", other="a")
    )
    min_neighbour = F.min(hash_sort_key("other"))["id"].alias("leader")
    one_hop = edges.select(inline(both_directions)).groupBy("node").agg(min_neighbour)
    two_hop = _map_to_representatives(
        one_hop.withColumn("beyond", col("leader")), "beyond", one_hop
    )
    return two_hop.select(
        "node",
        least(hash_sort_key("leader"), hash_sort_key("beyond"))["id"].alias("leader"),
    )


def _map_to_representatives(
    df: DataFrame, column: str, mapping: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` with their representatives; unmapped nodes are unchanged."""
    renamed = mapping.select(col("node").alias(column), col("leader").alias("_leader"))
    joined = lookup(df, renamed, column)
    return joined.withColumn(column, coalesce("_leader", column)).drop("_leader")
