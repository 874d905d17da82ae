"""Find near-duplicate embeddings using the spherical caps of :mod:`tillwatch.llm.caps`.

Vectors in the same cap are compared exactly. Large caps are split into tiles of bounded size, and
each tile emits one row per vector rather than one per pair. A pair is counted only in the largest
cap containing both vectors, and identical vectors are deduplicated into one weighted node.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_xor,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tillwatch.functions.columns import alias_columns
from tillwatch.llm.arrays import find_run_offsets
from tillwatch.llm.caps import ProductCode
from tillwatch.llm.steps import (
    chunked_udf,
    label_connected_components,
    materialize,
    with_component_id,
)
from tillwatch.llm.tiles import (
    pairwise_intersection_sizes,
    compare_in_tiles,
    connected_component_labels,
)
from tillwatch.llm.vectors import as_matrix, normalize_rows, valid_vector_or_null
from tillwatch.operators.frames import lookup

_CAP_KEYS = ("scope", "dimension", "filter")
# A cap's lowest node id determines its scope and dimension, so the key can omit them.
_SHARED_CAP_KEYS = ("lowest", "filter")
_VECTOR_BATCH_SIZE = 128


def find_near_duplicate_vectors(
    vectors: DataFrame,
    min_cosine: float = 0.98,
    within: str | None = None,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    tile_rows: int = 512,
    seed: int = 0,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they share a cap and their double-precision cosine similarity is at least
    ``min_cosine``. If ``within`` is set, they must also have the same non-null value in that column.
    ``n_links`` counts a row's direct neighbours, ``component_id`` is the smallest id in its
    connected component, and the row with that id is ``kept``. Counting the links among g distinct,
    mutually similar vectors takes g * g dot products, distributed across the tiles.

    Vectors that are null, empty or zero, or contain a null or non-finite element, are never linked.
    Vectors of different dimensions are never linked to each other. Duplicate rows are linked like
    any other identical vectors. ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input gives an empty result.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must lie in (0, 1]")
    scope = col(within) if within else lit(0)
    rows = vectors.select(
        alias_columns(vec_id=vec_id, scope=scope, vector=valid_vector_or_null(vector))
    )
    nodes = materialize(
        rows.dropna(subset=["scope", "vector"])
        .groupBy("scope", "vector")
        .agg(*alias_columns(first_id=F.min("vec_id"), copies=count("*")))
        .withColumn("node", monotonically_increasing_id())
    )
    caps = _assign_caps(col("vector"), nodes.count(), min_cosine, seed)
    node_caps = materialize(
        nodes.select(
            "node", "scope", *alias_columns(dimension=size("vector"), filters=caps)
        )
    )
    members = _prune_redundant_caps(_find_shared_caps(node_caps)).join(
        nodes.drop("scope", "first_id"), "node"
    )
    edges = materialize(_verify_candidate_pairs(members, min_cosine, tile_rows))

    degrees = edges.groupBy(col("a").alias("node")).agg(
        F.sum("partners").alias("partners")
    )
    node_results = with_component_id(nodes, label_connected_components(edges)).join(
        degrees, "node", "left"
    )
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("partners", lit(0))
    component_id = coalesce("component_id", "vec_id")
    is_representative = col("vec_id").eqNullSafe(component_id)
    output_cols = alias_columns(
        n_links=n_links, component_id=component_id, kept=is_representative
    )
    return lookup(rows, node_results, "scope", "vector").select("vec_id", *output_cols)


def _assign_caps(
    vector: Column, n_vectors: int, min_cosine: float, seed: int
) -> Column:
    """Return the ids of the filters whose caps contain each vector, in ascending order."""
    codes: dict[int, ProductCode] = {}

    def decode_batch(vectors: pa.Array) -> pa.Array:
        dimensions = pc.list_value_length(vectors).to_numpy()
        filters_by_row = np.empty(len(vectors), object)
        for dimension in set(dimensions.tolist()):
            if dimension not in codes:
                codes[dimension] = ProductCode.design(
                    dimension, n_vectors, min_cosine, seed
                )
            for indices in itertools.batched(
                np.flatnonzero(dimensions == dimension), _VECTOR_BATCH_SIZE
            ):
                rows, filters = codes[dimension].decode(
                    normalize_rows(as_matrix(vectors.take([*indices])))
                )
                for row, row_filters in zip(
                    indices, np.split(filters, find_run_offsets(rows)[1:-1])
                ):
                    filters_by_row[row] = row_filters
        return pa.array(filters_by_row, pa.list_(pa.int64()))

    return chunked_udf(decode_batch, "array<long>")(vector)


def _find_shared_caps(node_caps: DataFrame) -> DataFrame:
    """Return the members of multi-node caps, with each cap's ``size`` and ``lowest`` node.

    A small cluster shares dozens of caps, so caps with identical members are deduplicated, keeping
    the lowest filter id.
    """
    members = node_caps.select(
        "node", "scope", "dimension", explode("filters").alias("filter")
    )
    cap_stats = alias_columns(
        size=count("*"), lowest=F.min("node"), digest=bit_xor(xxhash64("node"))
    )
    shared_caps = members.groupBy(*_CAP_KEYS).agg(*cap_stats).filter("size > 1")
    by_membership = shared_caps.groupBy(
        "scope", "dimension", "size", "lowest", "digest"
    )
    return lookup(
        members,
        by_membership.agg(F.min("filter").alias("filter")),
        *_CAP_KEYS,
        how="inner"
    )


def _prune_redundant_caps(members: DataFrame) -> DataFrame:
    """Return the members of caps that may contain a new pair, each with its ``earlier`` filters.

    Each node's caps are ranked by descending size. A cap is redundant if all its members rank the
    same other cap first, since they are already compared there. A dense cluster is therefore
    compared roughly once.
    """
    largest_first = sort_array(
        collect_list(struct("size", *_SHARED_CAP_KEYS)), asc=False
    )
    earlier_filters = F.slice("caps.filter", 1, col("pos")).alias("earlier")
    ranked = (
        materialize(members.groupBy("node").agg(largest_first.alias("caps")))
        .select("*", posexplode("caps"))
        .select("node", "col.*", earlier_filters)
    )
    first_filter = get("earlier", 0)
    is_needed = (count(first_filter) < count("*")) | (
        F.min(first_filter) < F.max(first_filter)
    )
    needed_caps = (
        ranked.groupBy(*_SHARED_CAP_KEYS)
        .agg(is_needed.alias("useful"))
        .filter("useful")
    )
    return lookup(ranked, needed_caps, *_SHARED_CAP_KEYS, how="semi")


def _verify_candidate_pairs(
    members: DataFrame, min_cosine: float, tile_rows: int
) -> DataFrame:
    """Check candidates by exact cosine similarity, returning one row per tile and linked node.

    ``a`` is the node, ``b`` is the first node of its connected component within the tile, and
    ``partners`` is its neighbour count, weighted by each neighbour's ``copies``.
    """

    def compare_tile(tile: pa.RecordBatch, pair_mask: np.ndarray) -> np.ndarray:
        unit_vectors = normalize_rows(as_matrix(tile["vector"]))
        adjacency = np.triu(pair_mask & (unit_vectors @ unit_vectors.T >= min_cosine))
        if adjacency.any():
            adjacency &= pairwise_intersection_sizes(tile["earlier"]) == 0
        adjacency |= adjacency.T
        ids = tile["node"].to_numpy()
        degrees = adjacency @ tile["copies"].to_numpy()
        return np.array([ids, ids[connected_component_labels(adjacency)], degrees])[
            :, degrees > 0
        ]

    n_parts = ceil(col("size") / tile_rows)
    part = pmod(xxhash64("node"), n_parts)
    return compare_in_tiles(
        members, _SHARED_CAP_KEYS, part, n_parts, compare_tile, ["a", "b", "partners"]
    )
