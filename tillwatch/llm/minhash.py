"""Find near-duplicate documents using MinHash with tensored banding.

Standard banding computes separate minhashes for each of its L tables. Here a document has two
collections of only sqrt(L) *half keys*, and every pair of a left and a right half is the key of one
table (Christiani, "Fast locality-sensitive hashing frameworks for approximate near neighbor
search", 2019). Documents that share a bucket are compared on their full shingle sets.

Only the connected components are needed, so a bucket is never expanded into all its pairs. Members
are first compared with the bucket's leader, which resolves most buckets. Those that remain in
different components, and share enough shingles to possibly reach the threshold, are then compared
using :mod:`tillwatch.llm.tiles`. Documents with identical shingle sets are deduplicated up front.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    array,
    array_intersect,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    when,
    xxhash64,
)

from tillwatch.functions.columns import alias_columns, make_struct
from tillwatch.llm.arrays import (
    lengths_to_offsets,
    find_run_offsets,
    mix64,
    split_words,
)
from tillwatch.llm.steps import (
    join_results,
    chunked_udf,
    label_connected_components,
    materialize,
    shuffled_joins,
    temporary_tables,
    with_component_id,
)
from tillwatch.llm.tiles import (
    pairwise_intersection_sizes,
    compare_in_tiles,
    connected_component_labels,
)
from tillwatch.operators.frames import lookup

HASHES_PER_HALF = 4
# Approximate target shingle count and maximum set count for each part of a tile.
_PART_SHINGLES = 1 << 18
_PART_SETS = 512
_SHINGLES_AT_ONCE = 2048
_BUCKET = ("left", "right")


def find_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-4,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    Full texts are lower-cased (A-Z only) and split on ASCII whitespace. Two documents are linked if
    the Jaccard similarity of their shingle sets is at least ``threshold``; shingles are compared
    by 64-bit hashes. A pair exactly at the threshold is missed with probability ``miss_rate``, and
    more similar pairs far less often. ``component_id`` is the smallest id in the connected
    component, and the document with that id is ``kept``.

    A text with fewer than ``shingle_words`` words forms a single shingle. A text that is null or
    has no words has no shingles and no links. Rows that share an id are each evaluated on their own
    text. ``component_id`` is null only if every id in the component is null. Other columns are
    ignored, and empty input gives an empty result.
    """
    clusters = _cluster_documents(
        docs, threshold, shingle_words, miss_rate, text, doc_id
    )
    return clusters.select(
        "doc_id", "n_shingles", "component_id", _is_representative().alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-4,
    text: str = "text",
    doc_id: str = "doc_id",
) -> DataFrame:
    """Return the rows that :func:`find_near_duplicates` keeps, deduplicated by id and text."""
    clusters = _cluster_documents(
        docs, threshold, shingle_words, miss_rate, text, doc_id
    )
    representatives = clusters.filter(_is_representative()).select(
        "doc_id", "text_hash"
    )
    packed = docs.select(
        alias_columns(row=struct("*"), doc_id=doc_id, text_hash=xxhash64(text))
    )
    key = struct("doc_id", "text_hash").alias("key")
    rows = packed.select("row", key).join(
        representatives.select(key), "key", "left_semi"
    )
    return rows.dropDuplicates(["key"]).select("row.*")


def required_half_key_count(threshold: float, miss_rate: float) -> int:
    """Return the half keys needed per side to meet ``miss_rate`` for a pair at ``threshold``."""
    mismatch_prob = 1 - threshold**HASHES_PER_HALF
    return math.ceil(math.log(miss_rate / 2, mismatch_prob)) if mismatch_prob else 1


def shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return each text's distinct shingle hashes in ascending order."""
    words = split_words(texts)
    # Zero-pad each text so that one shorter than shingle_words still forms a single shingle.
    padding = shingle_words - 1
    ends = np.repeat(np.cumsum(words.per_text), padding)
    padded = np.insert(words.hashes[words.indexes], ends, 0)
    n_windows = len(padded) - padding
    shingles = np.zeros(n_windows, np.uint64)
    for offset in range(shingle_words):
        shingles = mix64(shingles + padded[offset : offset + n_windows])

    def distinct_shingles(start: int, length: int) -> np.ndarray:
        sorted_hashes = np.sort(
            shingles[start : start + max(length - padding, min(length, 1))]
        )
        return sorted_hashes[find_run_offsets(sorted_hashes)[:-1]]

    starts = lengths_to_offsets(words.per_text + padding)
    return list(map(distinct_shingles, starts.tolist(), words.per_text.tolist()))


def _is_representative() -> Column:
    return col("doc_id").eqNullSafe(col("component_id"))


def _cluster_documents(
    docs: DataFrame,
    threshold: float,
    shingle_words: int,
    miss_rate: float,
    text: str,
    doc_id: str,
) -> DataFrame:
    if not (0 < threshold <= 1 and 0 < miss_rate < 1 and shingle_words >= 1):
        raise ValueError(
            "threshold and miss_rate must be fractions, and shingle_words positive"
        )
    texts = docs.select(
        alias_columns(doc_id=doc_id, text_hash=xxhash64(text), text=text)
    )
    halves_per_side = required_half_key_count(threshold, miss_rate)
    sketched = texts.withColumn(
        "sketch", _compute_sketch("text", shingle_words, halves_per_side)
    )
    right_halves = F.slice("halves", -halves_per_side, halves_per_side)
    verification_cols = alias_columns(
        rights=right_halves, set=_hash_shingles("text", shingle_words)
    )
    # Disable broadcast joins because every table joined here grows with the corpus.
    with shuffled_joins(docs.sparkSession), temporary_tables(
        docs.sparkSession
    ) as persist:
        sketches = persist(sketched.select("doc_id", "text_hash", "sketch.*"))
        nodes = persist(_deduplicate_shingle_sets(sketches))
        members = persist(_bucket_members(nodes))
        sets = persist(
            _candidate_texts(members, nodes, texts).select("node", *verification_cols)
        )
        labels = _find_bucket_components(
            members, sets, Fraction(threshold).limit_denominator()
        )

        set_components = with_component_id(nodes, labels).select(
            "digest", "component_id"
        )
        clusters = lookup(sketches, set_components, "digest").drop("digest", "halves")
        return materialize(
            clusters.withColumn("component_id", coalesce("component_id", "doc_id"))
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one ``node`` per distinct shingle set, with its first document's id and text hash."""
    first_doc = F.min(
        make_struct(unnamed=isnull("doc_id"), first_id="doc_id", text_hash="text_hash")
    )
    return (
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(*alias_columns(first=first_doc, halves=any_value("halves")))
        .select(
            "digest", "first.*", "halves", monotonically_increasing_id().alias("node")
        )
    )


def _candidate_texts(
    members: DataFrame, nodes: DataFrame, texts: DataFrame
) -> DataFrame:
    """Return the distinct nodes that share a bucket with another node, joined to their texts."""
    candidates = members.select(
        explode(array("node", "leader")).alias("node")
    ).distinct()
    join_keys = {"doc_id": col("first_id"), "text_hash": col("text_hash")}
    return join_results(
        nodes.join(candidates, "node"), texts, **join_keys
    ).dropDuplicates(["node"])


def _compute_sketch(text: str, shingle_words: int, halves_per_side: int) -> Column:
    """Compute the size, digest and half keys (left, then right) of each text's shingle set."""
    shape = (2, 2 * halves_per_side * HASHES_PER_HALF, 1)
    multipliers, increments = (
        np.random.default_rng(0).integers(1 << 32, size=shape, dtype=np.uint32) | 1
    )

    def sketch_batch(texts: pa.Array) -> pa.Array:
        sets = shingle_sets(texts, shingle_words)
        signatures = np.full(
            (len(sets), len(multipliers)), np.iinfo(np.uint32).max, np.uint32
        )
        for signature, shingles in zip(signatures, sets):
            for start in range(0, len(shingles), _SHINGLES_AT_ONCE):
                hashed = multipliers * shingles[
                    start : start + _SHINGLES_AT_ONCE
                ].astype(np.uint32)
                hashed += increments
                np.minimum(signature, hashed.min(axis=1), out=signature)
        halves = mix64(np.arange(2 * halves_per_side, dtype=np.uint64))
        for minhashes in np.hsplit(signatures, HASHES_PER_HALF):
            halves = mix64(halves + minhashes)
        columns = {
            "n_shingles": pa.array(map(len, sets), pa.int64()),
            "digest": pa.array(map(xxhash.xxh3_128_digest, sets), pa.binary()),
            "halves": _to_list_array(list(halves)),
        }
        return pa.record_batch(columns).to_struct_array()

    return chunked_udf(
        sketch_batch, "n_shingles long, digest binary, halves array<long>"
    )(text)


def _hash_shingles(text: str, shingle_words: int) -> Column:
    shingle_udf = chunked_udf(
        lambda texts: _to_list_array(shingle_sets(texts, shingle_words)), "array<long>"
    )
    return shingle_udf(text)


def _to_list_array(rows: list[np.ndarray]) -> pa.Array:
    offsets = lengths_to_offsets([len(row) for row in rows]).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, np.concatenate(rows).view(np.int64))


def _bucket_members(nodes: DataFrame) -> DataFrame:
    """Pair each non-leader ``node`` of a bucket (``left``, ``right``) with the bucket's ``leader``.

    A table key collides only if both its halves do, so keys are built from shared halves only and
    most documents produce none. The leader is the node whose halves are the most frequent.
    """
    halves = nodes.select("node", F.size("halves").alias("both"), posexplode("halves"))
    halves = halves.select(
        "node", *alias_columns(half="col", is_left=2 * col("pos") < col("both"))
    )
    shared_halves = halves.groupBy("half").count().filter("count > 1")
    node_aggs = alias_columns(
        lefts=collect_list(when(col("is_left"), col("half"))),
        rights=collect_list(when(~col("is_left"), col("half"))),
        typical=F.sum("count"),
    )
    members = (
        materialize(
            lookup(halves, shared_halves, "half", how="inner")
            .groupBy("node")
            .agg(*node_aggs)
        )
        .withColumn("left", explode("lefts"))
        .withColumn("right", explode("rights"))
    )
    leader = F.max(struct("typical", "node"))["node"].alias("leader")
    buckets = (
        members.groupBy(*_BUCKET)
        .agg(leader, count("*").alias("size"))
        .filter("size > 1")
    )
    with_leader = lookup(members, buckets, *_BUCKET, how="inner")
    return with_leader.filter("node != leader").select(*_BUCKET, "node", "leader")


def _find_bucket_components(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Find the connected components that an all-pairs comparison within each bucket would give."""
    leader_pairs = members.select(
        alias_columns(a=least("node", "leader"), b=greatest("node", "leader"))
    )
    edges = materialize(
        _verify_candidate_pairs(leader_pairs.distinct(), sets, threshold)
    )
    labels = label_connected_components(edges)

    component = coalesce("component", "node")
    labelled = members.join(labels, "node", "left").withColumn("component", component)
    unresolved = materialize(
        _filter_cross_component_keys(labelled, *_BUCKET)
        .select("left", "node", "component")
        .distinct()
    )
    if unresolved.isEmpty():
        return labels
    candidates = materialize(_prune_by_overlap_bound(unresolved, sets, threshold))
    new_edges = materialize(
        _find_edges_in_tiles(unresolved.join(candidates, "node"), sets, threshold)
    )
    return (
        labels
        if new_edges.isEmpty()
        else label_connected_components(labels.toDF("a", "b").union(new_edges))
    )


def _verify_candidate_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Keep the pairs whose full shingle sets meet the Jaccard similarity threshold."""
    for endpoint in ("a", "b"):
        endpoint_sets = sets.select(
            col("node").alias(endpoint), col("set").alias(f"set_{endpoint}")
        )
        pairs = lookup(pairs, endpoint_sets, endpoint, how="inner")
    overlap = F.size(array_intersect("set_a", "set_b")).cast("long")
    total = F.size("set_a").cast("long") + F.size("set_b")
    return pairs.filter(_is_similar(overlap, total, threshold)).select("a", "b")


def _filter_cross_component_keys(rows: DataFrame, *key: str) -> DataFrame:
    """Keep the rows whose ``key`` occurs in more than one component."""
    spans_components = (F.min("component") < F.max("component")).alias("spans")
    return lookup(
        rows, rows.groupBy(*key).agg(spans_components).filter("spans"), *key, how="semi"
    )


def _prune_by_overlap_bound(
    unresolved: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return ``node`` and ``size`` for the nodes that could still link to another component.

    A node's overlap with any node outside its component is bounded by the number of its shingles
    that occur in other components. This bound eliminates the large buckets caused by boilerplate.
    """
    nodes = unresolved.select("node", "component").distinct().join(sets, "node")
    size = F.size("set").cast("long").alias("size")
    shingles = nodes.select("node", "component", size, explode("set").alias("shingle"))
    overlap_bounds = (
        _filter_cross_component_keys(shingles, "shingle")
        .groupBy("node", "size")
        .count()
    )
    can_match = (
        col("count") * threshold.denominator >= col("size") * threshold.numerator
    )
    return overlap_bounds.filter(can_match).drop("count")


def _find_edges_in_tiles(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return enough edges (``a``, ``b``) to connect all similar members that share a bucket.

    Buckets with the same left half are processed together, so a set is shuffled once per half
    rather than once per table. The largest component gets dedicated parts, which do not need to be
    compared with each other.
    """

    def compare_tile(tile: pa.RecordBatch, pairs: np.ndarray) -> np.ndarray:
        ids = tile["node"].to_numpy()
        sizes = tile["size"].to_numpy()
        similar = _is_similar(
            pairwise_intersection_sizes(tile["set"]), sizes[:, None] + sizes, threshold
        )
        root_ids = ids[
            connected_component_labels(
                pairs & (pairwise_intersection_sizes(tile["rights"]) > 0) & similar
            )
        ]
        return np.array([ids, root_ids])[:, ids != root_ids]

    part_load = greatest(col("size") / _PART_SHINGLES, lit(1 / _PART_SETS))
    largest = F.max(struct("share", "component"))
    layout_aggs = alias_columns(
        components=count("*"),
        main=largest["component"],
        main_parts=ceil(largest["share"]),
        other_parts=ceil(F.sum("share") - largest["share"]),
    )
    component_loads = members.groupBy("left", "component").agg(
        F.sum(part_load).alias("share")
    )
    layouts = materialize(
        component_loads.groupBy("left").agg(*layout_aggs).filter("components > 1")
    )

    is_main = col("component") == col("main")
    node_hash = xxhash64("node")
    n_main_parts = col("main_parts")
    n_other_parts = col("other_parts")
    main_part = n_other_parts + pmod(node_hash, n_main_parts)
    part = when(is_main, main_part).otherwise(pmod(node_hash, n_other_parts))
    n_compared_parts = when(is_main, n_other_parts).otherwise(
        n_other_parts + n_main_parts
    )
    with_sets = lookup(members, layouts, "left", how="inner").join(sets, "node")
    return compare_in_tiles(
        with_sets, ["left"], part, n_compared_parts, compare_tile, ["a", "b"]
    )


def _is_similar(overlap, total, threshold: Fraction):
    """Check whether the Jaccard similarity, overlap / (total - overlap), meets the threshold.

    Accepts either columns or arrays of counts.
    """
    return (
        overlap * (threshold.denominator + threshold.numerator)
        >= total * threshold.numerator
    )
