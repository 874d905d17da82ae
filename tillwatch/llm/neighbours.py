"""Approximate nearest neighbours by multi-index hashing; see :mod:`tillwatch.llm.hamming`.

All rows are dealt by id into shards of bounded size, and every block of queries meets every shard.
A task indexes the codes of its shard, retrieves all codes within a Hamming radius of each query,
and ranks those by their true distance.

The radius follows from the distance of the worst neighbour so far, so it is small where neighbours
are close. A first, shallow search over all shards finds such a distance for every query, which
spares the shards that hold none of its neighbours a deep one.
"""

import math
from collections.abc import Callable
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    shiftrightunsigned,
    size,
    xxhash64,
)

from tillwatch.functions.columns import alias_columns
from tillwatch.llm.hamming import MultiIndexHash, Quantiser
from tillwatch.llm.steps import materialize
from tillwatch.llm.vectors import as_matrix, valid_vector_or_null
from tillwatch.operators.ranking import top_per_group

_MATCHES_SCHEMA = "query_id long, vec_id long, score double"


def find_nearest_neighbours(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = 10,
    recall: float = 0.98,
    vector: str = "embedding",
    vec_id: str = "vec_id",
    bits: int = 256,
    sample_rows: int = 4096,
    shard_values: int = 1 << 21,
    seed: int = 0,
) -> DataFrame:
    """Each query's ``k`` nearest candidates found: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``score`` is the exact Euclidean distance in double precision, and ties go to the smaller id. A
    query is never its own neighbour, and gets all candidates if there are fewer than ``k``.
    ``recall`` is the chance with which the radius is meant to hold the k-th neighbour; nearer ones
    are safer. The codes are learned from at most ``sample_rows`` candidates chosen by hash, and
    every candidate is indexed. A shard or block of queries holds about ``shard_values`` components.

    A row takes no part if its integer id is null, or its vector is null, empty or zero or has a
    null or non-finite component. Rows that share an id count once, with their least vector. Vectors
    of different lengths are not compared. Other columns are ignored, and if either table is empty
    so is the result.
    """
    if k < 1 or bits < 64 or bits % 64 or not 0 < recall < 1:
        raise ValueError(
            "k must be positive, bits a multiple of 64, and recall a fraction"
        )
    asking, stored = (
        _prepare_valid_vectors(rows, vector, vec_id) for rows in (queries, candidates)
    )
    sizes = [count("*"), coalesce(F.sum("dimension"), lit(1))]
    _, asked_values = asking.agg(*sizes).first()
    n_stored, stored_values = stored.agg(*sizes).first()
    shards = math.ceil(stored_values / shard_values)
    cores = queries.sparkSession.sparkContext.defaultParallelism
    blocks = max(math.ceil(asked_values / shard_values), math.ceil(cores / shards))
    quantiser_for = _train_quantisers(
        stored, sample_rows / max(n_stored, 1), sample_rows, bits, seed
    )

    def search(bounded: DataFrame, shallow: bool) -> DataFrame:
        def in_shard(rows: pa.Table, block: pa.Table) -> pa.Table:
            if not len(rows) or not len(block):
                return _build_matches_table([], [], [])
            shard = _Shard(rows, quantiser_for(rows["dimension"][0].as_py()), recall)
            return shard.search(block, k, shallow)

        left = _partition_and_replicate(stored, "shard", shards, "block", blocks)
        right = _partition_and_replicate(bounded, "block", blocks, "shard", shards)
        keys = ("dimension", "shard", "block")
        return (
            left.groupBy(*keys)
            .cogroup(right.groupBy(*keys))
            .applyInArrow(in_shard, _MATCHES_SCHEMA)
        )

    def nearest(found: DataFrame) -> DataFrame:
        ranked = top_per_group(found, ["query_id"], ["score", "vec_id"], k, rank="rank")
        return ranked.select("query_id", "rank", "vec_id", "score")

    glimpsed = materialize(
        nearest(search(asking.withColumn("bound", lit(math.inf)), shallow=True))
    )
    bounds = glimpsed.filter(col("rank") == k).select(
        alias_columns(id="query_id", bound="score")
    )
    deep = search(
        asking.join(bounds, "id", "left").fillna({"bound": math.inf}), shallow=False
    )
    # A row that set a bound can lie outside the radius that follows from it, and must not be lost.
    return nearest(deep.union(glimpsed.drop("rank")).distinct())


def _prepare_valid_vectors(rows: DataFrame, vector: str, vec_id: str) -> DataFrame:
    columns = alias_columns(
        id=col(vec_id).cast("long"), vector=valid_vector_or_null(vector)
    )
    usable = rows.select(columns).dropna()
    distinct = usable.groupBy("id").agg(F.min("vector").alias("vector"))
    return materialize(distinct.withColumn("dimension", size("vector")))


def _train_quantisers(
    stored: DataFrame, share: float, sample_rows: int, bits: int, seed: int
) -> Callable[[int], Quantiser]:
    """A quantiser for each length of vector; one too rare to be sampled gets a random rotation."""
    draw = shiftrightunsigned(xxhash64(lit(seed), "id"), 1) / 2.0**63
    sample = (
        stored.filter(draw <= 2 * share)
        .orderBy(draw, "id")
        .limit(sample_rows)
        .toArrow()
    )
    lengths = sample["dimension"].to_numpy()
    learned = {
        length: Quantiser.fit(
            as_matrix(sample["vector"].filter(lengths == length)), bits, seed
        )
        for length in set(lengths.tolist())
    }
    return lambda length: learned.get(length) or Quantiser.fit(
        np.zeros((1, length)), bits, seed
    )


def _partition_and_replicate(
    rows: DataFrame, own: str, parts: int, other: str, copies: int
) -> DataFrame:
    """Put each row into one of ``parts`` by its id, once for each of the other side's parts."""
    placed = rows.withColumn(own, pmod(F.hash("id"), lit(parts)))
    return placed.withColumn(other, explode(sequence(lit(0), lit(copies - 1))))


def _build_matches_table(query_ids, ids, scores) -> pa.Table:
    schema = pa.schema(
        {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
    )
    return pa.table([query_ids, ids, scores], schema=schema)


class _Shard:
    """The vectors of one shard with the index of their codes."""

    def __init__(self, rows: pa.Table, quantiser: Quantiser, recall: float):
        self._ids = rows["id"].to_numpy()
        self._vectors = as_matrix(rows["vector"])
        self._quantiser = quantiser
        codes, lengths = quantiser.encode(self._vectors)
        self._index = MultiIndexHash(codes)
        self._bits = 8 * codes.shape[1]
        self._shortest = lengths.min()
        self._longest = lengths.max()
        self._deviations = NormalDist().inv_cdf(recall)

    def search(self, queries: pa.Table, k: int, shallow: bool) -> pa.Table:
        """Each query's ``k`` nearest rows; a ``shallow`` search settles for the first it finds."""
        vectors = as_matrix(queries["vector"])
        asked = queries["id"].to_numpy(), queries["bound"].to_numpy(), vectors
        found = []
        for query_id, bound, vector, code, length in zip(
            *asked, *self._quantiser.encode(vectors)
        ):
            ids, scores = np.empty(0, np.int64), np.empty(0)
            needed = self._radius(length, bound)
            for radius, rows, differences in self._index.probe(code):
                rows = rows[(differences <= needed) & (self._ids[rows] != query_id)]
                distances = np.sqrt(np.square(self._vectors[rows] - vector).sum(axis=1))
                ids = np.append(ids, self._ids[rows])
                scores = np.append(scores, distances)
                best = np.lexsort((ids, scores))[:k]
                ids, scores = ids[best], scores[best]
                if len(ids) == k:
                    needed = (
                        0 if shallow else self._radius(length, min(bound, scores[-1]))
                    )
                if radius >= needed:
                    break
            found.append((np.full(len(ids), query_id), ids, scores))
        return _build_matches_table(*map(np.concatenate, zip(*found)))

    def _radius(self, length: float, distance: float) -> float:
        """The Hamming radius that is likely to hold a row within ``distance`` of a query.

        The law of cosines bounds the angle between the two, and each bit differs with a chance of
        that angle over pi.
        """
        widest = math.sqrt(max(length * length - distance * distance, 0))
        other = min(max(widest, self._shortest), self._longest)
        if not 0 < length * other < math.inf:
            return self._bits
        cosine = (length * length + other * other - distance * distance) / (
            2 * length * other
        )
        chance = math.acos(min(max(cosine, -1), 1)) / math.pi
        spread = math.sqrt(self._bits * chance * (1 - chance))
        return math.ceil(self._bits * chance + self._deviations * spread)
