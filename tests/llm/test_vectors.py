"""Compare embedding deduplication and nearest-neighbour search with brute-force results."""

import math

import numpy as np
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import reference_connected_components
from tillwatch.llm.caps import ProductCode
from tillwatch.llm.embedding_dedup import find_near_duplicate_vectors
from tillwatch.llm.hamming import MultiIndexHash
from tillwatch.llm.neighbours import find_nearest_neighbours
from tillwatch.llm.vectors import normalize_rows

VECTORS_SCHEMA = "vec_id long, embedding array<double>, label int"
INVALID_VECTORS = [None, [], [0.0, -0.0], [1.0, None], [1.0, math.nan], [math.inf, 1.0]]


def rotate_to_cosine(unit_vectors, cosine, rng):
    """Return random unit vectors whose cosine similarity to the inputs is exactly ``cosine``."""
    noise = rng.standard_normal(unit_vectors.shape)
    orthogonal = normalize_rows(
        noise - unit_vectors * (noise * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + np.sqrt(1 - cosine**2) * orthogonal


def test_list_decoding_finds_exactly_the_directions_above_cap_height():
    code = ProductCode.design(dimension=20, count=500, min_cosine=0.98, seed=0)
    unit_vectors = normalize_rows(np.random.default_rng(0).standard_normal((5, 20)))
    first, second, third = products = unit_vectors @ code.directions
    all_scores = (
        first[:, :, None, None] + second[:, None, :, None] + third[:, None, None, :]
    )
    expected = np.nonzero(all_scores.reshape(5, -1) >= code.heights(products)[:, None])
    assert np.array_equal(code.decode(unit_vectors), expected)


def test_pairs_at_threshold_share_a_cap_and_unrelated_pairs_rarely_collide():
    rng = np.random.default_rng(1)
    code = ProductCode.design(64, 50_000, 0.98, seed=0)
    unit_vectors = normalize_rows(rng.standard_normal((500, 64)))
    comparison_vectors = rotate_to_cosine(unit_vectors, 0.98, rng), unit_vectors[::-1]
    base_caps, similar_caps, unrelated_caps = (
        set(zip(*code.decode(batch))) for batch in (unit_vectors, *comparison_vectors)
    )
    assert (
        len({row for row, _ in base_caps & similar_caps}) == 500
        and len(base_caps & unrelated_caps) < 5
    )


@pytest.mark.parametrize("tile_rows", [512, 32])
def test_duplicate_counts_and_components_match_brute_force(table, tile_rows):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.standard_normal((150, 32)))
    dense_cluster = rotate_to_cosine(
        base_vectors[[0] * 120], rng.uniform(0.98, 1, (120, 1)), rng
    )
    near_threshold = [
        rotate_to_cosine(base_vectors[1:21], 0.9801, rng),
        rotate_to_cosine(base_vectors[21:41], 0.9799, rng),
    ]
    vectors = np.vstack(
        [
            base_vectors,
            dense_cluster,
            *near_threshold,
            base_vectors[[0] * 100],
            1e30 * base_vectors[41:51],
        ]
    )
    labels = (rng.random(len(vectors)) < 0.2).astype(int)
    unit_vectors = normalize_rows(vectors)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    components = reference_connected_components(
        range(len(unit_vectors)), zip(*np.nonzero(adjacency))
    )

    vectors_df = table(
        zip(range(len(unit_vectors)), vectors, labels),
        VECTORS_SCHEMA,
        ["node", "vector", "kept"],
    )
    result_df = find_near_duplicate_vectors(
        vectors_df, within="label", tile_rows=tile_rows
    )
    expected = [
        (n, adjacency[n].sum() - 1, component_id, component_id == n)
        for n, component_id in components.items()
    ]
    assert collect_sorted_rows(result_df) == expected


def test_invalid_or_incomparable_vectors_have_no_duplicates(table):
    singletons = [(vector, 1) for vector in [*INVALID_VECTORS * 2, [1.0, 2.0, 0.0]]] + [
        ([1.0, 2.0], None)
    ] * 2
    rows = [(n, *row) for n, row in enumerate(singletons)]
    rows += [(50, [1.0, 2.0], 1), (50, [1.0, 2.0], 1), (None, [1e-200, 2.1e-200], 1)]
    actual = collect_sorted_rows(
        find_near_duplicate_vectors(table(rows, VECTORS_SCHEMA), within="label")
    )
    expected_singletons = [(n, 0, n, True) for n in range(len(singletons))]
    assert actual == [
        (None, 2, 50, False),
        *expected_singletons,
        *[(50, 2, 50, True)] * 2,
    ]


@pytest.mark.parametrize("count", [300, 5000])
def test_probing_retrieves_every_code_within_each_radius(count):
    codes = np.random.default_rng(3).integers(256, size=(count, 8), dtype=np.uint8)
    distances = np.unpackbits(codes ^ codes[0], axis=1).sum(axis=1)
    retrieved = []
    for radius, rows, reported_distances in MultiIndexHash(codes).probe(codes[0]):
        retrieved += rows.tolist()
        assert sorted(retrieved) == np.flatnonzero(distances <= radius).tolist()
        assert np.array_equal(reported_distances, distances[rows])
    assert len(retrieved) == count


@pytest.mark.parametrize("shape", ["sphere", "clusters", "uneven lengths"])
def test_recall_against_brute_force(table, shape):
    rng = np.random.default_rng(4)
    vectors = normalize_rows(rng.standard_normal((4000, 48)))
    if shape == "clusters":
        vectors = 5 + vectors[rng.integers(30, size=4000)] + vectors / 4
    elif shape == "uneven lengths":
        vectors *= rng.lognormal(size=(4000, 1))
    vectors_df = table(enumerate(vectors), VECTORS_SCHEMA)
    neighbours = collect_sorted_rows(
        find_nearest_neighbours(
            vectors_df.filter("vec_id % 20 = 0"), vectors_df, shard_values=70_000
        )
    )

    hits = 0
    for query_id in range(0, 4000, 20):
        distances = np.linalg.norm(vectors - vectors[query_id], axis=1)
        _, ranks, ids, scores = zip(*[row for row in neighbours if row[0] == query_id])
        assert ranks == tuple(range(1, 11)) and scores == tuple(sorted(scores))
        assert scores == pytest.approx(distances[list(ids)], rel=1e-12)
        hits += len(set(ids) & set(np.argsort(distances)[1:11]))
    assert hits / 2000 >= 0.95


def test_neighbour_search_skips_invalid_rows_and_breaks_ties_by_id(table):
    rows = [*enumerate(INVALID_VECTORS, 100), (None, [1.0, 0.0]), (9, [1.0])]
    rows += [
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (2, [1.0, -2.0]),
        (7, [1.0, 0.0]),
    ]
    vectors_df = table(rows, VECTORS_SCHEMA, ["id", "rank", "score", "shard"])
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id IN (0, 9) OR vec_id >= 100"), vectors_df
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 7, 0.0),
        (0, 2, 2, 2.0),
        (0, 3, 3, 2.0),
    ]


def test_low_recall_target_still_returns_k_neighbours_per_query(table):
    vectors_df = table(
        enumerate(normalize_rows(np.random.default_rng(5).normal(size=(11, 32)))),
        VECTORS_SCHEMA,
    )
    assert (
        find_nearest_neighbours(vectors_df, vectors_df, recall=0.1).count() == 11 * 10
    )


def test_identical_vectors_are_ranked_by_id(table):
    vectors_df = table([(n, [1.0, 2.0, 3.0]) for n in range(300)], VECTORS_SCHEMA)
    neighbours_df = find_nearest_neighbours(
        vectors_df.filter("vec_id = 1"), vectors_df, k=3, shard_values=200
    )
    assert collect_sorted_rows(neighbours_df) == [
        (1, 1, 0, 0.0),
        (1, 2, 2, 0.0),
        (1, 3, 3, 0.0),
    ]


def test_empty_tables(table):
    empty_df = table([], VECTORS_SCHEMA)
    assert find_near_duplicate_vectors(empty_df).collect() == []
    assert (
        find_nearest_neighbours(table([(1, [1.0])], VECTORS_SCHEMA), empty_df).collect()
        == []
    )
