"""Test MinHash near-duplicate clusters against a brute-force pairwise comparison."""

import itertools
import random

import pytest
from pyspark.sql.functions import raise_error

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_words,
    generate_text,
    shingles_of,
    reference_connected_components,
)
from tillwatch.llm import minhash
from tillwatch.llm.minhash import (
    required_half_key_count,
    drop_near_duplicates,
    find_near_duplicates,
)

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
AQE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"


def brute_force_near_duplicates(texts, percent):
    shingles = list(map(shingles_of, texts))
    edges = [
        (a, b)
        for a, b in itertools.combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= percent * len(shingles[a] | shingles[b])
    ]
    components = reference_connected_components(range(len(shingles)), edges)
    return [
        (i, len(shingles[i]), components[i], components[i] == i)
        for i in range(len(shingles))
    ]


def test_edge_case_texts_match_brute_force(table):
    base = generate_text("base", 200)
    long_text = generate_text("long", 30_000)
    texts = [
        *(None, None, "", " \t\n"),
        *("Two words", "two\u000bWORDS ", "two words", "two words two", "É", "é"),
        *("la " * 5, "la " * 50),
        # A Jaccard similarity of 17/20 is exactly at the threshold; 14/17 is below it.
        *[" ".join(f"w{n}" for n in range(count)) for count in (24, 21, 18)],
        # A chain of near duplicates whose endpoints are only connected transitively.
        *[replace_words(base, *range(10, 20 * step, 10)) for step in range(8)],
        *(
            long_text,
            replace_words(long_text, 29_000),
            long_text[: len(long_text) // 2],
        ),
    ]
    docs = table(
        enumerate(texts), DOCUMENTS_SCHEMA, ["kept", "node", "component_id", "sketch"]
    )
    assert collect_sorted_rows(
        find_near_duplicates(docs, threshold=0.85)
    ) == brute_force_near_duplicates(texts, 85)


@pytest.mark.parametrize("part_sets", [512, 16])
def test_skewed_buckets_match_brute_force(table, monkeypatch, part_sets):
    monkeypatch.setattr(minhash, "_PART_SETS", part_sets)
    rng = random.Random(0)
    base = generate_text("base", 120)
    boilerplate = generate_text("boilerplate", 80)
    variants = [
        replace_words(base, *rng.sample(range(120), rng.randint(2, 4)))
        for _ in range(200)
    ]
    boilerplate_texts = [
        f"{boilerplate} {generate_text(n, 4 + n % 30)}" for n in range(150)
    ]
    texts = variants + boilerplate_texts + [variants[0]] * 200
    result_df = find_near_duplicates(
        table(enumerate(texts), DOCUMENTS_SCHEMA), threshold=0.85, miss_rate=1e-6
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(texts, 85)


def test_finds_clusters_without_broadcast_joins(spark, table, configure):
    configure(BROADCAST_THRESHOLD_KEY, "10m")
    configure(AQE_BROADCAST_THRESHOLD_KEY, "20m")
    configure("spark.sql.maxBroadcastTableSize", 1)
    base = generate_text("base", 200)
    # The chain's endpoints are too dissimilar for one bucket representative to match every text.
    texts = [replace_words(base, *range(10, 20 * step, 10)) for step in range(8)] + [
        base,
        generate_text(1, 50),
    ]
    result_df = find_near_duplicates(
        table(enumerate(texts), DOCUMENTS_SCHEMA), threshold=0.85
    )
    assert collect_sorted_rows(result_df) == brute_force_near_duplicates(texts, 85)
    assert spark.conf.get(BROADCAST_THRESHOLD_KEY) == "10m"
    assert spark.conf.get(AQE_BROADCAST_THRESHOLD_KEY) == "20m"


def test_failure_leaves_spark_conf_unchanged(spark, table):
    docs = table([(1, "text")], DOCUMENTS_SCHEMA)
    failing_df = docs.withColumn("text", raise_error("unreadable").cast("string"))
    original_conf = spark.conf.getAll
    with pytest.raises(Exception, match="unreadable"):
        find_near_duplicates(failing_df)
    assert spark.conf.getAll == original_conf


def test_keeps_one_row_per_cluster_with_null_and_duplicate_ids(table):
    first = generate_text(1, 100)
    second = generate_text(2, 100)
    variant = replace_words(first, 50)
    rows = [
        (5, first),
        (5, first),
        (None, first),
        (7, variant),
        (None, second),
        (9, None),
    ]
    deduped_df = drop_near_duplicates(table(rows, DOCUMENTS_SCHEMA, ["row", "key"]))
    assert collect_sorted_rows(deduped_df) == [
        (*row, "mine", "mine") for row in [rows[4], rows[0], rows[5]]
    ]


def test_requires_fewer_minhashes_than_standard_banding():
    n_half_keys = required_half_key_count(0.85, 1e-4)
    recall = (1 - (1 - 0.85**minhash.HASHES_PER_HALF) ** n_half_keys) ** 2
    assert recall > 1 - 1e-4 and n_half_keys == 14


def test_empty_input(table):
    assert find_near_duplicates(table([], DOCUMENTS_SCHEMA)).collect() == []
