"""Repeated substring detection matches a brute-force reference, however the text is partitioned."""

import os

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    replace_words,
    generate_text,
    repeated_ranges,
)
from tillwatch.llm import repeats
from tillwatch.llm.bwt import _sort_with_indices, bounded_lcp, suffix_array
from tillwatch.llm.repeats import (
    find_repeats,
    remove_repeated_bytes,
    remove_repeated_text,
)


def ranges_by_id(repeats_df):
    return {row.doc_id: list(map(tuple, row.repeats)) for row in repeats_df.collect()}


@settings(deadline=None, database=None)
@given(
    pattern=st.lists(st.sampled_from([0, 1, 97, 255]), min_size=1, max_size=30),
    repetitions=st.integers(1, 4),
    limit=st.integers(1, 40),
)
def test_bounded_lcp_matches_common_prefix_lengths(pattern, repetitions, limit):
    data = np.array(pattern * repetitions, np.uint8)
    order = suffix_array(data, limit)
    prefixes = [bytes(np.resize(np.roll(data, -start), limit)) for start in order]
    assert prefixes == sorted(prefixes)
    expected_lcp = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert bounded_lcp(data[order - 1], limit).tolist() == expected_lcp


@pytest.mark.parametrize("largest", [7, 2**61 - 1, 2**61, 2**63 - 1])
def test_sorts_keys_with_and_without_index_packing(largest):
    sorted_keys, order = _sort_with_indices(np.array([largest, 0, 5]))
    assert (sorted_keys.tolist(), order.tolist()) == ([0, 5, largest], [1, 2, 0])


def test_edge_case_texts_match_brute_force(table):
    passage = generate_text("passage", 60, "lu")
    long_text = generate_text("long", 40_000)
    texts = [
        None,
        "",
        "short",
        "short",
        "x" * 200,
        "y" * 201,
        "ab" * 30_000,
        f"{generate_text(1, 50)} {passage} {generate_text(2, 50)}",
        f"{passage}\0{generate_text(3, 80)}",
        f"{generate_text(4, 45)}|{generate_text(4, 45)}",
        long_text,
        replace_words(long_text[100_000:104_000], 10, 300),
        f"<{long_text[5000:5199]}>",
        f"<{long_text[9000:9200]}>",
        # A 200-byte window of the long text is split across these two documents; neither matches alone.
        f"{generate_text(5, 40)}#{long_text[20_000:20_100]}",
        f"{long_text[20_100:20_200]}#{generate_text(6, 40)}",
    ]
    docs_df = table(
        enumerate(texts),
        DOCUMENTS_SCHEMA,
        ["repeats", "data", "offset", "text_hash", "row"],
    )
    repeats_df = find_repeats(docs_df)
    assert repeats_df.columns == [
        "doc_id",
        "text",
        "data",
        "offset",
        "text_hash",
        "row",
        "repeats",
    ]
    assert ranges_by_id(repeats_df) == dict(enumerate(repeated_ranges(texts, 200)))


def test_frequent_passage_is_partitioned_into_bounded_blocks(table, monkeypatch):
    common_passage = generate_text("common", 8)
    # Each prefix and suffix occurs twice, mostly in different blocks, and must match across blocks.
    texts = [
        f"{n}{generate_text(n % 150, 1)} {common_passage} {generate_text((n % 149, 0), 1)}{n}"
        for n in range(300)
    ]
    original_search = repeats._search
    max_block_sizes = []

    def search_spy(segments_df, *args):
        sizes_df = segments_df.selectExpr("shard", "block", "length(data) AS size")
        blocks = sizes_df.groupBy("shard", "block")
        max_block_sizes.append(max(row[2] for row in blocks.sum("size").collect()))
        return original_search(segments_df, *args)

    monkeypatch.setattr(repeats, "_search", search_spy)
    repeats_df = find_repeats(
        table(enumerate(texts), DOCUMENTS_SCHEMA), min_bytes=30, block_bytes=4000
    )
    assert ranges_by_id(repeats_df) == dict(enumerate(repeated_ranges(texts, 30)))
    assert len(max_block_sizes) > 1 and max(max_block_sizes) < 2 * 4000


def test_handles_duplicate_rows_and_null_ids(table):
    unique_text = generate_text("once", 50)
    shared_text = generate_text("shared", 50)
    rows = [
        (1, unique_text),
        (1, unique_text),
        (None, shared_text),
        (2, shared_text + "!"),
        (2, generate_text("other", 50)),
    ]
    repeats_df = find_repeats(table(rows, DOCUMENTS_SCHEMA))
    actual = sorted((row.text, len(row.repeats)) for row in repeats_df.collect())
    assert actual == sorted(
        (text, int(text.startswith(shared_text))) for _, text in rows
    )


def test_null_id_documents_stay_distinct_on_hash_collision(spark, table):
    # This many synthetic texts will produce collisions in any 32-bit hash.
    texts_df = spark.range(300_000).selectExpr(
        "sha2(string(id), 512) || sha2(id || '.', 512) AS text"
    )
    hash_groups_df = texts_df.groupBy(F.hash("text")).agg(
        F.min("text").alias("a"), F.max("text").alias("b")
    )
    _, duplicate_text, unique_text = hash_groups_df.filter("a < b").orderBy("a").first()
    repeats_df = find_repeats(
        table(
            [(None, duplicate_text), (None, unique_text), (1, duplicate_text)],
            DOCUMENTS_SCHEMA,
        )
    )
    assert {(row.text, len(row.repeats)) for row in repeats_df.collect()} == {
        (duplicate_text, 1),
        (unique_text, 0),
    }


def test_partial_utf8_character_is_kept_in_bytes_and_dropped_from_text(table):
    # The two accented letters share the same leading UTF-8 byte.
    docs_df = table([(1, "aCOMMONé."), (2, "bCOMMONè."), (3, None)], DOCUMENTS_SCHEMA)
    deduplicated_df = (
        find_repeats(docs_df, min_bytes=6)
        .orderBy("doc_id")
        .select(remove_repeated_bytes(), remove_repeated_text())
    )
    assert list(map(tuple, deduplicated_df.collect())) == [
        (b"a\xa9.", "a."),
        (b"b\xa8.", "b."),
        (b"", None),
    ]


def test_handles_empty_table_and_rejects_invalid_min_bytes(table):
    assert find_repeats(table([], DOCUMENTS_SCHEMA)).collect() == []
    with pytest.raises(ValueError):
        find_repeats(table([], DOCUMENTS_SCHEMA), min_bytes=0)
