"""Test the corpus queries on the sample tables against Python reference implementations."""

import hashlib
import itertools
import zlib
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    repeated_ranges,
    shingles_of,
    reference_connected_components,
    tokenize_words,
)
from tillwatch.llm import queries
from tillwatch.sources.readers import table_path


@pytest.fixture(scope="module")
def documents(sample_dir):
    return (
        pq.read_table(table_path(sample_dir, "documents")).sort_by("doc_id").to_pylist()
    )


def sha256_hex(data):
    return hashlib.sha256(data).hexdigest()


def test_source_mix(spark, sample_dir, documents):
    mix = queries.source_mix(spark, sample_dir).toPandas().sort_values("doc_id")
    assert mix["size"].tolist() == [
        len(tokenize_words(doc["text"])) for doc in documents
    ]
    sources = mix.groupby("source")
    assert sources.target.first().sum() == pytest.approx(1.5 * mix["size"].sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()
    assert (mix.taken <= 2 * mix["size"]).all()


def test_repeated_passages(spark, sample_dir, documents):
    expected = []
    for doc, ranges in zip(
        documents, repeated_ranges([doc["text"] for doc in documents], 200)
    ):
        deduped = bytearray(data := doc["text"].encode())
        for start, end in reversed(ranges):
            del deduped[start:end]
        stats = len(data), len(data) - len(deduped), len(ranges), sha256_hex(deduped)
        expected.append((doc["doc_id"], *stats))
    assert collect_sorted_rows(queries.repeated_passages(spark, sample_dir)) == expected


def test_near_duplicate_documents(spark, sample_dir, documents):
    shingles_by_id = {doc["doc_id"]: shingles_of(doc["text"]) for doc in documents}
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingles_by_id.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair
        for ids in inverted_index.values()
        for pair in itertools.combinations(ids, 2)
    )
    edges = [
        (a, b)
        for (a, b), n in overlaps.items()
        if 100 * n >= 85 * len(shingles_by_id[a] | shingles_by_id[b])
    ]
    components = reference_connected_components(shingles_by_id, edges)
    expected = [
        (node, len(shingles_by_id[node]), min_id, min_id == node)
        for node, min_id in components.items()
    ]
    assert (
        collect_sorted_rows(queries.near_duplicate_documents(spark, sample_dir))
        == expected
    )


def test_token_round_trip(spark, sample_dir, documents):
    actual = collect_sorted_rows(
        queries.token_round_trip(spark, sample_dir), "doc_id", "decoded_sha256"
    )
    assert actual == [
        (doc["doc_id"], sha256_hex(doc["text"].encode())) for doc in documents
    ]


def test_document_languages_on_held_out_documents(spark, sample_dir, documents):
    predictions_df = queries.document_languages(spark, sample_dir).where("held_out")
    held_out = [doc for doc in documents if zlib.crc32(b"%d" % doc["doc_id"]) % 3 == 1]
    labels = {(doc["doc_id"], doc["lang"]) for doc in held_out}
    correct = set(collect_sorted_rows(predictions_df, "doc_id", "lang_pred")) & labels
    assert len(correct) >= 0.97 * len(held_out)


def test_document_perplexity_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    scores = queries.document_perplexity(spark, sample_dir).where("held_out").toPandas()
    assert all(zlib.crc32(b"%d" % doc_id) % 7 == 2 for doc_id in scores.doc_id)
    assert (scores.score > scores.base_score).mean() > 0.8


@pytest.mark.parametrize(
    "query", [queries.document_languages, queries.document_perplexity]
)
def test_document_with_null_id_is_not_held_out(spark, table, tmp_path, query):
    docs = table([(None, "kari tomu", "ka")], "doc_id long, text string, lang string")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert collect_sorted_rows(query(spark, str(tmp_path)), "doc_id", "held_out") == [
        (None, False)
    ]


def test_conversation_digests(spark, sample_dir):
    path = table_path(sample_dir, "conversations")
    expected = []
    rows = pq.read_table(path).to_pandas().sort_values("turn")
    for conv_id, turns in rows.groupby("conv_id"):
        transcript = "".join(turns.role + "\n" + turns.text + "\n")
        loss_text = "".join(turns.text[turns.role == "assistant"])
        stats = (
            len(turns),
            sha256_hex(transcript.encode()),
            len(loss_text),
            sha256_hex(loss_text.encode()),
        )
        expected.append((conv_id, *stats))
    result_df = queries.conversation_digests(spark.read.parquet(path))
    assert collect_sorted_rows(result_df.drop("formatted_chars")) == expected


def test_digests_are_consistent_for_single_and_multi_part_conversations(table):
    # Synthetic conversations with lengths at and above the per-part turn limit.
    lengths = {None: 2500, 1: 1024, 2: 1025}
    schema = "conv_id long, turn long, role string"
    rows = [
        (conv_id, n, "assistant")
        for conv_id, length in lengths.items()
        for n in range(length)
    ]
    turns_df = table(rows[::-1], schema).selectExpr("*", "string(turn) AS text")
    actual = queries.conversation_digests(turns_df).collect()
    assert len(actual) == len(lengths)
    for row in actual:
        loss_text = "".join(map(str, range(lengths[row.conv_id])))
        assert (row.n_turns, row.loss_sha256) == (
            lengths[row.conv_id],
            sha256_hex(loss_text.encode()),
        )
    assert queries.conversation_digests(turns_df.limit(0)).collect() == []
