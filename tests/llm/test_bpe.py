"""Test that BPE token ids match tiktoken and decode to the original bytes."""

import os
import random

import pytest
import tiktoken
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, when

from tests.llm.corpus import DOCUMENTS_SCHEMA, generate_text
from tillwatch.llm.bpe import BytePairCodec, read_ranks

# The GPT-2 split pattern.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\0\x1c\x85\xa0  　'sté漢🍵€7½.",
    "'ll",
    "the",
    "é",
]


def ranks_path(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.tiktoken")


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec(spark, ranks_path("byte_bpe_50k"))


@pytest.mark.parametrize("name", ["byte_bpe_50k", "byte_bpe_multi_50k"])
def test_ids_match_tiktoken_and_decode_losslessly(spark, table, name):
    codec = BytePairCodec(spark, ranks_path(name))
    rng = random.Random(0)
    texts = [
        None,
        "",
        " ",
        "same",
        "same",
        "<|endoftext|>",
        "a" * 5000,
        generate_text(0, 700_000, "lu"),
    ]
    texts += [
        "".join(rng.choices(EDGE_CASE_FRAGMENTS, k=rng.randint(1, 30)))
        for _ in range(3000)
    ]
    docs = table(enumerate(texts), DOCUMENTS_SCHEMA, ["ids"])
    encoded_df = docs.withColumn("ids", codec.encode("text").ids)
    actual = (
        encoded_df.withColumn("back", codec.decode_bytes("ids"))
        .toArrow()
        .sort_by("doc_id")
    )
    ranks = read_ranks(ranks_path(name))
    reference = tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert actual["ids"].to_pylist() == [
        reference.encode_ordinary(text or "") for text in texts
    ]
    assert actual["back"].to_pylist() == [(text or "").encode() for text in texts]


def test_partial_character_token_offsets_span_full_character(table, codec):
    text = "tea 🍵 é!"
    docs = table([(1, "ü first"), (2, text)], DOCUMENTS_SCHEMA).coalesce(1)
    [_, (tokens,)] = docs.select(codec.encode("text")).collect()
    substrings = [text[start:end] for start, end in zip(tokens.starts, tokens.ends)]
    assert substrings == ["te", "a", " 🍵", "🍵", "🍵", " é", "!"]


def test_sequence_truncated_mid_character_decodes_to_valid_text(table, codec):
    ids_df = table([(1, "tea 🍵")], DOCUMENTS_SCHEMA).select(
        codec.encode("text").ids.alias("ids")
    )
    truncated_ids = F.slice("ids", 1, size("ids") - 1)
    null_ids = when(size("ids") < 0, col("ids"))
    decoded = ids_df.select(
        *map(codec.decode, ["ids", truncated_ids, null_ids])
    ).first()
    assert tuple(decoded) == ("tea 🍵", "tea �", "")


def test_accepts_empty_input_and_rejects_unknown_token_id(spark, table, codec):
    assert table([], DOCUMENTS_SCHEMA).select(codec.encode("text")).collect() == []
    with pytest.raises(PySparkException, match="out of bounds"):
        spark.range(1).select(codec.decode(lit([60_000]))).collect()
