"""Queries that run the corpus operators with production settings on a directory of tables."""

import hashlib
import itertools
import os
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    isnotnull,
    lit,
    octet_length,
    sha2,
    size,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.columns import alias_columns
from tillwatch.llm import language, minhash, mixing, repeats, url_filter
from tillwatch.llm.arrays import iter_chunks
from tillwatch.llm.bpe import BytePairCodec
from tillwatch.llm.chat import (
    CHATML_ESCAPER,
    build_chatml_template,
    format_conversations,
    parse_chatml,
)
from tillwatch.llm.embedding_dedup import find_near_duplicate_vectors
from tillwatch.llm.neighbours import find_nearest_neighbours
from tillwatch.llm.perplexity import score_documents
from tillwatch.llm.steps import chunked_udf, materialize
from tillwatch.operators.frames import repartition_small_scan
from tillwatch.sources.readers import table_path

# The training mix is 1.5 times the size of the corpus and includes each document at most twice.
MIX_BUDGET = 1.5
MIX_MAX_PASSES = 2
RANKS_FILE = "byte_bpe_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, partitioned across all cores even if it is a single small file."""
    return repartition_small_scan(spark.read.parquet(table_path(data_dir, name)))


def source_weights(sources: Sequence[str | None]) -> dict[str | None, int]:
    """Assign the weights 3, 1 and 2 to the sources in round-robin order."""
    return dict(zip(sources, itertools.cycle([3, 1, 2])))


def load_default_codec(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairCodec:
    """Load the 50,000-token BPE codec from ``tokenizer_dir``, by default ``$TOKENIZER_DIR``."""
    directory = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    return BytePairCodec(spark, os.path.join(directory, RANKS_FILE))


def capture_rulings(captures: DataFrame, blocklist: DataFrame) -> DataFrame:
    """Flag whether each capture was blocklisted at fetch time, and add the matching entry."""
    flagged = url_filter.flag_blocked_captures(
        captures, url_filter.validity_intervals(blocklist)
    )
    return flagged.select("page_id", "url", "fetched_at", "blocked", "listing.*")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the training mix."""
    docs = read_corpus_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    )
    plan = mixing.plan_mix(
        doc_sizes, "size", source_weights, [MIX_BUDGET], MIX_MAX_PASSES
    )
    sampled_words = (col("size") * col("mix.copies")).alias("taken")
    mixed = mixing.with_copy_counts(doc_sizes, plan, MIX_BUDGET)
    return mixed.select(
        "doc_id", "size", "mix.source_size", "mix.target", sampled_words, "source"
    )


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each vector's near-duplicate links and group within its label, at a cosine of 0.98."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_near_duplicate_vectors(vectors, min_cosine=0.98, within="label")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as ChatML, and hash the turns and loss text parsed back from it."""
    schema = """
        conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string,
        formatted_chars long
    """
    row_type = pa.struct(to_arrow_schema(StructType.fromDDL(schema)))

    def digest_single_part(parts: pa.Array) -> pa.Array:
        rows = (
            part and _digest_conversation(part["conv_id"], [part])
            for part in parts.to_pylist()
        )
        return pa.array(rows, row_type)

    def digest_multipart(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = (
            part
            for batch in iter_chunks(batches, 4 << 20)
            for part in batch.to_pylist()
        )
        conversations = itertools.groupby(parts, key=lambda part: part["conv_id"])
        for rows in itertools.batched(
            itertools.starmap(_digest_conversation, conversations), 4096
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(rows, row_type))

    is_single_part = col("n_parts") == 1
    part = struct("conv_id", "part", "text", "loss_spans")
    digest = chunked_udf(digest_single_part, schema)(when(is_single_part, part))
    columns = alias_columns(digest=digest, pending=when(~is_single_part, part))
    formatted = materialize(
        format_conversations(turns, build_chatml_template()).select(columns)
    )
    # Hashing is sequential, so the parts of a long conversation stream through one task in order.
    pending = (
        formatted.where(isnotnull("pending")).select("pending.*").repartition("conv_id")
    )
    multipart_digests = pending.sortWithinPartitions("conv_id", "part").mapInArrow(
        digest_multipart, schema
    )
    return (
        formatted.where(isnotnull("digest")).select("digest.*").union(multipart_digests)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings; return each document's stats and remaining-text hash."""
    marked = repeats.find_repeats(
        read_corpus_table(spark, data_dir, "documents"), min_bytes=200
    )
    zero = lit(0).cast("long")
    metrics = alias_columns(
        n_bytes=coalesce(octet_length("text"), zero),
        n_removed=aggregate(
            "repeats", zero, lambda acc, span: acc + span["end"] - span["start"]
        ),
        n_spans=size("repeats").cast("long"),
        kept_sha256=sha2(repeats.remove_repeated_bytes(), 256),
    )
    return marked.select("doc_id", *metrics)


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the ten nearest neighbours of those whose id is divisible by 100."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        vectors.where(col("vec_id") % 100 == 0), vectors, k=10
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with hashes of the token ids and the decoded text."""
    codec = load_default_codec(spark)
    docs = read_corpus_table(spark, data_dir, "documents")
    encoded = docs.select("doc_id", codec.round_trip("text").alias("tokens"))
    metrics = alias_columns(
        n_tokens=size("tokens.ids").cast("long"),
        ids_sha256=sha2(array_join(col("tokens.ids").cast("array<string>"), " "), 256),
        decoded_sha256=sha2("tokens.decoded", 256),
    )
    return encoded.select("doc_id", *metrics)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language, training on two thirds and holding out the rest."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(1, of=3)
    )
    dictionaries = language.train_dictionaries(docs.where("NOT held_out"))
    prediction_cols = alias_columns(lang_pred="language.lang", score="language.margin")
    predictions = language.identify_language(docs, dictionaries)
    return predictions.select(
        "doc_id", "held_out", *prediction_cols, "language.rejected"
    )


def document_perplexity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six sevenths of the documents."""
    scores = score_documents(
        read_corpus_table(spark, data_dir, "documents"), ~_in_fold(2, of=7)
    )
    return scores.withColumn("trained", ~col("trained")).withColumnRenamed(
        "trained", "held_out"
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each document's near-duplicate group, at a similarity of 0.85 on five-word shingles."""
    return minhash.find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether ``doc_id`` hashes to ``fold``; null ids match no fold, so are never held out."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def _digest_conversation(conv_id: int, parts: Iterable[dict]) -> tuple:
    turns_hash = hashlib.sha256()
    loss_hash = hashlib.sha256()
    n_turns = loss_chars = formatted_chars = 0
    for part in parts:
        formatted_chars += len(part["text"])
        for role, text in parse_chatml(part["text"]):
            n_turns += 1
            turns_hash.update(f"{role}\n{text}\n".encode())
        for span in part["loss_spans"]:
            text = CHATML_ESCAPER.unescape(part["text"][span["start"] : span["end"]])
            loss_chars += len(text)
            loss_hash.update(text.encode())
    return (
        conv_id,
        n_turns,
        turns_hash.hexdigest(),
        loss_chars,
        loss_hash.hexdigest(),
        formatted_chars,
    )
