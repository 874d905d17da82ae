"""Convert raw documents into a tokenized training data mix.

    spark-submit --conf spark.checkpoint.dir=SHARED --py-files tillwatch.zip \\
        corpus_pipeline.py TABLES OUTPUT

Each stage consumes the previous stage's output. Results are materialized as Parquet in the shared
checkpoint directory, so losing an executor never recomputes an earlier stage.

All stages process texts without truncation and return empty output for empty input. Extra columns
pass through all but the last stage, regardless of name. A null id, language or source is treated as
a regular value. The second stage deduplicates rows with the same id and text, and the fourth
duplicates rows that the mix samples twice.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, length, lit, struct, when

from tillwatch.llm import language, minhash, mixing, queries, repeats
from tillwatch.llm.steps import materialize
from tillwatch.operators.frames import repartition_small_scan
from tillwatch.session import build_session
from tillwatch.sources.readers import table_path


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, including null and empty texts.

    The classifier is trained on the labelled documents; if there are none, every document is
    dropped. Retained documents are unchanged.
    """
    packed_df = docs.select("text", struct("*").alias("document"))
    classified_df = language.identify_language(
        packed_df, language.train_dictionaries(docs)
    )
    return classified_df.filter("NOT language.rejected").select("document.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest-id row of each near-duplicate cluster. Texts without words are all kept."""
    return minhash.drop_near_duplicates(docs, threshold=0.8, shingle_words=5)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every repeated passage of 200 bytes or more and update ``n_chars``.

    Documents left without words by the removal are dropped. Documents without repeats, including
    null and empty ones, are unchanged.
    """
    packed_df = docs.select(
        "doc_id", "text", struct("*").dropFields("text").alias("rest")
    )
    marked_df = repeats.find_repeats(packed_df, min_bytes=200)
    no_repeats = F.size("repeats") == 0
    has_words = col("text").rlike(r"\S")
    deduped_df = marked_df.withColumn("text", repeats.remove_repeated_text()).filter(
        no_repeats | has_words
    )
    n_chars = when(no_repeats, col("rest.n_chars")).otherwise(length("text"))
    updated_df = deduped_df.withColumn(
        "rest", col("rest").withField("n_chars", n_chars)
    )
    return updated_df.select("text", "rest.*").to(docs.schema.toNullable())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source, including null, to its target share of words."""
    size = mixing.word_count("text")
    budget = queries.MIX_BUDGET
    plan = mixing.plan_mix(
        docs, size, queries.source_weights, [budget], queries.MIX_MAX_PASSES
    )
    return mixing.apply_mix(docs, plan, budget)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids and whether they decode losslessly. Null text has no tokens."""
    encoded_df = docs.withColumn(
        "tokens", queries.load_default_codec(spark).round_trip("text")
    )
    n_tokens = F.size("tokens.ids").cast("long").alias("n_tokens")
    original_bytes = coalesce("text", lit("")).cast("binary")
    lossless = (col("tokens.decoded") == original_bytes).alias("lossless")
    return encoded_df.select(
        "doc_id", "lang", "source", "tokens.ids", n_tokens, lossless
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_copies),
    ("suffix_array_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("byte_level_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for _, stage in STAGES:
        docs = materialize(stage(spark, repartition_small_scan(docs), sf_dir))
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("tables", help="the folder that holds documents.parquet")
    parser.add_argument("output", help="a new folder for the token ids")
    args = parser.parse_args()
    run(build_session("tillwatch corpus pipeline"), args.tables).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
