"""Compression-based language identification.

Each language has a Zstandard dictionary of raw sample text. A document is lower-cased, compressed
with every dictionary and assigned the language with the smallest output. It is rejected if the
margin over the runner-up is too small, as happens for junk, mixed and unknown-language text.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    col,
    create_map,
    greatest,
    isnotnull,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    pmod,
    shiftrightunsigned,
    substring,
    xxhash64,
)

from tillwatch.functions.columns import alias_columns
from tillwatch.llm.steps import chunked_udf
from tillwatch.operators.ranking import top_per_group

UNDETERMINED = "und"
# Together with the dictionary size, this bounds the amount of data collected and broadcast.
MAX_LANGUAGES = 512

_EXCERPT_BYTES = 512
# Compress in frames of this size so that matches within a long text do not outweigh the dictionary.
_FRAME_BYTES = 2048
_LETTER_PATTERN = regex.compile(r"\p{L}")
_PREDICTION_SCHEMA = "lang string, margin double, rejected boolean"


def train_dictionaries(
    docs: DataFrame,
    text: str = "text",
    lang: str = "lang",
    dictionary_bytes: int = 1 << 17,
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each value of ``lang``.

    The dictionaries are the entire model. Each holds at most ``dictionary_bytes`` of excerpts from
    distinct texts sampled by hash, so duplicate rows and row order do not affect it. Rows with a
    null language or no letters are ignored, and empty input gives no dictionaries. Raises
    ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    labelled = docs.select(alias_columns(lang=col(lang).cast("string"), text=text))
    labelled = labelled.filter(isnotnull("lang") & col("text").rlike(r"\p{L}"))
    labelled = labelled.withColumn("draw", shiftrightunsigned(xxhash64("text"), 1))
    lang_counts = (
        labelled.groupBy("lang")
        .agg(approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"{lang} has more than {MAX_LANGUAGES} values")
    if not lang_counts:
        return {}

    max_excerpts = max(1, dictionary_bytes // _EXCERPT_BYTES)
    n_texts = create_map(*[lit(value) for row in lang_counts for value in row])[
        col("lang")
    ]
    # Downsample first so that only a small multiple of max_excerpts is ranked, at any corpus size.
    sampled = labelled.filter(col("draw") / 2.0**63 * n_texts <= 2 * max_excerpts)
    # Languages with few texts use longer excerpts to fill their dictionaries.
    length = greatest(lit(_EXCERPT_BYTES), dictionary_bytes / n_texts).cast("int")
    start = pmod(F.hash("draw"), greatest(octet_length("text") - length, lit(0)) + 1)
    excerpt = substring(lower("text").cast("binary"), start + 1, length)
    excerpts = sampled.select("lang", "draw", excerpt.alias("excerpt")).distinct()

    dictionaries: dict[str, bytearray] = {}
    for row in sorted(
        top_per_group(excerpts, ["lang"], ["draw"], max_excerpts).collect()
    ):
        dictionaries.setdefault(row.lang, bytearray()).extend(row.excerpt)
    return {
        name: bytes(sample[:dictionary_bytes]) for name, sample in dictionaries.items()
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    text: str = "text",
    min_margin: float = 0.01,
) -> DataFrame:
    """Classify each full text, adding a ``language`` struct of ``lang``, ``margin`` and ``rejected``.

    ``margin`` is the best language's reduction in compressed size relative to the runner-up, and
    documents with a margin below ``min_margin`` are rejected. With only one language, the baseline
    is compression without a dictionary. Ties go to the language that sorts first, with margin 0.
    Texts that are null or have no letters are labelled ``und`` and rejected, as are all texts if
    there are no dictionaries. All rows, including duplicates, and all columns are preserved, except
    that an existing ``language`` column is replaced. Empty input gives an empty result.
    """
    languages = sorted(dictionaries)
    broadcast_samples = docs.sparkSession.sparkContext.broadcast(
        [dictionaries[name] for name in languages]
    )

    def classify_batch(texts: pa.Array) -> pa.Array:
        compressors = [_build_compressor(sample) for sample in broadcast_samples.value]
        if len(compressors) == 1:
            compressors.append(_build_compressor(b""))
        labels = [UNDETERMINED] * len(texts)
        margins = np.zeros(len(texts))
        rejected = np.ones(len(texts), bool)
        for row, content in enumerate(texts.to_pylist()):
            if languages and content and _LETTER_PATTERN.search(content):
                data = content.lower().encode()
                sizes = [
                    _compressed_size(data, compressor) for compressor in compressors
                ]
                best_index = min(range(len(languages)), key=sizes.__getitem__)
                best_size = sizes.pop(best_index)
                labels[row], margins[row] = languages[best_index], max(
                    0.0, 1 - best_size / min(sizes)
                )
                rejected[row] = margins[row] < min_margin
        predictions = {"lang": labels, "margin": margins, "rejected": rejected}
        return pa.record_batch(predictions).to_struct_array()

    return docs.withColumn(
        "language",
        chunked_udf(classify_batch, _PREDICTION_SCHEMA)(make_valid_utf8(text)),
    )


def _build_compressor(sample: bytes) -> zstandard.ZstdCompressor:
    # Short matches distinguish languages, and headers would only dilute the margins of short texts.
    params = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_LAZY,
        search_log=3,
        min_match=4,
        window_log=max(len(sample) + _FRAME_BYTES, 1 << 17).bit_length(),
        hash_log=16,
        chain_log=16,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _compressed_size(data: bytes, compressor: zstandard.ZstdCompressor) -> int:
    starts = range(0, len(data), _FRAME_BYTES)
    return sum(
        len(compressor.compress(data[start : start + _FRAME_BYTES])) for start in starts
    )
