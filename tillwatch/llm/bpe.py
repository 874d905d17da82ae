"""Byte-level BPE column functions that run the ``tokenizers`` library on Arrow batches.

The library represents each byte as a printable character. The vocabulary is mapped to that
alphabet for encoding, and the mapping is inverted for decoding.
"""

import base64
import itertools
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer, models, pre_tokenizers

from tillwatch.functions.columns import ColumnOrName, as_column
from tillwatch.llm.arrays import (
    lengths_to_offsets,
    unflatten_bytes,
    flatten_bytes,
    concat_ranges,
)
from tillwatch.llm.steps import chunked_udf

_ENCODING_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
# UTF-8 lead bytes of the non-ASCII whitespace characters.
_UNICODE_SPACE_LEAD_BYTES = (0xC2, 0xE1, 0xE2, 0xE3)
_NON_SPACE_BYTE_MASK = np.array(
    [byte > 0x20 and byte not in _UNICODE_SPACE_LEAD_BYTES for byte in range(256)]
)
_WORDS_PER_CALL = 256


class BytePairCodec:
    """BPE encoder and decoder for the vocabulary in a ``.tiktoken`` rank file.

    The file is read on the driver and broadcast to the executors. Text is pre-tokenized with the
    GPT-2 pattern. There are no special tokens, so such strings are encoded as plain text. Each
    row's result is independent; duplicates, other columns and empty tables need no special handling.
    """

    def __init__(self, spark: SparkSession, ranks_path: str):
        tokenizer = build_tokenizer(read_ranks(ranks_path))
        self._tokenizer = spark.sparkContext.broadcast(tokenizer)
        self._tokens = spark.sparkContext.broadcast(build_token_bytes(tokenizer))

    def encode(self, text: ColumnOrName) -> Column:
        """Encode the full text as a struct of token ``ids`` with ``starts`` and ``ends`` offsets.

        Offsets are zero-based character positions with exclusive ends. If a character is split
        across tokens, each token's span covers the whole character. Null text yields no tokens,
        and invalid UTF-8 bytes are encoded as U+FFFD.
        """
        return self._apply(_encode, _ENCODING_SCHEMA, text)

    def round_trip(self, text: ColumnOrName) -> Column:
        """Return the :meth:`encode` struct plus ``decoded``, the bytes decoded from its ids.

        Use this to verify lossless encoding without sending the ids to a second Python process.
        """
        return self._apply(
            _encode_and_decode, f"{_ENCODING_SCHEMA}, decoded binary", text
        )

    def decode_bytes(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to raw bytes.

        Nulls decode to no bytes. An out-of-vocabulary id raises an error.
        """
        tokens = self._tokens
        return chunked_udf(lambda id_lists: _decode(id_lists, tokens.value), "binary")(
            as_column(ids)
        )

    def decode(self, ids: ColumnOrName) -> Column:
        """Decode an array of token ids to text.

        Characters split across tokens are reassembled. Incomplete characters, e.g. in a truncated
        sequence, are replaced with U+FFFD.
        """
        return make_valid_utf8(self.decode_bytes(ids).cast("string"))

    def _apply(self, func: Callable, return_type: str, text: ColumnOrName) -> Column:
        tokenizer, tokens = self._tokenizer, self._tokens

        def process_batch(texts: pa.Array) -> pa.Array:
            return func(texts, tokenizer.value, tokens.value)

        return chunked_udf(process_batch, return_type)(make_valid_utf8(text))


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a token-to-rank mapping from a file with one Base64 token and its rank per line."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def byte_alphabet() -> list[str]:
    """Map each byte to its own character if visible, otherwise to the next one from U+0100."""
    fallbacks = map(chr, itertools.count(0x100))
    chars = map(chr, range(256))
    return [
        char if char.isprintable() and char != " " else next(fallbacks)
        for char in chars
    ]


def build_tokenizer(ranks: dict[bytes, int]) -> Tokenizer:
    """Build a tokenizer that merges adjacent pairs by the merged token's rank, lowest first."""
    alphabet = byte_alphabet()
    vocabulary = {
        "".join(alphabet[byte] for byte in token): rank for token, rank in ranks.items()
    }
    merges = [
        (token[:split_pos], token[split_pos:])
        for token in sorted(vocabulary, key=vocabulary.get)
        for split_pos in range(1, len(token))
        if token[:split_pos] in vocabulary and token[split_pos:] in vocabulary
    ]
    tokenizer = Tokenizer(models.BPE(vocabulary, merges, ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def build_token_bytes(tokenizer: Tokenizer) -> pa.Array:
    """Build a lookup table from token id to bytes by inverting the byte alphabet."""
    char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
    tokens = map(tokenizer.id_to_token, range(tokenizer.get_vocab_size()))
    return pa.array(
        [bytes(map(char_to_byte.get, token)) for token in tokens], pa.large_binary()
    )


def _encode(texts: pa.Array, tokenizer: Tokenizer, tokens: pa.Array) -> pa.Array:
    """Encode each distinct word in the batch once, then assemble each text's token sequence."""
    data, text_offsets = flatten_bytes(texts)
    is_boundary = _find_word_starts(data)
    is_boundary[text_offsets] = True
    words = unflatten_bytes(data, np.flatnonzero(is_boundary)).dictionary_encode()

    token_lengths = pc.binary_length(tokens).to_numpy()
    word_token_ids = _encode_words(words.dictionary, tokenizer)
    word_offsets = np.searchsorted(
        lengths_to_offsets(token_lengths[word_token_ids]),
        flatten_bytes(words.dictionary)[1],
    )
    indexes = words.indices.to_numpy()
    ids = word_token_ids[
        concat_ranges(word_offsets[indexes], np.diff(word_offsets)[indexes])
    ]

    token_offsets = lengths_to_offsets(token_lengths[ids])
    row_offsets = np.searchsorted(token_offsets, text_offsets).astype(np.int32)
    # Count the characters that start before each byte; UTF-8 continuation bytes match 10xxxxxx.
    char_offsets = np.zeros(len(data) + 1, np.int32)
    np.cumsum((data & 0xC0) != 0x80, out=char_offsets[1:])
    text_char_starts = np.repeat(char_offsets[text_offsets[:-1]], np.diff(row_offsets))
    starts = char_offsets[1:][token_offsets[:-1]] - 1 - text_char_starts
    ends = char_offsets[token_offsets[1:]] - text_char_starts
    columns = [
        pa.ListArray.from_arrays(row_offsets, values) for values in (ids, starts, ends)
    ]
    return pa.StructArray.from_arrays(columns, ["ids", "starts", "ends"])


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return a mask of guaranteed pre-tokenizer boundaries: spaces followed by non-whitespace."""
    is_word_start = np.zeros(len(data) + 1, bool)
    is_word_start[:-2] = (data[:-1] == 0x20) & _NON_SPACE_BYTE_MASK[data[1:]]
    return is_word_start


def _encode_words(words: pa.Array, tokenizer: Tokenizer) -> np.ndarray:
    """Return the concatenated token ids of all words.

    A word that starts at a guaranteed pre-tokenizer boundary is concatenated with the preceding
    words and encoded in the same call.
    """
    data, offsets = flatten_bytes(words)
    can_concat = _find_word_starts(data)[offsets] & (np.diff(offsets, append=0) > 1)
    can_concat[::_WORDS_PER_CALL] = False

    def encode_span(start: int, end: int) -> list[int]:
        text = data[start:end].tobytes().decode()
        return tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids

    id_lists = itertools.starmap(encode_span, itertools.pairwise(offsets[~can_concat]))
    return np.fromiter(itertools.chain.from_iterable(id_lists), np.int32)


def _encode_and_decode(
    texts: pa.Array, tokenizer: Tokenizer, tokens: pa.Array
) -> pa.Array:
    encoded = pa.RecordBatch.from_struct_array(_encode(texts, tokenizer, tokens))
    return encoded.append_column(
        "decoded", _decode(encoded["ids"], tokens)
    ).to_struct_array()


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    data, token_offsets = flatten_bytes(tokens.take(id_lists.flatten()))
    row_offsets = lengths_to_offsets(
        pc.list_value_length(id_lists).fill_null(0).to_numpy()
    )
    return unflatten_bytes(data, token_offsets[row_offsets]).cast(pa.binary())
