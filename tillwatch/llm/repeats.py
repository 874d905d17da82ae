"""Find and remove duplicate substrings in a corpus.

A *window* is a substring of ``min_bytes`` bytes in a document. Duplicate windows are found with the
suffix arrays of :mod:`tillwatch.llm.bwt`, one per block of about a megabyte. Spark has to
co-locate identical windows in the same block:

1. A window's *anchor* (minimizer) is the minimum hash of its half-length substrings. Identical
   windows have the same anchor, so text with a unique anchor has no duplicate and is filtered out.
2. All occurrences of an anchor go to one *shard*, keyed by one of the text chunks that contain it.
   Adjacent anchors select the same chunk, so a duplicate passage is shuffled in long segments.
3. A shard larger than a block, such as that of a licence in millions of documents, is split across
   several blocks. Each emits one representative per distinct window, and the representatives go
   through the same steps again, this time with the whole window as the anchor.

Hashes are only used to route text. Every match is verified on the actual bytes.
"""

import itertools
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch.functions.columns import (
    ColumnOrName,
    as_column,
    flag,
    alias_columns,
    make_struct,
)
from tillwatch.llm.arrays import (
    lengths_to_offsets,
    flatten_bytes,
    iter_chunks,
    concat_ranges,
    find_run_offsets,
    mix64,
)
from tillwatch.llm.bwt import substring_equivalence_classes
from tillwatch.llm.steps import join_results, chunked_udf, materialize, temporary_tables
from tillwatch.operators.frames import lookup, union_by_name

# The hash distinguishes different texts with the same id; millions may share a null id.
_DOCUMENT = ("doc_id", "text_hash")
_PIECE = (*_DOCUMENT, "offset")
# Hashing is fastest on arrays that fit in the CPU cache.
_HASH_CHUNK_BYTES = 1 << 17


class _TextSegment(NamedTuple):
    """A text segment in a block. ``crowded`` is true if its shard spans multiple blocks."""

    shard: int
    block: int
    doc_id: object
    text_hash: int
    offset: int
    data: bytes
    crowded: bool


def find_repeats(
    docs_df: DataFrame,
    min_bytes: int = 200,
    text: str = "text",
    doc_id: str = "doc_id",
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Add ``repeats``: the maximal byte ranges (``start``, ``end``) covered by repeated windows.

    Texts are read in full, as UTF-8. A window is repeated if it also occurs at any other position,
    in the same document or another, overlapping or not. Every occurrence counts, including the
    first, and windows never span documents. Ranges are sorted, zero-based and end-exclusive.

    Null, empty and short texts have no ranges. Rows with the same id and text are treated as one
    document and get the same ranges; a null id is treated like any other id. All rows and columns
    are preserved, except that an existing ``repeats`` column is replaced, and empty input gives
    empty output. ``block_bytes`` limits task memory to about a hundred times its value and does
    not affect the result.
    """
    if min_bytes < 1 or block_bytes < 8 * min_bytes:
        raise ValueError(
            "min_bytes must be positive, and block_bytes at least 8 times as large"
        )
    doc_keys = {"doc_id": col(doc_id), "text_hash": xxhash64(text)}
    texts_df = docs_df.select(alias_columns(**doc_keys, data=col(text).cast("binary")))
    # A chunk's representatives fill less than half a block, so oversized shards shrink every pass.
    chunks_df = _split_overlapping_chunks(
        texts_df, min_bytes, windows=2 * block_bytes // (5 * min_bytes)
    )

    match_dfs, anchor_bytes = [], (min_bytes + 1) // 2
    while not match_dfs or not chunks_df.isEmpty():
        with temporary_tables(docs_df.sparkSession) as materialize_temp:
            runs_df = materialize(
                _find_shared_runs(
                    materialize_temp(_find_anchors(chunks_df, min_bytes, anchor_bytes))
                )
            )
        segments_df = _partition_segments(chunks_df, runs_df, min_bytes, block_bytes)
        results_df = materialize(_search(segments_df, min_bytes, block_bytes))
        match_dfs.append(results_df.where(isnull("data")))
        chunks_df = results_df.where(isnotnull("data")).drop("end")
        anchor_bytes = min_bytes

    merged_df = _merge_spans(
        union_by_name(match_dfs).withColumnRenamed("offset", "start"), _DOCUMENT
    )
    sorted_spans = sort_array(collect_list(struct("start", "end")))
    # The ranges grow with the corpus, so never broadcast them. A hash join avoids sorting the text.
    repeats_df = (
        merged_df.groupBy(*_DOCUMENT)
        .agg(sorted_spans.alias("repeats"))
        .hint("shuffle_hash")
    )
    annotated_df = join_results(docs_df, repeats_df, **doc_keys)
    return annotated_df.withColumn("repeats", coalesce("repeats", array()))


def remove_repeated_bytes(
    text: ColumnOrName = "text", repeats: ColumnOrName = "repeats"
) -> Column:
    """Return the bytes outside the repeated ranges, treating null text as empty."""
    return _remove_ranges(text, repeats, b"".join)


def remove_repeated_text(
    text: ColumnOrName = "text", repeats: ColumnOrName = "repeats"
) -> Column:
    """Remove the repeated ranges and any characters they split. Null text stays null."""

    def join_valid_utf8(parts: Iterable[bytes]) -> bytes:
        return "".join(part.decode(errors="ignore") for part in parts).encode()

    return when(
        isnotnull(text), _remove_ranges(text, repeats, join_valid_utf8).cast("string")
    )


def _remove_ranges(
    text: ColumnOrName,
    repeats: ColumnOrName,
    join_parts: Callable[[Iterable[bytes]], bytes],
) -> Column:
    def remove_from_row(
        data: bytes | None, starts: list[int], ends: list[int]
    ) -> bytes:
        return join_parts(
            (data or b"")[keep_start:keep_end]
            for keep_start, keep_end in zip([0, *ends], [*starts, None])
        )

    def remove_from_batch(rows: pa.StructArray) -> pa.Array:
        return pa.array(
            map(remove_from_row, *[field.to_pylist() for field in rows.flatten()]),
            pa.binary(),
        )

    spans = as_column(repeats)
    fields = make_struct(
        data=as_column(text).cast("binary"), starts=spans["start"], ends=spans["end"]
    )
    return chunked_udf(remove_from_batch, "binary")(fields)


def _split_overlapping_chunks(
    texts_df: DataFrame, length: int, windows: int
) -> DataFrame:
    """Split texts into overlapping chunks so that each window falls in exactly one chunk."""
    last_start = F.length("data") - length
    offset = explode(sequence(lit(0), last_start, lit(windows)))
    data = substring("data", col("offset") + 1, lit(windows + length - 1))
    return (
        texts_df.where(last_start >= 0)
        .withColumn("offset", offset)
        .withColumn("data", data)
    )


def _find_anchors(chunks_df: DataFrame, length: int, anchor_bytes: int) -> DataFrame:
    """Return each ``anchor`` occurrence with the ``start`` and ``end`` of its run of windows."""

    def extract_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in iter_chunks(batches, _HASH_CHUNK_BYTES):
            data, offsets = flatten_bytes(batch["data"])
            hashes = _sliding_window_reduce(
                data.astype(np.uint64), anchor_bytes, lambda a, b: mix64(a) + b
            )
            sort_keys = mix64(hashes) << 32 | np.arange(len(hashes), dtype=np.uint64)
            min_positions = _sliding_window_reduce(
                sort_keys, length - anchor_bytes + 1, np.minimum
            ).astype(np.uint32)
            window_starts = _window_starts(offsets, length)
            run_offsets = find_run_offsets(min_positions[window_starts])
            run_starts = window_starts[run_offsets[:-1]]
            row_indices = np.searchsorted(offsets, run_starts, "right") - 1
            starts = (run_starts - offsets[row_indices]).astype(np.int32)
            ends = starts + np.diff(run_offsets).astype(np.int32)
            key_columns = batch.select(_PIECE).take(row_indices).columns
            anchors = hashes[min_positions[run_starts]].view(np.int64)
            yield pa.record_batch([*key_columns, anchors, starts, ends], schema.names)

    schema = _chunk_schema(chunks_df, "anchor long, start int, end int")
    return chunks_df.mapInArrow(extract_anchors, schema)


def _find_shared_runs(anchors_df: DataFrame) -> DataFrame:
    """Return the runs of windows whose anchors occur more than once, each with its ``shard``."""
    shared_df = (
        anchors_df.groupBy("anchor")
        .agg(*alias_columns(occurrences=count("*"), shard=F.min(xxhash64(*_PIECE))))
        .where("occurrences > 1")
    )
    return _merge_spans(
        lookup(anchors_df, shared_df, "anchor", how="inner"), (*_PIECE, "shard")
    )


def _partition_segments(
    chunks_df: DataFrame, runs_df: DataFrame, length: int, block_bytes: int
) -> DataFrame:
    """Extract each run's text segment, and split oversized shards across multiple blocks."""
    segment_bytes = col("end") - col("start") + (length - 1)
    block_counts_df = runs_df.groupBy("shard").agg(
        ceil(F.sum(segment_bytes) / block_bytes).alias("blocks")
    )
    columns = {
        "block": pmod(xxhash64(*_PIECE, "start"), "blocks"),
        "offset": col("offset") + col("start"),
        "data": substring("data", col("start") + 1, segment_bytes),
        "crowded": col("blocks") > 1,
    }
    # Use a shuffle hash join with the runs as the build side to avoid sorting the text.
    sized_runs_df = lookup(runs_df, block_counts_df, "shard").hint("shuffle_hash")
    joined_df = lookup(sized_runs_df, chunks_df, *_PIECE, how="inner")
    return joined_df.withColumns(columns).select(*_TextSegment._fields)


def _search(stretches: DataFrame, length: int, block_bytes: int) -> DataFrame:
    """Return each block's repeated ranges (null ``data``) and representatives (with ``data``)."""
    schema = _chunk_schema(stretches, "end int, data binary")
    arrow_schema = to_arrow_schema(schema)

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _iter_blocks(batches, block_bytes // 8):
            if rows := list(_search_block(block, length)):
                yield pa.record_batch(list(map(list, zip(*rows))), schema=arrow_schema)

    partitioned_df = stretches.repartition("shard", "block").sortWithinPartitions(
        "shard", "block", *_PIECE
    )
    return partitioned_df.mapInArrow(search_partition, schema)


def _iter_blocks(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[list[_TextSegment]]:
    """Yield whole blocks of deduplicated segments, merging small blocks to reach ``min_bytes``."""
    rows = itertools.chain.from_iterable(
        map(_TextSegment, *batch.to_pydict().values())
        for batch in iter_chunks(batches, 1 << 20)
    )
    distinct_rows = (row for row, _ in itertools.groupby(rows))
    pending, pending_bytes = [], 0
    for _, block in itertools.groupby(
        distinct_rows, key=lambda row: (row.shard, row.block)
    ):
        for row in block:
            pending.append(row)
            pending_bytes += len(row.data)
        if pending_bytes >= min_bytes:
            yield pending
            pending, pending_bytes = [], 0
    if pending:
        yield pending


def _search_block(block: list[_TextSegment], length: int) -> Iterator[tuple]:
    data = b"".join(row.data for row in block)
    offsets = lengths_to_offsets([len(row.data) for row in block])
    window_starts = _window_starts(offsets, length)
    segment_indices = np.repeat(np.arange(len(block)), np.diff(offsets) - length + 1)
    class_ids = substring_equivalence_classes(np.frombuffer(data, np.uint8), length)[
        window_starts
    ]

    def iter_ranges(mask: np.ndarray, with_data: bool) -> Iterator[tuple]:
        starts = window_starts[mask]
        row_indices = segment_indices[mask]
        for run_start, run_end in itertools.pairwise(
            find_run_offsets(starts - np.arange(len(starts)), row_indices)
        ):
            row = block[row_indices[run_start]]
            start = starts[run_start]
            end = starts[run_end - 1] + length
            shift = row.offset - offsets[row_indices[run_start]]
            text = data[start:end] if with_data else None
            yield row.doc_id, row.text_hash, int(start + shift), int(end + shift), text

    yield from iter_ranges(np.bincount(class_ids)[class_ids] > 1, with_data=False)
    in_split_shard = np.array([row.crowded for row in block])
    if in_split_shard.any():
        first_starts = np.full(len(data) + 1, len(data))
        np.minimum.at(first_starts, class_ids, window_starts)
        yield from iter_ranges(
            in_split_shard[segment_indices]
            & (first_starts[class_ids] == window_starts),
            with_data=True,
        )


def _merge_spans(spans_df: DataFrame, by: tuple[str, ...]) -> DataFrame:
    """Merge overlapping or adjacent (``start``, ``end``) ranges within each group."""
    window_spec = Window.partitionBy(*by).orderBy("start")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("gap", flag(col("start") > prev_max_end))
        .withColumn("run", F.sum("gap").over(window_spec))
        .groupBy(*by, "run")
        .agg(*alias_columns(start=F.min("start"), end=F.max("end")))
        .drop("run")
    )


def _sliding_window_reduce(
    values: np.ndarray, width: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of ``width`` values, doubling the covered width on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _window_starts(offsets: np.ndarray, length: int) -> np.ndarray:
    return concat_ranges(offsets[:-1], np.diff(offsets) - length + 1)


def _chunk_schema(chunks_df: DataFrame, extra_fields_ddl: str) -> StructType:
    return StructType(
        [*chunks_df.select(*_PIECE).schema, *StructType.fromDDL(extra_fields_ddl)]
    )
