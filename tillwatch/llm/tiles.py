"""Compare group members pairwise in tasks of bounded size, without materializing a row per pair.

Each group is split into parts, and a *tile* contains the members of one or two parts. Each pair
of members is assigned to exactly one tile, where it is compared by matrix multiplication.
"""

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, greatest, least, lit, sequence

from tillwatch.llm.arrays import find_run_offsets

_TILE_KEYS = ("low_part", "high_part")
_VALUE_BATCH_SIZE = 4096


def compare_in_tiles(
    members_df: DataFrame,
    group_columns: Sequence[str],
    part: Column,
    num_parts_to_compare: Column,
    compare: Callable[[pa.RecordBatch, np.ndarray], np.ndarray],
    result_columns: Sequence[str],
) -> DataFrame:
    """Replicate members to their tiles and apply ``compare`` to each tile.

    Each member goes to the tiles that pair its ``part`` with the first ``num_parts_to_compare``
    parts of its group. ``group_columns`` must be integer columns. ``compare`` takes a tile's rows
    and a symmetric mask of the pairs assigned to that tile, and returns a matrix with one row for
    each of ``result_columns``.
    """
    partition_keys = [*group_columns, *_TILE_KEYS]

    def compare_tile(tile: pa.RecordBatch) -> np.ndarray:
        part_ids = tile["part"].to_numpy()
        is_diagonal = tile["low_part"][0] == tile["high_part"][0]
        return compare(
            tile,
            (
                ~np.eye(len(part_ids), dtype=bool)
                if is_diagonal
                else part_ids[:, None] != part_ids
            ),
        )

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for tile_results in itertools.batched(
            map(compare_tile, _group_batches_by_tile(batches, partition_keys)), 1024
        ):
            yield pa.record_batch(list(np.hstack(tile_results)), list(result_columns))

    tile_columns = dict(
        zip(_TILE_KEYS, (least("part", "other"), greatest("part", "other")))
    )
    return (
        members_df.withColumn("part", part)
        .withColumn("other", explode(sequence(lit(0), num_parts_to_compare - 1)))
        .withColumns(tile_columns)
        .repartition(*partition_keys)
        .sortWithinPartitions(*partition_keys, "node")
        .mapInArrow(
            compare_partition, ", ".join(f"{name} long" for name in result_columns)
        )
    )


def pairwise_intersection_sizes(lists: pa.Array) -> np.ndarray:
    """Return the intersection size for each pair of different rows, ignoring the diagonal.

    Each row must be a list of distinct integers.
    """
    values = lists.flatten().to_numpy()
    rows = pc.list_parent_indices(lists).to_numpy()
    _, inverse, counts = np.unique(values, return_inverse=True, return_counts=True)
    is_shared = counts > 1
    rows = rows[is_shared[inverse]]
    columns = (np.cumsum(is_shared) - 1)[inverse[is_shared[inverse]]]
    intersection_sizes = np.zeros((len(lists), len(lists)), np.int64)
    num_shared = is_shared.sum()
    for start in range(0, num_shared, _VALUE_BATCH_SIZE):
        in_batch = (columns >= start) & (columns < start + _VALUE_BATCH_SIZE)
        incidence = np.zeros(
            (len(lists), min(_VALUE_BATCH_SIZE, num_shared - start)), np.float32
        )
        incidence[rows[in_batch], columns[in_batch] - start] = 1
        intersection_sizes += (incidence @ incidence.T).astype(np.int64)
    return intersection_sizes


def connected_component_labels(adjacency: np.ndarray) -> np.ndarray:
    """Label each node of a symmetric adjacency matrix with the lowest index in its component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _group_batches_by_tile(
    batches: Iterator[pa.RecordBatch], key_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    def iter_runs() -> Iterator[tuple[list, pa.RecordBatch]]:
        for batch in batches:
            keys = np.array([batch[name].to_numpy() for name in key_columns])
            for start, end in itertools.pairwise(find_run_offsets(*keys)):
                yield keys[:, start].tolist(), batch.slice(start, end - start)

    for _, tile_runs in itertools.groupby(iter_runs(), key=lambda run: run[0]):
        yield pa.concat_batches([rows for _, rows in tile_runs])
