"""Longest common prefix (LCP) arrays computed from a block's Burrows-Wheeler transform (BWT).

Based on Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix array
based on the Burrows-Wheeler transform" (2013). The block is treated as cyclic, so it needs no
sentinel and may contain any byte.
"""

import numpy as np

from tillwatch.llm.arrays import concat_ranges, find_run_offsets


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array by prefix doubling.

    The order of suffixes that share their first ``depth`` bytes is unspecified. Backward search
    for patterns up to that length never needs to distinguish them.
    """
    size = len(data)
    wrapped = np.resize(data, size + 7)
    keys = np.ndarray(size, ">u8", wrapped, strides=1).astype(np.uint64)
    order, prefix_length = np.argsort(keys), 8
    sorted_keys = keys[order]
    ranks = np.empty(size, np.int64)
    while prefix_length < depth:
        ranks[order[0]] = 0
        ranks[order[1:]] = np.cumsum(sorted_keys[1:] != sorted_keys[:-1])
        sorted_keys, order = _sort_with_indices(
            ranks * size + np.roll(ranks, -prefix_length)
        )
        prefix_length *= 2
    return order


def _sort_with_indices(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return non-negative keys in ascending order, along with their original indices."""
    index_bits = len(keys).bit_length()
    if int(keys.max()).bit_length() + index_bits > 63:
        order = np.argsort(keys)
        return keys[order], order
    # Packing each index into the low bits and sorting is several times faster than argsort.
    packed = keys << index_bits | np.arange(len(keys))
    packed.sort()
    return packed >> index_bits, packed & ((1 << index_bits) - 1)


def bounded_lcp(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each suffix's LCP length with its predecessor in sorted order, capped at ``max_lcp``.

    Starting from the empty string's interval, each step extends all intervals one byte to the
    left. If an interval for strings of length n + 1 is the first to end between two rows, their
    LCP is exactly n. Only those intervals are extended further. Rows that are not separated after
    ``max_lcp`` steps share at least that many bytes.
    """
    size = len(bwt)
    order = np.argsort(bwt, kind="stable")
    first_column = bwt[order]
    last_to_first = np.empty(size, np.int64)
    last_to_first[order] = np.arange(size)

    lcp = np.full(size + 1, max_lcp, np.int32)
    lcp[[0, size]] = 0
    starts = np.array([0])
    ends = np.array([size])
    parent_starts = np.empty(size, np.int32)
    for prefix_length in range(max_lcp):
        widths = ends - starts
        # LF mapping: an interval's rows with the same preceding byte map to one extended interval.
        mapped_rows = last_to_first[concat_ranges(starts, widths)]
        parent_starts[mapped_rows] = np.repeat(starts.astype(np.int32), widths)
        rows = np.sort(mapped_rows.astype(np.int32)).astype(np.int64)
        run_offsets = find_run_offsets(parent_starts[rows], first_column[rows])
        starts = rows[run_offsets[:-1]]
        ends = rows[run_offsets[1:] - 1] + 1
        active_intervals = np.flatnonzero(lcp[ends] == max_lcp)
        if not len(active_intervals):
            break
        starts = starts[active_intervals]
        ends = ends[active_intervals]
        lcp[ends] = prefix_length
    return lcp[:size]


def substring_equivalence_classes(data: np.ndarray, length: int) -> np.ndarray:
    """Assign each position a class id, shared by positions with equal ``length``-byte substrings."""
    order = suffix_array(data, length)
    lcp = bounded_lcp(data[order - 1], length)
    class_ids = np.empty(len(data), np.int64)
    class_ids[order] = np.cumsum(lcp < length)
    return class_ids
