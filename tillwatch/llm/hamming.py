"""Learned binary codes, and an index that finds all codes within a Hamming radius.

The codes come from iterative quantisation (Gong and Lazebnik, 2011), and the index uses multi-index
hashing (Norouzi, Punjani and Fleet, 2012).
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

from tillwatch.llm.arrays import lengths_to_offsets, concat_ranges
from tillwatch.llm.vectors import nearest_orthonormal_matrix

_ROTATION_ITERATIONS = 30


@dataclass(frozen=True)
class Quantiser:
    """Centres and rotates vectors so their signs form binary codes with low quantisation error."""

    centre: np.ndarray
    rotation: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, n_bits: int, seed: int) -> "Quantiser":
        """Learn a rotation of the principal axes that minimises the sample's quantisation error."""
        centre = sample.mean(axis=0)
        centred = sample - centre
        centred /= np.abs(centred).max() or 1
        principal_axes = np.linalg.eigh(centred.T @ centred)[1][:, -n_bits:]
        projected = centred @ principal_axes
        rng = np.random.default_rng(seed)
        rotation = nearest_orthonormal_matrix(
            rng.standard_normal((principal_axes.shape[1], n_bits))
        )
        for _ in range(_ROTATION_ITERATIONS if centred.any() else 0):
            rotation = nearest_orthonormal_matrix(
                projected.T @ np.sign(projected @ rotation)
            )
        return cls(centre, principal_axes @ rotation)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's code as packed bytes, and its norm after centring and rotation."""
        rotated = (vectors - self.centre) @ self.rotation
        return np.packbits(rotated > 0, axis=1), np.sqrt(
            np.einsum("ij,ij->i", rotated, rotated)
        )


class MultiIndexHash:
    """Index with one hash table per code substring. Code length must be a multiple of 64 bits."""

    def __init__(self, codes: np.ndarray):
        self._words = codes.view(np.uint64)
        # A table works best with about as many buckets as codes.
        self._substring = np.dtype(np.uint16 if len(codes) > 1 << 12 else np.uint8)
        values = np.arange(1 << 8 * self._substring.itemsize)
        substrings = codes.view(self._substring)
        self._tables = np.arange(substrings.shape[1]) * len(values)
        self._rows = np.argsort(substrings.T, axis=1, kind="stable").ravel()
        buckets = (substrings + self._tables).ravel()
        self._sizes = np.bincount(buckets, minlength=len(self._tables) * len(values))
        self._starts = lengths_to_offsets(self._sizes)
        popcounts = np.bitwise_count(values)
        self._masks = [
            values[popcounts == count] for count in range(popcounts.max() + 1)
        ]

    def probe(self, code: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield increasing radii, each with the row indices and distances of its new matches.

        A code that differs in fewer than (f + 1) * m bits differs in at most f bits in one of its
        m substrings, so probing every table with up to f flipped bits is guaranteed to find it.
        """
        query_buckets = code.view(self._substring) + self._tables
        seen = np.zeros(len(self._words), bool)
        rows = distances = np.empty(0, np.int64)
        for n_flips, masks in enumerate(self._masks):
            buckets = (query_buckets[:, None] ^ masks).ravel()
            is_candidate = np.zeros_like(seen)
            is_candidate[
                self._rows[concat_ranges(self._starts[buckets], self._sizes[buckets])]
            ] = True
            new_rows = np.flatnonzero(is_candidate & ~seen)
            seen |= is_candidate
            word_distances = np.bitwise_count(
                self._words[new_rows] ^ code.view(np.uint64)
            )
            rows = np.append(rows, new_rows)
            distances = np.append(distances, word_distances.sum(axis=1, dtype=np.int64))
            radius = (n_flips + 1) * len(query_buckets) - 1
            in_radius = distances <= radius
            yield radius, rows[in_radius], distances[in_radius]
            rows = rows[~in_radius]
            distances = distances[~in_radius]
