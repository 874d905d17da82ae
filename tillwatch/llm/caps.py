"""Locality-sensitive filtering with spherical caps around the codewords of a random product code.

Based on Becker, Ducas, Gama and Laarhoven, "New directions in nearest neighbor searching with
applications to lattice sieving" (2016). A rotated vector is split into blocks, each with its own
small codebook of random directions. A filter direction combines one codeword from each block, so
there are many filters, and a vector's dot product with one is a sum over the blocks. The few
filters above a threshold (the cap height) can therefore be listed without scanning the rest.
"""

import math
from dataclasses import dataclass, replace
from statistics import NormalDist

import numpy as np

from tillwatch.llm.vectors import nearest_orthonormal_matrix, normalize_rows

# Keep caps small enough that most have no chance collisions between vectors.
_CAPS_PER_VECTOR_COUNT = 32
_MAX_DIRECTIONS_PER_BLOCK = 512
# Target number of caps a vector shares with a neighbour at the similarity threshold, assuming
# the vector lies on each cap's boundary.
_SHARED_CAPS = 20
# Cap counts vary widely at a fixed height, so use a quantile at which few vectors match many caps.
_HEIGHT_QUANTILE = 0.8
_CALIBRATION_VECTORS = 128


@dataclass(frozen=True)
class ProductCode:
    """A random product code that assigns vectors to spherical caps.

    ``directions`` is indexed by block, dimension and codeword. ``height`` is the default dot
    product threshold, and ``fewest`` is the minimum number of caps per vector.
    """

    directions: np.ndarray
    height: float
    fewest: int

    @classmethod
    def design(
        cls, dimension: int, count: int, min_cosine: float, seed: int
    ) -> "ProductCode":
        """Build a code that separates ``count`` vectors while pairs at ``min_cosine`` collide."""
        inverse_cap_prob = _CAPS_PER_VECTOR_COUNT * max(count, 1)
        normal = NormalDist()
        collision_prob = normal.cdf(
            normal.inv_cdf(1 / inverse_cap_prob) * math.tan(math.acos(min_cosine) / 2)
        )
        min_caps = math.ceil(_SHARED_CAPS / collision_prob)
        num_blocks = max(
            2,
            math.ceil(math.log(inverse_cap_prob * min_caps, _MAX_DIRECTIONS_PER_BLOCK)),
        )
        codebook_size = math.ceil((inverse_cap_prob * min_caps) ** (1 / num_blocks))

        rng = np.random.default_rng([seed, dimension])
        block_dim = max(math.ceil(dimension / num_blocks), 8)
        rotation = nearest_orthonormal_matrix(
            rng.standard_normal((dimension, num_blocks * block_dim))
        )
        codebooks = normalize_rows(
            rng.standard_normal((num_blocks, codebook_size, block_dim))
        )
        directions = np.stack(np.hsplit(rotation, num_blocks)) @ codebooks.transpose(
            0, 2, 1
        )
        code = cls(directions, math.inf, min_caps)
        calibration_vectors = normalize_rows(
            rng.standard_normal((_CALIBRATION_VECTORS, dimension))
        )
        heights = code.heights(calibration_vectors @ directions)
        return replace(code, height=float(np.quantile(heights, _HEIGHT_QUANTILE)))

    def heights(self, dot_products: np.ndarray) -> np.ndarray:
        """Return each vector's threshold: ``height``, lowered if too few caps would match."""
        top_scores = np.zeros((dot_products.shape[1], 1))
        for block_scores in dot_products:
            sums = (
                top_scores[:, :, None] + _top_k(block_scores, self.fewest)[:, None, :]
            )
            top_scores = _top_k(sums.reshape(len(top_scores), -1), self.fewest)
        return np.minimum(top_scores.min(axis=1) - 1e-9, self.height)

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the row index and filter id of every vector-cap match, in ascending order."""
        dot_products = unit_vectors @ self.directions
        max_scores = dot_products.max(axis=2)
        rows = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        # Each partial candidate's margin over the threshold, assuming the best codeword in every
        # remaining block.
        slack = max_scores.sum(axis=0) - self.heights(dot_products)
        for score_gaps in max_scores[:, :, None] - dot_products:
            candidates, codewords = np.nonzero(score_gaps[rows] <= slack[:, None])
            rows = rows[candidates]
            slack = slack[candidates] - score_gaps[rows, codewords]
            filter_ids = filter_ids[candidates] * score_gaps.shape[1] + codewords
        return rows, filter_ids


def _top_k(values: np.ndarray, count: int) -> np.ndarray:
    start = max(values.shape[1] - count, 0)
    return np.partition(values, start, axis=1)[:, start:]
