"""Spherical-cap filters whose directions form a random product code.

A vector passes a filter if its inner product with the filter's direction exceeds the cap height.
Similar vectors share many filters, while dissimilar ones share almost none. A direction is the sum
of one codeword from each of three codebooks in orthogonal subspaces, so the matching filters among
billions can be enumerated from three small tables of inner products (Becker et al., "New Directions
in Nearest Neighbor Searching with Applications to Lattice Sieving", 2016).
"""

import math

import numpy as np

_NUM_CODEBOOKS = 3
# Low-dimensional vectors are embedded in a larger space to keep the codewords well separated.
_MIN_CODEBOOK_DIMENSIONS = 16
_CALIBRATION_VECTORS = 128


def choose_filters_per_vector(num_vectors: int) -> int:
    """Return the filter count that keeps recall near 99% at a cosine of 0.95 as the caps narrow."""
    return max(48, math.ceil(24 * num_vectors**0.09))


def choose_codebook_size(num_vectors: int, filters: int) -> int:
    """Return the codebook size giving about one random collision per vector across its filters."""
    return max(
        2 * filters, math.ceil((num_vectors * filters**2) ** (1 / _NUM_CODEBOOKS))
    )


def l2_normalize_rows(vectors: np.ndarray) -> np.ndarray:
    """Scale finite, non-zero vectors to unit length in double precision, without overflow."""
    scaled = vectors.astype(np.float64)
    scaled /= np.abs(scaled).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


class ProductCode:
    """A set of ``words ** 3`` filters, of which a typical vector passes about ``filters``."""

    def __init__(self, dimensions: int, words: int, filters: int, seed: int):
        rng = np.random.default_rng([seed, dimensions])
        subspace_dim = max(
            _MIN_CODEBOOK_DIMENSIONS, math.ceil(dimensions / _NUM_CODEBOOKS)
        )
        rotation, _ = np.linalg.qr(
            rng.normal(size=(_NUM_CODEBOOKS * subspace_dim, dimensions))
        )
        self.books = [
            l2_normalize_rows(rng.normal(size=(words, subspace_dim)))
            @ subspace
            / math.sqrt(_NUM_CODEBOOKS)
            for subspace in np.split(rotation, _NUM_CODEBOOKS)
        ]
        self._least = math.ceil(filters * 2 / 3)
        calibration_vectors = l2_normalize_rows(
            rng.normal(size=(_CALIBRATION_VECTORS, dimensions))
        )
        scores = [
            -np.sort(-calibration_vectors @ codebook.T) for codebook in self.books
        ]
        self.height = float(np.median(_nth_largest_sum(scores, filters)))

    def decode(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the filters each unit vector passes, as row indexes (ascending) and filter ids.

        A vector far from all filter directions would have low recall, so its cap height is
        lowered until it passes two thirds of the typical number of filters.
        """
        inner_products = [unit_vectors @ codebook.T for codebook in self.books]
        sort_orders = [np.argsort(-product) for product in inner_products]
        scores = [
            np.take_along_axis(*pair, axis=1)
            for pair in zip(inner_products, sort_orders)
        ]
        thresholds = (
            np.minimum(self.height, _nth_largest_sum(scores, self._least)) - 1e-12
        )
        slack = sum(score[:, 0] for score in scores) - thresholds
        rows = np.arange(len(unit_vectors))
        filter_ids = np.zeros(len(unit_vectors), np.int64)
        for score, order in zip(scores, sort_orders):
            score_gaps = score[:, :1] - score
            num_candidates = np.count_nonzero(score_gaps.min(axis=0) <= slack.max())
            parents, ranks = np.nonzero(
                score_gaps[rows, :num_candidates] <= slack[:, None]
            )
            rows = rows[parents]
            filter_ids = filter_ids[parents] * order.shape[1] + order[rows, ranks]
            slack = slack[parents] - score_gaps[rows, ranks]
        return rows, filter_ids


def _nth_largest_sum(scores: list[np.ndarray], n: int) -> np.ndarray:
    """Return each row's ``n``-th largest sum of one entry per table. Rows must sort descending."""
    ranks = np.arange(1, n + 1)
    left, right = np.nonzero(np.outer(ranks, ranks) <= n)
    top_sums = scores[0]
    for score in scores[1:]:
        top_sums = -np.sort(-(top_sums[:, left] + score[:, right]))
    return top_sums[:, n - 1]
