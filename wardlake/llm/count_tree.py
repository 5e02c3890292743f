"""An R-tree over count vectors that gives an upper bound on the Jaccard similarity of sets.

Tokens are hashed into buckets, and each set is represented by its vector of counts per bucket.
The intersection size of two sets is at most the sum of their element-wise minima, and the union
size is at least the sum of the maxima. See Zhang et al., "An Efficient Framework for Exact Set
Similarity Search Using Tree Structure Indexes" (2017).
"""

from collections.abc import Sequence
from fractions import Fraction

import numpy as np

_FAN_OUT = 8


def build_count_vectors(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Build one count vector per set of hashed tokens.

    The number of buckets is the average set size, with a minimum of 16. With far fewer buckets,
    all vectors would look similar and the bound would be too loose to prune anything.
    """
    num_buckets = max(16, sum(map(len, sets)) // len(sets))
    counts = [
        np.bincount((tokens % num_buckets).astype(np.intp), minlength=num_buckets)
        for tokens in sets
    ]
    return np.array(counts, np.int32)


class CountTree:
    """A packed R-tree. Each level stores the lower and upper corners of its bounding boxes."""

    def __init__(self, points: np.ndarray):
        self._order = _sort_spatially(points, np.arange(len(points)))
        lower = upper = points[self._order]
        self._levels = [(lower, upper)]
        while len(lower) > _FAN_OUT:
            starts = np.arange(0, len(lower), _FAN_OUT)
            lower = np.minimum.reduceat(lower, starts)
            upper = np.maximum.reduceat(upper, starts)
            self._levels.append((lower, upper))

    def search(
        self, query: np.ndarray, threshold: Fraction, candidate_mask: np.ndarray
    ) -> np.ndarray:
        """Return the indices of candidates whose similarity to ``query`` may meet the threshold."""
        boxes = np.zeros(1, np.intp)
        for height, (lower, upper) in reversed(list(enumerate(self._levels))):
            boxes = (boxes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            boxes = boxes[boxes < len(lower)]
            if height == 0:
                boxes = boxes[candidate_mask[self._order[boxes]]]
            max_overlap = np.minimum(query, upper[boxes]).sum(axis=1)
            min_union = np.maximum(query, lower[boxes]).sum(axis=1)
            boxes = boxes[
                max_overlap * threshold.denominator >= min_union * threshold.numerator
            ]
        return self._order[boxes]


def _sort_spatially(points: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Sort indices so nearby points share boxes, by recursively splitting the widest dimension."""
    if len(indices) <= _FAN_OUT:
        return indices
    split_dim = np.ptp(points[indices], axis=0).argmax()
    indices = indices[points[indices, split_dim].argsort(kind="stable")]
    split = 1 << (len(indices) - 1).bit_length() - 1
    return np.concatenate(
        [
            _sort_spatially(points, indices[:split]),
            _sort_spatially(points, indices[split:]),
        ]
    )
