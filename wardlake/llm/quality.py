"""A quality classifier: kernel ridge regression on text statistics, then isotonic calibration.

Random Fourier features approximate a Gaussian kernel (Rahimi and Recht, "Random Features for
Large-Scale Kernel Machines", 2007). This reduces training to fixed-size normal equations that are
summed across partitions. All labelled rows are used, and none leaves its executor.
"""

import math
import operator
import string
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from wardlake.llm.rows import BatchTransform, map_batches, get_text_bytes
from wardlake.llm.staging import store

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = (
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b".",
    b",;:",
    b"!?",
    b"#*$%&|<>",
    b"\n",
    bytes(range(128, 256)),
)
_NUM_FEATURES = len(_BYTE_CLASSES) + 9
_BATCH_ROWS = 2048
# Ridge scores target 0 and 1 but can overshoot, so the calibration bins cover a wider range.
_BIN_CENTRES = np.linspace(-0.5, 1.5, 401)


@dataclass(frozen=True)
class FourierFeatures:
    """A feature map whose inner products approximate a Gaussian kernel on standardised rows."""

    mean: np.ndarray
    deviation: np.ndarray
    frequencies: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        # Clip outliers so that an extreme text stays close to some training examples.
        angles = (
            np.clip((statistics - self.mean) / self.deviation, -4, 4) @ self.frequencies
        )
        return np.hstack([np.cos(angles), np.sin(angles)]) / math.sqrt(angles.shape[1])


@dataclass(frozen=True)
class QualityModel:
    """Ridge ``weights`` with ``prior`` as the intercept, and an isotonic calibration curve."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        ridge_scores = self.prior + self.features(statistics) @ self.weights
        return np.interp(ridge_scores, self.knots, self.probabilities)


def with_text_statistics(docs: DataFrame) -> DataFrame:
    """Add ``statistics``: length, composition and repetition features of the whole text.

    All features are zero for a null or empty text.
    """

    def create_transform() -> BatchTransform:
        class_masks = np.array(
            [np.isin(np.arange(256), list(byte_class)) for byte_class in _BYTE_CLASSES],
            float,
        )
        compressor = zstandard.ZstdCompressor(level=1)
        return lambda batch: [
            [
                _compute_text_statistics(text, class_masks, compressor)
                for text in get_text_bytes(batch)
            ]
        ]

    return map_batches(docs, create_transform, "statistics array<float>")


def fit_quality_model(
    training_df: DataFrame,
    num_frequencies: int = 256,
    bandwidth: float = 1.0,
    l2_penalty: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model to rows with ``statistics`` and a ``label`` of 0 or 1; other labels are ignored.

    ``bandwidth`` is the kernel bandwidth, in standard deviations per statistic. Calibration uses
    each row's leave-one-out score, which ridge regression gives in closed form, so no holdout set
    is needed. Duplicate rows are counted once per occurrence. With no training rows every score is
    0.5, and with only one class all scores are equal.
    """
    labelled_df = training_df.select("statistics", col("label").cast("double"))
    labelled_df = store(labelled_df.filter(col("label").isin(0, 1)))

    def compute_moment_sums(statistics: np.ndarray, labels: np.ndarray) -> np.ndarray:
        columns = np.column_stack([np.ones(len(labels)), labels, statistics])
        return np.stack([columns.sum(axis=0), np.square(columns).sum(axis=0)])

    moment_sums = _tree_sum(labelled_df, compute_moment_sums)
    num_rows, num_positives = moment_sums[0, :2]
    mean, mean_square = moment_sums[:, 2:] / max(num_rows, 1)
    frequencies = np.random.default_rng(seed).normal(
        size=(_NUM_FEATURES, num_frequencies)
    )
    feature_map = FourierFeatures(
        mean,
        np.sqrt(np.maximum(mean_square - mean**2, 1e-6)),
        frequencies / bandwidth / math.sqrt(_NUM_FEATURES),
    )
    prior = (num_positives + 0.5) / (num_rows + 1)

    def build_normal_equations(
        statistics: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        features = feature_map(statistics)
        return np.column_stack([features.T @ features, features.T @ (labels - prior)])

    equations = _tree_sum(labelled_df, build_normal_equations)
    # Avoid ``inv``: some OpenBLAS builds deadlock in it once the process has forked the JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(equations[:, :-1])
    inverse = eigenvectors / (eigenvalues + l2_penalty) @ eigenvectors.T
    weights = inverse @ equations[:, -1]

    def build_calibration_histogram(
        statistics: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        features = feature_map(statistics)
        leverage = np.einsum("ij,ij->i", features @ inverse, features)
        loo_scores = (prior + features @ weights - leverage * labels) / (1 - leverage)
        bins = np.searchsorted((_BIN_CENTRES[1:] + _BIN_CENTRES[:-1]) / 2, loo_scores)
        return np.stack(
            [
                np.bincount(bins, row_weights, len(_BIN_CENTRES))
                for row_weights in (None, labels)
            ]
        )

    curve = fit_isotonic_curve(
        _BIN_CENTRES, *_tree_sum(labelled_df, build_calibration_histogram)
    )
    return QualityModel(feature_map, prior, weights, *curve)


def score_quality(
    features_df: DataFrame, model: QualityModel, threshold: float = 0.7
) -> DataFrame:
    """Add ``score``, the probability of label 1, to rows with ``statistics``.

    ``predicted`` is 1 if the score is at least ``threshold``, else 0.
    """

    def score_batch(batch: pa.RecordBatch) -> list[np.ndarray]:
        return [
            np.concatenate(
                [model(_to_feature_matrix(chunk)) for chunk in _split_batch(batch)]
            )
        ]

    scored_df = map_batches(
        features_df, lambda: score_batch, "score double", sized_by="statistics"
    )
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_isotonic_curve(
    scores: np.ndarray, counts: np.ndarray, positives: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on the bins; return each pool's mean score and positive rate."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([counts, counts * scores, positives])[counts > 0]:
        while pools and pools[-1][2] * pool[0] >= pool[2] * pools[-1][0]:
            pool = pool + pools.pop()
        pools.append(pool)
    pool_sizes, score_sums, label_sums = np.array(pools or [[2.0, 1.0, 1.0]]).T
    return score_sums / pool_sizes, label_sums / pool_sizes


def _compute_text_statistics(
    text: bytes, class_masks: np.ndarray, compressor: zstandard.ZstdCompressor
) -> np.ndarray:
    words = text.split()
    if not words:
        return np.zeros(_NUM_FEATURES, np.float32)
    word_counts = Counter(words)
    lines = [line for line in text.split(b"\n") if line]
    byte_freqs = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    nonzero_freqs = byte_freqs[byte_freqs > 0]
    ratios = [
        len(word_counts) / len(words),
        max(word_counts.values()) / len(words),
        sum(map(operator.eq, words, words[1:])) / len(words),
        1 - len(set(lines)) / len(lines),
        min(len(compressor.compress(text)) / len(text), 1),
    ]
    lengths = [len(words), len(text) / len(words), len(words) / len(lines)]
    # Square root and log transforms spread out the small values, where most texts fall.
    features = [np.sqrt(class_masks @ byte_freqs), np.sqrt(ratios), np.log(lengths)]
    return np.concatenate(
        [*features, [-nonzero_freqs @ np.log2(nonzero_freqs)]], dtype=np.float32
    )


def _split_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    return (
        batch.slice(start, _BATCH_ROWS) for start in range(0, len(batch), _BATCH_ROWS)
    )


def _to_feature_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return (
        batch["statistics"]
        .flatten()
        .to_numpy()
        .reshape(-1, _NUM_FEATURES)
        .astype(np.float64)
    )


def _tree_sum(
    labelled_df: DataFrame,
    partial_sum_fn: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> np.ndarray:
    """Sum a fixed-shape array over all rows: per partition, then by tree aggregation."""
    zero = partial_sum_fn(np.empty((0, _NUM_FEATURES)), np.empty(0)).astype(np.float64)

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (chunk for batch in batches for chunk in _split_batch(batch))
        total = sum(
            (
                partial_sum_fn(_to_feature_matrix(chunk), chunk["label"].to_numpy())
                for chunk in chunks
            ),
            zero,
        )
        yield pa.record_batch({"total": [total.tobytes()]})

    partition_sums = labelled_df.mapInArrow(sum_partition, "total binary").rdd
    flat_sum = partition_sums.treeAggregate(
        zero.ravel(), lambda acc, row: acc + np.frombuffer(row.total), operator.add
    )
    return flat_sum.reshape(zero.shape)
