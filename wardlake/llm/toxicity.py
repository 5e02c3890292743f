"""Toxicity classification based on compression distance.

Each window of a document is compressed with a toxic and a non-toxic zstandard dictionary
(:mod:`.dictionaries`). Its *gain* is the number of bytes saved by the toxic dictionary. Gains at
or above a calibrated threshold are summed, and logistic regression maps the sum to a probability.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, octet_length, xxhash64

from wardlake.llm.dictionaries import (
    CompressionDistance,
    Example,
    make_example,
    train_dictionaries,
)
from wardlake.llm.rows import (
    BatchTransform,
    map_batches,
    get_text_strings,
    text_or_empty,
)
from wardlake.scaling.frames import union_by_name

_LABELS = (0, 1)
_NUM_FOLDS = 4
_GAIN_THRESHOLDS = range(2, 9)
_NUM_FEATURES = 4


@dataclass(frozen=True)
class ToxicityModel:
    """The two compression dictionaries, the gain threshold and the logistic regression weights."""

    toxic: bytes
    ordinary: bytes
    min_gain: int
    weights: np.ndarray


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    sample_rows: int = 4000,
    sample_bytes: int = 8 << 20,
) -> ToxicityModel:
    """Fit a model on documents with a ``label`` of 0 or 1 in ``labels``, joined on ``doc_id``.

    Training uses a pseudorandom sample of full texts: at most ``sample_rows`` ids and
    ``sample_bytes`` bytes per class. Calibration reweights the sample to the overall class
    distribution, and scores each text with dictionaries trained without it or its duplicates.

    Other labels and null ids are ignored, and duplicate rows count once. With no training
    examples, every score is 0.5.
    """
    valid_labels = labels.filter(col("label").isin(*_LABELS))
    valid_labels = (
        valid_labels.select("doc_id", col("label").cast("int")).dropna().distinct()
    )
    toxic_fraction = valid_labels.agg(avg("label")).first()[0] or 0.0
    sample = _sample_labelled_docs(
        docs, valid_labels, sample_rows, sample_bytes
    ).toArrow()
    labelled_texts = sorted(zip(sample["label"].to_pylist(), get_text_strings(sample)))
    return fit_examples(
        [make_example(label == 1, text) for label, text in labelled_texts],
        toxic_fraction,
    )


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``score``, the toxicity probability computed from all windows of the full text.

    ``toxic_windows`` counts the windows whose gain reaches the model's threshold. ``predicted`` is
    1 if the score is at least ``threshold``, else 0. Null and empty texts get the same score as any
    text with no toxic windows.
    """

    def make_transform() -> BatchTransform:
        distance = CompressionDistance(model.toxic, model.ordinary)

        def score_text(text: str) -> tuple[float, int]:
            gains = distance.gains(text)
            score = _sigmoid(_extract_features(gains, model.min_gain) @ model.weights)
            return score, np.count_nonzero(gains >= model.min_gain)

        return lambda batch: list(zip(*map(score_text, get_text_strings(batch))))

    scored = map_batches(docs, make_transform, "score double, toxic_windows bigint")
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def fit_examples(examples: Sequence[Example], toxic_fraction: float) -> ToxicityModel:
    """Train the dictionaries and select the threshold with the lowest loss on out-of-fold gains."""
    gains_by_example = {}
    for fold in range(_NUM_FOLDS):
        held_out = [
            example for example in examples if example.family % _NUM_FOLDS == fold
        ]
        distance = CompressionDistance(
            *train_dictionaries(set(examples).difference(held_out))
        )
        gains_by_example |= {
            example: distance.gains(example.text) for example in held_out
        }

    labels = np.array([example.toxic for example in gains_by_example], bool)
    class_priors = np.where(labels, toxic_fraction, 1 - toxic_fraction)
    sample_weights = (
        class_priors * len(labels) / np.where(labels, labels.sum(), (~labels).sum())
    )

    def calibrate(min_gain: int) -> tuple[float, int, np.ndarray]:
        features = np.array(
            [_extract_features(gains, min_gain) for gains in gains_by_example.values()]
        )
        loss, weights = _fit_logistic(
            features.reshape(-1, _NUM_FEATURES), labels, sample_weights
        )
        return loss, min_gain, weights

    _, min_gain, weights = min(map(calibrate, _GAIN_THRESHOLDS))
    return ToxicityModel(*train_dictionaries(set(examples)), min_gain, weights)


def _sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int
) -> DataFrame:
    """Sample up to ``max_rows`` ids and ``max_bytes`` bytes of text per label.

    Ids are sampled first and broadcast, so only the text of those documents is shuffled.
    """
    sort_keys = [xxhash64("doc_id"), "doc_id"]
    sampled_ids = union_by_name(
        labels.filter(col("label") == label).sort(sort_keys).limit(max_rows)
        for label in _LABELS
    )
    label_window = Window.partitionBy("label").orderBy(*sort_keys, "text")
    return (
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(broadcast(sampled_ids), "doc_id")
        .filter(octet_length("text") <= max_bytes)
        .distinct()
        .withColumn("filled", F.sum(octet_length("text")).over(label_window))
        .filter(col("filled") <= max_bytes)
    )


def _extract_features(gains: np.ndarray, min_gain: int) -> np.ndarray:
    """Build the feature vector: intercept, gain indicator, log total gain and sqrt gain density."""
    total_gain = gains[gains >= min_gain].sum()
    return np.array(
        [
            1,
            total_gain > 0,
            math.log1p(total_gain),
            math.sqrt(total_gain / (len(gains) + 1)),
        ]
    )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2


def _fit_logistic(
    features: np.ndarray,
    labels: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: float = 0.1,
) -> tuple[float, np.ndarray]:
    """Fit L2-regularized logistic regression by Newton's method and return the loss and weights."""
    weights = np.zeros(features.shape[1])
    for _ in range(25):
        probabilities = _sigmoid(features @ weights)
        gradient = (
            features.T @ (sample_weights * (labels - probabilities))
            - l2_penalty * weights
        )
        hessian = (
            features.T
            * (sample_weights * probabilities * (1 - probabilities))
            @ features
        )
        weights += np.linalg.solve(
            hessian + l2_penalty * np.eye(len(weights)), gradient
        )
    logits = features @ weights
    return sample_weights @ np.logaddexp(0, np.where(labels, -logits, logits)), weights
