"""Tests for the quality and toxicity classifiers on held-out and edge-case rows."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.llm.corpus import create_test_df, make_edge_case_rows, generate_text
from tests.support import values
from wardlake.llm import quality, toxicity

LABELLED_SCHEMA = "doc_id bigint, text string, label int"
# Nonsense words that stand in for toxic terms.
TOXIC_WORDS = ("grux", "flarping", "snodgewit", "quibbox")


def generate_low_quality_text(seed: int) -> str:
    words = generate_text(seed, 80).split()
    return [" | ".join(words), "!! ".join(words).upper(), " ".join(words[:2] * 40)][
        seed // 4 % 3
    ]


def generate_toxic_text(seed: int, num_words: int = 120) -> str:
    rng = random.Random(seed)
    words = generate_text(seed, num_words).split()
    for i in rng.sample(range(num_words), 3):
        words[i] = rng.choice(TOXIC_WORDS)
    return " ".join(words)


def test_quality_model_predicts_labels_and_scores_edge_cases(spark):
    rows = [
        (
            i,
            generate_text(i, 80) if i % 4 else generate_low_quality_text(i),
            int(i % 4 > 0),
        )
        for i in range(300)
    ]
    rows += [(doc_id, text, None) for doc_id, text, _ in make_edge_case_rows()]
    features_df = quality.with_text_statistics(
        create_test_df(spark, rows, LABELLED_SCHEMA)
    )
    model = quality.fit_quality_model(
        features_df.filter(~col("doc_id").between(200, 299))
    )
    scored = quality.score_quality(features_df, model).collect()
    assert len(scored) == len(rows)
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in scored
    )
    assert all(row.predicted == row.label for row in scored if row.label is not None)
    assert quality.score_quality(features_df.limit(0), model).collect() == []


@pytest.mark.parametrize(("label", "score"), [(None, 0.5), (1, 1.0)])
def test_quality_score_is_constant_with_fewer_than_two_classes(spark, label, score):
    features_df = quality.with_text_statistics(
        create_test_df(spark, [(1, "a", label), (2, None, label)], LABELLED_SCHEMA)
    )
    scored = quality.score_quality(features_df, quality.fit_quality_model(features_df))
    assert values(scored, "score") == [score, score]


def test_fourier_features_approximate_gaussian_kernel():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(20, 3))
    features = quality.FourierFeatures(
        np.zeros(3), np.ones(3), rng.normal(size=(3, 4000))
    )
    kernel = np.exp(-np.square(points[:, None] - points).sum(axis=2) / 2)
    np.testing.assert_allclose(features(points) @ features(points).T, kernel, atol=0.05)


def test_isotonic_calibration_pools_decreasing_bins():
    knots, positive_rates = quality.fit_isotonic_curve(
        np.arange(5.0), np.array([4, 2, 0, 2, 1]), np.array([1, 2, 0, 0, 1])
    )
    assert (knots.tolist(), positive_rates.tolist()) == ([0, 2, 4], [0.25, 0.5, 1])


def test_model_trained_on_sample_detects_toxicity_at_end_of_long_text(spark):
    rows = [
        (i, generate_text(i, 120) if i % 5 else generate_toxic_text(i), int(not i % 5))
        for i in range(600)
    ]
    rows += [
        (700, f"{generate_text(700, 20_000)} {generate_toxic_text(700).upper()}", 1)
    ]
    docs = create_test_df(
        spark,
        rows + [(doc_id, text, 0) for doc_id, text, _ in make_edge_case_rows()],
        LABELLED_SCHEMA,
    )
    labels = docs.filter(~col("doc_id").between(400, 700))
    model = toxicity.fit_toxicity(docs, labels, sample_rows=200, sample_bytes=150_000)
    scored = toxicity.score_toxicity(docs, model).collect()
    assert len(scored) == docs.count()
    assert all(0 <= row.score <= 1 and row.predicted == row.label for row in scored)
    assert toxicity.score_toxicity(docs.limit(0), model).collect() == []


def test_toxicity_score_is_neutral_without_labels(spark):
    docs = create_test_df(spark, [(1, "a", None), (2, None, None)], LABELLED_SCHEMA)
    scored = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, docs))
    assert values(scored, "score") == [0.5, 0.5]
