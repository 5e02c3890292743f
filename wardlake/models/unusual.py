"""Detect patients who are multivariate outliers, even if no single value violates a rule."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_position,
    asinh,
    avg,
    col,
    count,
    greatest,
    lit,
    log,
    log1p,
    percentile_approx,
    posexplode,
    sqrt,
    transform,
    try_divide,
    when,
    zip_with,
)

from wardlake.functions.clinical import code_category
from wardlake.functions.text import informative
from wardlake.models.training import standard_scores
from wardlake.operators.labs import TREND_TESTS
from wardlake.operators.patients import with_age
from wardlake.scaling.frames import union_by_name
from wardlake.scaling.joins import broadcast_if_small, join_hot_keys
from wardlake.scaling.ordering import with_rank
from wardlake.scaling.scratch import checkpoint

# Added to the correlation matrix's diagonal to keep it invertible with constant or identical features.
_RIDGE_PENALTY = 0.05


def build_patient_features(
    patients: DataFrame,
    measurements: DataFrame,
    variants: DataFrame,
    diagnoses: DataFrame,
    medications: DataFrame,
) -> DataFrame:
    """Build a fixed set of numeric features from each patient's labs and medical history."""
    features = (
        with_age(patients)
        .select("patient_id", "age")
        .join(_build_lab_features(measurements), "patient_id", "left")
        .join(
            _build_history_features(variants, diagnoses, medications),
            "patient_id",
            "left",
        )
    )
    return features.fillna(
        0, [name for name in features.columns if name.endswith("_volume")]
    )


def rank_outliers(features: DataFrame) -> DataFrame:
    """Rank patients by descending Mahalanobis distance from the population mean.

    The distance accounts for feature correlations, so it detects unusual combinations as well as
    extreme values. ``main_factor`` is the feature that contributes most. Nulls are mean-imputed.
    """
    features = checkpoint(features)
    feature_columns = features.columns[1:]
    z_scores = features.select(
        "patient_id", standard_scores(features, feature_columns).alias("z")
    )

    weighted_z = transform(
        lit(_compute_precision_matrix(z_scores, len(feature_columns)).tolist()),
        _dot_with_z,
    )
    contributions = z_scores.select(
        "patient_id", zip_with("z", weighted_z, lambda a, b: a * b).alias("z")
    )
    scores = contributions.select(
        "patient_id",
        sqrt(greatest(_array_sum(col("z")), lit(0.0))).alias("unusualness"),
        lit(feature_columns)[array_position("z", array_max("z")) - 1].alias(
            "main_factor"
        ),
    )
    return with_rank(scores, "rank", largest="unusualness", ties="patient_id")


def _build_lab_features(measurements: DataFrame) -> DataFrame:
    """Build per-patient features for test volume, deviation from the median and value range."""
    patient_stats = checkpoint(
        measurements.groupBy("patient_id", "test_name").agg(
            count("*").alias("readings"),
            avg("test_value").alias("level"),
            (F.max("test_value") - F.min("test_value")).alias("swing"),
        )
    )
    quartiles = patient_stats.groupBy("test_name").agg(
        percentile_approx("level", [0.25, 0.5, 0.75]).alias("quartiles")
    )
    q1, median, q3 = (col("quartiles")[index] for index in range(3))
    # Scale by the interquartile range, then apply asinh to compress large values logarithmically.
    scaled_deviation = asinh(try_divide(col("level") - median, q3 - q1))
    return (
        patient_stats.join(broadcast_if_small(checkpoint(quartiles)), "test_name")
        .groupBy("patient_id")
        .agg(
            log1p(F.sum("readings")).alias("lab_volume"),
            F.max(F.abs(scaled_deviation)).alias("lab_extremity"),
            F.max(asinh(try_divide("swing", q3 - q1))).alias("lab_swing"),
            *(
                F.max(when(col("test_name") == test, scaled_deviation)).alias(
                    f"{test}_level"
                )
                for test in TREND_TESTS
            ),
        )
    )


def _build_history_features(
    variants: DataFrame, diagnoses: DataFrame, medications: DataFrame
) -> DataFrame:
    """Build count and rarity features for each patient's distinct genes, diagnoses and medications."""
    sources = {
        "gene": (variants, informative("gene")),
        "diagnosis": (diagnoses, code_category("icd10_code")),
        "medication": (medications, informative("medication_name")),
    }
    items = checkpoint(
        union_by_name(
            df.select("patient_id", lit(kind).alias("kind"), item.alias("item"))
            for kind, (df, item) in sources.items()
        ).distinct()
    )
    prevalence = items.groupBy("kind", "item").count()

    def build_aggregations(kind: str) -> list[Column]:
        rarity = when(col("kind") == kind, -log("count"))
        volume = log1p(count(rarity))
        return [volume.alias(f"{kind}_volume"), avg(rarity).alias(f"{kind}_rarity")]

    return (
        join_hot_keys(items, prevalence, ["kind", "item"])
        .groupBy("patient_id")
        .agg(*(column for kind in sources for column in build_aggregations(kind)))
    )


def _compute_precision_matrix(z_scores: DataFrame, num_features: int) -> np.ndarray:
    """Compute the inverse correlation matrix of ``z``, collecting only matrix entries to the driver."""
    mean_products = (
        avg(col("own") * col("z")[other_index]) for other_index in range(num_features)
    )
    grouped_by_feature = z_scores.select(
        "z", posexplode("z").alias("index", "own")
    ).groupBy("index")
    correlation = _RIDGE_PENALTY * np.eye(num_features)
    for index, *row in grouped_by_feature.agg(*mean_products).collect():
        correlation[index] += row
    return np.linalg.inv(correlation)


def _dot_with_z(row: Column) -> Column:
    return _array_sum(zip_with(row, "z", lambda weight, value: weight * value))


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda total, value: total + value)
