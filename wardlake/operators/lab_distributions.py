"""Distribution statistics per lab test: outliers, normal ranges and quantiles.

The exact computations pre-aggregate the readings into value counts in a single scan.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    percentile_approx,
    posexplode,
    sqrt,
    struct,
    try_divide,
    zeroifnull,
)

from wardlake.scaling.frames import union_by_name
from wardlake.scaling.joins import broadcast_if_small, can_broadcast
from wardlake.scaling.quantiles import quantiles, value_counts
from wardlake.scaling.scratch import checkpoint

# Scales the median absolute deviation to the standard deviation of a normal distribution.
MAD_SCALE = 0.6745
OUTLIER_Z = 3.5
PERCENTILES = (1, 25, 50, 75, 99)

_TEST_KEYS = ["test_name"]


def find_robust_outliers(
    lab_readings: DataFrame, threshold: float = OUTLIER_Z
) -> DataFrame:
    """Return readings whose absolute robust z-score within their test exceeds ``threshold``.

    The readings are scanned twice. A test with a median absolute deviation of 0 has no outliers.
    """
    counts = value_counts(lab_readings, _TEST_KEYS, "test_value")
    medians = _checkpoint_and_broadcast(
        quantiles(counts, _TEST_KEYS, {"test_median": 0.5})
    )
    group_keys = [*_TEST_KEYS, "test_median"]
    abs_deviation = F.abs(col("value") - col("test_median"))
    deviations = value_counts(
        counts.join(medians, _TEST_KEYS),
        group_keys,
        abs_deviation,
        weight="occurrences",
    )
    mad_stats = quantiles(deviations, group_keys, {"test_mad": 0.5}).filter(
        col("test_mad") > 0
    )
    robust_z = MAD_SCALE * (col("test_value") - col("test_median")) / col("test_mad")
    return (
        lab_readings.join(_checkpoint_and_broadcast(mad_stats), _TEST_KEYS)
        .select(
            "record_id",
            "patient_id",
            "test_name",
            "test_value",
            "test_median",
            "test_mad",
        )
        .withColumn("robust_z", robust_z)
        .filter(F.abs("robust_z") > threshold)
    )


def estimate_normal_ranges(
    lab_readings: DataFrame, num_stddevs: float = 3.0
) -> DataFrame:
    """Estimate each test's normal range as the central 95% of its values after sigma clipping.

    Values more than ``num_stddevs`` standard deviations from the mean of the remaining values are
    dropped iteratively until convergence. ``rounds`` counts the iterations that dropped values.

    The remaining values always form an interval, so the iteration state is one row per test. Each
    iteration aggregates the stored counts of unconverged tests without rewriting those counts.
    """
    counts = value_counts(lab_readings, _TEST_KEYS, "test_value")
    value = col("value")
    weight = col("occurrences")
    mean = col("mean")
    weighted_mean = F.sum(value * weight) / F.sum(weight)
    agg_exprs = (
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        weighted_mean.alias("mean"),
    )
    active_tests = checkpoint(
        counts.groupBy(*_TEST_KEYS)
        .agg(F.sum(weight).alias("value_count"), *agg_exprs, lit(0).alias("rounds"))
        .withColumn("kept_count", col("value_count"))
        .filter(col("value_count") > 1)
    )
    maybe_broadcast = broadcast if can_broadcast(active_tests) else lambda df: df

    def filter_counts(intervals: DataFrame) -> DataFrame:
        in_range = value.between(col("low"), col("high"))
        return counts.join(maybe_broadcast(intervals), _TEST_KEYS).filter(in_range)

    # Sum squared deviations from the precomputed mean to avoid catastrophic cancellation.
    std = sqrt(try_divide(F.sum(weight * (value - mean) ** 2), F.sum(weight) - 1))
    is_outlier = F.abs(value - mean) > num_stddevs * zeroifnull("std")
    converged = []
    while not converged or not active_tests.isEmpty():
        stats = (
            filter_counts(active_tests)
            .groupBy(*active_tests.columns)
            .agg(std.alias("std"))
        )
        clipped = checkpoint(
            filter_counts(stats)
            .filter(~is_outlier)
            .groupBy(*stats.columns)
            .agg(struct(*agg_exprs, F.sum(weight).alias("kept_count")).alias("next"))
        )
        has_changed = col("next.kept_count") < col("kept_count")
        converged.append(clipped.filter(~has_changed).drop("next"))
        active_tests = clipped.filter(has_changed).select(
            *_TEST_KEYS, "value_count", (col("rounds") + 1).alias("rounds"), "next.*"
        )
    final_stats = checkpoint(union_by_name(converged))
    probabilities = {"range_low": 0.025, "range_high": 0.975}
    ranges = quantiles(
        filter_counts(final_stats).select(*counts.columns), _TEST_KEYS, probabilities
    )
    return final_stats.join(ranges, _TEST_KEYS).select(
        *_TEST_KEYS,
        "value_count",
        "kept_count",
        "rounds",
        "mean",
        "std",
        *probabilities,
    )


def approximate_quantiles(
    lab_readings: DataFrame,
    percentiles: Sequence[int] = PERCENTILES,
    accuracy: int = 5_000,
) -> DataFrame:
    """Estimate percentiles per test from a mergeable sketch with rank error ``1 / accuracy``."""
    estimates = percentile_approx(
        "test_value", [p / 100 for p in percentiles], accuracy
    )
    return (
        lab_readings.groupBy(*_TEST_KEYS)
        .agg(count("test_value").alias("value_count"), estimates.alias("estimates"))
        .select("*", posexplode("estimates").alias("place", "estimate"))
        .withColumn("percentile", lit(list(percentiles))[col("place")])
        .select("test_name", "percentile", "value_count", "estimate")
    )


def _checkpoint_and_broadcast(summary: DataFrame) -> DataFrame:
    return broadcast_if_small(checkpoint(summary))
