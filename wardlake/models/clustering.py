"""Cluster patients by their lab levels."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from wardlake.models.training import standard_scores
from wardlake.operators.labs import TREND_TESTS
from wardlake.scaling.frames import run_concurrently
from wardlake.scaling.quantiles import quantiles, value_counts
from wardlake.scaling.scratch import checkpoint


def compute_median_levels(
    measurements: DataFrame, tests: Sequence[str] = TREND_TESTS
) -> DataFrame:
    """Compute the exact ``median_TEST`` for each patient with numeric results for all ``tests``."""
    group_keys = ["patient_id", "test_name"]
    counts = value_counts(
        measurements.filter(col("test_name").isin(*tests)), group_keys, "test_value"
    )
    median_columns = (
        F.max(when(col("test_name") == test, col("median"))).alias(f"median_{test}")
        for test in tests
    )
    return (
        quantiles(counts, group_keys, {"median": 0.5})
        .groupBy("patient_id")
        .agg(*median_columns)
        .dropna()
    )


def cluster_lab_profiles(
    measurements: DataFrame,
    tests: Sequence[str] = TREND_TESTS,
    num_clusters: int = 4,
    num_inits: int = 4,
) -> DataFrame:
    """Assign each patient a ``cluster`` by k-means on their standardised median levels.

    An initialisation that places a centroid on a few outliers converges to a poor local optimum,
    so the lowest-cost model of ``num_inits`` runs is used.
    """
    profiles = checkpoint(compute_median_levels(measurements, tests))
    if profiles.isEmpty():
        return profiles.withColumn("cluster", lit(0))
    z_scores = standard_scores(profiles, profiles.columns[1:])
    features = profiles.withColumn("features", array_to_vector(z_scores))

    def fit(seed: int) -> KMeansModel:
        estimator = KMeans(
            k=num_clusters, seed=seed, maxIter=100, tol=2e-3, predictionCol="cluster"
        )
        return estimator.fit(features)

    models = run_concurrently(measurements.sparkSession, fit, range(num_inits)).values()
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(features).drop("features")
