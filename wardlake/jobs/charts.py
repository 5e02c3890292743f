"""Jobs that prepare chart data."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.diagnoses import diagnosis_frequency
from wardlake.jobs.inputs import Inputs
from wardlake.jobs.labs import refine_lab_results
from wardlake.jobs.quality import data_quality_metrics
from wardlake.operators import charts


def age_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients in 20 equal-width age bins."""
    return charts.age_histogram(Inputs(spark, data_dir).patients)


def gender_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by recorded gender, ordered for a bar chart."""
    return charts.gender_split(Inputs(spark, data_dir).patients)


def diagnosis_ranking(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the diagnosis report and rank its chapters for a bar chart."""
    return charts.diagnosis_ranking(diagnosis_frequency(spark, data_dir, lake_root))


def lab_histograms(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the lab results and compute 20-bin histograms of HbA1c and creatinine values."""
    return charts.lab_histograms(refine_lab_results(spark, data_dir, lake_root))


def variant_scatter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allele frequency, read depth and significance of each retained variant call."""
    return charts.variant_scatter(Inputs(spark, data_dir).retained())


def variant_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count retained variant calls on a 20 by 20 grid of allele frequency and read depth."""
    return charts.variant_density_grid(Inputs(spark, data_dir).retained())


def risk_cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the size of the high-risk cohort with the rest of the patient master."""
    data = Inputs(spark, data_dir)
    return charts.risk_cohort_summary(data.patients, data.cohort)


def quality_overview(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the quality metrics and return stacked duplicate and null counts per dataset."""
    return charts.quality_overview(data_quality_metrics(spark, data_dir, lake_root))
