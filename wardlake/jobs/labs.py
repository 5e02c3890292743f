"""Jobs that refine and analyse lab results."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.inputs import Inputs
from wardlake.operators import lab_distributions, labs
from wardlake.plans import outputs
from wardlake.scaling.scratch import checkpoint
from wardlake.schemas import LABS
from wardlake.storage.lake import Lake

_READING_COLUMNS = ("record_id", "patient_id", "test_name", "test_value")


def refine_lab_results(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the cleaned lab results with numeric values, partitioned by test name."""
    refined_df = labs.refine_labs(Inputs(spark, data_dir).events(LABS))
    return outputs.LAB_RESULTS.store(Lake(spark, lake_root), refined_df)


def read_lab_partition(
    spark: SparkSession,
    data_dir: str,
    lake_root: str | None = None,
    test: str = labs.HBA1C,
    threshold: float = labs.HBA1C_THRESHOLD,
) -> DataFrame:
    """Write the lab results, then read back one test's high values using partition pruning."""
    stored_df = refine_lab_results(spark, data_dir, lake_root)
    return labs.select_test(stored_df, test, threshold).select(
        *_READING_COLUMNS, "collection_date"
    )


def lab_statistics(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write per-test statistics and per-patient HbA1c and creatinine trends."""
    data = Inputs(spark, data_dir)
    readings_df = checkpoint(data.readings().select(*_READING_COLUMNS, "collected_at"))
    stats_df = labs.lab_statistics(readings_df, data.limits)
    return outputs.LAB_STATISTICS.store(Lake(spark, lake_root), stats_df)


def compute_lab_value_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median, standard deviation and abnormal reading count per test."""
    data = Inputs(spark, data_dir)
    values_df = checkpoint(data.readings().select("test_name", "test_value"))
    return labs.compute_value_statistics(values_df, data.limits)


def compute_patient_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each patient's first and last HbA1c and creatinine readings."""
    return labs.patient_trends(Inputs(spark, data_dir).readings())


def sessionize_lab_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each patient's readings into visits and stays, using a three-day session gap."""
    return labs.sessionize_readings(Inputs(spark, data_dir).readings(keep_repeats=True))


def flag_lab_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each reading is outside its normal and critical ranges."""
    data = Inputs(spark, data_dir)
    return labs.flag_readings(data.readings(), data.limits)


def build_lab_reading_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order readings per patient and test, and compute the delta between consecutive values."""
    data = Inputs(spark, data_dir)
    return labs.build_reading_timeline(
        data.readings(), sample_from=data.readings(keep_repeats=True)
    )


def count_lab_range_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count mismatches between each lab's reported units and ranges and the lookup table."""
    data = Inputs(spark, data_dir)
    return labs.summarize_range_mismatches(data.readings(), data.limits)


def find_lab_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers relative to each test's median, including tests with no listed limits."""
    readings_df = checkpoint(
        Inputs(spark, data_dir).readings().select(*_READING_COLUMNS)
    )
    return lab_distributions.find_robust_outliers(readings_df)


def estimate_reference_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each test's reference range from its readings."""
    return lab_distributions.estimate_normal_ranges(Inputs(spark, data_dir).readings())


def approx_lab_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five approximate percentiles per test in a single pass with bounded memory."""
    return lab_distributions.approximate_quantiles(Inputs(spark, data_dir).readings())
