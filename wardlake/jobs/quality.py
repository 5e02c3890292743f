"""Jobs that clean, validate and audit the data."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.inputs import Inputs
from wardlake.operators import anomalies, cleaning, quality
from wardlake.plans import outputs, quarantine
from wardlake.schemas import (
    BETA_PATIENTS,
    CLINICAL_DATASETS,
    DIAGNOSES,
    GENES,
    LABS,
    MEDICATIONS,
    VARIANTS,
)
from wardlake.storage.lake import Lake


def clean_dataset(
    spark: SparkSession, data_dir: str, dataset: str = BETA_PATIENTS
) -> DataFrame:
    """Clean any raw table: flatten and standardise columns, fill null strings and deduplicate."""
    return cleaning.clean(Inputs(spark, data_dir).raw(dataset))


def data_quality_metrics(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the null and duplicate counts found while cleaning each dataset."""
    tables = Inputs(spark, data_dir).raw_tables(CLINICAL_DATASETS)
    cleaning_results = {
        name: cleaning.clean_with_counters(df) for name, df in tables.items()
    }
    return outputs.QUALITY_METRICS.store(
        Lake(spark, lake_root), cleaning.compute_quality_metrics(cleaning_results)
    )


def anomaly_flags(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write flags for invalid ages and prescription dates, critical labs and anomalous variants."""
    data = Inputs(spark, data_dir)
    flags_df = anomalies.anomaly_flags(
        data.patients,
        data.readings(),
        data.events(MEDICATIONS),
        data.retained(),
        data.limits,
    )
    return outputs.ANOMALY_FLAGS.store(Lake(spark, lake_root), flags_df)


def invalid_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patients with invalid ages so that each site can correct their birth dates."""
    invalid_df = anomalies.invalid_ages(Inputs(spark, data_dir).patients)
    return invalid_df.select("patient_id", "site", "birth_date", "age")


def critical_lab_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """List critical readings with the unit, collection time and site needed for follow-up."""
    data = Inputs(spark, data_dir)
    return anomalies.critical_lab_values(data.readings(), data.limits).select(
        "record_id",
        "patient_id",
        "test_name",
        "test_value",
        "unit",
        "collected_at",
        "site",
    )


def invalid_medication_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the prescriptions that end before they start, with their dates as entered."""
    invalid_df = anomalies.invalid_medication_dates(
        Inputs(spark, data_dir).events(MEDICATIONS)
    )
    return invalid_df.select(
        "record_id", "patient_id", "medication_name", "start_date", "end_date"
    )


def validate_and_quarantine(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Validate schemas and rows, write valid rows and quarantine the rest with a failure reason."""
    tables = Inputs(spark, data_dir).raw_tables(CLINICAL_DATASETS)
    return quarantine.validate_and_quarantine(tables, Lake(spark, lake_root))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every raw column before cleaning makes nulls indistinguishable from ``unknown``."""
    return quality.profile_columns(
        Inputs(spark, data_dir).raw_tables(CLINICAL_DATASETS)
    )


def find_orphan_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """List patient IDs with no site registration, whose events the wide table excludes."""
    data = Inputs(spark, data_dir)
    return quality.orphan_events(data.registrations(), data.event_tables())


def lookup_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tests, codes and genes missing from the lookup tables, by affected data volume."""
    data = Inputs(spark, data_dir)
    return quality.find_lookup_gaps(
        data.events(LABS),
        data.events(DIAGNOSES),
        data.events(VARIANTS),
        data.limits,
        data.chapters,
        data.raw(GENES),
    )
