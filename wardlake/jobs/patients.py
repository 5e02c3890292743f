"""Jobs for the patient master table and patient identity resolution."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.inputs import Inputs
from wardlake.operators import identity, patients, wide
from wardlake.plans import outputs
from wardlake.schemas import DIAGNOSES, EVENT_DATASETS, LABS, MEDICATIONS, VARIANTS
from wardlake.storage.lake import Lake


def unify_patients(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Merge site registrations and write a master table with one row per patient."""
    return outputs.PATIENTS.store(
        Lake(spark, lake_root), Inputs(spark, data_dir).patients
    )


def compute_patient_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the patient master table with each patient's age."""
    return patients.with_age(Inputs(spark, data_dir).patients)


def patient_summary(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write patient age statistics and the distributions by gender and by site."""
    summary_df = patients.patient_summary(Inputs(spark, data_dir).patients)
    return outputs.PATIENT_SUMMARY.store(Lake(spark, lake_root), summary_df)


def patient_wide_table(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the per-patient Cartesian product of labs, variants, diagnoses and medications."""
    wide_df = _join_patient_events(
        Inputs(spark, data_dir), *EVENT_DATASETS, packed=True
    )
    return outputs.WIDE_TABLE.store(Lake(spark, lake_root), wide_df)


def join_patients_with_labs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join patients to lab results, keeping one row for each unmatched patient."""
    return _join_patient_events(Inputs(spark, data_dir), LABS)


def join_patients_with_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join patients to variant calls, keeping one row for each unmatched patient."""
    return _join_patient_events(Inputs(spark, data_dir), VARIANTS)


def join_patients_with_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join patients to diagnoses, keeping one row for each unmatched patient."""
    return _join_patient_events(Inputs(spark, data_dir), DIAGNOSES)


def join_patients_with_medications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join patients to prescriptions, keeping one row for each unmatched patient."""
    return _join_patient_events(Inputs(spark, data_dir), MEDICATIONS)


def compute_wide_join_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the per-patient join fan-out without building the wide table."""
    data = Inputs(spark, data_dir)
    return wide.fanout(data.registrations(), data.event_tables())


def patient_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each patient's records into a single row."""
    data = Inputs(spark, data_dir)
    return wide.patient_profile(
        data.patients,
        data.readings(),
        data.retained(),
        data.events(DIAGNOSES),
        data.events(MEDICATIONS, keep_repeats=True),
        data.limits,
    )


def find_site_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find patient attributes whose values conflict between the two sites."""
    return patients.site_conflicts(Inputs(spark, data_dir).registrations())


def duplicate_patient_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of patient IDs with the same birth date and a fuzzy name match."""
    return identity.find_duplicate_candidates(Inputs(spark, data_dir).patients)


def link_patient_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Transitively link each person's IDs through shared names, birth dates and phone numbers."""
    return identity.link_identities(Inputs(spark, data_dir).registrations("phone"))


def _join_patient_events(
    data: Inputs, *datasets: str, packed: bool = False
) -> DataFrame:
    event_tables = {name: data.events(name, keep_repeats=True) for name in datasets}
    event_counts = wide.event_counts(data.registrations(), event_tables)
    return wide.join_events(
        data.patients, event_tables, event_counts, drop_repeats=True, packed=packed
    )
