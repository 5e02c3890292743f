"""Jobs that analyze the high-risk cohort and carriers of pathogenic variants."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.inputs import Inputs
from wardlake.operators import cohorts
from wardlake.plans import outputs
from wardlake.schemas import DIAGNOSES, VARIANTS
from wardlake.storage.lake import Lake


def high_risk_patients(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the cohort of patients with both elevated HbA1c and a reliable pathogenic variant."""
    cohort_df = Inputs(spark, data_dir).cohort.sort("patient_id")
    return outputs.HIGH_RISK.store(Lake(spark, lake_root), cohort_df)


def get_high_risk_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each high-risk patient's qualifying lab readings and genes for clinical review."""
    data = Inputs(spark, data_dir)
    return cohorts.high_risk_evidence(
        data.readings(), data.retained(), data.registrations()
    )


def compute_risk_by_demographics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the high-risk rate for every combination of site, gender and age band."""
    data = Inputs(spark, data_dir)
    return cohorts.summarize_risk_by_demographics(data.patients, data.cohort)


def select_matched_controls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select one matched control from outside the cohort for each high-risk patient."""
    data = Inputs(spark, data_dir)
    return cohorts.match_controls(data.patients, data.cohort)


def compute_time_to_hba1c_control(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how long HbA1c stays elevated in carriers and non-carriers."""
    data = Inputs(spark, data_dir)
    return cohorts.estimate_time_to_control(
        data.readings(keep_repeats=True), data.retained(keep_repeats=True)
    )


def gene_chapter_association(spark: SparkSession, data_dir: str) -> DataFrame:
    """Screen each gene for diagnosis chapters that are overrepresented among its carriers."""
    data = Inputs(spark, data_dir)
    return cohorts.compute_gene_chapter_association(
        data.events(VARIANTS, keep_repeats=True),
        data.retained(keep_repeats=True),
        data.events(DIAGNOSES, keep_repeats=True),
        data.chapters,
    )
