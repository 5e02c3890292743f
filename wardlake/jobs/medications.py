"""Jobs that analyse prescriptions."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.inputs import Inputs
from wardlake.operators import medications
from wardlake.schemas import MEDICATIONS


def build_medication_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge refills into continuous treatment episodes per patient and medication."""
    medications_df = Inputs(spark, data_dir).events(MEDICATIONS, keep_repeats=True)
    return medications.medication_episodes(medications_df)


def labs_during_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the lab readings collected during treatment with each medication."""
    data = Inputs(spark, data_dir)
    return medications.summarize_labs_during_medication(
        data.readings(), data.events(MEDICATIONS, keep_repeats=True), data.limits
    )


def compare_hba1c_around_medication(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a patient's HbA1c just before and just after they start a medication."""
    data = Inputs(spark, data_dir)
    return medications.find_readings_around_start(
        data.readings(keep_repeats=True), data.events(MEDICATIONS, keep_repeats=True)
    )
