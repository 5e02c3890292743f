"""Data governance jobs: research extracts and flag lineage."""

import logging

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.inputs import Inputs
from wardlake.operators import research
from wardlake.plans.lineage import store_lineage, trace_flags
from wardlake.schemas import DIAGNOSES, MEDICATIONS
from wardlake.sources.files import filter_top_level_files
from wardlake.storage.lake import Lake

log = logging.getLogger(__name__)

# For trial runs only: anyone who reads this value could recompute the pseudonyms.
TRIAL_SECRET = "release-1"


def publish_research_extract(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    secret: str = TRIAL_SECRET,
    minimum: int = research.MIN_GROUP_SIZE,
) -> DataFrame:
    """Publish pseudonymized events without names, notes or calendar dates.

    Patients in groups smaller than ``minimum`` are suppressed. The extract overwrites
    ``research/extract`` under ``target``; setting ``target`` requires a non-default ``secret``.
    Neither the secret nor the original IDs are stored with the extract.
    """
    if target is not None and secret == TRIAL_SECRET:
        raise ValueError("An extract that is kept needs a secret of its own.")
    data = Inputs(spark, data_dir)
    patients_df = research.with_release_eligibility(data.patients, minimum)
    if suppressed_count := patients_df.filter("NOT released").count():
        log.warning(
            "Withheld %d patient(s) in groups of fewer than %d",
            suppressed_count,
            minimum,
        )
    events_df = research.build_coded_events(
        data.readings(),
        data.events(DIAGNOSES),
        data.events(MEDICATIONS),
        data.retained(),
    )
    extract_df = research.build_research_extract(
        patients_df.filter("released"), events_df, secret
    )
    return Lake(spark, target).write("research", "extract", extract_df)


def trace_flag_lineage(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write lineage for each delivered record and trace every flag back to its source files."""
    data = Inputs(spark, data_dir)
    return trace_flags(
        store_lineage(filter_top_level_files(data.landing), Lake(spark, lake_root)),
        data.limits,
    )
