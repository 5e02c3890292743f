"""Build a pseudonymised research extract of patients and their events."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, datediff, isnull, lit, sha2

from wardlake.functions.clinical import age_band
from wardlake.functions.parsing import parse_date
from wardlake.functions.text import UNKNOWN, folded, or_unknown
from wardlake.operators.patients import with_age
from wardlake.scaling.frames import union_by_name
from wardlake.scaling.joins import join_hot_keys
from wardlake.scaling.scratch import checkpoint, stage

MIN_GROUP_SIZE = 5

_QUASI_IDENTIFIERS = ["site", "gender", "age_band"]


def with_release_eligibility(
    patients_df: DataFrame, min_group_size: int = MIN_GROUP_SIZE
) -> DataFrame:
    """Return each identified patient's quasi-identifiers and whether they satisfy k-anonymity."""
    demographics_df = checkpoint(
        with_age(patients_df.filter(col("patient_id") != UNKNOWN))
        .withColumn("age_band", or_unknown(age_band("age")))
        .select("patient_id", *_QUASI_IDENTIFIERS)
    )
    groups_df = demographics_df.groupBy(*_QUASI_IDENTIFIERS).agg(
        (count("*") >= min_group_size).alias("released")
    )
    return join_hot_keys(demographics_df, groups_df, _QUASI_IDENTIFIERS)


def build_coded_events(
    readings_df: DataFrame,
    diagnoses_df: DataFrame,
    medications_df: DataFrame,
    variants_df: DataFrame,
) -> DataFrame:
    """Union cleaned patient events, keeping the type, code, date and, for labs, numeric value."""

    def select_events(
        df: DataFrame, event_type: str, code_column: str, **extra_columns: Column
    ) -> DataFrame:
        columns = {
            "event_type": lit(event_type),
            "code": folded(code_column),
        } | extra_columns
        return df.select(
            "patient_id", *(value.alias(name) for name, value in columns.items())
        )

    collection_date = col("collected_at").cast("date")
    return union_by_name(
        [
            select_events(
                readings_df,
                "lab",
                "test_name",
                day=collection_date,
                test_value=col("test_value"),
            ),
            select_events(
                diagnoses_df,
                "diagnosis",
                "icd10_code",
                day=parse_date("diagnosis_date"),
            ),
            select_events(
                medications_df,
                "medication",
                "medication_name",
                day=parse_date("start_date"),
            ),
            select_events(variants_df, "variant", "gene"),
        ]
    )


def build_research_extract(
    released_df: DataFrame, events_df: DataFrame, secret: str
) -> DataFrame:
    """Return released patients' events, replacing each patient ID with a keyed hash.

    Dates become day offsets from the patient's first event. A patient without events keeps one row.
    """
    events_df = stage(events_df)
    start_dates_df = events_df.groupBy("patient_id").agg(
        F.min("day").alias("start"), count("*").alias("events")
    )
    subjects_df = checkpoint(released_df.join(start_dates_df, "patient_id", "left"))
    without_events_df = subjects_df.filter(isnull("events"))
    extract_df = union_by_name(
        [join_hot_keys(events_df, subjects_df, ["patient_id"]), without_events_df]
    )
    return extract_df.select(
        sha2(concat(lit(f"{secret}:"), "patient_id"), 256).alias("subject_id"),
        *_QUASI_IDENTIFIERS,
        "event_type",
        "code",
        "test_value",
        datediff("day", "start").alias("study_day"),
    )
