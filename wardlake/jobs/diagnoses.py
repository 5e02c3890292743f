"""Jobs that classify and analyze diagnoses."""

from pyspark.sql import DataFrame, SparkSession

from wardlake.jobs.inputs import Inputs
from wardlake.operators import diagnoses
from wardlake.plans import outputs
from wardlake.schemas import CHAPTER_CODES, CHAPTER_PREFIXES, CHAPTER_RANGES, DIAGNOSES
from wardlake.storage.lake import CONSUMPTION, Lake


def diagnosis_frequency(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write the top 15 diagnosis chapters by patient count."""
    data = Inputs(spark, data_dir)
    report_df = diagnoses.diagnosis_frequency(
        data.events(DIAGNOSES, keep_repeats=True), data.chapters
    )
    return outputs.DIAGNOSIS_FREQUENCY.store(Lake(spark, lake_root), report_df)


def patients_per_chapter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct patients per chapter, including rare chapters."""
    data = Inputs(spark, data_dir)
    return diagnoses.patients_per_chapter(
        data.events(DIAGNOSES, keep_repeats=True), data.chapters
    )


def assign_chapter_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each diagnosis to the chapter whose code range contains its code."""
    return _label_diagnoses(Inputs(spark, data_dir), CHAPTER_RANGES)


def chapter_by_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each diagnosis to a chapter using the first matching row of a prefix lookup."""
    return _label_diagnoses(Inputs(spark, data_dir), CHAPTER_PREFIXES)


def chapter_by_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each diagnosis to all matching chapters using an exact code lookup."""
    return _label_diagnoses(Inputs(spark, data_dir), CHAPTER_CODES)


def chapter_comorbidity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure which chapters co-occur in patients more often than expected by chance."""
    data = Inputs(spark, data_dir)
    return diagnoses.compute_chapter_comorbidity(
        data.events(DIAGNOSES, keep_repeats=True), data.chapters
    )


def mine_frequent_diagnosis_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of diagnosis categories across patients."""
    diagnoses_df = Inputs(spark, data_dir).events(DIAGNOSES, keep_repeats=True)
    return diagnoses.mine_frequent_category_sets(diagnoses_df)


def approx_chapter_patients(
    spark: SparkSession, data_dir: str, lake_root: str | None = None
) -> DataFrame:
    """Write cardinality sketches per chapter and year, and use them to estimate patient counts."""
    data = Inputs(spark, data_dir)
    sketches_df = diagnoses.build_chapter_sketches(
        data.events(DIAGNOSES, keep_repeats=True), data.chapters
    )
    stored_df = Lake(spark, lake_root).write(
        CONSUMPTION, "chapter_patient_sketches", sketches_df
    )
    return diagnoses.estimate_chapter_patients(stored_df)


def _label_diagnoses(data: Inputs, lookup_name: str) -> DataFrame:
    labeled_df = diagnoses.with_chapter(data.events(DIAGNOSES), data.raw(lookup_name))
    return labeled_df.select("record_id", "patient_id", "icd10_code", "chapter")
