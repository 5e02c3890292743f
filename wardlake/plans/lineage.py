"""Track record-level lineage and trace flags back to their source files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit

from wardlake.operators import anomalies, labs
from wardlake.operators.cleaning import prepare_events
from wardlake.operators.cohorts import high_risk_patients
from wardlake.operators.genomics import filter_genomics
from wardlake.scaling.frames import run_concurrently, union_by_name
from wardlake.scaling.joins import join_hot_keys
from wardlake.scaling.scratch import checkpoint
from wardlake.schemas import (
    DATASET_SCHEMAS,
    LABS,
    MEDICATIONS,
    STRING,
    VARIANTS,
    make_struct_type,
)
from wardlake.sources.deliveries import (
    decode_files,
    inspect_files,
    rejections,
    log_rejected_files,
)
from wardlake.sources.files import extract_dataset_name, filter_by_paths
from wardlake.storage.lake import QUARANTINE, REFINED, Lake

TRACED_DATASETS = (LABS, VARIANTS, MEDICATIONS)

_FLAG_KEYS = ["flag", "patient_id", "dataset"]
_PROVENANCE_COLUMNS = ["record_id", "file_path", "record_no", "sha256_checksum"]


def store_lineage(files_df: DataFrame, lake: Lake) -> dict[str, DataFrame]:
    """Write the traced datasets with each record's source file, file checksum and record number.

    Corrupt files are listed in the quarantine zone.
    """
    traced_files_df = files_df.filter(extract_dataset_name().isin(*TRACED_DATASETS))
    inspected_df = checkpoint(inspect_files(traced_files_df))
    log_rejected_files(
        lake.write(QUARANTINE, "files/lineage", rejections(inspected_df))
    )
    checksums_df = inspected_df.filter(isnull("error")).select(
        "file_path", "sha256_checksum"
    )
    readable_df = filter_by_paths(traced_files_df, checksums_df)

    def write_dataset(dataset: str) -> DataFrame:
        declared_types = {
            field.name: field.dataType for field in DATASET_SCHEMAS[dataset]
        }
        schema = make_struct_type(
            **declared_types | {"patient_id": STRING, "patient_ref": STRING}
        )
        decoded_df = decode_files(
            readable_df.filter(extract_dataset_name() == dataset), schema, checked=True
        )
        records_df = decoded_df.select("file_path", "record_no", "record.*")
        lineage_df = join_hot_keys(records_df, checksums_df, ["file_path"])
        return lake.write(REFINED, f"lineage/{dataset}", lineage_df)

    return run_concurrently(lake.spark, write_dataset, TRACED_DATASETS)


def trace_flags(lineage: Mapping[str, DataFrame], limits_df: DataFrame) -> DataFrame:
    """Return one row per flag and supporting record.

    ``sole_source`` is true when no other file supports the patient's flag in that dataset, so
    withdrawing the file would clear the flag.
    """
    labs_df, variants_df, medications_df = (
        prepare_events(lineage[dataset]).withColumn("dataset", lit(dataset))
        for dataset in TRACED_DATASETS
    )
    readings_df = labs.readings(labs_df)
    filtered_variants_df = filter_genomics(variants_df)
    high_hba1c_df = labs.select_test(readings_df, labs.HBA1C, labs.HBA1C_THRESHOLD)
    evidence_df = union_by_name(
        df.select(*_FLAG_KEYS[1:], *_PROVENANCE_COLUMNS)
        for df in (high_hba1c_df, filtered_variants_df)
    )
    cohort_df = high_risk_patients(readings_df, filtered_variants_df).select(
        "patient_id"
    )
    cohort_evidence_df = join_hot_keys(evidence_df, cohort_df, ["patient_id"])
    finding_dfs = (
        cohort_evidence_df.withColumn("anomaly_type", lit("high_risk")),
        anomalies.critical_lab_values(readings_df, limits_df),
        anomalies.invalid_medication_dates(medications_df),
        anomalies.inconsistent_variants(filtered_variants_df),
    )
    columns = [col("anomaly_type").alias("flag"), *_FLAG_KEYS[1:], *_PROVENANCE_COLUMNS]
    flagged_df = checkpoint(union_by_name(df.select(*columns) for df in finding_dfs))
    is_sole_source = (F.min("file_path") == F.max("file_path")).alias("sole_source")
    return join_hot_keys(
        flagged_df, flagged_df.groupBy(*_FLAG_KEYS).agg(is_sole_source), _FLAG_KEYS
    )
