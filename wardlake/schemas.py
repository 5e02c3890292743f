"""Names and declared schemas of the datasets and lookups."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

ALPHA_PATIENTS = "site_alpha_patients"
BETA_PATIENTS = "site_beta_patients"
LABS = "site_gamma_lab_results"
VARIANTS = "genomics_variants"
DIAGNOSES = "diagnoses_icd10"
MEDICATIONS = "medications_log"

PATIENT_DATASETS = (ALPHA_PATIENTS, BETA_PATIENTS)
EVENT_DATASETS = (LABS, VARIANTS, DIAGNOSES, MEDICATIONS)
CLINICAL_DATASETS = PATIENT_DATASETS + EVENT_DATASETS

# String-typed date columns in each dataset.
DATE_COLUMNS = {
    ALPHA_PATIENTS: ("date_of_birth",),
    BETA_PATIENTS: ("birthdate",),
    LABS: ("collection_date",),
    DIAGNOSES: ("diagnosis_date",),
    MEDICATIONS: ("start_date", "end_date"),
}

LANDING_FILES = "landing_files"
LAB_LIMITS = "lab_test_ranges"
CHAPTER_RANGES = "icd10_chapters"
CHAPTER_PREFIXES = "icd10_prefixes"
CHAPTER_CODES = "icd10_code_chapters"
GENES = "gene_reference"

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
TIMESTAMP_NTZ = TimestampNTZType()


def make_struct_type(**fields: DataType) -> StructType:
    """Build a StructType of nullable fields in the given order."""
    return StructType([StructField(name, dtype) for name, dtype in fields.items()])


DATASET_SCHEMAS = {
    ALPHA_PATIENTS: make_struct_type(
        patient_id=STRING,
        first_name=STRING,
        last_name=STRING,
        sex=STRING,
        date_of_birth=STRING,
        phone=STRING,
        city=STRING,
        received_at=TIMESTAMP_NTZ,
    ),
    BETA_PATIENTS: make_struct_type(
        patientid=STRING,
        name=make_struct_type(given=STRING, family=STRING),
        gender=STRING,
        birthdate=STRING,
        contact=make_struct_type(
            phone=STRING, address=make_struct_type(city=STRING, postcode=STRING)
        ),
        received_at=TIMESTAMP_NTZ,
    ),
    LABS: make_struct_type(
        record_id=LONG,
        patient_ref=STRING,
        test_name=STRING,
        test_value=STRING,
        unit=STRING,
        collection_date=STRING,
        reference_range_low=STRING,
        reference_range_high=STRING,
        site=STRING,
        note=STRING,
        received_at=TIMESTAMP_NTZ,
    ),
    VARIANTS: make_struct_type(
        record_id=LONG,
        patient_ref=STRING,
        gene=STRING,
        locus=LONG,
        ref_allele=STRING,
        alt_allele=STRING,
        consequence=STRING,
        allele_frequency=DOUBLE,
        read_depth=LONG,
        clinical_significance=STRING,
        received_at=TIMESTAMP_NTZ,
    ),
    DIAGNOSES: make_struct_type(
        record_id=LONG,
        patient_id=STRING,
        icd10_code=STRING,
        diagnosis_date=STRING,
        note=STRING,
        received_at=TIMESTAMP_NTZ,
    ),
    MEDICATIONS: make_struct_type(
        record_id=LONG,
        patient_id=STRING,
        medication_name=STRING,
        dose=STRING,
        start_date=STRING,
        end_date=STRING,
        received_at=TIMESTAMP_NTZ,
    ),
}

LANDING_FILE_SCHEMA = make_struct_type(
    file_path=STRING, modified_at=TIMESTAMP_NTZ, file_bytes=BinaryType()
)

LAB_LIMIT_FIELDS = make_struct_type(
    unit=STRING,
    normal_low=DOUBLE,
    normal_high=DOUBLE,
    critical_low=DOUBLE,
    critical_high=DOUBLE,
)
