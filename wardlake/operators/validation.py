"""Schema and row-level validation for raw datasets."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.types import StructType

from wardlake import schemas
from wardlake.functions.clinical import age, is_plausible_age
from wardlake.functions.parsing import to_datetime, to_number
from wardlake.functions.text import is_absent, stripped
from wardlake.operators.anomalies import ends_before_start

ACCEPTED = "accepted"


class SchemaMismatchError(ValueError):
    """Raised when a dataset's columns or types do not match the declared schema."""


class RowRules(NamedTuple):
    """Row validation rules for a dataset: ID column, required date column and value predicate."""

    id_column: str
    date_column: str | None
    has_valid_values: Callable[[], Column]


ROW_RULES = {
    schemas.ALPHA_PATIENTS: RowRules(
        "patient_id", "date_of_birth", lambda: is_plausible_age(age("date_of_birth"))
    ),
    schemas.BETA_PATIENTS: RowRules(
        "patientid", "birthdate", lambda: is_plausible_age(age("birthdate"))
    ),
    schemas.LABS: RowRules(
        "patient_ref", "collection_date", lambda: to_number("test_value").isNotNull()
    ),
    schemas.VARIANTS: RowRules(
        "patient_ref",
        None,
        lambda: col("allele_frequency").between(0, 1) & (col("read_depth") >= 1),
    ),
    schemas.DIAGNOSES: RowRules(
        "patient_id",
        "diagnosis_date",
        lambda: stripped("icd10_code").rlike("^[A-Za-z][0-9][A-Za-z0-9]"),
    ),
    schemas.MEDICATIONS: RowRules(
        "patient_id", "start_date", lambda: ~ends_before_start().eqNullSafe(True)
    ),
}


def check_schema(dataset: str, df: DataFrame, expected_schema: StructType) -> None:
    """Raise :class:`SchemaMismatchError` listing all mismatches, if any. Ignores column order."""
    expected = {field.name: field.dataType.simpleString() for field in expected_schema}
    actual = dict(df.dtypes)
    mismatches = [
        f"{name} is {actual.get(name, 'absent')} but should be {expected.get(name, 'absent')}"
        for name in {**expected, **actual}
        if actual.get(name) != expected.get(name)
    ]
    if mismatches:
        raise SchemaMismatchError(f"{dataset}: {'; '.join(mismatches)}")


def with_validation_outcome(dataset: str, df: DataFrame) -> DataFrame:
    """Validate the schema and add ``outcome``: each row's first failed check, or ``accepted``."""
    check_schema(dataset, df, schemas.DATASET_SCHEMAS[dataset])
    rules = ROW_RULES[dataset]
    outcome = when(is_absent(rules.id_column), "missing_id")
    if rules.date_column:
        outcome = outcome.when(to_datetime(rules.date_column).isNull(), "bad_date")
    outcome = outcome.when(rules.has_valid_values(), ACCEPTED).otherwise("bad_value")
    return df.withColumn("outcome", outcome)
