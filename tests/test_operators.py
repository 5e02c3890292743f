"""Unit tests for the operators' rules, using hand-built rows."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, lit

from tests.support import collect_multiset, values
from wardlake import schemas
from wardlake.operators import cleaning, cohorts, diagnoses, genomics, labs
from wardlake.operators.patients import unify_patients
from wardlake.operators.validation import SchemaMismatchError, with_validation_outcome
from wardlake.schemas import DIAGNOSES, LABS, MEDICATIONS, VARIANTS

LAB_SCHEMA = (
    "patient_id string, test_name string, test_value string, collection_date string"
)
VARIANT_CALL_SCHEMA = "patient_id string, read_depth long, allele_frequency double, clinical_significance string"


@pytest.fixture(scope="module")
def limits(spark):
    columns = ["test_name", *schemas.LAB_LIMIT_FIELDS.names]
    return spark.createDataFrame([("hba1c", "%", 4.0, 5.6, 3.0, 14.0)], columns)


def readings(spark, rows):
    return labs.readings(spark.createDataFrame(rows, LAB_SCHEMA))


def test_clean_accepts_any_schema_and_is_idempotent(spark):
    schema = (
        "` Date Of Birth ` string, Nest struct<`In Ner`: struct<x: string>, y: int>, `a.b` float,"
        " patientID string, tags map<string, int>, list array<string>"
    )
    rows = [
        (None, None, float("nan"), " P", {"a": 1, "b": 2}, [None]),
        ("unknown", ((None,), None), None, " P", {"b": 2, "a": 1}, [None]),
    ]
    cleaned_df = cleaning.clean(spark.createDataFrame(rows, schema))
    assert [row.asDict() for row in cleaned_df.collect()] == [
        {
            "date_of_birth": "unknown",
            "a.b": None,
            "patientid": " P",
            "tags": {"a": 1, "b": 2},
            "list": [None],
            "nest_in_ner_x": "unknown",
            "nest_y": None,
        }
    ]
    assert (
        cleaned_df.dtypes[1] == ("a.b", "float") and cleaned_df.columns[-1] == "nest_y"
    )
    assert cleaning.clean(cleaned_df).collect() == cleaned_df.collect()


@pytest.mark.parametrize("schema", ["`A b` int, a_b int", "a struct<b: int>, a_b int"])
def test_clean_rejects_column_name_collisions(spark, schema):
    with pytest.raises(cleaning.DuplicateColumnError, match="a_b"):
        cleaning.clean(spark.createDataFrame([], schema))


def test_nulls_are_counted_before_deduplication(spark):
    df = spark.createDataFrame(
        [("a", None), ("a", None), ("a", "unknown")], "x string, y string"
    )
    metrics_df = cleaning.compute_quality_metrics(
        {"sample": cleaning.clean_with_counters(df)}
    )
    assert collect_multiset(metrics_df) == Counter([("sample", 3, 1, 2, 2, 0)])


def test_prepare_events_coalesces_patient_id_columns(spark):
    df = spark.createDataFrame(
        [("a", None), (None, "b")], ["patient_id", "patient_ref"]
    )
    assert collect_multiset(cleaning.prepare_events(df)) == Counter([("a",), ("b",)])


def test_unify_patients_accepts_any_site_and_ignores_other_datasets(spark):
    datasets = {
        "site_beta_patients": spark.createDataFrame(
            [("1", "male")], ["patientID", "gender"]
        ),
        "site_alpha_patients": spark.createDataFrame(
            [(1, None), (None, "F"), (None, "M")], "patient_id int, Sex string"
        ),
        "new_patients": spark.createDataFrame(
            [("2", "own")], "patient_id string, site string"
        ),
        "visits": spark.createDataFrame([("3",)], "patient_id string"),
    }
    assert collect_multiset(
        unify_patients(datasets), "patient_id", "gender", "site"
    ) == Counter(
        [
            ("1", "unknown", "alpha"),
            ("unknown", "F", "alpha"),
            ("2", "unknown", "unknown"),
        ]
    )


def test_variant_filter_uses_exclusive_thresholds_and_exact_labels(spark):
    calls = [
        ("depth at bound", 10, 0.5, "Pathogenic"),
        ("frequency at bound", 11, 0.2, "Pathogenic"),
        ("not a number", 11, float("nan"), "Pathogenic"),
        ("underscore", 11, 0.5, "likely_pathogenic"),
        ("just inside", 11, 0.21, " likely PATHOGENIC "),
        ("above one", 11, 1.5, "pathogenic"),
    ]
    typed_df = spark.createDataFrame(calls, VARIANT_CALL_SCHEMA)
    string_df = typed_df.select(
        *(col(name).cast("string") for name in typed_df.columns)
    )
    for variants_df in (typed_df, string_df):
        filtered_df = genomics.filter_genomics(cleaning.clean(variants_df))
        assert collect_multiset(
            filtered_df, "patient_id", "clinical_significance"
        ) == Counter(
            [("just inside", "Likely Pathogenic"), ("above one", "Pathogenic")]
        )


def test_statistics_interpolate_median_and_count_outliers_only_for_tests_with_limits(
    spark, limits
):
    rows = [
        ("P", "HbA1c ", value, None) for value in ("1", "2", "4.0", "10", "pending")
    ]
    stats_df = labs.compute_value_statistics(
        readings(spark, rows + [("P", "new", "99", None)]), limits
    )
    assert sorted(stats_df.collect()) == [
        ("hba1c", 4.25, 3.0, pytest.approx(4.0311289), 3),
        ("new", 99.0, 99.0, None, 0),
    ]


def test_trends_sort_undated_readings_last_and_treat_missing_values_as_stable(spark):
    rows = [
        ("undated", "hba1c", "6", "2024-01-01"),
        ("undated", "hba1c", "8", "2024-02-01"),
        ("undated", "hba1c", "5", "unknown"),
        ("pending", "hba1c", "pending", "2024-01-01"),
        ("pending", "hba1c", "8", "2024-02-01"),
        ("single", "hba1c", "8", "2024-02-01"),
    ]
    assert collect_multiset(
        labs.patient_trends(readings(spark, rows)).drop("test_name")
    ) == Counter([("undated", 6.0, 5.0, "improving"), ("pending", None, 8.0, "stable")])


def test_high_risk_requires_elevated_reading_and_variant(spark):
    results = [
        ("at bound", "7.0"),
        ("once", "7.1"),
        ("once", "5"),
        ("text", "NaN"),
        ("other", "9"),
    ]
    readings_df = readings(
        spark, [(patient, "hba1c", value, None) for patient, value in results]
    )
    carriers_df = spark.createDataFrame(
        [("at bound",), ("once",), ("text",)], ["patient_id"]
    )
    assert values(
        cohorts.high_risk_patients(readings_df, carriers_df), "patient_id"
    ) == ["once"]


@pytest.mark.parametrize(
    ("columns", "lookup", "expected"),
    [
        (
            "line_no code_prefix chapter",
            [(1, "E", "first"), (2, "E11", "long")],
            "first unknown",
        ),
        ("code_prefix", [("E",)], "unknown"),
        ("icd10_code chapter", [("E11.9", "listed")], "listed"),
        ("icd10_code", [("E11.9",)], "unknown"),
        ("code_range chapter_name", [("E00-E11", "enclosing")], "enclosing unknown"),
        ("something else", [("E", "unused")], "unknown"),
    ],
)
def test_lookup_schema_determines_chapter_mapping(spark, columns, lookup, expected):
    df = spark.createDataFrame(
        [("P", "E11.9"), ("Q", "U07.1")], ["patient_id", "icd10_code"]
    )
    report_df = diagnoses.diagnosis_frequency(
        df, spark.createDataFrame(lookup, columns.split())
    )
    assert values(report_df, "chapter") == expected.split()


def test_validation_reports_every_schema_mismatch(spark):
    df = spark.createDataFrame([], schemas.DATASET_SCHEMAS[DIAGNOSES])
    drifted_df = df.withColumn("record_id", lit("1")).withColumnRenamed(
        "note", "remark"
    )
    with pytest.raises(
        SchemaMismatchError, match="record_id is string.*note is absent.*remark is"
    ):
        with_validation_outcome(DIAGNOSES, drifted_df)
