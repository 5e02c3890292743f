"""Tests for approximate and iterative jobs, using exact brute-force results as a reference."""

from collections import Counter, defaultdict
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, sqrt, when

from tests.support import collect_multiset, open_database
from wardlake.jobs import diagnoses, genomics, labs
from wardlake.jobs.inputs import Inputs
from wardlake.jobs.sql import render_query
from wardlake.operators.diagnoses import (
    build_chapter_sketches,
    estimate_chapter_patients,
)
from wardlake.operators.genomics import find_recurrent_alleles
from wardlake.operators.lab_distributions import (
    approximate_quantiles,
    estimate_normal_ranges,
)


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def stated_rows(data_dir, job_name):
    return (
        open_database(data_dir).sql(render_query(job_name)).to_arrow_table().to_pylist()
    )


def load_values_by_test(data_dir):
    values_by_test = defaultdict(list)
    for row in stated_rows(data_dir, "flag_lab_readings"):
        if row["test_value"] is not None:
            values_by_test[row["test_name"]].append(row["test_value"])
    return {test: np.array(test_values) for test, test_values in values_by_test.items()}


def assert_matches_iterative_trimming(ranges, values_by_test):
    actual = {row[0]: row[1:] for row in ranges.collect()}
    assert set(actual) == {
        test for test in values_by_test if len(values_by_test[test]) > 1
    }
    for test, row in actual.items():
        inliers, iterations = values_by_test[test], 0
        while (
            is_outlier := np.abs(inliers - inliers.mean()) > 3 * inliers.std(ddof=1)
        ).any():
            inliers = inliers[~is_outlier]
            iterations = iterations + 1
        summary = (
            inliers.mean(),
            inliers.std(ddof=1),
            *np.quantile(inliers, [0.025, 0.975]),
        )
        assert row == pytest.approx(
            (len(values_by_test[test]), len(inliers), iterations, *summary)
        )


def assert_ranks_are_close(estimates, values_by_test):
    rows = sorted(estimates.collect())
    assert [row[:2] for row in rows] == list(
        product(sorted(values_by_test), (1, 25, 50, 75, 99))
    )
    for test, percentile, count, estimate in rows:
        assert count == len(values_by_test[test]) and estimate in values_by_test[test]
        assert (values_by_test[test] < estimate).sum() <= (
            percentile / 100 + 0.001
        ) * count + 1
        assert (values_by_test[test] <= estimate).sum() >= (
            percentile / 100 - 0.001
        ) * count - 1


def assert_frequent_alleles_are_found(estimates, counts):
    total = counts.total()
    actual = {row[:4]: row for row in estimates.collect()}
    assert {allele for allele in counts if counts[allele] >= 0.005 * total} <= set(
        actual
    )
    for allele, row in actual.items():
        assert counts[allele] >= 0.004 * total and row.total_calls == total
        assert abs(row.call_estimate - counts[allele]) <= 0.001 * total


def test_normal_ranges(spark, data_dir):
    ranges = labs.estimate_reference_ranges(spark, data_dir)
    assert_matches_iterative_trimming(ranges, load_values_by_test(data_dir))


def test_normal_ranges_above_broadcast_threshold(strained, awkward_dir):
    ranges = estimate_normal_ranges(Inputs(strained, awkward_dir).readings())
    assert_matches_iterative_trimming(ranges, load_values_by_test(awkward_dir))


def test_lab_quantiles(spark, data_dir):
    assert_ranks_are_close(
        labs.approx_lab_quantiles(spark, data_dir), load_values_by_test(data_dir)
    )


def test_lab_quantiles_with_high_cardinality(spark):
    readings = spark.range(300_000).select(
        lit("a").alias("test_name"),
        sqrt(col("id") * 7919 % 300_000).alias("test_value"),
    )
    assert_ranks_are_close(
        approximate_quantiles(readings), {"a": np.sqrt(np.arange(300_000))}
    )


def test_recurrent_variants(spark, data_dir):
    calls = [
        row
        for row in stated_rows(data_dir, "filter_genomics")
        if row["locus"] is not None
    ]
    counts = Counter(
        (c["gene"], c["locus"], c["ref_allele"], c["alt_allele"]) for c in calls
    )
    assert_frequent_alleles_are_found(
        genomics.approx_recurrent_variants(spark, data_dir), counts
    )


def test_recurrent_variants_with_more_alleles_than_counters(spark):
    bucket = col("id") % 2000
    locus = (
        when(bucket < 10, -1)
        .when(bucket < 17, -2)
        .when(bucket < 600, -3)
        .otherwise(col("id"))
    )
    calls = spark.range(200_000).select(lit("G"), locus, lit("A"), lit("T"))
    calls = calls.toDF("gene", "locus", "ref_allele", "alt_allele")
    assert_frequent_alleles_are_found(
        find_recurrent_alleles(calls), collect_multiset(calls)
    )


def test_overall_patient_estimates_approximate_exact_counts(spark, data_dir):
    exact_counts = dict(
        row.values() for row in stated_rows(data_dir, "patients_per_chapter")
    )
    estimates = diagnoses.approx_chapter_patients(spark, data_dir).filter(
        "period = 'all'"
    )
    assert dict(estimates.drop("period").collect()) == pytest.approx(
        exact_counts, rel=0.05, abs=2
    )


def test_overall_estimate_deduplicates_patients_across_years(spark):
    diagnosis_date = when(col("id") < 90_000, "2023-05-01").when(
        col("id") < 150_000, "12/31/2024"
    )
    df = spark.range(150_010).select(
        (col("id") % 100_000).cast("string").alias("patient_id"),
        lit("?").alias("icd10_code"),
        diagnosis_date.alias("diagnosis_date"),
    )
    estimates = estimate_chapter_patients(build_chapter_sketches(df, None)).drop(
        "chapter"
    )
    exact_counts = {"2023": 90_000, "2024": 60_000, "undated": 10, "all": 100_000}
    assert dict(estimates.collect()) == pytest.approx(exact_counts, rel=0.05)
