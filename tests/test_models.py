"""Model tests: holdout accuracy, no data leakage, and robustness to edge-case input."""

from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql.functions import col, explode, lit

from tests.support import open_database, count_shuffled_rows
from wardlake.jobs.inputs import Inputs
from wardlake.jobs.sql import render_query
from wardlake.models import matching
from wardlake.models.forecasting import forecast_next_hba1c
from wardlake.models.unusual import rank_outliers
from wardlake.operators.identity import normalize_patient_details
from wardlake.operators.labs import readings


def run_reference_query(data_dir, job):
    return open_database(data_dir).sql(render_query(job)).to_arrow_table().to_pandas()


def compute_holdout_auc(predictions):
    holdout = predictions[predictions.split == "test"]
    positives = (holdout.label == 1).sum()
    negatives = (holdout.label == 0).sum()
    assert min(positives, negatives) >= 100
    rank_sum = holdout.probability.rank()[holdout.label == 1].sum()
    return (rank_sum - positives * (positives + 1) / 2) / (positives * negatives)


def test_holdout_target_does_not_leak_into_forecast(spark):
    def run_forecast(target):
        rows = [
            (f"P{n}2", f"{5 + n / 9 + month / 7}", month)
            for n in range(30)
            for month in (1, 2, 3)
        ]
        rows += [("P0", "6", 1), ("P0", "junk", 2), ("P0", target, 3), ("P0", "1", 3)]
        labs_df = spark.createDataFrame(
            [
                (patient, "hba1c", value, f"2024-0{month}-01")
                for patient, value, month in rows
            ],
            ["patient_id", "test_name", "test_value", "collection_date"],
        )
        return forecast_next_hba1c(readings(labs_df)).where("split = 'test'").first()

    low = run_forecast("5")
    high = run_forecast("9999")
    assert (low.actual, high.actual) == (5, 9999)
    assert low.forecast == pytest.approx(high.forecast)


def test_multivariate_outlier_outranks_extreme_values(spark):
    rng = Random(1)
    levels = [rng.gauss(0, 1) for _ in range(500)]
    rows = [
        (f"P{n}", level, level + rng.gauss(0, 0.2), 1.0)
        for n, level in enumerate(levels)
    ]
    rows += [
        ("at odds", 1.5, -1.5, 1.0),
        ("extreme", 4.5, 4.5, 1.0),
        ("blank", None, None, None),
    ]
    features_df = spark.createDataFrame(rows, ["patient_id", "a", "b", "constant"])
    ranked = rank_outliers(features_df).sort("rank").collect()
    assert [row.patient_id for row in (*ranked[:2], ranked[-1])] == [
        "at odds",
        "extreme",
        "blank",
    ]
    assert [row.rank for row in ranked] == list(range(1, len(rows) + 1))
    assert ranked[0].main_factor in ("a", "b")


def test_matching_equals_brute_force_pairwise_comparison(strained, awkward_dir):
    registrations_df = Inputs(strained, awkward_dir).registrations("phone", "city")
    details_df = normalize_patient_details(registrations_df)
    profiles_df = details_df.select(
        "site", "patient_id", *matching.MATCH_FIELDS
    ).distinct()
    alpha, beta = (
        profiles_df.where(col("site") == site).collect() for site in ("alpha", "beta")
    )

    def get_agreement_pattern(a, b):
        compared = [
            (2**bit, f) for bit, f in enumerate(matching.MATCH_FIELDS) if a[f] and b[f]
        ]
        return sum(bit for bit, _ in compared), sum(
            bit for bit, f in compared if a[f] == b[f]
        )

    pairs = [
        (get_agreement_pattern(a, b), (a.patient_id, b.patient_id))
        for a in alpha
        for b in beta
    ]
    counts = np.zeros((32, 32))
    for masks, _ in pairs:
        counts[masks] += 1
    np.testing.assert_equal(
        matching.count_agreement_patterns(matching.find_agreement_groups(profiles_df)),
        counts,
    )

    probabilities = matching.fit_match_model(counts).probabilities()
    expected = sorted((probabilities[masks], ids) for masks, ids in pairs if masks[1])
    matches = matching.match_registrations(
        registrations_df, min_probability=0
    ).toPandas()
    joined = matches[matches.site == "alpha"].merge(
        matches[matches.site == "beta"], on="group_id"
    )
    max_scores = joined.groupby(
        ["patient_id_x", "patient_id_y"]
    ).match_probability_x.max()
    assert max_scores.to_dict() == pytest.approx(
        {ids: probability for probability, ids in expected}
    )


def test_all_ids_of_one_person_are_scored_without_pairwise_expansion(spark):
    def make_registration(site, number, person, phone):
        birth_date = f"{1900 + person}-01-01"
        return (
            site,
            f"{site}{number:03d}",
            f"a{person}",
            f"b{person}",
            birth_date,
            phone,
            f"c{person}",
        )

    sites = ("alpha", "beta")
    rows = [
        make_registration(site, n, n, str(n + 1))
        for site in sites
        for n in range(10, 110)
    ]
    rows += [make_registration(site, n, 0, "1") for site in sites for n in range(6)]
    rows += [make_registration("beta", 6, 0, None)]
    columns = "site patient_id first_name last_name birth_date phone city".split()
    matches_df = matching.match_registrations(spark.createDataFrame(rows, columns))
    person_rows = matches_df.where("person_id = 'alpha000'").collect()
    assert len({row.patient_id for row in person_rows}) == 13
    assert Counter(row.same_phone for row in person_rows) == {True: 12, None: 7}
    assert min(row.match_probability for row in person_rows) > 0.99


def test_matching_shuffle_scales_with_fields_not_field_subsets(spark):
    detail_cols = (
        col("id").cast("string").alias(name)
        for name in ("patient_id", *matching.MATCH_FIELDS)
    )
    site_col = explode(lit(["alpha", "beta"])).alias("site")
    groups_df = matching.find_agreement_groups(
        spark.range(500).select(site_col, *detail_cols)
    )
    assert count_shuffled_rows(groups_df) <= 1000 * (len(matching.MATCH_FIELDS) + 2)
    assert groups_df.count() == 500 * 31 + 1


def test_match_model_recovers_known_parameters():
    agrees = np.array([[mask >> bit & 1 for bit in range(5)] for mask in range(32)])
    m = np.array([0.95, 0.8, 0.9, 0.6, 0.7])
    u = np.array([1e-2, 1e-3, 1e-4, 1e-6, 5e-2])
    counts = sum(
        n * np.where(agrees, p, 1 - p).prod(axis=1) for n, p in [(1e5, m), (1e11, u)]
    )
    model = matching.fit_match_model(np.vstack([np.zeros((31, 32)), counts]))
    assert (*model.m, *model.u, model.prior) == pytest.approx((*m, *u, 1e-6), rel=0.01)
