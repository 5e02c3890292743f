"""Properties of the physical plans that matter at scale."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support import get_executed_plan
from wardlake.jobs import (
    cohorts,
    diagnoses,
    genomics,
    labs,
    medications,
    patients,
    quality,
)
from wardlake.jobs.inputs import Inputs


def count_shuffles(plan):
    return len(re.findall(r"- Exchange ", plan))


@pytest.mark.parametrize(
    "job",
    [
        cohorts.gene_chapter_association,
        diagnoses.chapter_comorbidity,
        medications.labs_during_medication,
        patients.duplicate_patient_candidates,
        quality.lookup_gaps,
    ],
)
def test_no_cross_join_and_no_python(uncoalesced, awkward_dir, job):
    plan = get_executed_plan(job(uncoalesced, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)


@pytest.mark.parametrize(
    "job",
    [labs.flag_lab_readings, diagnoses.chapter_by_code, diagnoses.chapter_by_prefix],
)
def test_lookups_add_no_shuffle_to_the_removal_of_repeats(
    uncoalesced, awkward_dir, job
):
    plan = get_executed_plan(job(uncoalesced, awkward_dir))
    assert "BroadcastHashJoin" in plan and count_shuffles(plan) == 1


def test_the_cohort_takes_one_shuffle_and_reads_only_what_it_needs(spark, awkward_dir):
    plan = get_executed_plan(Inputs(spark, awkward_dir).cohort)
    assert count_shuffles(plan) == 1
    assert "GreaterThan(read_depth,10)" in plan
    assert "note" not in plan and "ref_allele" not in plan


def test_critical_readings_are_picked_before_the_shuffle(spark, awkward_dir):
    plan = get_executed_plan(quality.critical_lab_values(spark, awkward_dir))
    assert plan.index("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


def test_one_test_is_read_from_its_own_partitions(spark, awkward_dir, tmp_path):
    rows = labs.read_lab_partition(spark, awkward_dir, str(tmp_path))
    for path in tmp_path.glob("refined/lab_results/*/*.parquet"):
        if "hba1c" not in path.parent.name.lower():
            path.write_bytes(b"reading this file would fail")
    assert {row.test_name for row in rows.collect()} == {"hba1c", " HbA1c "}


def test_reports_are_stored_in_their_order(uncoalesced, sample_dir, tmp_path):
    def stored(job, column):
        job(uncoalesced, sample_dir, str(tmp_path))
        files = sorted(tmp_path.glob(f"consumption/{job.__name__}/*.parquet"))
        return [
            value for file in files for value in pq.read_table(file)[column].to_pylist()
        ]

    ids = stored(cohorts.high_risk_patients, "patient_id")
    counts = stored(genomics.variant_hotspots, "variant_count")
    assert len(ids) > 100 and ids == sorted(ids)
    assert len(counts) == 5 and counts == sorted(counts, reverse=True)
