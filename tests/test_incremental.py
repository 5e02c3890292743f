"""Stored tables stay correct when batches are replayed, reordered or interrupted."""

from collections import Counter
from datetime import datetime

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence

from tests.support import collect_multiset, count_shuffled_rows, values
from wardlake import schemas
from wardlake.jobs.inputs import Inputs
from wardlake.plans.file_ingest import IncrementalFileLoader
from wardlake.plans.merges import CurrentLabResults, PatientMaster
from wardlake.plans.monthly_report import MonthlyLabReport
from wardlake.plans.quarantine import validate_and_quarantine
from wardlake.storage.batches import BatchLog
from wardlake.storage.lake import QUARANTINE, REFINED, Lake
from wardlake.streaming.episodes import live_episodes
from wardlake.streaming.feeds import read_feed

LAB_SCHEMA = (
    "record_id long, patient_id string, test_name string, test_value string,"
    " collection_date string, received_at timestamp_ntz"
)


def create_lab_df(spark, *rows):
    lab_rows = [
        (
            record_id,
            "P",
            "hba1c",
            value,
            collection_date,
            datetime(2024, 6, received_day),
        )
        for record_id, value, collection_date, received_day in rows
    ]
    return spark.createDataFrame(lab_rows, LAB_SCHEMA)


def test_patient_master_is_independent_of_batch_order(spark, awkward_dir, lake):
    inputs = Inputs(spark, awkward_dir)
    master = PatientMaster(lake)
    for bucket in (2, 0, 2, 1):
        in_bucket = pmod(F.hash("*"), 3) == bucket
        master.merge(
            {
                name: inputs.raw(name).filter(in_bucket)
                for name in schemas.PATIENT_DATASETS
            }
        )
    assert collect_multiset(master.read()) == collect_multiset(inputs.patients)


def test_merge_replaces_result_only_with_newer_version(spark, lake):
    current = CurrentLabResults(lake)
    corrections_df = create_lab_df(
        spark, (1, "pending", "", 9), (2, "9", "", 5), (3, "1", "", 1)
    )
    current.merge(
        create_lab_df(spark, (1, "5", "", 5), (2, "10", "", 5), (3, "5", "", 5))
    )
    current.merge(corrections_df)
    current.merge(corrections_df)
    assert collect_multiset(current.read(), "record_id", "test_value") == Counter(
        [(1, None), (2, 9), (3, 5)]
    )


def test_refresh_rewrites_only_affected_month_partitions(
    spark, awkward_dir, lake, tmp_path
):
    def get_january_mtimes():
        files = tmp_path.glob("lake/consumption/*/collection_month=2024-01/*")
        return {path: path.stat().st_mtime_ns for path in files}

    report = MonthlyLabReport(lake, Inputs(spark, awkward_dir).limits)
    report.refresh(
        create_lab_df(spark, (1, "5", "2024-01-31", 1), (2, "5", "02/01/2024", 1)),
        "first",
    )
    mtimes_before = get_january_mtimes()
    late_df = create_lab_df(spark, (3, "8", "2024-02-29", 2), (4, "8", "never", 2))
    assert (
        report.refresh(late_df, "second")
        == report.refresh(late_df, "second")
        == ["2024-02"]
    )
    assert mtimes_before and get_january_mtimes() == mtimes_before
    assert collect_multiset(report.read().drop("test_name")) == Counter(
        [("2024-01", 1, 1, 5.0, 0, "first"), ("2024-02", 2, 1, 6.5, 1, "second")]
    )


def test_ingest_interrupted_before_ledger_write_adds_no_duplicates(
    spark, lake, monkeypatch
):
    def create_files_df(**contents):
        rows = [
            (f"{d}/100%: x.csv", datetime(2024, 1, 1), text)
            for d, text in contents.items()
        ]
        return spark.createDataFrame(rows, schemas.LANDING_FILE_SCHEMA)

    def raise_interrupted(*args):
        raise InterruptedError

    loader = IncrementalFileLoader(lake, "ingested")
    loader.run(create_files_df(b=b"x\n1"))
    all_files_df = create_files_df(a=b"x\n1", b=b"x\n1", c=b"y,X\nnew,2")
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(BatchLog, "append", raise_interrupted)
        loader.run(all_files_df)
    assert values(loader.table("100%: x"), "x") == ["1"]
    loader.run(all_files_df)
    loader.run(all_files_df)
    assert collect_multiset(loader.table("100%: x"), "x", "y") == Counter(
        [("1", None), ("2", "new")]
    )
    assert collect_multiset(loader.ledger(), "run_no", "status") == Counter(
        [(1, "loaded"), (2, "resent"), (2, "loaded")]
    )


def test_accepted_plus_quarantined_rows_equal_raw_rows(spark, awkward_dir, lake):
    datasets = Inputs(spark, awkward_dir).raw_tables(
        [schemas.BETA_PATIENTS, schemas.LABS]
    )
    validate_and_quarantine(datasets, lake)
    for name, raw_df in datasets.items():
        accepted_df = lake.read(REFINED, f"accepted/{name}")
        rejected_df = lake.read(QUARANTINE, name)
        assert collect_multiset(accepted_df) + collect_multiset(
            rejected_df.drop("outcome")
        ) == collect_multiset(raw_df)
        assert set(values(rejected_df, "outcome")) == {
            "missing_id",
            "bad_date",
            "bad_value",
        }


def merge_results(lake, rows):
    CurrentLabResults(lake).merge(rows)


def merge_registrations(lake, rows):
    PatientMaster(lake).merge({schemas.ALPHA_PATIENTS: rows})


def stream_episodes(lake, rows):
    rows.write.parquet(str(lake.path("feed")), mode="append")
    live_table = live_episodes(
        read_feed(lake.spark, lake.path("feed"), rows.schema), lake
    )
    live_table.start(availableNow=True).awaitTermination()


@pytest.mark.parametrize("take", [merge_results, merge_registrations, stream_episodes])
def test_small_batch_shuffle_does_not_grow_with_history(
    uncoalesced, tmp_path, monkeypatch, take
):
    def create_batch(size):
        template_df = create_lab_df(uncoalesced, (0, "5", "2024-01-31", 1))
        df = template_df.withColumn(
            "record_id", explode(sequence("record_id", lit(size)))
        )
        return df.withColumn("patient_id", col("record_id").cast("string"))

    def measure_shuffled_rows(history_size):
        lake = Lake(uncoalesced, str(tmp_path / str(history_size)))
        counts = []
        take(lake, create_batch(history_size))
        take(
            lake,
            create_batch(history_size + 50).withColumn(
                "collection_date", lit("2024-02-01")
            ),
        )

        def track_shuffles(action, df_arg_index):
            def wrapper(*args):
                counts.append(count_shuffled_rows(args[df_arg_index]))
                return action(*args)

            return wrapper

        with monkeypatch.context() as patch:
            df_class = type(create_batch(0))
            patch.setattr(
                df_class, "checkpoint", track_shuffles(df_class.checkpoint, 0)
            )
            patch.setattr(BatchLog, "append", track_shuffles(BatchLog.append, 1))
            take(lake, create_batch(5))
        return sum(counts)

    assert 0 < measure_shuffled_rows(3000) <= 1.5 * measure_shuffled_rows(300)
