"""Streaming table tests: late data, duplicates across batches, and mid-batch crashes."""

import os
from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest

from tests.support import collect_multiset, values
from wardlake.jobs import streams
from wardlake.jobs.sql import render_query
from wardlake.schemas import DATASET_SCHEMAS, LAB_LIMITS, LABS, LANDING_FILES, VARIANTS
from wardlake.streaming import tables
from wardlake.streaming.episodes import live_episodes
from wardlake.streaming.feeds import read_feed

STREAMS = {
    "stream_refine_labs": lambda feeds, limits, lake: tables.refined_labs(
        feeds[LABS], lake
    ),
    "stream_feed_quality": lambda feeds, limits, lake: tables.lab_feed_quality(
        feeds[LABS], lake
    ),
    "stream_lab_trends": lambda feeds, limits, lake: tables.lab_trends(
        feeds[LABS], lake
    ),
    "stream_testing_episodes": lambda feeds, limits, lake: live_episodes(
        feeds[LABS], lake
    ),
    "stream_critical_lab_alerts": lambda feeds, limits, lake: tables.critical_alerts(
        feeds[LABS], limits, lake
    ),
    "stream_high_risk_patients": lambda feeds, limits, lake: tables.high_risk_cohort(
        feeds[LABS], feeds[VARIANTS], lake
    ),
}


def run_available_now(live_table):
    assert live_table.start(availableNow=True).awaitTermination(300)


def backdate_file(path):
    one_year_ago = path.stat().st_mtime - 365 * 86_400
    os.utime(path, (one_year_ago, one_year_ago))


def delete_checkpoint_commit(lake_dir, batch_id):
    """Simulate a crash after a batch is written but before it is committed to the checkpoint."""
    for path in lake_dir.glob(f"operations/streams/*/commits/*{batch_id}*"):
        path.unlink()


def test_late_reading_merges_two_episodes(spark, lake, tmp_path):
    schema = (
        "record_id long, patient_ref string, test_name string, collection_date string"
    )

    def process_batch(*readings):
        rows = [
            (record_id, "P", "hba1c", f"2024-01-{day:02d}")
            for record_id, day in readings
        ]
        spark.createDataFrame(rows, schema).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
        live_table = live_episodes(read_feed(spark, tmp_path / "feed", schema), lake)
        run_available_now(live_table)
        return sorted(
            (row[1].day, row[2].day, row[3]) for row in live_table.read().collect()
        )

    assert process_batch((1, 2), (2, 5), (1, 6), (3, 20)) == [
        (2, 2, 1),
        (5, 6, 2),
        (20, 20, 1),
    ]
    assert process_batch((4, 4)) == [(2, 6, 3), (20, 20, 1)]
    assert process_batch((5, 1), (6, 17)) == [(1, 6, 4), (17, 17, 1), (20, 20, 1)]


def test_batch_writes_only_changed_episodes(spark, lake, tmp_path):
    schema = (
        "record_id long, patient_ref string, test_name string, collection_date string"
    )
    for days in ([5, 10, 15, 20], [1, 11, 30]):
        rows = [(day, "P", "hba1c", f"2024-01-{day:02d}") for day in days]
        spark.createDataFrame(rows, schema).write.parquet(
            str(tmp_path / "feed"), mode="append"
        )
        live_table = live_episodes(read_feed(spark, tmp_path / "feed", schema), lake)
        run_available_now(live_table)
    latest_batch_dir = max(tmp_path.glob("lake/consumption/testing_episodes/changes/*"))
    starts = pq.read_table(latest_batch_dir)["episode_start"].to_pylist()
    assert sorted(start.day for start in starts) == [1, 10, 30]
    assert values(live_table.read(), "reading_count") == [1, 1, 1, 1, 1, 2]


def test_file_stream_ingests_lab_files_and_reports_malformed_files(
    spark, lake, tmp_path
):
    delivery_dir = tmp_path / "land ing" / "d 1"
    (delivery_dir / "old").mkdir(parents=True)
    valid_csv = b"Record Id,Test Name,Test Value,Collection Date\n7.0, HbA1c,6.5,01/02/2024\nx\n"
    (delivery_dir / f"{LABS}.csv").write_bytes(valid_csv)
    (delivery_dir / "old" / f"{LABS}.csv").write_bytes(valid_csv)
    (delivery_dir / f"{LABS}.v2.csv").write_bytes(valid_csv + b'"unclosed')
    (delivery_dir / f"{LABS}.v3.csv").write_bytes(b"")

    def run_stream():
        return streams.stream_lab_files(
            spark, "unused", str(lake.root), str(delivery_dir.parent)
        )

    assert collect_multiset(run_stream()) == Counter(
        [
            (f"d 1/{LABS}.csv", 7, "unknown", "hba1c", 6.5, datetime(2024, 1, 2)),
            (f"d 1/{LABS}.csv", None, "unknown", "unknown", None, None),
        ]
    )
    rejected_paths = values(
        tables.read_rejected_lab_files(lake, delivery_dir.parent), "file_path"
    )
    assert rejected_paths == [f"d 1/{LABS}.v2.csv", f"d 1/{LABS}.v3.csv"]

    (delivery_dir / f"{LABS}.late.csv").write_bytes(b"record_id\n8")
    backdate_file(delivery_dir / f"{LABS}.late.csv")
    assert (
        values(run_stream(), "record_id")
        == values(run_stream(), "record_id")
        == [7, 8, None]
    )
