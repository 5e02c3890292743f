"""Streaming tables that consume raw feeds and converge to the same rows as a batch job.

Results can arrive months late and must not be dropped, so no watermarks are used. State is kept
small instead: one hash per row or a fixed number of values per key.
"""

from collections.abc import Iterator, Sequence
from dataclasses import replace

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnull,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from wardlake.functions.clinical import classify_trend
from wardlake.functions.text import folded, or_unknown
from wardlake.operators import labs
from wardlake.operators.cleaning import prepare_events
from wardlake.operators.genomics import filter_genomics
from wardlake.operators.quality import compute_feed_quality
from wardlake.scaling.frames import union_by_name
from wardlake.scaling.layout import gathered_by
from wardlake.schemas import LABS, DOUBLE, STRING, TIMESTAMP_NTZ, LONG, make_struct_type
from wardlake.sources.deliveries import decode_files, inspect_files, rejections
from wardlake.sources.files import filter_dataset_files
from wardlake.storage.lake import CONSUMPTION, REFINED, Lake, read_table
from wardlake.streaming.feeds import list_empty_files
from wardlake.streaming.sinks import LiveTable, create_append_sink, create_upsert_sink

_DELIVERED_LABS_TABLE = "delivered_lab_results"
_MICROSECOND_TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
_LAB_FILE_SCHEMA = make_struct_type(
    record_id=LONG,
    patient_ref=STRING,
    test_name=STRING,
    test_value=DOUBLE,
    collection_date=TIMESTAMP_NTZ,
)


def refined_labs(feed: DataFrame, lake: Lake) -> LiveTable:
    """Build the refined lab table, deduplicated across the entire stream history."""
    refined_df = gathered_by(
        labs.refine_labs(_deduplicate_stream(prepare_events(feed))), "test_name"
    )
    return create_append_sink(
        refined_df, lake, REFINED, "live_lab_results", partition_by="test_name"
    )


def critical_alerts(feed: DataFrame, limits: DataFrame, lake: Lake) -> LiveTable:
    """Emit one alert per critical result in the batch it arrives in. Only alerts are kept in state."""
    alerts_df = _deduplicate_stream(
        labs.find_critical_limit_breaches(labs.readings(prepare_events(feed)), limits)
    )
    return create_append_sink(alerts_df, lake, CONSUMPTION, "critical_lab_alerts")


def lab_feed_quality(feed: DataFrame, lake: Lake) -> LiveTable:
    """Count the lab feed's data quality issues per day and site."""
    quality_df = compute_feed_quality(prepare_events(feed))
    return create_upsert_sink(
        quality_df, lake, CONSUMPTION, "lab_feed_quality", ["received_day", "site"]
    )


def lab_trends(
    feed: DataFrame, lake: Lake, tests: Sequence[str] = labs.TREND_TESTS
) -> LiveTable:
    """Compute trends per patient and test. State holds the first and last readings and two hashes.

    A group has at least two distinct rows if and only if its minimum and maximum hashes differ,
    so no deduplication state is needed.
    """
    keys = ["patient_id", "test_name"]
    trends_df = (
        labs.readings(prepare_events(feed).withColumn("digest", _row_hash()))
        .filter(col("test_name").isin(*tests))
        .groupBy(*keys)
        .agg(
            *labs.first_and_last_values(),
            (F.min("digest") < F.max("digest")).alias("several")
        )
        .filter("several")
        .drop("several")
        .withColumn("trend", classify_trend("first_value", "last_value"))
    )
    return create_upsert_sink(trends_df, lake, CONSUMPTION, "lab_trends", keys)


def high_risk_cohort(
    lab_feed: DataFrame,
    variant_feed: DataFrame,
    lake: Lake,
    threshold: float = labs.HBA1C_THRESHOLD,
) -> LiveTable:
    """Build the high-risk cohort, with the earliest arrival time of each type of evidence.

    The feeds are unioned and aggregated instead of joined, so state is two timestamps per patient.
    """
    elevated_hba1c_df = labs.select_test(
        labs.readings(prepare_events(lab_feed)), labs.HBA1C, threshold
    )
    variants_df = filter_genomics(prepare_events(variant_feed))
    evidence_dfs = {
        "lab_received_at": elevated_hba1c_df,
        "variant_received_at": variants_df,
    }
    received_at = col("received_at")
    cohort_df = (
        union_by_name(
            df.select("patient_id", received_at.alias(name))
            for name, df in evidence_dfs.items()
        )
        .groupBy("patient_id")
        .agg(*(F.min(name).alias(name) for name in evidence_dfs))
        .dropna()
        .withColumn("qualified_at", greatest(*evidence_dfs))
    )
    return create_upsert_sink(
        cohort_df, lake, CONSUMPTION, "live_high_risk_patients", ["patient_id"]
    )


def delivered_labs(files: DataFrame, lake: Lake) -> LiveTable:
    """Parse the lab CSV files in a streaming file table into typed records.

    Unreadable files are recorded in a separate partition, in the same commit as the batch's records;
    see :func:`read_rejected_lab_files`.
    """
    decoded_df = decode_files(
        filter_dataset_files(files, LABS, "csv"), _LAB_FILE_SCHEMA
    )
    records_df = decoded_df.select(
        "file_path",
        "record.record_id",
        or_unknown("record.patient_ref").alias("patient_id"),
        or_unknown(folded("record.test_name")).alias("test_name"),
        "record.test_value",
        col("record.collection_date").alias("collected_at"),
        "error",
        when(isnull("error"), "loaded").otherwise("unreadable").alias("status"),
    )
    live_table = create_append_sink(
        records_df, lake, REFINED, _DELIVERED_LABS_TABLE, partition_by="status"
    )
    is_loaded = col("status") == "loaded"
    return replace(
        live_table,
        read=lambda: live_table.read().filter(is_loaded).drop("error", "status"),
    )


def read_rejected_lab_files(lake: Lake, watched_dir: object | None = None) -> DataFrame:
    """Return the files that :func:`delivered_labs` has rejected so far, with their errors.

    If the stream reads from a directory, pass it as ``watched_dir`` to also list its empty files.
    """
    schema = make_struct_type(file_path=STRING, error=STRING, status=STRING)
    delivered_df = read_table(lake.path(REFINED, _DELIVERED_LABS_TABLE), schema)
    status_dfs = [delivered_df.filter(col("status") == "unreadable")]
    if watched_dir is not None:
        status_dfs.append(
            inspect_files(
                filter_dataset_files(
                    list_empty_files(lake.spark, watched_dir), LABS, "csv"
                )
            )
        )
    return union_by_name(map(rejections, status_dfs))


def _deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    Spark deduplicates streams only after the shuffle, so a heavily duplicated row would skew
    a single task. To limit this, each Arrow batch is deduplicated before the shuffle.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from groups.aggregate([]).to_batches()

    locally_deduped_df = df.mapInArrow(deduplicate_batches, df.schema)
    return (
        locally_deduped_df.withColumn("digest", _row_hash())
        .dropDuplicates(["digest"])
        .drop("digest")
    )


def _row_hash() -> Column:
    return unhex(
        sha2(
            to_json(struct("*"), {"timestampNTZFormat": _MICROSECOND_TIMESTAMP_FORMAT}),
            256,
        )
    )
