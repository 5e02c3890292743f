"""Tests for the cost of cleaning and writing rows in bulk. All test data is synthetic."""

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit, when

from tests.support import collect_multiset, count_shuffled_rows
from wardlake.operators.cleaning import clean_with_counters
from wardlake.plans import outputs
from wardlake.scaling.layout import gathered_if_rare
from wardlake.schemas import DIAGNOSES, EVENT_DATASETS, LABS, MEDICATIONS


def test_cleaning_shuffles_only_duplicate_candidates(spark):
    df = spark.range(5000).select((col("id") % 4950).cast("string").alias("note"))
    cleaned_df = clean_with_counters(df, rescan=True)
    assert 50 <= count_shuffled_rows(cleaned_df) < 250
    assert collect_multiset(cleaned_df) == collect_multiset(clean_with_counters(df))


@pytest.mark.parametrize("copies", [0, 1, 2])
def test_cleaning_with_rescan_returns_same_rows_and_types(strained, copies):
    edge_cases = [
        (None, 1.0, None),
        ("unknown", 1.0, float("nan")),
        ("a", -0.0, -0.0),
        ("b", None, 1.0),
    ]
    edge_cases += [("b", 1.0, None), ("c", 0.0, 0.0), ("c", -0.0, 0.0)]
    df = strained.createDataFrame(
        edge_cases * copies, "`a.b` string, wide double, narrow float"
    )
    baseline_df = clean_with_counters(df)
    rescanned_df = clean_with_counters(df, rescan=True)
    assert rescanned_df.dtypes == baseline_df.dtypes
    assert sorted(map(repr, rescanned_df.collect())) == sorted(
        map(repr, baseline_df.collect())
    )


def test_shuffles_only_small_partitions_before_writing(uncoalesced):
    partition_key = when(col("id") >= 50, "common").when(col("id") >= 10, "rare")
    df = uncoalesced.range(2000).withColumn("name", partition_key)
    repartitioned_df = gathered_if_rare(df, "name")
    assert count_shuffled_rows(repartitioned_df) == 50 and collect_multiset(
        repartitioned_df
    ) == collect_multiset(df)


def test_wide_table_skips_dictionary_encoding_and_non_key_statistics(
    spark, lake, tmp_path
):
    df = spark.range(0, 100, 1, 1).select(
        col("id").alias("patient_id"), lit("x").alias("a")
    )
    assert collect_multiset(outputs.WIDE_TABLE.store(lake, df)) == collect_multiset(df)
    [path] = tmp_path.glob("lake/refined/final_dataset/*.parquet")
    key_column, value_column = map(pq.read_metadata(path).row_group(0).column, range(2))
    assert (value_column.compression, value_column.has_dictionary_page) == (
        "ZSTD",
        False,
    )
    assert key_column.statistics.max == 99 and not value_column.is_stats_set


def test_wide_table_defers_event_fan_out_until_write(spark, lake):
    events = spark.range(10).select(
        lit("P").alias("patient_id"), col("id").alias("record_id")
    )
    outputs.PATIENTS.store(lake, events.select("patient_id").distinct())
    joined_df = outputs.WIDE_TABLE.derive(
        outputs.Sources(dict.fromkeys(EVENT_DATASETS, events), None, lake)
    )
    assert joined_df.count() == 1
    stored_df = outputs.WIDE_TABLE.store(lake, joined_df)
    assert stored_df.count() == stored_df.distinct().count() == 10_000
