"""Compact the refined lab table and report counts to verify that no rows were lost."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct

from wardlake.plans.outputs import LAB_RESULTS
from wardlake.storage.compaction import TARGET_BYTES, compact_table
from wardlake.storage.lake import Lake


def compact_lab_results(lake: Lake, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Compact small files and return row, record, value and file counts per lab test."""
    location = (LAB_RESULTS.zone, LAB_RESULTS.table)
    partition_key = LAB_RESULTS.partition_by
    file_counts_df = compact_table(lake, *location, target_bytes)
    counts = (
        count("*").alias("row_count"),
        count_distinct("record_id").alias("record_count"),
        count("test_value").alias("value_count"),
    )
    return (
        lake.read(*location)
        .groupBy(partition_key)
        .agg(*counts)
        .join(file_counts_df, partition_key)
    )
