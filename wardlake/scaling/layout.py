"""Repartitioning helpers for partitioned writes."""

import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod

from wardlake.functions.columns import row_hash
from wardlake.scaling.settings import get_shuffle_partitions, get_small_group_rows

_BATCH_WRITERS = 4
_MOST_COMMON_PARTITIONS = 64


def gathered_by(rows: DataFrame, partition_by: str) -> DataFrame:
    """Repartition rows so that each output partition is written by a few tasks.

    Writing every partition from every task would create many small files, while one task per
    partition would make a skewed partition a straggler. In batch jobs, adaptive query execution
    (AQE) further splits large partitions. Streaming runs without AQE, so it uses more writers.
    """
    num_writers = (
        math.isqrt(get_shuffle_partitions(rows.sparkSession))
        if rows.isStreaming
        else _BATCH_WRITERS
    )
    salted_df = rows.withColumn("_writer", pmod(row_hash(rows), num_writers))
    keys = (partition_by, "_writer")
    repartitioned_df = (
        salted_df.repartition(*keys)
        if rows.isStreaming
        else salted_df.hint("rebalance", *keys)
    )
    return repartitioned_df.drop("_writer")


def gathered_if_rare(rows: DataFrame, partition_by: str) -> DataFrame:
    """Apply :func:`gathered_by` to small partitions only. The input should be cheap to rescan.

    A partition with a large share of the rows fills a file in every task, so it is not shuffled.
    """
    row_threshold = max(
        rows.count() // _MOST_COMMON_PARTITIONS, get_small_group_rows(rows.sparkSession)
    )
    large_partitions = (
        rows.groupBy(partition_by)
        .count()
        .filter(col("count") > row_threshold)
        .collect()
    )
    if not large_partitions:
        return gathered_by(rows, partition_by)
    is_large = (
        col(partition_by)
        .isin([value for value, _ in large_partitions])
        .eqNullSafe(True)
    )
    return rows.filter(is_large).union(
        gathered_by(rows.filter(~is_large), partition_by)
    )
