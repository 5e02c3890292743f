"""Size thresholds read from the session config. They affect query plans but never results."""

from pyspark.sql import SparkSession

SMALL_GROUP_ROWS = "spark.wardlake.smallGroupRows"
MAX_BROADCAST_ROWS = "spark.wardlake.maxBroadcastRows"
MAX_BROADCAST_BYTES = "spark.wardlake.maxBroadcastBytes"
PART_BYTES = "spark.wardlake.partBytes"


def get_small_group_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group is not worth splitting across tasks."""
    return int(spark.conf.get(SMALL_GROUP_ROWS, "10000"))


def get_max_broadcast_rows(spark: SparkSession) -> int:
    """Return the maximum row count for broadcasting a lookup."""
    return int(spark.conf.get(MAX_BROADCAST_ROWS, "200000"))


def get_max_broadcast_bytes(spark: SparkSession) -> int:
    """Return the maximum text size, in bytes, for broadcasting a table derived from input data."""
    return int(spark.conf.get(MAX_BROADCAST_BYTES, str(64 << 20)))


def get_part_bytes(spark: SparkSession) -> int:
    """Return the split size, in bytes, for files that Spark's readers cannot split."""
    return int(spark.conf.get(PART_BYTES, str(16 << 20)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    aqe_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(aqe_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_splits(spark: SparkSession) -> int:
    """Return the maximum splits per group. Hashing needs several per partition to balance load."""
    return 4 * get_shuffle_partitions(spark)
