"""Staging tables for jobs that shuffle corpus-sized data."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from wardlake.scaling.scratch import stage

COMPACT_WRITE_SETTINGS = {
    "spark.sql.parquet.compression.codec": "zstd",
    # Shuffle files are not reused once the result is materialized, so delete them immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
}


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in previous_settings.items():
            spark.conf.set(name, value)


def store(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the cluster's shared storage so it survives executor loss.

    Materializing an aggregate before joining it back also lets adaptive query execution split
    skewed join partitions, which it does only if both sides are plain shuffles.
    """
    with overridden(df.sparkSession, COMPACT_WRITE_SETTINGS):
        return stage(df)
