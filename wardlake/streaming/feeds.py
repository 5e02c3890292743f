"""File-based streaming sources that monitor directories for new files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, convert_timezone, lit, substr
from pyspark.sql.types import StructType

from wardlake.sources.files import list_files
from wardlake.storage.paths import StoragePath

# By default, Spark ignores files over a week older than the newest one it has seen, and late files
# often keep their original modification time. The cost of raising maxFileAge is that the stream
# tracks every path indefinitely.
_FILE_SOURCE_OPTIONS = {"recursiveFileLookup": "true", "maxFileAge": "3650000d"}


def read_feed(
    spark: SparkSession, path: object, schema: StructType, **options: str
) -> DataFrame:
    """Stream Parquet files recursively from a directory using an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .options(**_FILE_SOURCE_OPTIONS | options)
        .parquet(str(path))
    )


def watch_folder(spark: SparkSession, path: object, **options: str) -> DataFrame:
    """Return a streaming DataFrame with one row per file that arrives in a landing directory.

    Spark's file source skips zero-byte files; use :func:`list_empty_files` to find them.
    """
    root = str(StoragePath(spark, path))
    files_df = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .load(root, **_FILE_SOURCE_OPTIONS | options)
    )
    modified_at_utc = convert_timezone(
        None, lit("UTC"), col("modificationTime").cast("timestamp_ntz")
    )
    return files_df.select(
        substr("path", lit(len(root) + 2)).alias("file_path"),
        modified_at_utc.alias("modified_at"),
        col("content").alias("file_bytes"),
    )


def list_empty_files(spark: SparkSession, path: object) -> DataFrame:
    """List the zero-byte files in a watched directory, which the streaming source skips."""
    return list_files(spark, path).filter(col("size_bytes") == 0)
