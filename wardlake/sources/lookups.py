"""Read the lookup tables for lab limits and diagnosis chapters."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode,
    forall,
    get,
    lit,
    map_values,
    monotonically_increasing_id,
    regexp_replace,
    size,
    try_parse_json,
    try_validate_utf8,
    when,
)
from pyspark.sql.types import StructType

from wardlake.functions.columns import optimizer_barrier
from wardlake.schemas import LAB_LIMIT_FIELDS
from wardlake.sources.folder import read_csv


def with_json_objects(files_df: DataFrame) -> DataFrame:
    """Add ``objects``: each file parsed as nested maps, or null if not a JSON object of objects."""
    utf8_text = try_validate_utf8(col("file_bytes").cast("string"))
    json_text = regexp_replace(utf8_text, r"^\x{FEFF}", "")
    # Wrap in an array: Spark ignores trailing text after a document, but not after an array element.
    wrapped_json = try_parse_json(concat(lit("["), json_text, lit(", {}]")))
    entries = when(size("pair") == 2, get("pair", 0))
    all_objects = forall(map_values(entries), lambda entry: entry.isNotNull())
    parsed_df = files_df.withColumn(
        "pair", wrapped_json.try_cast("array<map<string,map<string,variant>>>")
    )
    return parsed_df.withColumn(
        "objects", optimizer_barrier(when(all_objects, entries))
    ).drop("pair")


def parse_keyed_json(
    files_df: DataFrame, key_column: str, fields: StructType
) -> DataFrame:
    """Parse JSON shaped like ``{"KEY": {"field": ...}, ...}`` into one row per file and key.

    A file that is not a single UTF-8 object of objects yields no rows; uncastable fields are null.
    """
    return (
        with_json_objects(files_df)
        .select("file_path", explode("objects").alias(key_column, "entry"))
        .select(
            "file_path",
            key_column,
            *(col("entry")[f.name].try_cast(f.dataType).alias(f.name) for f in fields),
        )
    )


def parse_lab_limits(files_df: DataFrame) -> DataFrame:
    """Parse lab limits from a file table of JSON documents keyed by test name."""
    return parse_keyed_json(files_df, "test_name", LAB_LIMIT_FIELDS)


def read_lab_limits(spark: SparkSession, path: str) -> DataFrame:
    """Read the lab limits lookup from Parquet or from a JSON document keyed by test name."""
    if not path.endswith(".json"):
        return spark.read.parquet(path)
    document_df = spark.read.format("binaryFile").load(path).select("path", "content")
    return parse_lab_limits(document_df.toDF("file_path", "file_bytes")).drop(
        "file_path"
    )


def read_chapters(spark: SparkSession, path: str) -> DataFrame:
    """Read a chapter lookup from Parquet or a single CSV file, whose row order becomes ``line_no``."""
    if not path.endswith(".csv"):
        return spark.read.parquet(path)
    chapters_df = read_csv(spark, path)
    if "line_no" in chapters_df.columns:
        return chapters_df
    return chapters_df.withColumn("line_no", monotonically_increasing_id() + 1)
