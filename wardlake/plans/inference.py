"""Infer column types and write typed tables for text files without a declared schema."""

import hashlib
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    bool_or,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    flatten,
    forall,
    from_json,
    isnull,
    lit,
    lower,
    map_values,
    posexplode,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from wardlake.functions.parsing import to_number
from wardlake.functions.text import stripped
from wardlake.operators.cleaning import DuplicateColumnError
from wardlake.plans.file_ingest import SOURCE_FILE_COLUMN
from wardlake.scaling.frames import run_concurrently
from wardlake.scaling.joins import join_hot_keys
from wardlake.scaling.scratch import checkpoint, stage
from wardlake.sources.deliveries import (
    decode_cells,
    inspect_files,
    rejections,
    build_schema,
    cast_cells,
    log_rejected_files,
)
from wardlake.sources.files import (
    extract_dataset_name,
    infer_file_format,
    filter_by_paths,
)
from wardlake.storage.lake import QUARANTINE, REFINED, Lake

# In order of precedence: a column gets the first type that matches all of its values.
CANDIDATE_TYPES = ("nested", "boolean", "bigint", "double", "string")

_COLUMN_KEYS = ["dataset", "column_name"]


def get_typed_table_name(dataset: str) -> str:
    """Return a dataset's table name in the refined zone, hashing unsafe sender-supplied names."""
    is_safe_name = re.fullmatch(r"[a-z0-9][a-z0-9_]{0,99}", dataset)
    return f"typed/{dataset if is_safe_name else hashlib.sha256(dataset.encode()).hexdigest()}"


def store_typed_datasets(
    files_df: DataFrame,
    lake: Lake,
    type_overrides: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Write CSV and JSON files as one typed table per dataset; return a report by file and column.

    A column's ``stored_type`` is inferred across the dataset's files, unless ``type_overrides``
    sets it to one of ``CANDIDATE_TYPES``. Values that do not match an override are stored as null
    and counted. ``file_type`` is the type inferred from that file alone. Objects become structs of
    strings, and arrays remain JSON. Corrupt files are listed in the quarantine zone.
    """
    text_files_df = files_df.filter(infer_file_format().isin("csv", "json"))
    inspected_df = checkpoint(
        inspect_files(text_files_df).withColumn("dataset", extract_dataset_name())
    )
    log_rejected_files(lake.write(QUARANTINE, "files/typed", rejections(inspected_df)))
    readable_df = inspected_df.filter(isnull("error"))
    columns_df = _explode_file_columns(readable_df)
    cells_df = stage(
        decode_cells(filter_by_paths(text_files_df, readable_df)).hint(
            "rebalance", "dataset"
        )
    )

    type_counts_df = checkpoint(_count_type_matches(columns_df, cells_df))
    override_exprs = [
        when(
            (col("dataset") == dataset) & (col("column_name") == name),
            _validate_type(dtype),
        )
        for dataset, column_types in (type_overrides or {}).items()
        for name, dtype in column_types.items()
    ]
    resolved_types_df = checkpoint(
        type_counts_df.groupBy(*_COLUMN_KEYS)
        .agg(
            *(F.sum(dtype).alias(dtype) for dtype in CANDIDATE_TYPES),
            bool_or("has_arrays").alias("has_arrays"),
            flatten(collect_set("leaves")).alias("leaves"),
        )
        .withColumn(
            "stored_type",
            coalesce(*override_exprs, _first_matching_type(), lit("string")),
        )
        .drop(*CANDIDATE_TYPES)
    )

    def write_dataset(dataset: str) -> None:
        in_dataset = col("dataset") == dataset
        typed_columns = map(
            _build_typed_column, sorted(resolved_types_df.filter(in_dataset).collect())
        )
        typed_df = cells_df.filter(in_dataset).select(
            col("file_path").alias(SOURCE_FILE_COLUMN), *typed_columns
        )
        lake.write(REFINED, get_typed_table_name(dataset), typed_df)

    run_concurrently(
        lake.spark, write_dataset, readable_df.agg(collect_set("dataset")).first()[0]
    )
    match_count = coalesce(
        *(when(col("stored_type") == dtype, col(dtype)) for dtype in CANDIDATE_TYPES)
    )
    return join_hot_keys(
        type_counts_df,
        resolved_types_df.select(*_COLUMN_KEYS, "stored_type"),
        _COLUMN_KEYS,
    ).select(
        "file_path",
        *_COLUMN_KEYS,
        col("string").alias("value_count"),
        _first_matching_type().alias("file_type"),
        "stored_type",
        (col("string") - match_count).alias("rejected_count"),
    )


def _validate_type(dtype: str) -> str:
    if dtype not in CANDIDATE_TYPES:
        raise ValueError(f"{dtype!r} is not one of {', '.join(CANDIDATE_TYPES)}")
    return dtype


def _explode_file_columns(files_df: DataFrame) -> DataFrame:
    """Return one row per inspected file and top-level column."""
    column_names = array_distinct(transform("leaves", lambda path: path[0]))
    collisions_df = files_df.filter(size(column_names) < col("column_count"))
    if example_path := collisions_df.agg(F.min("file_path")).first()[0]:
        raise DuplicateColumnError(
            f"{example_path}: several columns would get the same name"
        )
    source_types = split(
        map_values(from_json("schema", "map<string,string>"))[col("at")], r"\|"
    )
    return files_df.select(
        "*", posexplode(column_names).alias("at", "column_name")
    ).select(
        "file_path",
        *_COLUMN_KEYS,
        forall(source_types, lambda dtype: dtype.isin("dict", "list")).alias(
            "is_nested"
        ),
        array_contains(source_types, "list").alias("has_arrays"),
        F.filter("leaves", lambda path: path[0] == col("column_name")).alias("leaves"),
    )


def _count_type_matches(columns_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Count the values matching each type per file and column, in a column named after the type."""
    values_df = cells_df.select(
        "file_path", explode("cells").alias("column_name", "value")
    )
    counts_df = values_df.groupBy("file_path", "column_name").agg(
        *(
            count(_parse_as_type(col("value"), dtype)).alias(dtype)
            for dtype in CANDIDATE_TYPES[1:]
        )
    )
    joined_df = columns_df.join(counts_df, ["file_path", "column_name"], "left").fillna(
        0
    )
    return joined_df.withColumn(
        "nested", when(col("is_nested"), col("string")).otherwise(0)
    )


def _first_matching_type() -> Column:
    matching_types = (
        when(col(dtype) == col("string"), dtype) for dtype in CANDIDATE_TYPES
    )
    return when(col("string") > 0, coalesce(*matching_types))


def _parse_as_type(text: Column, dtype: str) -> Column:
    if dtype == "boolean":
        return when(lower(text).isin("true", "false"), lower(text) == "true")
    if dtype == "bigint":
        return regexp_extract(stripped(text), r"\A[+-]?[0-9]+\z", 0).try_cast("bigint")
    return to_number(text) if dtype == "double" else text


def _build_typed_column(column: Row) -> Column:
    if column.stored_type == "nested" and not column.has_arrays:
        return cast_cells(build_schema(column.leaves))[0]
    name = column.column_name
    return _parse_as_type(col("cells")[name], column.stored_type).alias(name)
