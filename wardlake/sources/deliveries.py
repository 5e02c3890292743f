"""Load a file table of CSV, JSON and Parquet deliveries into typed datasets.

Files are decoded in the tasks that scan them, so their bytes are never shuffled. A malformed file
produces an error and no records, and never affects other files.
"""

import json
import logging
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    explode_outer,
    from_json,
    isnotnull,
    lit,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import (
    ArrayType,
    DataType,
    IntegerType,
    MapType,
    StructField,
    StructType,
)

from wardlake.functions.columns import standard_name
from wardlake.functions.parsing import nan_to_null, parse_as_type, to_datetime
from wardlake.scaling.scratch import checkpoint, stage
from wardlake.schemas import (
    DATASET_SCHEMAS,
    DOUBLE,
    STRING,
    TIMESTAMP_NTZ,
    LONG,
    make_struct_type,
)
from wardlake.sources.csv_records import IRREGULAR
from wardlake.sources.decoding import (
    MalformedFileError,
    json_texts,
    opened,
    read_cells,
    read_columns,
)
from wardlake.sources.files import (
    extract_dataset_name,
    map_files,
    filter_by_paths,
    compute_sha256,
    with_format,
)
from wardlake.sources.json_parts import read_json_part, plan_json_split
from wardlake.sources.parts import Span

log = logging.getLogger(__name__)

_INSPECTION_SCHEMA = make_struct_type(
    file_path=STRING,
    modified_at=TIMESTAMP_NTZ,
    file_format=STRING,
    sha256_checksum=STRING,
    row_count=LONG,
    column_count=IntegerType(),
    schema=STRING,
    leaves=ArrayType(ArrayType(STRING)),
    quirks=ArrayType(STRING),
    error=STRING,
)
_CELLS_SCHEMA = make_struct_type(file_path=STRING, cells=MapType(STRING, STRING))
_LABELLED_CELLS_SCHEMA = make_struct_type(
    file_path=STRING,
    part=LONG,
    record_no=LONG,
    head=LONG,
    name=STRING,
    label=STRING,
    text=STRING,
)


@dataclass(frozen=True)
class LoadedDatasets:
    """One table per dataset name, and the inspected ``files`` with their dataset and status."""

    tables: dict[str, DataFrame]
    files: DataFrame

    @property
    def report(self) -> DataFrame:
        """The load status, row count and error for each file."""
        columns = (
            "file_path",
            "dataset",
            "file_format",
            "status",
            "row_count",
            "error",
        )
        return self.files.select(*columns)


def inspect_files(files_df: DataFrame, read_all_rows: bool = True) -> DataFrame:
    """Return each file's checksum, and either its row count and schema or its ``error``.

    ``leaves`` lists the leaf columns as paths of normalized names. If ``read_all_rows`` is false,
    Parquet footers are trusted, which is sufficient for files written by the lake itself. An
    existing ``sha256_checksum`` is not recomputed. If the input has a ``part_bytes`` column, the
    result also includes ``spans``; see :mod:`wardlake.sources.parts`.
    """

    def describe_contents(file: dict) -> dict:
        if split_plan := plan_json_split(file):
            return describe_contents(
                {"file_format": "json", "file_bytes": split_plan.sample}
            ) | {
                "row_count": split_plan.rows,
                "quirks": [IRREGULAR] if split_plan.by_column else [],
                "spans": split_plan.spans,
            }
        try:
            with opened(file) as contents:
                use_metadata = not read_all_rows and contents.stated_rows is not None
                row_count = (
                    contents.stated_rows
                    if use_metadata
                    else sum(n for n, _ in contents.chunks)
                )
        except MalformedFileError as error:
            return {"error": str(error)}
        return {
            "row_count": row_count,
            "column_count": len(contents.columns),
            "schema": json.dumps(dict(contents.columns)),
            "leaves": contents.leaves,
            "quirks": sorted(contents.quirks),
            "spans": contents.spans,
        }

    def inspect_file(file: dict) -> list[dict]:
        metadata = describe_contents(file) if file["file_format"] else {}
        checksum = file.get("sha256_checksum") or compute_sha256(file)
        return [{**file, **metadata, "sha256_checksum": checksum}]

    span_fields = (
        make_struct_type(spans=ArrayType(ArrayType(LONG)))
        if "part_bytes" in files_df.columns
        else []
    )
    return map_files(
        with_format(files_df),
        inspect_file,
        StructType([*_INSPECTION_SCHEMA, *span_fields]),
    )


def load_status() -> Column:
    """Classify a row of :func:`inspect_files` as ``ignored``, ``unreadable`` or ``loaded``."""
    return (
        when(col("file_format").isNull(), "ignored")
        .when(col("error").isNotNull(), "unreadable")
        .otherwise("loaded")
    )


def decode_files(
    files_df: DataFrame,
    schema: StructType,
    parse_time: Callable[[Column], Column] = to_datetime,
    checked: bool = False,
) -> DataFrame:
    """Decode files into a declared schema, matching columns by normalized name. Supports streaming.

    Returns ``file_path``, ``error``, ``record_no`` and a ``record`` struct: one row per record of a
    valid file, numbered from 1, and one error row per malformed file. See :func:`flatten_records`
    and :func:`rejections`. Set ``checked`` to skip the validation pass for files known to be valid.
    """
    column_names = schema.names
    value_schema = StructType(
        [field for field in schema if field.dataType in (LONG, DOUBLE, TIMESTAMP_NTZ)]
    )
    # Use positional aliases for intermediate columns, since the original names are arbitrary.
    text_aliases = {name: f"text_{index}" for index, name in enumerate(column_names)}
    value_aliases = {
        field.name: f"value_{index}" for index, field in enumerate(value_schema)
    }
    batch_schema = make_struct_type(
        record_no=LONG,
        **dict.fromkeys(["file_path", "error", *text_aliases.values()], STRING),
        **{value_aliases[field.name]: field.dataType for field in value_schema},
    )
    arrow_value_schema = to_arrow_schema(value_schema)
    arrow_batch_schema = to_arrow_schema(batch_schema)

    def decode_file(file: dict) -> Iterator[pa.RecordBatch]:
        rows_read = 0
        try:
            for row_count, columns in read_columns(
                file, column_names, arrow_value_schema, checked
            ):
                record_numbers, rows_read = (
                    np.arange(row_count) + rows_read + 1,
                    rows_read + row_count,
                )
                metadata_columns = [
                    pa.repeat(file["file_path"], row_count),
                    pa.nulls(row_count, pa.string()),
                ]
                yield pa.record_batch(
                    [record_numbers, *metadata_columns, *columns],
                    schema=arrow_batch_schema,
                )
        except MalformedFileError as error:
            if checked:
                raise
            error_row = {"file_path": file["file_path"], "error": str(error)}
            yield pa.RecordBatch.from_pylist([error_row], arrow_batch_schema)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            decoded
            for batch in batches
            for file in batch.to_pylist()
            for decoded in decode_file(file)
        )

    def parse_field(field: StructField) -> Column:
        parsed = _parse_as_type(
            col(text_aliases[field.name]), field.dataType, parse_time
        )
        value = (
            coalesce(value_aliases[field.name], parsed)
            if field.name in value_aliases
            else parsed
        )
        return (nan_to_null(value) if field.dataType == DOUBLE else value).alias(
            field.name
        )

    return (
        with_format(files_df)
        .where(col("file_format").isNotNull())
        .mapInArrow(decode_partition, batch_schema)
        .select(
            "file_path",
            "error",
            "record_no",
            struct(*map(parse_field, schema)).alias("record"),
        )
    )


def decode_cells(files_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``cells`` and ``dataset`` for each record of valid files in any dataset.

    ``cells`` maps normalized column names to non-null string values, with nested values as JSON.
    No schema is required, so a single job handles any number of sender-defined datasets.
    """

    def decode_file(file: dict) -> Iterator[dict]:
        return (
            {"file_path": file["file_path"], "cells": cells}
            for cells in read_cells(file)
        )

    return map_files(with_format(files_df), decode_file, _CELLS_SCHEMA).withColumn(
        "dataset", extract_dataset_name()
    )


def cast_cells(schema: StructType) -> list[Column]:
    """Return column expressions that cast the output of :func:`decode_cells` to ``schema``."""
    return [
        _parse_as_type(col("cells")[f.name], f.dataType, to_datetime).alias(f.name)
        for f in schema
    ]


def decode_labelled_cells(parts_df: DataFrame) -> DataFrame:
    """Decode column-oriented JSON parts into one row per cell, with a per-part ``record_no``."""
    arrow_schema = to_arrow_schema(_LABELLED_CELLS_SCHEMA)

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (part for batch in batches for part in batch.to_pylist()):
            [(name, cells)] = read_json_part(part).items()
            part_metadata = {
                "file_path": part["file_path"],
                "part": part["part"],
                "head": Span(*part["span"]).head_start,
                "name": json_texts([standard_name(name)])[0],
            }
            columns = {
                key: pa.repeat(value, len(cells))
                for key, value in part_metadata.items()
            } | {
                "record_no": np.arange(len(cells)) + 1,
                "label": list(map(json.dumps, cells)),
                "text": json_texts(list(cells.values())),
            }
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return parts_df.mapInArrow(decode_partition, _LABELLED_CELLS_SCHEMA)


def assemble_labelled_records(cells_df: DataFrame, schema: StructType) -> DataFrame:
    """Pivot :func:`decode_labelled_cells` output to a ``record`` per ``file_path`` and ``label``.

    As in a whole-file read, duplicate labels keep the last cell, and columns that share a
    normalized name keep the first non-null value.
    """

    def aggregate_field(field: StructField) -> Column:
        has_field_value = (col("name") == field.name) & isnotnull("text")
        text = min_by("text", when(has_field_value, col("head")))
        return _parse_as_type(text, field.dataType, to_datetime).alias(field.name)

    return (
        cells_df.repartition("file_path", "label")
        .groupBy("file_path", "label", "head", "name")
        .agg(max_by("text", "part").alias("text"))
        .groupBy("file_path", "label")
        .agg(struct(*map(aggregate_field, schema)).alias("record"))
    )


def flatten_records(
    decoded_df: DataFrame, path_column: str | None = "file_path"
) -> DataFrame:
    """Flatten valid records from :func:`decode_files`, optionally with the file path first."""
    path_columns = [col("file_path").alias(path_column)] if path_column else []
    return decoded_df.where(col("error").isNull()).select(*path_columns, "record.*")


def rejections(outcome: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``error`` for malformed files in a decoding or inspection result."""
    return outcome.where(col("error").isNotNull()).select("file_path", "error")


def log_rejected_files(rejected_df: DataFrame) -> None:
    """Log how many files were skipped, with one example."""
    count, example = rejected_df.agg(
        F.count("*"), F.min(struct("file_path", "error"))
    ).first()
    if count:
        log.warning("Skipped %d unreadable file(s), such as %s (%s)", count, *example)


def load_deliveries(
    files_df: DataFrame,
    inspected_df: DataFrame | None = None,
    dataset_filter: Column | None = None,
) -> LoadedDatasets:
    """Load every readable file into its dataset's table.

    Pass ``inspected_df`` to avoid another scan if :func:`inspect_files` has already run.
    Each table has its own query plan. If senders can use arbitrary dataset names, set
    ``dataset_filter`` to a predicate on ``dataset`` and read the rest with :func:`decode_cells`.
    """
    inspected_df = (
        checkpoint(inspect_files(files_df)) if inspected_df is None else inspected_df
    )
    status_df = inspected_df.withColumns(
        {"dataset": extract_dataset_name(), "status": load_status()}
    )
    loaded_df = status_df.where(col("status") == "loaded")
    selected_df = (
        loaded_df if dataset_filter is None else loaded_df.where(dataset_filter)
    )
    return LoadedDatasets(build_dataset_tables(files_df, selected_df), status_df)


def build_dataset_tables(
    files_df: DataFrame, loaded_df: DataFrame, path_column: str | None = None
) -> dict[str, DataFrame]:
    """Union the files that passed inspection (``loaded_df``) by column name, one table per dataset.

    Each table has the merged schema of its files. Columns declared for the dataset use their
    declared types; all others are strings.
    """
    leaf_paths_df = loaded_df.select(
        extract_dataset_name(), explode_outer("leaves")
    ).distinct()
    leaf_paths_by_dataset = defaultdict(list)
    for dataset, leaf_path in leaf_paths_df.collect():
        leaf_paths_by_dataset[dataset].append(leaf_path or [])
    dataset_names = sorted(leaf_paths_by_dataset)
    dataset_index = array_position(
        lit(dataset_names).cast("array<string>"), extract_dataset_name()
    )
    indexed_df = filter_by_paths(files_df, loaded_df).withColumn("part", dataset_index)
    if "file_bytes" in files_df.columns and len(dataset_names) > 2:
        # Partitioning by dataset once is cheaper than scanning all file bytes for every dataset.
        indexed_df = stage(indexed_df, partition_by="part")

    def build_table(index: int, dataset: str) -> DataFrame:
        declared_schema = DATASET_SCHEMAS.get(dataset, StructType())
        schema = (
            build_schema(leaf_paths_by_dataset[dataset], declared_schema)
            or declared_schema
        )
        dataset_files_df = indexed_df.where(col("part") == index)
        return flatten_records(
            decode_files(dataset_files_df, schema, checked=True), path_column
        )

    return {
        dataset: build_table(index, dataset)
        for index, dataset in enumerate(dataset_names, 1)
    }


def build_schema(
    leaf_paths: Iterable[Sequence[str]], declared_type: DataType | None = None
) -> StructType:
    """Build a schema from leaf column paths: declared fields first, then the rest sorted by name."""
    field_types = (
        {f.name: f.dataType for f in declared_type}
        if isinstance(declared_type, StructType)
        else {}
    )
    subpaths = defaultdict(list)
    for name, *subpath in filter(None, leaf_paths):
        subpaths[name].append(subpath)

    def build_field(name: str) -> StructField:
        data_type = field_types.get(name)
        if data_type is None or isinstance(data_type, StructType):
            data_type = build_schema(subpaths[name], data_type) or data_type or STRING
        return StructField(name, data_type)

    ordered_names = [name for name in field_types if name in subpaths] + sorted(
        subpaths.keys() - field_types.keys()
    )
    return StructType([build_field(name) for name in ordered_names])


def _parse_as_type(
    text: Column, target_type: DataType, parse_time: Callable[[Column], Column]
) -> Column:
    """Parse a string column read from a file as ``target_type``."""
    if target_type == STRING:
        return text
    if isinstance(target_type, (StructType, ArrayType)):
        return from_json(text, target_type)
    return (
        parse_time(text)
        if target_type == TIMESTAMP_NTZ
        else parse_as_type(text, target_type)
    )
