"""Read a folder of datasets with Spark's native readers.

Each top-level entry is a dataset: a file, or a folder of part files, named like
``labs.parquet``. Use this module for bulk ingestion; for many small files with schema drift,
see :mod:`wardlake.sources.deliveries`.
"""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    flatten,
    lit,
    sort_array,
    substring_index,
    when,
)
from pyspark.sql.types import NumericType, StructType

from wardlake.functions.parsing import coerce_column
from wardlake.operators.cleaning import normalize_columns
from wardlake.scaling.frames import run_concurrently, create_empty_df, union_by_name
from wardlake.scaling.scratch import checkpoint
from wardlake.scaling.settings import get_part_bytes
from wardlake.schemas import DATASET_SCHEMAS, STRING
from wardlake.sources.csv_records import IRREGULAR, MULTI_LINE
from wardlake.sources.decoding import CSV_NULLS
from wardlake.sources.deliveries import (
    LoadedDatasets,
    decode_files,
    inspect_files,
    decode_labelled_cells,
    assemble_labelled_records,
    load_status,
    flatten_records,
    build_schema,
)
from wardlake.sources.files import (
    extract_dataset_name,
    infer_file_format,
    is_hidden,
    list_files,
)
from wardlake.sources.parts import explode_file_parts, is_split_by_column
from wardlake.storage.paths import StoragePath, escape_glob

Paths = str | list[str]


def read_csv(
    spark: SparkSession, path: Paths, multi_line: bool = True, **options: str
) -> DataFrame:
    """Read CSV with a header as string columns, replacing common missing-value markers with null.

    Disable ``multi_line`` if no field contains a line break, so that large files are splittable.
    :func:`load_folder` detects this automatically and also preserves carriage returns in fields.
    """
    df = spark.read.options(**options).csv(
        path, header=True, escape='"', multiLine=multi_line, enforceSchema=False
    )
    return df.replace(list(CSV_NULLS), None)


def read_json(
    spark: SparkSession, path: Paths, lines: bool = False, **options: str
) -> DataFrame:
    """Read a JSON array of objects, or JSON Lines if ``lines`` is set, with primitives as strings."""
    reader = spark.read.options(**options)
    return reader.json(
        path, multiLine=not lines, primitivesAsString=True, mode="FAILFAST"
    )


def read_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read a Parquet file or folder with partition discovery and schema merging."""
    return spark.read.parquet(path, mergeSchema=True)


def top_level_entry() -> Column:
    """Return the first component of ``file_path``: the file itself or its top-level folder."""
    return substring_index("file_path", "/", 1)


def is_dataset_file() -> Column:
    """Check whether a file is at the top level or under an entry with a supported extension."""
    return (top_level_entry() == col("file_path")) | infer_file_format(
        top_level_entry()
    ).isNotNull()


def inspect_entries(files_df: DataFrame, read_all_rows: bool = True) -> DataFrame:
    """Run :func:`inspect_files` on a folder listing.

    Part files inherit the format of their top-level entry. JSON may be row- or column-oriented.
    """
    file_format = coalesce(infer_file_format(top_level_entry()), infer_file_format())
    part_bytes = lit(get_part_bytes(files_df.sparkSession))
    option_columns = {
        "file_format": file_format,
        "by_column": lit(True),
        "part_bytes": part_bytes,
    }
    return inspect_files(files_df.withColumns(option_columns), read_all_rows)


def load_folder(
    spark: SparkSession,
    folder: str,
    inspected_df: DataFrame | None = None,
    schemas: Mapping[str, StructType] | None = None,
) -> LoadedDatasets:
    """Load a folder as named datasets, by extension. Malformed files are reported and skipped.

    Entries that share a name up to the first dot are unioned, with their schemas merged.
    JSON may be an array of records or an object of columns keyed by row label.
    ``schemas`` sets column types for any dataset. Pass ``inspected_df`` to avoid another scan
    if :func:`inspect_entries` has already run; only those files are then loaded.
    """
    root = str(StoragePath(spark, folder))
    if inspected_df is None:
        inspected_df = checkpoint(inspect_entries(list_files(spark, root)))
    files_df = inspected_df.filter(is_dataset_file() & ~is_hidden()).withColumns(
        {
            "entry": top_level_entry(),
            "dataset": extract_dataset_name(top_level_entry()),
            "status": load_status(),
        }
    )

    def read_group(group: Row) -> DataFrame:
        if IRREGULAR in group.quirks:
            uri = concat(lit(f"{root}/"), "file_path")
            files_with_uri_df = files_df.withColumn("file_uri", uri)
            parts_df = explode_file_parts(
                files_with_uri_df.filter(col("file_path").isin(group.paths))
            )
            schema = build_schema(group.leaves)
            if group.in_cells:
                return assemble_labelled_records(
                    decode_labelled_cells(parts_df), schema
                ).select("record.*")
            return flatten_records(decode_files(parts_df, schema, checked=True), None)
        paths = [escape_glob(f"{root}/{path}") for path in group.paths]
        options = (
            {}
            if group.paths == [group.entry]
            else {"basePath": f"{root}/{group.entry}"}
        )
        if group.file_format == "csv":
            return read_csv(spark, paths, MULTI_LINE in group.quirks, **options)
        if group.file_format == "json":
            return read_json(spark, paths, **options)
        return spark.read.options(**options).parquet(*paths)

    groups = _group_files_for_scan(files_df.filter(col("status") == "loaded"))
    dfs_by_dataset = defaultdict(list)
    for index, df in run_concurrently(
        spark, lambda index: read_group(groups[index]), range(len(groups))
    ).items():
        dataset = groups[index].dataset
        dfs_by_dataset[dataset].append(
            with_declared_types(df, dataset, (schemas or {}).get(dataset))
        )
    return LoadedDatasets(
        {name: _union_by_name(dfs) for name, dfs in dfs_by_dataset.items()}, files_df
    )


def with_declared_types(
    df: DataFrame, dataset: str, schema_override: StructType | None = None
) -> DataFrame:
    """Normalize column names and cast non-struct columns to their declared types.

    Types in ``schema_override`` take precedence over the dataset's declared schema.
    """
    df = normalize_columns(df)
    fields = {
        field.name: field
        for field in [*DATASET_SCHEMAS.get(dataset, []), *(schema_override or [])]
    }
    if not df.columns:
        return union_by_name(
            [df, create_empty_df(df.sparkSession, StructType([*fields.values()]))]
        )
    return df.withColumns(
        {
            name: coerce_column(df, name, field.dataType)
            for name, field in fields.items()
            if name in df.columns and not isinstance(field.dataType, StructType)
        }
    )


def _group_files_for_scan(files_df: DataFrame) -> list[Row]:
    """Group files that can share a scan and collect their paths to the driver for planning.

    Spark merges the schemas of JSON files, but infers CSV and Parquet schemas from a single file.
    """
    schema_key = when(col("file_format") != "json", col("schema"))
    split_by_column = is_split_by_column().alias("in_cells")
    groups_df = files_df.groupBy(
        "entry", "dataset", "file_format", "quirks", schema_key, split_by_column
    ).agg(
        sort_array(collect_list("file_path")).alias("paths"),
        flatten(collect_set("leaves")).alias("leaves"),
    )
    return sorted(groups_df.collect(), key=lambda group: group.paths[0])


def _union_by_name(dfs: list[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, casting columns with incompatible types to string."""
    types_by_column = defaultdict(set)
    for field in (field for df in dfs for field in df.schema):
        is_numeric = isinstance(field.dataType, NumericType)
        types_by_column[field.name].add(
            NumericType if is_numeric else type(field.dataType)
        )
    conflicting_columns = [
        name for name, types in types_by_column.items() if len(types) > 1
    ]
    return union_by_name(
        df.withColumns(
            {name: coerce_column(df, name, STRING) for name in conflicting_columns}
        )
        for df in dfs
    )
