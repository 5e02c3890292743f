"""File tables: DataFrames with one row per file.

A file table has ``file_path``, relative to its folder, and ``modified_at``. The content is
either stored inline as ``file_bytes`` or streamed by tasks from ``file_uri``.
"""

import hashlib
import re
import uuid
from collections import deque
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import timezone
from itertools import islice

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnull,
    length,
    lit,
    regexp_count,
    regexp_substr,
    rlike,
    sha2,
    substring_index,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from wardlake.functions.columns import ColumnOrName
from wardlake.functions.parsing import coerce_column
from wardlake.scaling.frames import union_by_name
from wardlake.scaling.joins import broadcast_if_small, can_broadcast
from wardlake.scaling.scratch import checkpoint
from wardlake.schemas import STRING, TIMESTAMP_NTZ, LONG, make_struct_type
from wardlake.storage.paths import StoragePath

FORMATS = ("csv", "json", "parquet")

_LISTING_SCHEMA = make_struct_type(
    file_path=STRING, modified_at=TIMESTAMP_NTZ, size_bytes=LONG, file_uri=STRING
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
_CHUNK_BYTES = 1 << 22
_ROWS_PER_BATCH = 10_000
_FOLDERS_PER_TASK = 500


def file_name(path: ColumnOrName = "file_path") -> Column:
    """Return the basename of a path: the part after the last slash."""
    return substring_index(path, "/", -1)


def extract_dataset_name(path: ColumnOrName = "file_path") -> Column:
    """Extract the dataset name, which is the file name up to the first dot."""
    return substring_index(file_name(path), ".", 1)


def infer_file_format(path: ColumnOrName = "file_path") -> Column:
    """Infer ``csv``, ``json`` or ``parquet`` from the case-sensitive extension, otherwise null."""
    return regexp_substr(path, lit(rf"(?<=\.)(?:{'|'.join(FORMATS)})\z"))


def with_format(files_df: DataFrame) -> DataFrame:
    """Add ``file_format`` based on the file extension, unless the column already exists."""
    return (
        files_df
        if "file_format" in files_df.columns
        else files_df.withColumn("file_format", infer_file_format())
    )


def is_hidden(path: ColumnOrName = "file_path") -> Column:
    """Check whether a file or any parent folder is a marker or temporary path that readers skip."""
    return rlike(path, lit(r"(?:^|/)(?:\.|_[^/=]*(?:/|\z))"))


def filter_top_level_files(files_df: DataFrame) -> DataFrame:
    """Return the files directly inside a delivery folder, with paths like ``DELIVERY/NAME``."""
    return files_df.where(regexp_count("file_path", lit("/")) == 1)


def filter_dataset_files(
    files_df: DataFrame, dataset: str, file_format: str
) -> DataFrame:
    """Return the top-level files for the given dataset and format."""
    return filter_top_level_files(files_df).where(
        (extract_dataset_name() == dataset) & (infer_file_format() == file_format)
    )


def filter_by_paths(files_df: DataFrame, paths_df: DataFrame) -> DataFrame:
    """Return the files listed in ``paths_df``, a stored or checkpointed DataFrame.

    Usually either the included or the excluded paths are small enough to broadcast. File bytes are
    shuffled only when both sets are large.
    """
    included_df = paths_df.select("file_path")
    if can_broadcast(included_df):
        return files_df.join(broadcast(included_df), "file_path", "left_semi")
    excluded_df = checkpoint(
        files_df.select("file_path").join(included_df, "file_path", "left_anti")
    )
    return files_df.join(broadcast_if_small(excluded_df), "file_path", "left_anti")


def with_content_columns(files_df: DataFrame) -> DataFrame:
    """Return a file table that always has ``size_bytes``, ``file_bytes`` and ``file_uri``."""
    content = coerce_column(files_df, "file_bytes", BinaryType())
    return files_df.select(
        "file_path",
        "modified_at",
        coalesce(coerce_column(files_df, "size_bytes", LONG), length(content)).alias(
            "size_bytes"
        ),
        content.alias("file_bytes"),
        coerce_column(files_df, "file_uri", STRING).alias("file_uri"),
    )


def map_files(
    files_df: DataFrame, action: Callable[[dict], Iterable[dict]], schema: StructType
) -> DataFrame:
    """Apply ``action`` to each file within its partition and return the rows as a DataFrame."""
    arrow_schema = to_arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        results = (
            row
            for batch in batches
            for file in batch.to_pylist()
            for row in action(file)
        )
        while rows := list(islice(results, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    return files_df.mapInArrow(process_partition, schema)


def list_files(
    spark: SparkSession, folder: object, keep: Callable[[str], bool] = lambda name: True
) -> DataFrame:
    """Recursively list a folder into an evenly partitioned file table.

    ``keep`` filters the top-level entries by name. Each task lists a bounded number of folders
    and defers the rest to the next iteration, so large trees are listed in parallel.
    Unlike Spark's ``binaryFile`` source, this includes empty files and has no file size limit.
    """
    root = str(StoragePath(spark, folder))

    def list_subtree(folder_row: dict) -> Iterator[dict]:
        filesystem, base_path = _resolve_arrow_path(root)
        pending_folders = deque([folder_row["file_path"]])
        for _ in range(_FOLDERS_PER_TASK):
            if not pending_folders:
                break
            selector = arrow_fs.FileSelector(
                f"{base_path}/{pending_folders.popleft()}".rstrip("/")
            )
            for info in filesystem.get_file_info(selector):
                relative_path = info.path[len(base_path) + 1 :]
                if not keep(relative_path.partition("/")[0]):
                    continue
                if info.is_file:
                    yield {
                        "file_path": relative_path,
                        "modified_at": info.mtime.astimezone(timezone.utc).replace(
                            tzinfo=None
                        ),
                        "size_bytes": info.size,
                        "file_uri": f"{root}/{relative_path}",
                    }
                elif info.type == arrow_fs.FileType.Directory:
                    pending_folders.append(relative_path)
        yield from ({"file_path": folder_path} for folder_path in pending_folders)

    def repartition_by_path(df: DataFrame) -> DataFrame:
        return df.repartition(spark.sparkContext.defaultParallelism, "file_path")

    listing_dfs = []
    pending_df = spark.range(1, numPartitions=1).select(lit("").alias("file_path"))
    while True:
        listing_dfs.append(
            checkpoint(map_files(pending_df, list_subtree, _LISTING_SCHEMA))
        )
        unlisted_df = listing_dfs[-1].where(isnull("file_uri"))
        if unlisted_df.isEmpty():
            return repartition_by_path(
                union_by_name(listing_dfs).dropna(subset="file_uri")
            )
        pending_df = repartition_by_path(unlisted_df)


def compute_checksums(files_df: DataFrame) -> DataFrame:
    """Return ``file_path``, ``modified_at``, ``size_bytes`` and hex ``sha256_checksum`` per file.

    Files that no longer exist are omitted.
    """

    def hash_file(file: dict) -> list[dict]:
        try:
            return [{**file, "sha256_checksum": compute_sha256(file)}]
        except FileNotFoundError:
            return []

    files_df = with_content_columns(files_df)
    metadata_columns = ["file_path", "modified_at", "size_bytes"]
    inline_df = files_df.where(col("file_bytes").isNotNull()).select(
        *metadata_columns, sha2("file_bytes", 256).alias("sha256_checksum")
    )
    streamed_df = map_files(
        files_df.where(col("file_bytes").isNull()).select(
            *metadata_columns, "file_uri"
        ),
        hash_file,
        inline_df.schema,
    )
    return inline_df.unionByName(streamed_df)


def open_file(file: dict) -> pa.NativeFile:
    """Open a seekable stream over the content of a file table row."""
    if file.get("file_bytes") is not None:
        return pa.BufferReader(file["file_bytes"])
    filesystem, path = _resolve_arrow_path(file["file_uri"])
    return filesystem.open_input_file(path)


def compute_sha256(file: dict, sink: pa.NativeFile | None = None) -> str:
    """Compute a file's hex SHA-256 in constant memory, optionally copying to ``sink`` in one pass."""
    digest = hashlib.sha256()
    with open_file(file) as stream:
        while chunk := stream.read_buffer(_CHUNK_BYTES):
            digest.update(chunk)
            if sink is not None:
                sink.write(chunk)
    return digest.hexdigest()


@contextmanager
def writing(target_uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename on success, so a failed task leaves no partial target."""
    filesystem, target_path = _resolve_arrow_path(target_uri)
    folder = target_path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}.part"
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(temp_path, None) as stream:
        yield stream
    filesystem.move(temp_path, target_path)


def move_file(source_uri: str, target_uri: str) -> None:
    """Move a file within a filesystem. Idempotent: repeating a completed move is a no-op."""
    (filesystem, source_path), (_, target_path) = _resolve_arrow_path(
        source_uri
    ), _resolve_arrow_path(target_uri)
    if (
        filesystem.get_file_info(source_path).is_file
        or not filesystem.get_file_info(target_path).is_file
    ):
        filesystem.create_dir(target_path.rpartition("/")[0])
        filesystem.move(source_path, target_path)


def has_arrow_filesystem(uri: str) -> bool:
    """Check whether Arrow has a filesystem for a URI. Some URIs can be opened only by Spark."""
    try:
        _resolve_arrow_path(uri)
    except (pa.ArrowException, OSError, ImportError, ValueError):
        return False
    return True


def _resolve_arrow_path(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    """Resolve a qualified Hadoop path (not percent-encoded) to an Arrow filesystem and path."""
    scheme, authority, path = re.fullmatch(
        r"(?s)([^:]+):(?://([^/]*))?(.*)", uri
    ).groups("")
    filesystem, base_path = arrow_fs.FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}://{authority}/"
    )
    return filesystem, (base_path.rstrip("/") + path).rstrip("/")
