"""Compact the small files that appends create in a partitioned table.

Only small files are rewritten. Compacted files are staged outside the table, then a plan is saved
listing the moves that swap them for the old files. If the commit is interrupted, the next
compaction completes it, and the table is unavailable to readers until then. Replaced files are
retained under ``operations/compactions`` for an operator to expire.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    concat,
    count,
    format_string,
    lit,
    md5,
    pmod,
    substring_index,
)

from wardlake.functions.columns import row_hash
from wardlake.scaling.joins import join_hot_keys
from wardlake.scaling.scratch import checkpoint
from wardlake.sources.files import is_hidden, list_files, map_files, move_file
from wardlake.storage.lake import OPERATIONS, Lake
from wardlake.storage.manifest import partition_value, write_manifest
from wardlake.storage.paths import StoragePath, escape_glob

TARGET_BYTES = 128 << 20


def compact_table(
    lake: Lake, zone: str, table: str, target_bytes: int = TARGET_BYTES
) -> DataFrame:
    """Compact until each partition has at most one small file, then refresh the manifest.

    A file is small if it is under a quarter of ``target_bytes``. Returns each partition's value
    with its ``files_before`` and ``files_after`` counts.
    """
    work_dir = lake.path(OPERATIONS, "compactions", zone, table)
    if lake.is_suspended(zone, table):
        _commit_compaction(lake, zone, table, work_dir / work_dir.glob("*")[-1])
    partition_by = lake.partitioned_by(zone, table)

    before_df = after_df = _list_data_files(lake.path(zone, table))
    # Compacted files are smaller than their combined inputs, so they may need another pass.
    while not (
        small_files_df := _find_compaction_candidates(after_df, target_bytes)
    ).isEmpty():
        attempt_dir = work_dir / f"{int(max(work_dir.glob('*'), default=0)) + 1:09d}"
        _stage_compaction(lake, zone, table, small_files_df, attempt_dir)
        lake.suspend(zone, table)
        _commit_compaction(lake, zone, table, attempt_dir)
        after_df = _list_data_files(lake.path(zone, table))
    write_manifest(lake, zone)

    def count_files(files_df: DataFrame, count_col: str) -> DataFrame:
        return files_df.groupBy(partition_value(partition_by)).agg(
            count("*").alias(count_col)
        )

    return count_files(before_df, "files_before").join(
        count_files(after_df, "files_after"), partition_by
    )


def _list_data_files(path: StoragePath) -> DataFrame:
    files_df = list_files(path.spark, path).filter(
        ~is_hidden() & col("file_path").contains("/")
    )
    return files_df.withColumn("folder", substring_index("file_path", "/", 1))


def _find_compaction_candidates(files_df: DataFrame, target_bytes: int) -> DataFrame:
    """Return small files in partitions with more than one, plus each partition's target count."""
    small_files_df = files_df.filter(4 * col("size_bytes") < target_bytes)
    partition_stats_df = small_files_df.groupBy("folder").agg(
        count("*").alias("small"),
        ceil(F.sum("size_bytes") / target_bytes).alias("_files"),
    )
    return checkpoint(
        small_files_df.join(partition_stats_df.filter(col("small") > 1), "folder")
    )


def _stage_compaction(
    lake: Lake,
    zone: str,
    table: str,
    small_files_df: DataFrame,
    attempt_dir: StoragePath,
) -> None:
    table_dir = lake.path(zone, table)
    partition_by = lake.partitioned_by(zone, table)
    paths = [
        escape_glob(file.file_uri)
        for file in small_files_df.select("file_uri").collect()
    ]
    reader = lake.spark.read.schema(lake.read(zone, table).schema).option(
        "basePath", str(table_dir)
    )
    df = reader.parquet(*paths).fillna("", partition_by)
    file_counts_df = small_files_df.select(
        partition_value(partition_by), "_files"
    ).distinct()
    salted_df = join_hot_keys(df, file_counts_df, [partition_by])
    salted_df = salted_df.withColumn("_piece", pmod(row_hash(df), col("_files"))).drop(
        "_files"
    )
    salted_df.repartition(partition_by, "_piece").write.parquet(
        str(attempt_dir / "merged"), partitionBy=[partition_by, "_piece"]
    )

    archive_uri = concat(lit(f"{attempt_dir}/replaced/"), "file_path")
    relative_path = format_string("%s/merged-%s.parquet", "folder", md5("file_uri"))
    target_uri = concat(lit(f"{table_dir}/"), relative_path)
    moves_df = small_files_df.select("file_uri", archive_uri).union(
        _list_data_files(attempt_dir / "merged").select("file_uri", target_uri)
    )
    moves_df.toDF("source", "target").write.parquet(str(attempt_dir / "moves"))


def _commit_compaction(
    lake: Lake, zone: str, table: str, attempt_dir: StoragePath
) -> None:
    def apply_move(move: dict) -> list[dict]:
        move_file(move["source"], move["target"])
        return []

    moves_df = lake.spark.read.parquet(str(attempt_dir / "moves"))
    map_files(moves_df, apply_move, moves_df.schema).write.save(
        format="noop", mode="append"
    )
    lake.reinstate(zone, table)
