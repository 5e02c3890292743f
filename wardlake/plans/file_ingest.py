"""Incrementally ingest files that earlier runs have not processed."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, explode, isnull, lit, struct, when
from pyspark.sql.types import ArrayType, IntegerType

from wardlake.scaling.frames import run_concurrently, union_by_name
from wardlake.scaling.scratch import checkpoint
from wardlake.schemas import (
    DATASET_SCHEMAS,
    STRING,
    TIMESTAMP_NTZ,
    LONG,
    make_struct_type,
)
from wardlake.sources.deliveries import (
    build_dataset_tables,
    decode_cells,
    inspect_files,
    load_status,
    rejections,
    build_schema,
    cast_cells,
    log_rejected_files,
)
from wardlake.sources.files import extract_dataset_name, filter_by_paths
from wardlake.storage.batches import BatchLog
from wardlake.storage.lake import OPERATIONS, REFINED, Lake

SOURCE_FILE_COLUMN = "_source_file"

_UNDECLARED = "undeclared"
_LEDGER_SCHEMA = make_struct_type(
    file_path=STRING,
    modified_at=TIMESTAMP_NTZ,
    dataset=STRING,
    file_format=STRING,
    sha256_checksum=STRING,
    row_count=LONG,
    leaves=ArrayType(ArrayType(STRING)),
    error=STRING,
    run_no=IntegerType(),
    load_id=STRING,
    status=STRING,
    rows_added=LONG,
)


class IncrementalFileLoader:
    """Maintain one append-only table per dataset and a ledger of processed files.

    Each run writes to directories named after a new ``load_id``, then commits by appending to the
    ledger. Only committed loads are read, so a run that fails before committing adds no rows.
    With ``skip_resent``, a file is skipped if its dataset already has a byte-identical one.

    Datasets with a declared schema are stored typed. Senders can supply any number of others, so
    those are written together as string cells sorted by dataset and use schema-on-read.
    """

    def __init__(self, lake: Lake, name: str, skip_resent: bool = True):
        self._spark = lake.spark
        self._tables = lake.path(REFINED, name)
        self._ledger = BatchLog(lake.path(OPERATIONS, f"{name}_files"), _LEDGER_SCHEMA)
        self._skip_resent = skip_resent

    def run(self, files_df: DataFrame, run_no: int | None = None) -> None:
        """Ingest the files in ``files_df`` whose paths are not in the ledger.

        Files are recorded under ``run_no``, which defaults to the count of non-empty runs.
        """
        new_paths_df = checkpoint(
            files_df.select("file_path").join(self.ledger(), "file_path", "left_anti")
        )
        if not new_paths_df.isEmpty():
            self._load(filter_by_paths(files_df, new_paths_df), run_no)

    def _load(self, files_df: DataFrame, run_no: int | None) -> None:
        inspected_df = inspect_files(files_df)
        entries_df = checkpoint(
            inspected_df.withColumns(
                {"dataset": extract_dataset_name(), "status": load_status()}
            )
        )
        if self._skip_resent:
            entries_df = checkpoint(self._with_resent_marked(entries_df))
        log_rejected_files(rejections(entries_df))

        batch_no = len(self._ledger.batches()) + 1
        load_id = uuid.uuid4().hex
        is_loaded = col("status") == "loaded"
        loaded_df = entries_df.filter(is_loaded)
        is_declared = col("dataset").isin(*DATASET_SCHEMAS)
        tables = build_dataset_tables(
            files_df, loaded_df.filter(is_declared), SOURCE_FILE_COLUMN
        )
        cells_df = decode_cells(
            filter_by_paths(files_df, loaded_df.filter(~is_declared))
        )
        tables[_UNDECLARED] = cells_df.sortWithinPartitions("dataset")
        run_concurrently(
            self._spark,
            lambda dataset: tables[dataset].write.parquet(
                self._load_folder(dataset, load_id)
            ),
            tables,
        )
        audit_columns = {
            "run_no": lit(batch_no if run_no is None else run_no),
            "load_id": lit(load_id),
            "rows_added": when(is_loaded, col("row_count")).otherwise(0),
        }
        self._ledger.append(entries_df.withColumns(audit_columns), batch_no)

    def ledger(self) -> DataFrame:
        """Return each processed file's checksum, run, ``status``, ``error`` and ``rows_added``."""
        return self._ledger.read()

    def table(self, dataset: str) -> DataFrame:
        """Read all rows of a dataset, merging schemas across loads."""
        entries_df = self.ledger().filter(
            (col("dataset") == dataset) & (col("status") == "loaded")
        )
        load_ids = entries_df.agg(collect_set("load_id")).first()[0]
        if not load_ids:
            raise KeyError(f"No file of the dataset {dataset!r} has been loaded")
        table_name = dataset if dataset in DATASET_SCHEMAS else _UNDECLARED
        folders = (self._load_folder(table_name, load_id) for load_id in load_ids)
        df = self._spark.read.parquet(*folders, mergeSchema=True)
        if dataset in DATASET_SCHEMAS:
            return df
        leaf_paths = (
            entries_df.select(explode("leaves")).agg(collect_set("col")).first()[0]
        )
        return df.filter(col("dataset") == dataset).select(
            col("file_path").alias(SOURCE_FILE_COLUMN),
            *cast_cells(build_schema(leaf_paths)),
        )

    def _with_resent_marked(self, entries_df: DataFrame) -> DataFrame:
        """Mark readable duplicate files as ``resent``, except the recorded or earliest copy."""
        sort_key = struct(isnull("run_no"), "modified_at", "file_path")
        originals_df = (
            union_by_name([self.ledger(), entries_df])
            .groupBy("dataset", "file_format", "sha256_checksum")
            .agg(F.min(sort_key)["file_path"].alias("file_path"))
            .select("file_path", lit(True).alias("original"))
        )
        is_resent = (col("status") == "loaded") & isnull("original")
        return entries_df.join(originals_df, "file_path", "left").withColumn(
            "status", when(is_resent, "resent").otherwise(col("status"))
        )

    def _load_folder(self, dataset: str, load_id: str) -> str:
        return str(self._tables / dataset / load_id)


class FullRefreshFileLoader(IncrementalFileLoader):
    """Replace all tables on each run from the currently readable files, including duplicates."""

    def __init__(self, lake: Lake, name: str):
        super().__init__(lake, name, skip_resent=False)

    def run(self, files_df: DataFrame, run_no: int | None = None) -> None:
        """Ingest all files in ``files_df``. Readers see the old tables until the run commits."""
        self._load(files_df, run_no)

    def ledger(self) -> DataFrame:
        """Return the ledger entries of the last completed run."""
        return self._ledger.read(self._ledger.parts()[-1:])
