"""A data lake of named Parquet tables, organized into zones under one root."""

import json
from collections.abc import Iterable
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import coalesce, lit
from pyspark.sql.types import StructType

from wardlake.functions.columns import quoted
from wardlake.scaling.layout import gathered_by, gathered_if_rare
from wardlake.scaling.packing import unpack_records
from wardlake.scaling.scratch import create_scratch_dir
from wardlake.storage.paths import StoragePath
from wardlake.storage.unpacking import append_unpacked, can_unpack_in_arrow

RAW = "raw"
REFINED = "refined"
CONSUMPTION = "consumption"
# Rejected input, run reports and streaming checkpoints are stored alongside the three data zones.
QUARANTINE = "quarantine"
OPERATIONS = "operations"

_TABLE_METADATA_FILE = "_table.json"
_SUSPENDED_METADATA_FILE = "_suspended.json"
_WITHDRAWN = "_withdrawn"

# Page compression already handles values repeated across adjacent rows, whereas dictionary encoding
# and statistics hash and compare every value. Only patient_id is sorted enough for data skipping.
_REPETITIVE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.enable.dictionary": "false",
    "parquet.size.statistics.enabled": "false",
    "parquet.column.statistics.enabled": "false",
    "parquet.column.statistics.enabled#patient_id": "true",
}


class Lake:
    """A data lake at ``root``, or by default in a scratch directory deleted on application exit."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (
            StoragePath(spark, root) if root else create_scratch_dir(spark, "lake")
        )

    def path(self, *segments: str) -> StoragePath:
        """Return the path of a zone or of a location within it."""
        return self.root / "/".join(segments)

    def write(
        self,
        zone: str,
        table: str,
        df: DataFrame,
        partition_by: str | None = None,
        built_from: str | None = None,
        rescan: bool = False,
        repetitive: bool = False,
    ) -> DataFrame:
        """Overwrite a table and return the stored result.

        The metadata file holds the schema and ``built_from``, a fingerprint of the inputs. It is
        cleared first and written last, so it also serves as the commit marker.

        Set ``rescan`` if ``df`` is cheap to re-read, to avoid most of a partitioned write's
        shuffle. Set ``repetitive`` if adjacent rows share most values, as after a fan-out join.
        Packed rows (see :mod:`wardlake.scaling.packing`) are expanded into all their combinations.
        """
        table_dir = self.path(zone, table)
        metadata_path = self.path(zone, table, _TABLE_METADATA_FILE)
        if metadata_path.exists():
            metadata_path.write_text("")
        packed_df, df = df, unpack_records(df)
        if partition_by is None and can_unpack_in_arrow(packed_df, str(table_dir)):
            df.limit(0).write.parquet(str(table_dir), mode="overwrite")
            append_unpacked(packed_df, str(table_dir), statistics=["patient_id"])
        elif partition_by is None:
            _create_writer(df, repetitive).parquet(str(table_dir), mode="overwrite")
        else:
            balanced_df = (gathered_if_rare if rescan else gathered_by)(
                df, partition_by
            )
            _create_writer(balanced_df, repetitive).parquet(
                str(table_dir), "overwrite", partition_by
            )
            if not table_dir.has_subfolder():
                df.limit(0).write.parquet(str(table_dir), mode="append")
        return self._record(table_dir, df.schema, partition_by, built_from)

    def write_parts(
        self,
        zone: str,
        table: str,
        parts: Iterable[DataFrame],
        repetitive: bool = False,
    ) -> DataFrame:
        """Like :meth:`write`, but compute and write one or more DataFrames sequentially."""
        table_dir = self.path(zone, table)
        metadata_path = self.path(zone, table, _TABLE_METADATA_FILE)
        if metadata_path.exists():
            metadata_path.write_text("")
        for i, df in enumerate(parts):
            _create_writer(df, repetitive).parquet(
                str(table_dir), mode="append" if i else "overwrite"
            )
        return self._record(table_dir, df.schema, partition_by=None, built_from=None)

    def append(self, zone: str, table: str, df: DataFrame, partition_by: str) -> None:
        """Append to a partitioned table, creating it if needed.

        Each task adds one file to every partition it writes to.
        """
        table_dir = self.path(zone, table)
        if table_dir.exists():
            df = df.to(self.read(zone, table).schema.toNullable())
        df.write.parquet(str(table_dir), mode="append", partitionBy=partition_by)
        self._record(table_dir, df.schema, partition_by, built_from=None)

    def suspend(self, zone: str, table: str) -> None:
        """Make a table unavailable to readers while its files are swapped."""
        table_dir = self.path(zone, table)
        if (table_dir / _TABLE_METADATA_FILE).exists():
            (table_dir / _TABLE_METADATA_FILE).move_to(
                table_dir / _SUSPENDED_METADATA_FILE
            )

    def reinstate(self, zone: str, table: str) -> None:
        """Make a suspended table available to readers again."""
        table_dir = self.path(zone, table)
        (table_dir / _SUSPENDED_METADATA_FILE).move_to(table_dir / _TABLE_METADATA_FILE)

    def is_suspended(self, zone: str, table: str) -> bool:
        """Return whether a table was suspended and not since reinstated or overwritten."""
        return self.path(zone, table, _SUSPENDED_METADATA_FILE).exists()

    def withdraw(self, zone: str, table: str) -> None:
        """Invalidate a stale table. Its data files are retained until it is rewritten."""
        if self.path(zone, table).exists():
            self.path(zone, _WITHDRAWN, quote(table, safe="")).write_text("")
            self.path(zone, table, _TABLE_METADATA_FILE).write_text("")

    def withdrawn(self, zone: str) -> list[str]:
        """List the tables in a zone that were invalidated and have not been rewritten."""
        tables = map(unquote, self.path(zone, _WITHDRAWN).glob("*"))
        return [table for table in tables if not self.is_complete(zone, table)]

    def read(self, zone: str, table: str) -> DataFrame:
        """Read a committed table using the schema it was written with."""
        return self._scan(self.path(zone, table), self._complete_facts(zone, table))

    def partitioned_by(self, zone: str, table: str) -> str | None:
        """Return the partition column of a committed table, if any."""
        return self._complete_facts(zone, table)["partition_by"]

    def is_complete(self, zone: str, table: str, built_from: str | None = None) -> bool:
        """Return whether a table is committed and matches any given ``built_from`` fingerprint."""
        metadata = self._facts(zone, table)
        return metadata is not None and built_from in (None, metadata["built_from"])

    def _record(
        self,
        table_dir: StoragePath,
        schema: StructType,
        partition_by: str | None,
        built_from: str | None,
    ) -> DataFrame:
        metadata = {
            "schema": schema.jsonValue(),
            "partition_by": partition_by,
            "built_from": built_from,
        }
        (table_dir / _TABLE_METADATA_FILE).write_text(json.dumps(metadata))
        return self._scan(table_dir, metadata)

    def _complete_facts(self, zone: str, table: str) -> dict:
        metadata = self._facts(zone, table)
        if metadata is None:
            raise FileNotFoundError(f"No complete table at {self.path(zone, table)}")
        return metadata

    def _facts(self, zone: str, table: str) -> dict | None:
        metadata_path = self.path(zone, table, _TABLE_METADATA_FILE)
        try:
            return (
                json.loads(metadata_path.read_text())
                if metadata_path.exists()
                else None
            )
        except json.JSONDecodeError:
            return None

    def _scan(self, table_dir: StoragePath, metadata: dict) -> DataFrame:
        return read_table(
            table_dir, StructType.fromJson(metadata["schema"]), metadata["partition_by"]
        )


def _create_writer(df: DataFrame, repetitive: bool) -> DataFrameWriter:
    return df.write.options(**_REPETITIVE_WRITE_OPTIONS) if repetitive else df.write


def read_table(
    table_dir: StoragePath, schema: StructType, partition_by: str | None = None
) -> DataFrame:
    """Read Parquet with an explicit schema, preserving string partition values.

    The schema stops Spark from inferring a value like ``007`` as a number. Spark writes empty
    strings to the null partition; cleaned strings are never null, so null partition values are
    converted back to empty strings.
    """
    df = table_dir.spark.read.schema(schema).parquet(str(table_dir))
    if partition_by is None:
        return df
    restored_df = df.withColumn(partition_by, coalesce(partition_by, lit("")))
    return restored_df.select(*map(quoted, schema.names))
