"""Parquet tables that are updated incrementally in batches.

Each batch is written to its own numbered directory and is committed once Spark writes the
``_SUCCESS`` marker. Interrupted writes are therefore invisible to readers and safe to retry, and
write cost scales with the batch size rather than the table size. A table supports only one writer
at a time.

Compaction is tiered: every 20 batches can be merged into one directory, every 20 of those into
another, and so on. Each row is rewritten only a logarithmic number of times, and readers open only
a few dozen directories. Superseded directories are retained, as readers may still be using them.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from wardlake.scaling.frames import create_empty_df, union_by_name
from wardlake.scaling.joins import broadcast_if_small
from wardlake.scaling.ordering import last_per_key
from wardlake.scaling.scratch import checkpoint
from wardlake.storage.paths import StoragePath

MERGE_INTERVAL_BATCHES = 20

_SUCCESS_MARKER_KEY = "mapreduce.fileoutputcommitter.marksuccessfuljobs"

# The first and last batch ID in a directory, inclusive.
BatchRange = tuple[int, int]


class BatchLog:
    """An append-only table."""

    def __init__(
        self,
        path: StoragePath,
        schema: StructType,
        merge_every: int = MERGE_INTERVAL_BATCHES,
    ):
        self.folder = path
        self.schema = schema
        self._merge_every = merge_every

    def batches(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return [
            batch for first, last in self.parts() for batch in range(first, last + 1)
        ]

    def parts(self) -> list[BatchRange]:
        """Return the minimal list of committed ranges that covers all batches, oldest first."""
        markers = self.folder.glob("[0-9]*/_SUCCESS")
        range_ids = (marker.partition("/")[0].split("-") for marker in markers)
        parts: list[BatchRange] = []
        for first, negated_last in sorted(
            (int(ids[0]), -int(ids[-1])) for ids in range_ids
        ):
            if not parts or first > parts[-1][1]:
                parts.append((first, -negated_last))
        return parts

    def append(self, df: DataFrame, batch: int) -> DataFrame:
        """Write ``df`` as ``batch`` unless already committed, and return the stored batch."""
        self._write(df, (batch, batch))
        return self.read([(batch, batch)])

    def merge_up_to(
        self, batch: int, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Compact the largest tier that ``batch`` completes (20, 400, ... batches by default)."""
        tier_size = 1
        while (batch + 1) % (tier_size * self._merge_every) == 0:
            tier_size *= self._merge_every
        if tier_size > 1:
            first_batch = batch + 1 - tier_size
            parts = [part for part in self.parts() if first_batch <= part[0] <= batch]
            self._write(merge_fn(self.read(parts)), (first_batch, batch))

    def read(self, parts: Sequence[BatchRange] | None = None) -> DataFrame:
        """Read the given batch ranges, or all committed batches by default."""
        selected_parts = self.parts() if parts is None else parts
        if not selected_parts:
            return create_empty_df(self.folder.spark, self.schema)
        paths = (str(self._part_folder(part)) for part in selected_parts)
        return self.folder.spark.read.schema(self.schema).parquet(*paths)

    def _write(self, df: DataFrame, part: BatchRange) -> None:
        part_dir = self._part_folder(part)
        if not (part_dir / "_SUCCESS").exists():
            writer = df.to(self.schema).write.option(_SUCCESS_MARKER_KEY, "true")
            writer.parquet(str(part_dir), mode="overwrite")

    def _part_folder(self, part: BatchRange) -> StoragePath:
        return self.folder / "-".join(f"{batch:012d}" for batch in sorted(set(part)))


class KeyedTable:
    """A table with one current row per non-null key, backed by a changelog."""

    def __init__(
        self,
        path: StoragePath,
        schema: StructType,
        keys: Sequence[str],
        merge_every: int = MERGE_INTERVAL_BATCHES,
    ):
        fields = [StructField(field.name, field.dataType) for field in schema]
        meta_fields = [
            StructField("_batch", LongType()),
            StructField("_removed", BooleanType()),
        ]
        self.keys = list(keys)
        self.columns = schema.names
        self._changes = BatchLog(
            path / "changes", StructType(fields + meta_fields), merge_every
        )

    def last_batch(self) -> int:
        """Return the latest committed batch ID, or -1 if there is none."""
        return max((last for _, last in self._changes.parts()), default=-1)

    def read(self, keys_df: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the current rows that is unaffected by later batches.

        ``keys_df`` is a materialized DataFrame with a subset of the key columns to filter by. If
        it is small, it is broadcast so that non-matching rows are dropped before any shuffle.
        """
        parts = self._changes.parts()
        base_df, changes_df = self._changes.read(parts[:1]), self._changes.read(
            parts[1:]
        )
        if keys_df is not None and parts:
            lookup_df = broadcast_if_small(keys_df)
            base_df, changes_df = (
                df.join(lookup_df, keys_df.columns, "semi")
                for df in (base_df, changes_df)
            )
        if len(parts) < 2:
            return self._live(base_df)
        latest_df = self._newest(changes_df) if parts[2:] else changes_df
        return self._live(
            latest_df.unionByName(base_df.join(changes_df, self.keys, "left_anti"))
        )

    def upsert(
        self, df: DataFrame, batch: int | None = None, removed: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``removed``.

        ``df`` must have one row per key and share no keys with ``removed``. ``batch`` defaults to
        the next batch ID; a batch that is already committed is skipped.
        """
        batch = self.last_batch() + 1 if batch is None else batch
        change_dfs = [df.withColumn("_removed", lit(False))]
        if removed is not None:
            change_dfs.append(removed.select(*self.keys, lit(True).alias("_removed")))
        self._changes.append(
            union_by_name(change_dfs).withColumn("_batch", lit(batch)), batch
        )
        self._changes.merge_up_to(batch, self._newest)

    def merge(
        self, df: DataFrame, rank: Column, beats: Callable[[Column, Column], Column]
    ) -> None:
        """Upsert rows whose key is new or for which ``beats(rank, stored_rank)`` is true."""
        if self.last_batch() >= 0:
            df = checkpoint(df)
            stored_df = self.read(df.select(*self.keys)).select(
                *self.keys, rank.alias("_stored")
            )
            should_upsert = col("_stored").isNull() | beats(rank, col("_stored"))
            df = (
                df.join(stored_df, self.keys, "left")
                .filter(should_upsert)
                .drop("_stored")
            )
        self.upsert(df)

    def _newest(self, changes_df: DataFrame) -> DataFrame:
        return last_per_key(changes_df, self.keys, col("_batch"))

    def _live(self, changes_df: DataFrame) -> DataFrame:
        return changes_df.filter(~col("_removed")).select(*self.columns)
