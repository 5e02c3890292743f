"""Backfill a live table by replaying the rows of a stored table."""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id
from pyspark.sql.types import StructType

from wardlake.storage.paths import StoragePath
from wardlake.streaming.feeds import read_feed
from wardlake.streaming.sinks import LiveTable

BACKFILL_BATCHES = 3


class Replay:
    """A stored table split into batches and replayed as the streaming source ``feed``.

    Delivered batches are retained under ``replay_dir``, so later replays emit only undelivered
    rows. These are found by an anti join on the ``identity`` column if given, and otherwise by
    ``exceptAll``, which preserves duplicates. Timestamps are not used as a cutoff, so
    late-arriving rows are not lost.
    """

    def __init__(
        self,
        rows: DataFrame,
        schema: StructType,
        replay_dir: StoragePath,
        identity: str | None = None,
        batches: int = BACKFILL_BATCHES,
    ):
        self._name = uuid.uuid4().hex
        self._waiting = replay_dir / "waiting" / self._name
        self._delivered = (replay_dir / "delivered").make_folder()
        self.feed = read_feed(rows.sparkSession, self._delivered, schema)

        if self._delivered.has_subfolder():
            reader = rows.sparkSession.read.schema(rows.schema)
            delivered_df = reader.parquet(
                str(self._delivered), recursiveFileLookup=True
            )
            rows = (
                rows.join(delivered_df, identity, "anti")
                if identity
                else rows.exceptAll(delivered_df)
            )
        batched_df = rows.withColumn("batch", monotonically_increasing_id() % batches)
        batched_df.write.parquet(str(self._waiting), partitionBy="batch")
        self.pending = self._waiting.glob("batch=*")

    def deliver_next(self) -> None:
        """Move the next pending batch, if any, into the feed's source directory."""
        if self.pending:
            target_dir = self._delivered / f"{self._name}-{len(self.pending)}"
            (self._waiting / self.pending.pop(0)).move_to(target_dir)


def backfill(live_table: LiveTable, *replays: Replay) -> DataFrame:
    """Replay historical data into a live table batch by batch and return the table.

    The query is stopped halfway and restarted from its checkpoint, as it would be during a
    deployment, so recovery is exercised before the table goes live.
    """
    num_batches = max(len(replay.pending) for replay in replays)
    for batches_in_run in (num_batches - num_batches // 2, num_batches // 2):
        query = live_table.start()
        try:
            query.processAllAvailable()
            for _ in range(batches_in_run):
                for replay in replays:
                    replay.deliver_next()
                query.processAllAvailable()
        finally:
            query.stop()
    return live_table.read()
