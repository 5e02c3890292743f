"""Exactly-once streaming sinks, checkpointed in the lake."""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from wardlake.storage.batches import KeyedTable
from wardlake.storage.lake import OPERATIONS, Lake, read_table

# Without watermarks, state is never evicted. Use RocksDB to keep it on disk instead of the heap.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
_SETTINGS_LOCK = threading.Lock()


@dataclass(frozen=True)
class LiveTable:
    """A stream writer and its target table. ``read`` returns the table's current contents."""

    lake: Lake
    name: str
    writer: DataStreamWriter
    read: Callable[[], DataFrame]

    def start(self, **trigger_options: object) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint.

        ``trigger_options`` are passed to Spark, e.g. ``availableNow=True``. ``STATE_STORE_SETTINGS``
        apply to this query only and do not override values already set on the session.
        """
        writer = (
            self.writer.trigger(**trigger_options) if trigger_options else self.writer
        )
        checkpoint_path = self.lake.path(OPERATIONS, "streams", self.name)
        with _use_state_store_defaults(self.lake.spark):
            return writer.start(checkpointLocation=str(checkpoint_path))


def create_append_sink(
    df: DataFrame, lake: Lake, zone: str, name: str, partition_by: str | None = None
) -> LiveTable:
    """Create a sink that appends a stream to a Parquet table."""
    table_path = lake.path(zone, name).make_folder()
    writer = df.writeStream.format("parquet").option("path", str(table_path))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    return LiveTable(
        lake, name, writer, lambda: read_table(table_path, df.schema, partition_by)
    )


def create_upsert_sink(
    df: DataFrame, lake: Lake, zone: str, name: str, keys: Sequence[str]
) -> LiveTable:
    """Create a sink that upserts a streaming aggregation's updated rows after each micro-batch."""
    table = KeyedTable(lake.path(zone, name), df.schema, keys)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > table.last_batch():
            table.upsert(batch_df, batch_id)
        else:
            # A batch replayed after a restart must still execute so that its state is committed.
            batch_df.write.save(format="noop", mode="append")

    writer = df.writeStream.outputMode("update").foreachBatch(upsert_batch)
    return LiveTable(lake, name, writer, table.read)


@contextmanager
def _use_state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Temporarily set state store defaults, which a query copies from the session at startup."""
    with _SETTINGS_LOCK:
        unset_keys = [
            key for key in STATE_STORE_SETTINGS if spark.conf.get(key, None) is None
        ]
        try:
            for key in unset_keys:
                spark.conf.set(key, STATE_STORE_SETTINGS[key])
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)
