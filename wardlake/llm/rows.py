"""Helpers for processing documents in bounded Arrow batches and adding the results as columns."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    regexp_count,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardlake.functions.columns import ColumnOrName, optimizer_barrier

# A word is a run of characters other than ASCII whitespace, consistent with ``bytes.split``.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_KEY_TYPE = "struct<id: bigint, print: bigint>"
KEY_FIELD = f"key {_KEY_TYPE}"

_BATCH_BYTES = 1 << 20

BatchTransform = Callable[[pa.RecordBatch], Sequence[object]]


def document_key(*extra_cols: ColumnOrName) -> Column:
    """Build a key from the id and a content hash to distinguish rows with duplicate or null ids."""
    content_hash = xxhash64(
        *(coalesce(column, lit("\0")) for column in ("text", *extra_cols))
    )
    # Stored keys have nullable fields. Joining on any other type would add a cast and a shuffle.
    return struct("doc_id", content_hash).cast(_KEY_TYPE)


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce("text", lit(""))


def word_count(text: Column) -> Column:
    """Count the words in ``text``."""
    return regexp_count(text, lit(WORD_PATTERN)).cast("bigint")


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``func``. In a lambda, Spark would recompute it per element."""
    return F.transform(array(value), lambda x: func(x))[0]


def get_unused_column_name(df: DataFrame, candidate: str) -> str:
    """Append underscores to ``candidate`` until it does not collide with a column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate += "_"
    return candidate


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add the fields of an expensive struct as columns. Downstream filters do not recompute it."""
    struct_col = get_unused_column_name(df, "record")
    return _flatten_struct(
        df.withColumn(struct_col, optimizer_barrier(struct_expr)), struct_col
    )


def join_results(df: DataFrame, join_key: Column, results_df: DataFrame) -> DataFrame:
    """Left join the non-key columns of ``results_df``, which must be unique on ``key``."""
    left_key, right_key, struct_col = (
        get_unused_column_name(df, name) for name in ("key", "found", "record")
    )
    packed_df = results_df.select(
        col("key").alias(right_key),
        struct(*results_df.drop("key").columns).alias(struct_col),
    )
    # Use a shuffle hash join built on the narrow side to avoid sorting the texts.
    joined_df = df.withColumn(left_key, join_key).join(
        packed_df.hint("shuffle_hash"), col(left_key) == col(right_key), "left"
    )
    return _flatten_struct(joined_df.drop(left_key, right_key), struct_col)


def _flatten_struct(df: DataFrame, struct_col: str) -> DataFrame:
    field_names = df.schema[struct_col].dataType.names
    return df.withColumns({name: col(struct_col)[name] for name in field_names}).drop(
        struct_col
    )


def map_batches(
    df: DataFrame,
    transform_factory: Callable[[], BatchTransform],
    fields: str,
    sized_by: str = "text",
    batch_size: int = _BATCH_BYTES,
) -> DataFrame:
    """Add ``fields``, computed in Python on batches with about ``batch_size`` of ``sized_by`` data.

    ``transform_factory`` runs once per non-empty task. It returns a function that maps a batch to
    one sequence of values per field. Freed memory is released to the operating system.
    """
    added_schema = StructType.fromDDL(fields)
    arrow_types = fields_to_arrow_schema(fields).types
    input_cols = df.columns
    passthrough_schema = df.drop(*added_schema.names).schema

    def append_fields(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transform = None
        renamed_batches = (batch.rename_columns(input_cols) for batch in batches)
        for batch in split_batches_by_size(renamed_batches, sized_by, batch_size):
            transform = transform or transform_factory()
            results = [
                pa.array(values, arrow_type)
                for values, arrow_type in zip(transform(batch), arrow_types)
            ]
            yield pa.record_batch(
                [*batch.select(passthrough_schema.names).columns, *results],
                [*passthrough_schema.names, *added_schema.names],
            )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with _use_system_memory_pool() as pool:
            for batch in append_fields(batches):
                pool.release_unused()
                yield batch

    # Use positional column names, as Spark would parse a dot in a name as a nested field.
    positional_df = df.toDF(*(f"column_{i}" for i in range(len(input_cols))))
    return positional_df.mapInArrow(
        process_partition,
        StructType([*passthrough_schema.fields, *added_schema.fields]),
    )


@contextmanager
def _use_system_memory_pool() -> Iterator[pa.MemoryPool]:
    """Switch Arrow to the system allocator that NumPy uses, and release unused memory on exit.

    A Python worker outlives its task. With Arrow's default allocator, an idle worker would stay
    near its peak memory usage, on top of whatever the executor's later tasks need.
    """
    previous_pool = pa.default_memory_pool()
    pool = pa.system_memory_pool()
    previous_pool.release_unused()
    pa.set_memory_pool(pool)
    try:
        yield pool
    finally:
        pa.set_memory_pool(previous_pool)
        pool.release_unused()


def split_batches_by_size(
    batches: Iterable[pa.RecordBatch], sized_by: str, target_size: int = _BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the cumulative length of a column's values. A value is never split."""
    for batch in batches:
        values = batch[sized_by]
        length_fn = (
            pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
        )
        cumulative_sizes = np.cumsum(
            length_fn(values).fill_null(0).to_numpy(), dtype=np.int64
        )
        split_points = np.flatnonzero(
            np.diff(cumulative_sizes // target_size, prepend=-1)
        )
        for start, end in pairwise([*split_points, batch.num_rows]):
            yield batch.slice(start, end - start)


def get_text_bytes(batch: pa.RecordBatch | pa.Table) -> list[bytes]:
    """Return the ``text`` values as UTF-8 bytes, treating nulls as empty."""
    return batch["text"].cast(pa.large_binary()).fill_null(b"").to_pylist()


def get_text_strings(batch: pa.RecordBatch) -> list[str]:
    """Return the ``text`` values, treating nulls as empty. Invalid UTF-8 becomes U+FFFD."""
    return [text.decode(errors="replace") for text in get_text_bytes(batch)]


def fields_to_arrow_schema(fields: str) -> pa.Schema:
    """Convert a Spark DDL field list to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(fields))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))
