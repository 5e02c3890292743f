"""Expand packed rows into all their combinations and write them as a flat Parquet table.

Spark's writer encodes every value of every row. Here each task dictionary-encodes a record's
strings once and repeats only the dictionary indices.
"""

import re
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame

from wardlake.scaling.packing import get_packed_columns, unpack_records
from wardlake.sources.files import has_arrow_filesystem, writing

_ROWS_PER_GROUP = 1 << 17
# Types that round-trip unchanged when written to Parquet by Arrow and read by Spark.
_PRIMITIVE_TYPE_PATTERN = re.compile(
    r"string|binary|boolean|(tiny|small|big)?int|float|double|decimal\(.*\)|date|timestamp(_ntz)?"
)


def can_unpack_in_arrow(df: DataFrame, table_dir: str) -> bool:
    """Return whether ``df`` is packed and :func:`append_unpacked` supports its types and path."""
    if not (get_packed_columns(df) and has_arrow_filesystem(table_dir)):
        return False
    return all(
        _PRIMITIVE_TYPE_PATTERN.fullmatch(dtype)
        for _, dtype in unpack_records(df).dtypes
    )


def append_unpacked(df: DataFrame, table_dir: str, statistics: Sequence[str]) -> None:
    """Unpack ``df`` into an empty table, writing statistics for the columns in ``statistics``.

    Files are named by partition ID, so a retried task overwrites its output instead of
    duplicating rows.
    """
    packed_cols = get_packed_columns(df)
    rows_per_group = _ROWS_PER_GROUP
    options = {
        "compression": "zstd",
        "store_schema": False,
        "write_statistics": list(statistics),
    }

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row_groups = (
            group
            for batch in batches
            for group in _expand_combinations(batch, packed_cols, rows_per_group)
        )
        if (first := next(row_groups, None)) is not None:
            uri = f"{table_dir}/part-{TaskContext.get().partitionId():05d}.zstd.parquet"
            with writing(uri) as file, pq.ParquetWriter(
                file, first.schema, **options
            ) as writer:
                for group in chain([first], row_groups):
                    writer.write(group)
        yield from ()

    df.mapInArrow(write_partition, "file_uri string").write.save(
        format="noop", mode="append"
    )


def _expand_combinations(
    batch: pa.RecordBatch, packed_cols: Sequence[str], rows_per_group: int
) -> Iterator[pa.RecordBatch]:
    """Yield the Cartesian product of each row's lists, at most ``rows_per_group`` rows at once."""
    lengths = {
        name: batch[name].value_lengths().fill_null(0).to_numpy()
        for name in packed_cols
    }
    counts = np.prod(
        [np.maximum(length, 1) for length in lengths.values()], 0, np.int64
    )
    offsets = np.concatenate([[0], np.cumsum(counts)])
    for start in range(0, offsets[-1], rows_per_group):
        end = min(start + rows_per_group, offsets[-1])
        low = np.searchsorted(offsets, start, "right") - 1
        high = np.searchsorted(offsets, end)
        parent_idx = np.repeat(
            np.arange(high - low), np.diff(offsets[low : high + 1].clip(start, end))
        )
        # A combination's index within its packed row is a mixed-radix number, one digit per list.
        combination_idx = np.arange(start, end) - offsets[low:high][parent_idx]
        stride = counts[low:high]
        columns = {}
        for name, values in zip(batch.schema.names, batch[low:high].columns):
            if name not in lengths:
                columns[name] = _repeat_values(values, pa.array(parent_idx))
                continue
            length = lengths[name][low:high]
            stride = stride // np.maximum(length, 1)
            element_idx, combination_idx = np.divmod(
                combination_idx, stride[parent_idx]
            )
            indices = pa.array(
                (np.cumsum(length) - length)[parent_idx] + element_idx,
                mask=(length == 0)[parent_idx],
            )
            records = values.flatten()
            for field, field_values in zip(records.type, records.flatten()):
                columns[field.name] = _repeat_values(field_values, indices)
        yield pa.RecordBatch.from_pydict(columns)


def _repeat_values(values: pa.Array, indices: pa.Array) -> pa.Array:
    use_dictionary = values.type in (
        pa.string(),
        pa.large_string(),
        pa.binary(),
        pa.large_binary(),
    )
    return (values.dictionary_encode() if use_dictionary else values).take(indices)
