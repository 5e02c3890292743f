"""Pack rows into arrays of structs. A row with several arrays represents their Cartesian product.

Joins of packed tables grow with the sum of their inputs, whereas flat joins grow with the product.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    call_function,
    collect_list,
    inline_outer,
    lit,
    monotonically_increasing_id,
    struct,
)

from wardlake.functions.columns import quoted_column

_PACKED_METADATA_KEY = "wardlake.packed"
_MAX_RECORDS_PER_ARRAY = 128


def pack_by_key(df: DataFrame, keys: Sequence[str], array_column: str) -> DataFrame:
    """Collect the non-key columns into arrays of structs per key. Partition ``df`` by key first.

    Array length is capped, so a key with many rows produces multiple arrays.
    """
    record = struct(
        *(quoted_column(column) for column in df.columns if column not in keys)
    )
    chunk_id = call_function(
        "div", monotonically_increasing_id(), lit(_MAX_RECORDS_PER_ARRAY)
    )
    return (
        df.sortWithinPartitions(*keys)
        .select(*keys, chunk_id.alias("_run"), record.alias(array_column))
        .groupBy(*keys, "_run")
        .agg(
            collect_list(array_column).alias(
                array_column, metadata={_PACKED_METADATA_KEY: True}
            )
        )
        .drop("_run")
    )


def get_packed_columns(df: DataFrame) -> list[str]:
    """Return the names of the array columns created by :func:`pack_by_key`."""
    return [field.name for field in df.schema if _PACKED_METADATA_KEY in field.metadata]


def unpack_records(df: DataFrame) -> DataFrame:
    """Explode packed arrays into their fields, one row per combination. Null arrays yield nulls."""
    for array_column in get_packed_columns(df):
        df = df.select(
            *(
                inline_outer(array_column) if c == array_column else quoted_column(c)
                for c in df.columns
            )
        )
    return df
