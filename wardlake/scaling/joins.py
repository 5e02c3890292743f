"""Join helpers that choose a broadcast, shuffle or salted join based on measured sizes."""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    xxhash64,
)

from wardlake.functions.columns import quoted_column, row_hash
from wardlake.scaling.bitmaps import MARKED, bitmap, most_bits, with_mark
from wardlake.scaling.frames import has_more_rows_than
from wardlake.scaling.scratch import checkpoint
from wardlake.scaling.settings import (
    get_max_broadcast_bytes,
    get_max_broadcast_rows,
    get_max_splits,
    get_shuffle_partitions,
    get_small_group_rows,
)

SALT_COLUMN = "_piece"
SALT_COUNT_COLUMN = "_pieces"

_BITS_PER_KEY = 64


def can_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast row limit.

    This executes its plan, so pass a stored or checkpointed DataFrame.
    """
    return not has_more_rows_than(df, get_max_broadcast_rows(df.sparkSession))


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Add a broadcast hint if the lookup is small enough; a larger one uses a shuffle join."""
    return broadcast(lookup_df) if can_broadcast(lookup_df) else lookup_df


def build_key_filter(keys: DataFrame) -> Callable[[DataFrame], DataFrame]:
    """Build a semi-join filter on ``keys``, a checkpointed single-column DataFrame.

    If there are too many keys to broadcast, a bitmap of their hashes is broadcast instead. It drops
    nearly all non-matching rows during the scan, so only the rest are shuffled for the exact join.
    """
    (key,) = keys.columns
    if can_broadcast(keys):
        return lambda df: df.join(broadcast(keys), key, "left_semi")
    bit_index = pmod(
        xxhash64(key), min(keys.count() * _BITS_PER_KEY, most_bits(keys.sparkSession))
    )
    bitmap_df = checkpoint(bitmap(keys, bit_index))

    def filter_by_keys(df: DataFrame) -> DataFrame:
        return (
            with_mark(df, bit_index, bitmap_df)
            .filter(MARKED)
            .drop(MARKED)
            .join(keys, key, "left_semi")
        )

    return filter_by_keys


def find_skewed_keys(
    weights_df: DataFrame, keys: Sequence[str], weight: Column
) -> DataFrame:
    """Return the skewed keys, each with its number of salt buckets.

    The result has at most one key per shuffle partition, so it is safe to broadcast. Any key
    excluded by that limit weighs less than an average partition.
    """
    spark = weights_df.sparkSession
    skew_threshold = get_small_group_rows(spark)
    skewed_df = (
        weights_df.filter(weight > skew_threshold)
        .orderBy(weight.desc(), *keys)
        .limit(get_shuffle_partitions(spark))
    )
    salt_count = least(weight / skew_threshold, lit(get_max_splits(spark)))
    return skewed_df.withColumn(SALT_COUNT_COLUMN, ceil(salt_count).cast("int"))


def join_hot_keys(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Inner or left join ``facts`` to a ``dimension`` with few rows per key, handling key skew.

    A small dimension is broadcast. Otherwise, fact rows are counted per key and hot keys are
    salted, with their dimension rows replicated to every salt bucket. The salt is a hash of the
    row, so large numbers of identical rows should be aggregated beforehand.
    """
    dimension = checkpoint(dimension)
    if can_broadcast(dimension) and not _exceeds_broadcast_bytes(dimension):
        return facts.join(broadcast(dimension), list(keys), how)
    counts_df = facts.groupBy(*keys).agg(count("*").alias("_rows"))
    hot_keys_df = broadcast(
        find_skewed_keys(counts_df, keys, col("_rows")).drop("_rows")
    )
    salt_count = coalesce(SALT_COUNT_COLUMN, lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys_df, list(keys), "left")
            .withColumn(SALT_COLUMN, salt)
            .drop(SALT_COUNT_COLUMN)
        )

    salted_df = with_salt(facts, pmod(row_hash(facts), salt_count))
    replicated_df = with_salt(dimension, explode(sequence(lit(0), salt_count - 1)))
    return salted_df.join(replicated_df, [*keys, SALT_COLUMN], how).drop(SALT_COLUMN)


def _exceeds_broadcast_bytes(df: DataFrame) -> bool:
    """Check whether variable-length columns exceed the byte limit, which even a few rows can do."""
    variable_length_columns = [
        name for name, dtype in df.dtypes if re.search("string|binary|array|map", dtype)
    ]
    if not variable_length_columns:
        return False
    row_text = concat_ws(
        "", *(quoted_column(name).cast("string") for name in variable_length_columns)
    )
    total_bytes = df.agg(F.sum(octet_length(row_text))).first()[0] or 0
    return total_bytes > get_max_broadcast_bytes(df.sparkSession)
