"""Skew-tolerant ranking and ordering within groups.

A window sorts each group in a single task, so large groups are first range-partitioned into
slices. The window runs per slice, and a small lookup supplies each slice's offset and preceding
row. Slice boundaries come from a sample, which affects only load balancing, never the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_list,
    get,
    lag,
    lit,
    max_by,
    min_by,
    row_number,
    size,
    sort_array,
    struct,
    when,
)

from wardlake.functions.columns import nulls_last_sort_key, optimizer_barrier
from wardlake.scaling.frames import has_more_rows_than
from wardlake.scaling.scratch import checkpoint
from wardlake.scaling.settings import get_max_splits, get_small_group_rows

_SAMPLES_PER_SLICE = 32


def first_per_key(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the row with the smallest ``rank`` per key, using map-side partial aggregation."""
    return _select_one_per_key(df, keys, min_by(_non_key_struct(df, keys), rank))


def last_per_key(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """Return the row with the largest ``rank`` per key."""
    return _select_one_per_key(df, keys, max_by(_non_key_struct(df, keys), rank))


def _non_key_struct(df: DataFrame, keys: Sequence[str]) -> Column:
    return struct(*(name for name in df.columns if name not in keys))


def _select_one_per_key(
    df: DataFrame, keys: Sequence[str], agg_expr: Column
) -> DataFrame:
    return (
        df.groupBy(*keys)
        .agg(agg_expr.alias("row"))
        .select(*keys, "row.*")
        .select(df.columns)
    )


def with_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    weight: str | None = None,
    sample_from: DataFrame | None = None,
) -> DataFrame:
    """Add each row's position within its group, sorted ascending by ``order_by`` with nulls last.

    Adds ``preceding``, the number of earlier rows; ``group_total``, the group's row count; and
    ``previous``, a struct of the previous row's ``order_by`` columns. If ``weight`` is given, that
    column is summed instead of counting rows. ``sample_from`` may be a cheaper DataFrame to sample
    with roughly the same rows, such as the same table before deduplication.
    """
    row_weight = col(weight) if weight else lit(1)
    boundaries_df, max_boundaries = _compute_slice_boundaries(
        df if sample_from is None else sample_from, keys, order_by
    )
    if not max_boundaries:
        return _with_window_position(df, keys, order_by, row_weight, struct(*order_by))

    # Both broadcast DataFrames have one entry per slice, and session settings cap the slice count.
    def assign_slices(how: str) -> DataFrame:
        return _with_slice(
            df.join(broadcast(boundaries_df), list(keys), how), order_by, max_boundaries
        )

    slice_keys = [*keys, "_slice"]
    last_value = max_by(struct(*order_by), nulls_last_sort_key(*order_by))
    slices_df = (
        assign_slices("inner").groupBy(*slice_keys).agg(F.sum(row_weight), last_value)
    )
    slices_df = slices_df.toDF(*slice_keys, "_size", "_last")
    offsets_df = _with_window_position(
        slices_df, keys, ["_slice"], col("_size"), col("_last")
    ).select(
        *slice_keys, struct("preceding", "group_total", "previous").alias("_carry")
    )
    return (
        _with_window_position(
            assign_slices("left"), slice_keys, order_by, row_weight, struct(*order_by)
        )
        .join(broadcast(offsets_df), slice_keys, "left")
        .select(
            *df.columns,
            (col("preceding") + coalesce("_carry.preceding", lit(0))).alias(
                "preceding"
            ),
            coalesce("_carry.group_total", "group_total").alias("group_total"),
            coalesce("previous", "_carry.previous").alias("previous"),
        )
    )


def with_rank(df: DataFrame, rank_column: str, largest: str, ties: str) -> DataFrame:
    """Add a global 1-based row number, ordered by numeric ``largest`` descending, then ``ties``."""
    keyed_df = checkpoint(df.withColumns({"_all": lit(0), "_negated": -col(largest)}))
    ranked_df = with_position(keyed_df, ["_all"], ["_negated", ties])
    return ranked_df.select(*df.columns, (col("preceding") + 1).alias(rank_column))


def _with_window_position(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    row_weight: Column,
    lag_expr: Column,
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*map(asc_nulls_last, order_by))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "preceding": F.sum(row_weight).over(running_window) - row_weight,
            "group_total": F.sum(row_weight).over(full_window),
            "previous": lag(lag_expr).over(window),
        }
    )


def _compute_slice_boundaries(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> tuple[DataFrame | None, int]:
    """Return each large group's sorted slice boundaries and the maximum boundary count per group.

    Across all groups there are only a few boundaries per shuffle partition, whatever the row count.
    """
    min_slice_rows = get_small_group_rows(df.sparkSession)
    if not has_more_rows_than(df, min_slice_rows):
        return None, 0
    slice_rows = max(min_slice_rows, df.count() // get_max_splits(df.sparkSession))
    stride = min(_SAMPLES_PER_SLICE, slice_rows)
    boundaries_df = checkpoint(
        df.sample(stride / slice_rows, seed=0)
        .select(*keys, nulls_last_sort_key(*order_by).alias("_cut"))
        .withColumn(
            "_nth", row_number().over(Window.partitionBy(*keys).orderBy("_cut"))
        )
        .filter(col("_nth") % stride == 0)
        .groupBy(*keys)
        .agg(sort_array(collect_list("_cut")).alias("_cuts"))
    )
    return boundaries_df, boundaries_df.agg(F.max(size("_cuts"))).first()[0] or 0


def _with_slice(
    df: DataFrame, order_by: Sequence[str], max_boundaries: int
) -> DataFrame:
    """Add ``_slice``, a 1-based index from a binary search of ``_cuts`` (0 for unsplit groups)."""
    sliced_df = df.withColumns(
        {
            "_place": nulls_last_sort_key(*order_by),
            "_slice": col("_cuts").isNotNull().cast("int"),
        }
    )
    for power in reversed(range(max_boundaries.bit_length())):
        candidate_slice = col("_slice") + 2**power
        reaches_boundary = get("_cuts", candidate_slice - 2) <= col("_place")
        sliced_df = sliced_df.withColumn(
            "_slice", when(reaches_boundary, candidate_slice).otherwise(col("_slice"))
        )
    # Without a barrier, Spark inlines the join key down to the scan, tripling its size per step.
    return sliced_df.drop("_cuts", "_place").withColumn(
        "_slice", optimizer_barrier("_slice")
    )
