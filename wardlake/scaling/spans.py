"""Merge time intervals into episodes (gaps and islands)."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, lag, when


def merge_intervals(
    intervals_df: DataFrame,
    keys: Sequence[str],
    to_time_units: Callable[[Column], Column],
    gap: int,
    member_column: str | None = None,
) -> DataFrame:
    """Merge each group's ``start``-to-``end`` intervals that are less than ``gap`` apart.

    ``to_time_units`` converts a start or end to an integer in the same unit as ``gap``. Returns
    ``keys``, ``start`` and ``end`` per episode. If ``member_column`` is given, also returns
    ``members``, the distinct count of that column within the episode.

    Intervals that start in the same time bucket of width ``gap`` always share an episode, so they
    are pre-aggregated before sorting. Windows therefore run over buckets rather than rows, and
    their size is bounded by the time range regardless of the group's row count.
    """
    bounds = F.min("start").alias("start"), F.max("end").alias("end")
    bucketed_df = intervals_df.withColumn(
        "cell", floor(to_time_units(col("start")) / gap)
    )
    if member_column is None:
        aggregated_df = bucketed_df.groupBy(*keys, "cell").agg(*bounds)
        order_by = ["start"]
        count_exprs = []
    else:
        # Count a member in a bucket unless its previous bucket belongs to the same episode.
        member_window = Window.partitionBy(*keys, member_column).orderBy("cell")
        aggregated_df = (
            bucketed_df.groupBy(*keys, member_column, "cell")
            .agg(*bounds)
            .withColumn("last_seen", lag("start").over(member_window))
            .groupBy(
                *keys,
                "cell",
                floor(to_time_units(col("last_seen")) / gap).alias("last_cell")
            )
            .agg(*bounds, count("*").alias("members"))
        )
        already_counted = col("last_cell") >= col("first_cell")
        order_by = ["start", "last_cell"]
        count_exprs = [
            F.sum(when(already_counted, 0).otherwise(col("members"))).alias("members")
        ]

    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    previous_max_end = F.max("end").over(
        group_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_same_episode = (
        to_time_units(col("start")) - to_time_units(previous_max_end) < gap
    )
    return (
        aggregated_df.withColumn(
            "opens", when(is_same_episode, None).otherwise(col("cell"))
        )
        .withColumn("first_cell", F.max("opens").over(group_window))
        .groupBy(*keys, "first_cell")
        .agg(*bounds, *count_exprs)
        .drop("first_cell")
    )
