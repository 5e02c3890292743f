"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of edges
never grows, and each iteration roughly halves the length of a path.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    greatest,
    isnotnull,
    least,
    when,
)

from wardlake.scaling.frames import has_more_rows_than
from wardlake.scaling.joins import join_hot_keys
from wardlake.scaling.scratch import checkpoint
from wardlake.scaling.settings import get_small_group_rows

_JoinFunction = Callable[[DataFrame, DataFrame, list[str], str], DataFrame]


def connected_components(edge_list_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column edge list to ``root``, the smallest node in its component.

    Root nodes are not listed under ``node``.
    """
    endpoint_columns = edge_list_df.columns
    edges_df = checkpoint(
        edge_list_df.select(
            greatest(*endpoint_columns).alias("high"),
            least(*endpoint_columns).alias("low"),
        )
        .filter(col("high") != col("low"))
        .distinct()
    )
    may_be_skewed = has_more_rows_than(
        edges_df, get_small_group_rows(edge_list_df.sparkSession)
    )
    join_fn = join_hot_keys if may_be_skewed else DataFrame.join
    while True:
        updated_df = checkpoint(
            _small_star(checkpoint(_large_star(edges_df, join_fn)), join_fn)
        )
        edges_df = updated_df.drop("moved")
        if updated_df.filter("moved").isEmpty():
            return edges_df.toDF("node", "root")


def _find_min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("high").agg(F.min("low").alias("lowest"))


def _large_star(edges_df: DataFrame, join_fn: _JoinFunction) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if smaller."""
    min_neighbours_df = _find_min_neighbours(edges_df).withColumnRenamed("high", "low")
    return join_fn(edges_df, min_neighbours_df, ["low"], "left").select(
        "high",
        coalesce("lowest", "low").alias("low"),
        isnotnull("lowest").alias("moved"),
    )


def _small_star(edges_df: DataFrame, join_fn: _JoinFunction) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    is_rewired = col("low") != col("lowest")
    return (
        join_fn(edges_df, _find_min_neighbours(edges_df), ["high"], "inner")
        .select(
            when(is_rewired, col("low")).otherwise(col("high")).alias("high"),
            col("lowest").alias("low"),
            (col("moved") | is_rewired).alias("moved"),
        )
        .groupBy("high", "low")
        .agg(bool_or("moved").alias("moved"))
    )
