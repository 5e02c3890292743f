"""Blocking, tiling and connected-component helpers for similarity joins.

A similarity join assigns signatures to each item (a *node*) so that similar nodes share at least
one. Nodes that share signatures form a *block*, which is split into *tiles* small enough to compare
in one task. Candidate pairs are never materialised as rows: each tile emits only enough edges to
connect its matches.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
)

from wardlake.llm.staging import store

TILE_KEYS = ("block", "low", "high")


def assign_blocks(postings_df: DataFrame) -> DataFrame:
    """Keep rows that share a ``signature`` and add their blocking key, ``block``.

    The key is the minimum ``label`` per signature. Near-duplicates share hundreds of signatures but
    only a few minimum labels, so each is shuffled to a few blocks instead of hundreds.
    """
    signature_stats_df = postings_df.groupBy("signature").agg(
        F.min("label").alias("block"), count("*").alias("holders")
    )
    shared_signatures_df = store(
        signature_stats_df.filter(col("holders") > 1).drop("holders")
    )
    return postings_df.join(shared_signatures_df.hint("shuffle_hash"), "signature")


def build_anchored_tiles(members_df: DataFrame, capacity: int) -> DataFrame:
    """Hash-partition each block into tiles of about ``capacity``, each with the block's ``anchor``.

    ``members_df`` has columns ``block``, ``node``, ``anchor`` and ``block_weight``. A block within
    the capacity forms one tile. A larger block of near-duplicates is connected through its anchor
    in linear time; :func:`build_covering_tiles` then handles any nodes that remain unconnected.
    """
    num_buckets = _pieces(col("block_weight"), capacity)
    node_buckets = array(pmod(F.hash("node"), num_buckets))
    anchor_buckets = when(
        col("node") == col("anchor"), sequence(lit(0), num_buckets - 1)
    )
    return members_df.withColumn(
        "piece", explode(anchor_buckets.otherwise(node_buckets))
    ).withColumns({"low": col("piece"), "high": col("piece")})


def build_covering_tiles(members_df: DataFrame, capacity: int) -> DataFrame:
    """Build tiles that cover every cross-component pair within a block exactly once.

    ``members_df`` has columns ``block``, ``node``, ``component`` and ``weight``. Each block is
    hash-partitioned into buckets (``piece``) of about ``capacity``. A tile holds buckets ``low``
    and ``high``; if they differ, it covers only cross-bucket pairs. Buckets of a block's heaviest
    component are never paired with each other, so a large duplicate cluster with a few unrelated
    nodes takes linear time.
    """
    component_weights_df = members_df.groupBy("block", "component").agg(
        F.sum("weight").alias("weight")
    )
    block_stats_df = component_weights_df.groupBy("block").agg(
        F.max(struct("weight", "component")).alias("main"),
        F.sum("weight").alias("total"),
    )
    isolated_weight = when(col("total") > capacity, col("main.weight")).otherwise(0)
    bucket_plan_df = block_stats_df.filter(col("total") > col("main.weight")).select(
        "block",
        when(isolated_weight > 0, col("main.component")).alias("main"),
        _pieces(col("total") - isolated_weight, capacity).alias("mixed"),
        _pieces(isolated_weight, capacity).alias("pure"),
    )
    in_main_component = col("component") == col("main")
    num_mixed_buckets = col("mixed")
    num_main_buckets = col("pure")
    main_bucket = when(
        in_main_component, num_mixed_buckets + pmod(F.hash("node"), num_main_buckets)
    )
    num_partners = when(in_main_component, num_mixed_buckets).otherwise(
        num_mixed_buckets + num_main_buckets
    )
    return (
        members_df.join(store(bucket_plan_df), "block")
        .withColumn(
            "piece", main_bucket.otherwise(pmod(F.hash("node"), num_mixed_buckets))
        )
        .withColumn("partner", explode(sequence(lit(0), num_partners - 1)))
        .select(
            *members_df.columns,
            "piece",
            least("piece", "partner").alias("low"),
            greatest("piece", "partner").alias("high"),
        )
    )


def _pieces(weight: Column, capacity: int) -> Column:
    return ceil(weight / capacity).cast("int")


def with_component(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Add a ``component`` column with the node's root, defaulting to the node itself."""
    return (
        nodes_df.join(roots_df, "node", "left")
        .withColumn("component", coalesce("root", "node"))
        .drop("root")
    )


def with_component_min(nodes_df: DataFrame, roots_df: DataFrame) -> DataFrame:
    """Replace each node's ``first`` value with the minimum over its connected component."""
    components_df = with_component(nodes_df, roots_df)
    component_min_df = store(
        components_df.groupBy("component").agg(F.min("first").alias("first"))
    )
    return (
        components_df.drop("first")
        .join(component_min_df, "component")
        .drop("component")
    )
