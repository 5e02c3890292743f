"""Find near-duplicate embeddings using spherical-cap filters.

1. Identical vectors are deduplicated into one node.
2. Each node is list-decoded to the filters that it passes (:mod:`.product_code`).
3. Nodes that share a filter are assigned to the same block (:mod:`.blocking`).
4. Each tile of a block verifies its cosine similarities with one matrix multiplication.

The members of a large block that lie within half the threshold angle of its centroid form a
*core*. The triangle inequality guarantees that they are all linked, so their links are counted
without pairwise comparisons.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    forall,
    greatest,
    lit,
    monotonically_increasing_id,
    posexplode,
    sort_array,
    sqrt,
    struct,
    transform,
    try_divide,
    xxhash64,
    zip_with,
)

from wardlake.llm import blocking
from wardlake.llm.product_code import (
    ProductCode,
    choose_filters_per_vector,
    l2_normalize_rows,
    choose_codebook_size,
)
from wardlake.llm.rows import evaluate_once, mix64
from wardlake.llm.staging import store
from wardlake.scaling.components import connected_components

_DECODE_BATCH_SIZE = 256
_MIN_CORE_BLOCK_SIZE = 16


def find_embedding_duplicates(
    vectors: DataFrame,
    min_cosine: float = 0.95,
    filters_per_vector: int | None = None,
    tile_vectors: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Link (``vec_id``, ``embedding``) rows whose cosine similarity is at least ``min_cosine``.

    Returns one row per input row, with only these columns: ``vec_id``; ``n_links``, the number of
    other directly linked rows; ``component_id``, the smallest id in the connected component; and
    ``kept``, whether ``vec_id`` equals ``component_id``.

    Pairs below the threshold are never linked. The default ``filters_per_vector`` gives about 99%
    recall at a similarity of exactly 0.95, and more above it. Lower thresholds need more filters.

    Vectors that are null, empty or zero, or contain a null or non-finite element, have no links.
    Vectors of different lengths are never linked. Duplicate rows link to each other. A row with a
    null id is linked like any other, but never supplies a component id and is never kept.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("The least cosine must lie in (0, 1].")
    is_valid = coalesce(_is_valid_vector(col("embedding")), lit(False))
    rows = vectors.select(col("vec_id").cast("bigint"), "embedding")
    digest = array(xxhash64("embedding"), xxhash64(lit(1), "embedding"))
    valid_rows = rows.filter(is_valid).withColumn("digest", digest)
    nodes = store(
        valid_rows.groupBy("digest")
        .agg(
            first("embedding").alias("embedding"),
            count("*").alias("copies"),
            F.min("vec_id").alias("first"),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    postings = _build_postings(nodes, filters_per_vector, seed)
    members = store(blocking.assign_blocks(postings).select("block", "node").distinct())
    links = store(_verify_links(nodes, members, min_cosine, tile_vectors))

    roots = connected_components(links.select("node", "other"))
    degrees = links.groupBy("node").agg(F.sum("links").alias("links"))
    nodes_with_degrees = nodes.drop("embedding").join(degrees, "node", "left")
    valid_results = valid_rows.join(
        blocking.with_component_min(nodes_with_degrees, roots), "digest"
    ).select("vec_id", coalesce("links", lit(0)) + col("copies") - 1, "first")
    return (
        valid_results.union(rows.filter(~is_valid).select("vec_id", lit(0), "vec_id"))
        .toDF("vec_id", "n_links", "component_id")
        .withColumn("kept", coalesce(col("vec_id") == col("component_id"), lit(False)))
    )


def _is_valid_vector(vector: Column) -> Column:
    is_finite = forall(vector, lambda x: F.abs(x) < math.inf)
    return is_finite & exists(vector, lambda x: x != 0)


def _build_postings(
    nodes: DataFrame, filters_per_vector: int | None, seed: int
) -> DataFrame:
    """Return one row for each node and each filter that it passes."""
    num_nodes = nodes.count()
    filters_per_vector = filters_per_vector or choose_filters_per_vector(num_nodes)
    codebook_size = choose_codebook_size(num_nodes, filters_per_vector)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        get_product_code = lru_cache(4)(
            lambda dim: ProductCode(dim, codebook_size, filters_per_vector, seed)
        )
        for batch in batches:
            dims = pc.list_value_length(batch["embedding"]).to_numpy()
            for dim in np.unique(dims).tolist():
                same_dim_rows = batch.filter(dims == dim)
                for start in range(0, len(same_dim_rows), _DECODE_BATCH_SIZE):
                    chunk = same_dim_rows.slice(start, _DECODE_BATCH_SIZE)
                    row_indices, filter_ids = get_product_code(dim).decode(
                        _extract_unit_vectors(chunk)
                    )
                    signatures = (
                        mix64(filter_ids.astype(np.uint64)).astype(np.int64) ^ dim
                    )
                    offsets = np.searchsorted(row_indices, np.arange(len(chunk) + 1))
                    signature_lists = pa.ListArray.from_arrays(offsets, signatures)
                    yield chunk.drop_columns("embedding").append_column(
                        "passed", signature_lists
                    )

    labeled_nodes = nodes.select("node", col("digest")[0].alias("label"), "embedding")
    decoded = labeled_nodes.repartition("node").mapInArrow(
        decode, "node bigint, label bigint, passed array<bigint>"
    )
    return store(decoded).select("node", "label", explode("passed").alias("signature"))


def _extract_unit_vectors(rows: pa.RecordBatch | pa.Table) -> np.ndarray:
    return l2_normalize_rows(
        pc.list_flatten(rows["embedding"]).to_numpy().reshape(len(rows), -1)
    )


def _verify_links(
    nodes: DataFrame, members: DataFrame, min_cosine: float, tile_capacity: int
) -> DataFrame:
    """Verify candidate pairs and return edges from ``node`` to an ``other`` in its component.

    Each edge carries a partial count of the node's ``links``.
    """

    def verify_tile(tile: pa.Table) -> pa.Table:
        return _find_tile_links(tile, min_cosine)

    memberships = (
        members.join(store(members.groupBy("block").count()), "block")
        .groupBy("node")
        .agg(
            collect_list("block").alias("blocks"),
            F.max(struct("count", "block")).alias("largest"),
        )
    )
    candidates = store(
        nodes.select("node", "embedding", "copies").join(memberships, "node")
    )
    core_links = store(
        _find_core_links(
            candidates.filter(col("largest.count") >= _MIN_CORE_BLOCK_SIZE), min_cosine
        )
    )
    members_with_component = blocking.with_component(
        members, core_links.select("node", col("other").alias("root"))
    )
    tiles = blocking.build_covering_tiles(
        members_with_component.withColumn("weight", lit(1)), tile_capacity
    )
    return (
        tiles.join(candidates.drop("largest"), "node")
        .groupBy(*blocking.TILE_KEYS)
        .applyInArrow(verify_tile, "node bigint, other bigint, links bigint")
        .unionByName(core_links)
    )


def _find_core_links(candidates: DataFrame, min_cosine: float) -> DataFrame:
    """Return the links within each core. A node can only be in the core of its largest block."""
    unit_vectors = candidates.select(
        "node",
        "copies",
        col("largest.block").alias("block"),
        _l2_normalize(col("embedding").cast("array<double>")).alias("unit"),
    )
    centroids = (
        unit_vectors.select("block", posexplode("unit"))
        .groupBy("block", "pos")
        .agg(F.sum("col").alias("total"))
        .groupBy("block")
        .agg(sort_array(collect_list(struct("pos", "total")))["total"].alias("centre"))
        .withColumn("centre", _l2_normalize(col("centre")))
    )
    half_angle_cosine = math.sqrt((1 + min_cosine) / 2) + 1e-9
    core_members = unit_vectors.join(store(centroids), "block").filter(
        _dot("unit", "centre") >= half_angle_cosine
    )
    core_members = store(core_members.select("node", "copies", "block"))
    core_totals = core_members.groupBy("block").agg(
        F.min("node").alias("other"), F.sum("copies").alias("all")
    )
    return core_members.join(store(core_totals), "block").select(
        "node", "other", (col("all") - col("copies")).alias("links")
    )


def _dot(left: Column | str, right: Column | str) -> Column:
    products = zip_with(left, right, lambda x, y: x * y)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def _l2_normalize(vector: Column) -> Column:
    def divide_elements(values: Column, divisor: Column) -> Column:
        return evaluate_once(
            divisor, lambda scale: transform(values, lambda x: try_divide(x, scale))
        )

    scaled = divide_elements(vector, greatest(array_max(vector), -array_min(vector)))
    return evaluate_once(
        scaled, lambda values: divide_elements(values, sqrt(_dot(values, values)))
    )


def _find_tile_links(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Verify a tile's pairs. A pair in several blocks counts only in the one with the lowest id."""
    nodes, components, pieces, copies = (
        tile[name].to_numpy() for name in ("node", "component", "piece", "copies")
    )
    unit_vectors = _extract_unit_vectors(tile)
    adjacency = np.triu(unit_vectors @ unit_vectors.T >= min_cosine) & (
        components[:, None] != components
    )
    if tile["low"][0] != tile["high"][0]:
        adjacency &= pieces[:, None] != pieces

    blocks = pc.list_flatten(tile["blocks"]).to_numpy()
    row_indices = np.repeat(
        np.arange(len(tile)), pc.list_value_length(tile["blocks"]).to_numpy()
    )
    is_earlier = blocks < tile["block"][0].as_py()
    earlier_blocks, col_indices = np.unique(blocks[is_earlier], return_inverse=True)
    membership = np.zeros((len(tile), len(earlier_blocks)), np.float32)
    membership[row_indices[is_earlier], col_indices] = 1
    adjacency &= membership @ membership.T == 0

    adjacency |= adjacency.T
    has_links = adjacency.any(axis=1)
    roots = nodes[_label_components(adjacency)]
    return pa.table(
        {"node": nodes, "other": roots, "links": adjacency @ copies}
    ).filter(has_links)


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]
