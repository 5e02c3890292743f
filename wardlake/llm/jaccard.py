"""An exact Jaccard self-join on word shingles, using R-trees over count vectors.

1. Documents with identical shingle sets are deduplicated into one node.
2. Nodes that share a prefix shingle are assigned to the same block (:mod:`.shingles`,
   :mod:`.blocking`). This only partitions the index across the cluster and loses no similar pairs.
3. Each tile of a block indexes its count vectors in an R-tree, queries it for every member, and
   verifies the pairs that the similarity bound does not prune (:mod:`.count_tree`).
4. Linked nodes are grouped into connected components.

Pairs that are already connected are not verified again, so the cost of a cluster of
near-duplicates is linear in its size.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    first,
    isnull,
    max_by,
    monotonically_increasing_id,
    octet_length,
    posexplode,
    row_number,
    struct,
    xxhash64,
)

from wardlake.functions.columns import row_hash
from wardlake.llm import blocking
from wardlake.llm.count_tree import CountTree, build_count_vectors
from wardlake.llm.rows import (
    document_key,
    get_unused_column_name,
    get_text_bytes,
    text_or_empty,
)
from wardlake.llm.shingles import shingle_profiles, compute_shingle_hashes
from wardlake.llm.staging import store
from wardlake.scaling.components import connected_components
from wardlake.scaling.joins import find_skewed_keys

# When sizing tiles, a document's weight is its shingle count divided by this value, rounded up.
_SHINGLES_PER_WEIGHT = 4096


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = 128,
) -> DataFrame:
    """Cluster documents that are connected by a Jaccard similarity of at least ``threshold``.

    Returns one row per input row, with only these columns: ``doc_id``; ``n_shingles``;
    ``component_id``, the smallest id in the cluster; and ``kept``, which flags its first document.

    The threshold is inclusive. Null, empty and blank texts have no shingles and are never linked.
    Null ids sort last, so ``component_id`` is null only if every id in the cluster is null. Rows
    with the same id but different texts are treated as different documents, and duplicate rows
    get the same result. Shingles are compared by their 64-bit hashes.
    """
    clusters = _cluster_documents(
        docs, shingle_words, Fraction(str(threshold)), tile_documents
    )
    return clusters.select(
        col("key.id").alias("doc_id"),
        col("size").alias("n_shingles"),
        col("first.id").alias("component_id"),
        (col("key") == col("first")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    tile_documents: int = 128,
) -> DataFrame:
    """Return one row, with all input columns, per document that :func:`near_duplicates` keeps."""
    clusters = _cluster_documents(
        docs, shingle_words, Fraction(str(threshold)), tile_documents
    )
    key_col = get_unused_column_name(docs, "key")
    row_number_col = get_unused_column_name(docs, "copy")
    keys_to_drop = clusters.filter(col("key") != col("first")).select(
        col("key").alias(key_col)
    )
    return (
        docs.withColumn(key_col, document_key())
        .withColumn(
            row_number_col,
            row_number().over(Window.partitionBy(key_col).orderBy(row_hash(docs))),
        )
        .filter(col(row_number_col) == 1)
        .join(keys_to_drop, key_col, "left_anti")
        .drop(key_col, row_number_col)
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, threshold: Fraction, tile_capacity: int
) -> DataFrame:
    """Return each row's ``key`` and ``size``, and the key of the ``first`` document in its cluster.

    Rows with the same id and text cannot be spread across partitions, so skewed keys are
    deduplicated before clustering and joined back afterward.
    """
    if shingle_words < 1 or not 0 < threshold <= 1:
        raise ValueError(
            "Shingles need at least one word, and the threshold must lie in (0, 1]."
        )
    texts = docs.select(document_key().alias("key"), "text")
    row_sizes = store(texts.select("key", octet_length(text_or_empty()).alias("bytes")))
    corpus_bytes = row_sizes.agg(F.sum("bytes")).first()[0] or 0

    def cluster_texts(df: DataFrame) -> DataFrame:
        profiles = store(shingle_profiles(df, corpus_bytes, shingle_words, threshold))
        return _cluster_profiles(profiles, shingle_words, threshold, tile_capacity)

    duplicate_counts = (
        row_sizes.groupBy("key", "bytes").count().filter(col("count") > 1)
    )
    size_kb = col("count") * (col("bytes") / 1024 + 1)
    skewed_keys = broadcast(
        store(find_skewed_keys(duplicate_counts, ["key"], size_kb).select("key"))
    )
    if skewed_keys.isEmpty():
        return cluster_texts(texts)
    representatives = texts.join(skewed_keys, "key", "left_semi").distinct()
    clusters = store(
        cluster_texts(
            texts.join(skewed_keys, "key", "left_anti").union(representatives)
        )
    )
    skewed_results = row_sizes.select("key").join(
        broadcast(clusters.join(skewed_keys, "key", "left_semi")), "key"
    )
    return clusters.join(skewed_keys, "key", "left_anti").union(skewed_results)


def _cluster_profiles(
    profiles: DataFrame, shingle_words: int, threshold: Fraction, tile_capacity: int
) -> DataFrame:
    nodes = store(
        profiles.filter(col("size") > 0)
        .groupBy("digest")
        .agg(
            F.min(struct(isnull("key.id").alias("unnamed"), "key")).alias("first"),
            *(first(name).alias(name) for name in ("size", "shared", "prefix", "text")),
        )
        .withColumn("node", monotonically_increasing_id())
    )
    roots = _find_component_roots(nodes, shingle_words, threshold, tile_capacity)
    canonical_keys = blocking.with_component_min(
        nodes.select("node", "digest", "first"), roots
    )
    non_empty_docs = profiles.join(canonical_keys, "digest").select(
        "key", "size", "first.key"
    )
    empty_docs = profiles.filter(col("size") == 0).select("key", "size", "key")
    return non_empty_docs.union(empty_docs).toDF("key", "size", "first")


def _find_component_roots(
    nodes: DataFrame, shingle_words: int, threshold: Fraction, tile_capacity: int
) -> DataFrame:
    def join_tile(tile: pa.Table) -> pa.Table:
        return _find_spanning_links(tile, shingle_words, threshold)

    def find_links(tiles: DataFrame) -> DataFrame:
        tile_members = tiles.select(
            *blocking.TILE_KEYS, "piece", "node", "component", "reach"
        )
        members_with_text = tile_members.join(
            nodes.select("node", "text").dropna(), "node"
        )
        links = members_with_text.groupBy(*blocking.TILE_KEYS).applyInArrow(
            join_tile, "node bigint, other bigint"
        )
        return store(links)

    members = _find_block_candidates(nodes, threshold)
    singletons = members.withColumn("component", col("node"))
    roots = connected_components(
        find_links(blocking.build_anchored_tiles(singletons, tile_capacity))
    )
    oversized_blocks = members.filter(col("block_weight") > tile_capacity)
    if oversized_blocks.isEmpty():
        return roots
    missed_links = find_links(
        blocking.build_covering_tiles(
            store(blocking.with_component(oversized_blocks, roots)), tile_capacity
        )
    )
    return (
        roots
        if missed_links.isEmpty()
        else connected_components(roots.union(missed_links))
    )


def _find_block_candidates(nodes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the nodes of each block that could match another node in that block.

    ``reach`` is the number of a node's shingles from its first one in the block onward. It is an
    upper bound on the overlap of any pair whose rarest common shingle belongs to the block.
    """
    postings = nodes.select(
        "*", posexplode("prefix").alias("position", "signature")
    ).select(
        "signature",
        "node",
        "size",
        xxhash64("digest").alias("label"),
        (col("shared") - col("position")).alias("reach"),
    )
    members = store(
        blocking.assign_blocks(postings)
        .groupBy("block", "node", "size")
        .agg(F.max("reach").alias("reach"))
        .withColumn("weight", ceil(col("size") / _SHINGLES_PER_WEIGHT))
    )
    block_stats = members.groupBy("block").agg(
        F.sum("weight").alias("block_weight"),
        F.min("size").alias("smallest"),
        max_by("node", col("reach") / col("size")).alias("anchor"),
    )
    return members.join(store(block_stats), "block").filter(
        _is_similar(col("reach"), col("size") + col("smallest"), threshold)
    )


def _is_similar(overlap, total_size, threshold: Fraction):
    """Check whether an overlap meets the Jaccard threshold. Accepts scalars, arrays and columns."""
    return (
        overlap * threshold.denominator >= (total_size - overlap) * threshold.numerator
    )


def _find_spanning_links(
    tile: pa.Table, shingle_words: int, threshold: Fraction
) -> pa.Table:
    """Return a spanning forest of verified links that connects all similar pairs in a tile."""
    shingle_sets = [
        compute_shingle_hashes(text, shingle_words) for text in get_text_bytes(tile)
    ]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    nodes, components, pieces, max_overlaps = (
        tile[name].to_numpy().copy() for name in ("node", "component", "piece", "reach")
    )
    count_vectors = build_count_vectors(shingle_sets)
    tree = CountTree(count_vectors)
    unvisited = pieces == tile["high"][0].as_py()
    links = []
    for i in np.flatnonzero(pieces == tile["low"][0].as_py()):
        unvisited[i] = False
        candidate_mask = unvisited & (components != components[i])
        candidate_mask &= _is_similar(
            np.minimum(max_overlaps, max_overlaps[i]), sizes + sizes[i], threshold
        )
        for j in (
            tree.search(count_vectors[i], threshold, candidate_mask)
            if candidate_mask.any()
            else ()
        ):
            if components[j] == components[i]:
                continue
            positions = np.searchsorted(shingle_sets[i], shingle_sets[j])
            overlap = np.count_nonzero(
                shingle_sets[i].take(positions, mode="clip") == shingle_sets[j]
            )
            if _is_similar(overlap, sizes[i] + sizes[j], threshold):
                components[components == components[j]] = components[i]
                links.append((nodes[i], nodes[j]))
    endpoints = np.array(links, np.int64).reshape(-1, 2)
    return pa.table({"node": endpoints[:, 0], "other": endpoints[:, 1]})
