"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import re
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import col, collect_set, lit, when

from tests.llm.corpus import (
    find_components,
    replace_random_words,
    create_test_df,
    make_edge_case_rows,
    generate_text,
    get_min_id,
)
from tests.support import collect_multiset
from wardlake.llm import blocking, jaccard
from wardlake.llm.count_tree import CountTree, build_count_vectors
from wardlake.llm.jaccard import near_duplicates
from wardlake.llm.shingles import shingle_profiles, compute_shingle_hashes


def get_shingles(text: str | None, width: int) -> set[tuple[str, ...]]:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width, 0) + 1)
        if words
    }


def brute_force_near_duplicates(
    rows: list[tuple], width: int = 5, threshold_pct: int = 80
) -> Counter:
    shingle_sets = [get_shingles(row[1], width) for row in rows]
    edges = [
        (i, j)
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= threshold_pct * (len(left) + len(right) - overlap)
    ]
    return Counter(
        (row[0], len(shingles), get_min_id(rows[i][0] for i in component))
        for row, shingles, component in zip(
            rows, shingle_sets, find_components(len(rows), edges)
        )
    )


def make_corpus() -> list[tuple]:
    base_text = generate_text(1, 150)
    chain = [generate_text(2, 200)]
    boundary_words = generate_text(3, 104).split(" ")
    for step in range(12):
        chain.append(replace_random_words(chain[-1], step, 3))
    texts = [
        *(replace_random_words(base_text, seed, seed % 6) for seed in range(90)),
        *chain,
        *(" ".join(boundary_words[:num_words]) for num_words in (104, 84, 67)),
        *(
            f"{generate_text(4, 60)} {generate_text(100 + seed, seed % 14)}"
            for seed in range(40)
        ),
        "Short TEXT",
        "short\ttext\n",
        "É short",
        "é short",
    ]
    return [
        (1000 - i, text, "a") for i, text in enumerate(texts)
    ] + make_edge_case_rows()


@pytest.mark.parametrize(
    ("width", "percent", "tile"), [(5, 80, 128), (5, 80, 6), (2, 92, 9)]
)
def test_components_match_brute_force(spark, width, percent, tile):
    rows = make_corpus()
    actual = near_duplicates(
        create_test_df(spark, rows), width, percent / 100, tile
    ).collect()
    assert Counter(row[:3] for row in actual) == brute_force_near_duplicates(
        rows, width, percent
    )
    assert all(row.kept == (row.doc_id == row.component_id) for row in actual)


def test_duplicate_rows_are_profiled_once_and_all_reported(strained, monkeypatch):
    def spy_shingle_profiles(df, *args):
        profiled_counts.append(df.count())
        return shingle_profiles(df, *args)

    profiled_counts = []
    monkeypatch.setattr(jaccard, "shingle_profiles", spy_shingle_profiles)
    rows = [(None, generate_text(1, 200), "a")] * 50 + [
        (7, replace_random_words(generate_text(1, 200), 0, 1), "a")
    ]
    actual = near_duplicates(create_test_df(strained, rows)).drop("kept")
    assert collect_multiset(actual) == brute_force_near_duplicates(
        rows
    ) and profiled_counts == [2]


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "", None)]])
def test_corpus_without_words_has_no_duplicates(spark, rows):
    actual = near_duplicates(create_test_df(spark, rows))
    assert collect_multiset(
        actual, "doc_id", "n_shingles", "component_id"
    ) == brute_force_near_duplicates(rows)


def test_count_tree_finds_all_similar_sets_and_prunes_unrelated_sets():
    texts = [
        replace_random_words(generate_text(seed % 20, 120), seed, seed % 4)
        for seed in range(200)
    ]
    shingle_sets = [compute_shingle_hashes(text.encode(), 5) for text in texts]
    count_vectors = build_count_vectors(shingle_sets)
    tree = CountTree(count_vectors)
    for i in range(0, 200, 7):
        candidates = set(
            tree.search(count_vectors[i], Fraction(4, 5), np.ones(200, bool))
        )
        overlaps = np.array(
            [len(np.intersect1d(shingle_sets[i], other)) for other in shingle_sets]
        )
        union_sizes = (
            len(shingle_sets[i]) + np.array([*map(len, shingle_sets)]) - overlaps
        )
        assert set(np.flatnonzero(5 * overlaps >= 4 * union_sizes)) <= candidates
        assert {candidate % 20 for candidate in candidates} == {i % 20}


def test_tiling_size_is_linear_when_one_component_dominates(spark):
    node = col("id")
    members = spark.range(5000).select(
        lit(1).alias("block"),
        node.alias("node"),
        when(node < 3, node).otherwise(3).alias("component"),
        lit(1).alias("weight"),
    )
    tiles = (
        blocking.build_covering_tiles(members, 100)
        .groupBy(*blocking.TILE_KEYS)
        .agg(collect_set("node"))
    )
    tile_nodes = [set(row[-1]) for row in tiles.collect()]
    assert all({0, 1, 2} <= nodes and len(nodes) < 200 for nodes in tile_nodes)
    assert (
        set().union(*tile_nodes) == set(range(5000))
        and sum(map(len, tile_nodes)) < 5500
    )
