"""Tests for embedding near-duplicate detection against brute-force cosine similarity."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpus import find_components, create_test_df, get_min_id
from tests.support import collect_multiset
from wardlake.llm.embeddings import find_embedding_duplicates
from wardlake.llm.product_code import (
    ProductCode,
    choose_filters_per_vector,
    l2_normalize_rows,
    choose_codebook_size,
)

SCHEMA = "vec_id bigint, embedding array<double>"


def rotate_vectors(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize_rows(
        orthogonal
        - (orthogonal * unit_vectors).sum(axis=1, keepdims=True) * unit_vectors
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def test_neighbor_counts_and_components_match_brute_force(spark):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize_rows(rng.normal(size=(200, 32)))
    chain = [base_vectors[2:3]]
    for _ in range(10):
        chain.append(rotate_vectors(chain[-1], 0.97, rng))
    vectors = np.vstack(
        [
            base_vectors,
            rotate_vectors(base_vectors[[0] * 150], 0.997, rng),
            rotate_vectors(base_vectors[[0] * 4], 0.985, rng),
            rotate_vectors(base_vectors[[0] * 10], 0.9, rng),
            base_vectors[[1] * 30] * 2,
            *chain,
            rotate_vectors(base_vectors[10:40], 0.9499, rng),
        ]
    )
    ids = rng.permutation(len(vectors)).tolist()
    adjacency = l2_normalize_rows(vectors) @ l2_normalize_rows(vectors).T >= 0.95
    components = find_components(len(ids), np.argwhere(adjacency).tolist())
    component_ids = [get_min_id(ids[i] for i in component) for component in components]
    expected = zip(
        ids, adjacency.sum(axis=1) - 1, component_ids, np.equal(ids, component_ids)
    )

    df = create_test_df(spark, list(zip(ids, vectors.tolist())), SCHEMA)
    assert collect_multiset(find_embedding_duplicates(df, tile_vectors=20)) == Counter(
        expected
    )


def test_invalid_vectors_have_no_matches_and_duplicate_rows_match(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, -math.inf],
    ] * 2
    rows = [
        *enumerate(invalid_vectors),
        (20, [3.0, 4.0]),
        (20, [3.0, 4.0]),
        (None, [3e300, 4e300]),
    ]
    rows += [(21, [3.0, 4.0, 0.0]), (22, [3e-300, 4e-300]), (None, [-1.0, 0.0])]
    assert collect_multiset(
        find_embedding_duplicates(create_test_df(spark, rows, SCHEMA))
    ) == Counter(
        [(vec_id, 0, vec_id, True) for vec_id in (*range(12), 21)]
        + [(20, 3, 20, True)] * 2
        + [(22, 3, 20, False), (None, 3, 20, False), (None, 0, None, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert find_embedding_duplicates(create_test_df(spark, [], SCHEMA)).collect() == []


def test_list_decoding_returns_all_filters_above_threshold():
    code = ProductCode(24, words=20, filters=9, seed=0)
    unit_vectors = l2_normalize_rows(np.random.default_rng(1).normal(size=(40, 24)))
    first, second, third = code.books
    directions = (first[:, None, None] + second[:, None] + third).reshape(-1, 24)
    row_indexes, filter_ids = code.decode(unit_vectors)
    for i, dot_products in enumerate(unit_vectors @ directions.T):
        threshold = min(code.height, np.sort(dot_products)[-6]) - 1e-9
        assert (
            sorted(filter_ids[row_indexes == i])
            == np.flatnonzero(dot_products >= threshold).tolist()
        )


@pytest.mark.parametrize("vectors", [1_000, 100_000])
def test_filters_have_high_recall_at_similarity_threshold(vectors):
    rng = np.random.default_rng(2)
    num_filters = choose_filters_per_vector(vectors)
    code = ProductCode(
        64, choose_codebook_size(vectors, num_filters), num_filters, seed=0
    )
    unit_vectors = l2_normalize_rows(rng.normal(size=(500, 64)))
    left, right = (
        set(zip(*code.decode(side)))
        for side in (unit_vectors, rotate_vectors(unit_vectors, 0.95, rng))
    )
    assert len({row for row, _ in left & right}) >= 0.97 * 500
