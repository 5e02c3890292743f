"""Tests for source mixing: targets, permutations and sampled output."""

from collections import Counter
from fractions import Fraction

import numpy as np
import pytest

from tests.llm.corpus import create_test_df, make_edge_case_rows
from tests.support import collect_multiset
from wardlake.llm.mixing import compute_capped_targets, mix_sources, permute_indexes
from wardlake.llm.queries import MIX_CONFIG

SMALL_BLOCK_CONFIG = MIX_CONFIG | {"block_words": 16, "shard_blocks": 50}


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def make_corpus() -> list[tuple]:
    sources = ["a", "a", "a", "B", "c", "c", None]
    texts = (" \n".join(f"{i}.{j}" for j in range(i * 37 % 500)) for i in range(400))
    return [
        (i, text, sources[i % 7]) for i, text in enumerate(texts)
    ] + make_edge_case_rows()


def compute_expected_targets(sizes: dict) -> dict:
    names = sorted(sizes, key=lambda name: (name is None, name))
    weights, capped = {name: (3, 1, 2)[i % 3] for i, name in enumerate(names)}, {}
    while True:
        remaining = 1.5 * sum(sizes.values()) - sum(capped.values())
        uncapped = {
            name: weight for name, weight in weights.items() if name not in capped
        }
        targets = {
            name: remaining * weight / sum(uncapped.values())
            for name, weight in uncapped.items()
        }
        newly_capped = {
            name: 2 * sizes[name] for name in targets if targets[name] > 2 * sizes[name]
        }
        if not newly_capped:
            return targets | capped
        capped |= newly_capped


@pytest.fixture(scope="module")
def mix(spark):
    return mix_sources(create_test_df(spark, make_corpus()), **SMALL_BLOCK_CONFIG)


def test_sources_meet_targets_and_documents_are_sampled_at_most_twice(mix):
    report = mix.report().collect()
    sizes = Counter()
    sampled_counts = Counter()
    assert Counter(row[:2] for row in report) == Counter(
        (r[0], len(words(r[1]))) for r in make_corpus()
    )
    for row in report:
        sizes[row.source] += row.size
        sampled_counts[row.source] += row.taken
    targets = compute_expected_targets(sizes)
    for row in report:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert abs(sampled_counts[row.source] - row.target) <= 8
        assert row.target // row.source_size * row.size <= row.taken <= 2 * row.size


def test_documents_and_shards_match_reported_word_counts(mix):
    documents = mix.documents().collect()
    shards = mix.shards().collect()
    word_counts = Counter(word for row in documents for word in words(row.text))
    assert mix.documents().columns == mix.docs.columns
    assert word_counts == Counter(word for row in shards for word in words(row.text))
    assert word_counts.total() == sum(row.taken for row in mix.report().collect())

    shard_sizes = Counter(row.shard for row in shards)
    assert {row[:2] for row in shards} == {
        (s, i) for s in shard_sizes for i in range(shard_sizes[s])
    }
    assert 40 <= min(shard_sizes.values()) and max(shard_sizes.values()) <= 51
    assert sum(len(words(row.text)) != 16 for row in shards) <= 2 * 6
    assert all(
        len({row.source for row in shards if row.shard == s}) > 2 for s in shard_sizes
    )


def test_mix_depends_on_seed_but_not_partitioning(spark, strained, mix):
    repartitioned = mix_sources(
        create_test_df(strained, make_corpus()[::-1]).repartition(5),
        **SMALL_BLOCK_CONFIG,
    )
    reseeded = mix_sources(
        create_test_df(spark, make_corpus()), **SMALL_BLOCK_CONFIG, seed=1
    )
    assert (
        collect_multiset(repartitioned.report())
        == collect_multiset(mix.report())
        != collect_multiset(reseeded.report())
    )


@pytest.mark.parametrize("rows", [[], [(1, None, None), (2, "unwanted", "b")]])
def test_samples_nothing_when_weighted_sources_are_empty(spark, rows):
    mixed = mix_sources(create_test_df(spark, rows), {None: 1})
    assert [row.taken for row in mixed.report().collect()] == [0] * len(rows)


def test_excess_is_redistributed_until_no_cap_is_exceeded():
    assert compute_capped_targets(Fraction(100), [3, 1, 2, 0], [10, 100, 50, 9]) == [
        10,
        40,
        50,
        0,
    ]


@pytest.mark.parametrize("size", [1, 2, 3, 16, 17, 1000])
def test_indexes_are_permuted(size):
    first, second = (
        permute_indexes(
            np.arange(size + 1),
            np.full(size + 1, size),
            np.full(size + 1, key, np.uint64),
        )
        for key in (1, 2)
    )
    assert (
        sorted(first) == sorted(second) == list(range(size + 1)) and first[-1] == size
    )
    assert size < 16 or (first != second).mean() > 0.5
