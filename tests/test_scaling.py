"""Skew-handling utilities return the same results as their naive equivalents."""

from collections import Counter, defaultdict
from random import Random
from types import SimpleNamespace

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, repeat

from tests.support import collect_multiset, get_executed_plan, get_max_task_share
from wardlake.scaling.components import connected_components
from wardlake.scaling.frames import run_concurrently
from wardlake.scaling.joins import broadcast_if_small, join_hot_keys
from wardlake.scaling.ordering import with_position, with_rank
from wardlake.scaling.scratch import (
    CHECKPOINT_SETTING,
    create_scratch_dir,
    get_checkpoint_dir,
)
from wardlake.scaling.settings import MAX_BROADCAST_BYTES, SMALL_GROUP_ROWS
from wardlake.scaling.spans import merge_intervals


def generate_skewed_keys(rng, size):
    return [
        "hot" if rng.random() < 0.6 else f"key {rng.randrange(40)}" for _ in range(size)
    ]


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_positions_match_reference_sort(request, session):
    rng = Random(1)
    rows = [
        (key, rng.choice([None, *range(150)])) for key in generate_skewed_keys(rng, 900)
    ]
    rows += [(None, 1), (None, None)]
    df = request.getfixturevalue(session).createDataFrame(rows, "key string, value int")
    groups = defaultdict(list)
    for key, value in sorted(rows, key=lambda row: (row[1] is None, row[1])):
        groups[key].append(value)
    assert collect_multiset(with_position(df, ["key"], ["value"])) == Counter(
        (key, value, index, len(values), (values[index - 1],) if index else None)
        for key, values in groups.items()
        for index, value in enumerate(values)
    )


def test_skewed_group_sort_is_distributed_across_tasks(uncoalesced):
    df = uncoalesced.range(20_000).select(
        lit("hot").alias("key"), F.hash("id").alias("value")
    )
    assert get_max_task_share(with_position(df, ["key"], ["value"])) < 0.35


def test_with_position_handles_thousands_of_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 4000)
    session.conf.set(SMALL_GROUP_ROWS, 10)
    df = session.range(100_000).withColumn("key", col("id") * 0)
    positions_df = with_position(df, ["key"], ["id"])
    assert positions_df.filter("preceding != id OR previous.id != id - 1").count() == 0


def test_ranks_cover_all_rows_without_gaps(strained):
    rows = [(f"name {index:03d}", index % 7) for index in range(300)]
    ranked_df = with_rank(
        strained.createDataFrame(rows, ["name", "score"]), "rank", "score", "name"
    )
    sorted_rows = sorted(rows, key=lambda row: (-row[1], row[0]))
    assert collect_multiset(ranked_df) == Counter(
        (*row, rank) for rank, row in enumerate(sorted_rows, 1)
    )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(strained, how):
    keys = generate_skewed_keys(Random(3), 500) + [None]
    fact_df = strained.createDataFrame(list(enumerate(keys)), "fact int, key string")
    labels = [("hot", "a"), ("hot", "b"), ("key 1", "c"), ("unused", "d"), (None, "e")]
    dim_df = strained.createDataFrame(labels, ["key", "label"])
    salted_df = join_hot_keys(fact_df, dim_df, ["key"], how)
    assert collect_multiset(salted_df) == collect_multiset(
        fact_df.join(dim_df, "key", how)
    )


def test_hot_key_join_to_large_dimension_is_distributed_across_tasks(uncoalesced):
    fact_df = uncoalesced.range(20_000, numPartitions=1).withColumn(
        "key", col("id") * 0
    )
    dim_df = uncoalesced.range(300_000).toDF("key").withColumn("label", col("key") + 1)
    assert get_max_task_share(join_hot_keys(fact_df, dim_df, ["key"])) < 0.35


def test_only_small_lookups_are_broadcast(strained):
    def get_join_plan(lookup_size):
        lookup_df = broadcast_if_small(strained.range(lookup_size))
        return get_executed_plan(strained.range(100).join(lookup_df, "id"))

    assert "Broadcast" in get_join_plan(4)
    assert "Broadcast" not in get_join_plan(5)


def test_merge_intervals_matches_sweep_line_reference(spark):
    rng = Random(4)
    starts = [
        (key, rng.randrange(-300, 1500)) for key in generate_skewed_keys(rng, 600)
    ]
    intervals = [
        (key, start, start + rng.randrange(6), rng.randrange(9))
        for key, start in starts
    ]
    expected = []
    for key, start, end, member in sorted(intervals):
        if not expected or expected[-1][0] != key or start - expected[-1][2] >= 3:
            expected.append([key, start, end, set()])
        expected[-1][2] = max(expected[-1][2], end)
        expected[-1][3].add(member)
    df = spark.createDataFrame(intervals, ["key", "start", "end", "member"])
    merged_df = merge_intervals(df, ["key"], lambda x: x, 3, "member")
    assert collect_multiset(merged_df) == Counter(
        (*interval, len(members)) for *interval, members in expected
    )


@pytest.mark.parametrize("session", ["spark", "strained"])
def test_connected_components_handles_chains_stars_and_cycles(request, session):
    nodes = Random(5).sample(range(1000), 160)
    chain = nodes[:70]
    star = nodes[70:150]
    cycle = nodes[150:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    edges += [*zip(cycle, cycle[1:] + cycle[:1]), (2000, 2000), edges[0]]
    edges_df = request.getfixturevalue(session).createDataFrame(edges, ["a", "b"])
    components_df = connected_components(edges_df)
    assert collect_multiset(components_df) == Counter(
        (node, min(group))
        for group in (chain, star, cycle)
        for node in group
        if node != min(group)
    )


def test_run_concurrently_waits_for_other_actions_before_raising(spark):
    results = []

    def action(divisor):
        results.append(spark.range(10 // divisor).count())

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, action, [0, 1, 2])
    assert sorted(results) == [5, 10]


def test_scratch_dirs_are_unique_and_under_checkpoint_dir(spark):
    first, second = (str(create_scratch_dir(spark, "test")) for _ in range(2))
    assert first != second
    assert spark.conf.get(CHECKPOINT_SETTING) in first


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=context))


@pytest.mark.parametrize(("length", "is_broadcast"), [(10, True), (1000, False)])
def test_dimension_with_long_strings_is_not_broadcast(spark, length, is_broadcast):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(MAX_BROADCAST_BYTES, 1000)
    dim_df = session.range(3).withColumn("name", repeat(lit("x"), length))
    plan = get_executed_plan(join_hot_keys(session.range(9), dim_df, ["id"]))
    assert ("SortMergeJoin" not in plan) == is_broadcast
