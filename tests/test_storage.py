"""Tests for lake tables, keyed tables, the raw zone and manifests."""

import hashlib
import os
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import coalesce, col, raise_error

from tests.support import collect_multiset, values, write_files
from wardlake.schemas import LANDING_FILE_SCHEMA, STRING, LONG, make_struct_type
from wardlake.sources import files as file_tables
from wardlake.sources.files import list_files, filter_by_paths
from wardlake.storage.batches import KeyedTable
from wardlake.storage.lake import REFINED

NAME_VALUE_SCHEMA = make_struct_type(name=STRING, value=LONG)
NAMES = [
    "hba1c",
    " HbA1c\t",
    "k/v ratio",
    "007",
    "",
    "a+b%20c",
    "2024-01-01",
    "é",
    "_x",
    "..",
]


def inject_failure(df):
    return df.withColumn("value", coalesce(raise_error("stopped"), "value"))


def test_empty_overwrite_preserves_columns(spark, lake):
    lake.write(
        REFINED,
        "labs",
        spark.createDataFrame([("a", 1)], NAME_VALUE_SCHEMA),
        partition_by="name",
    )
    lake.write(
        REFINED,
        "labs",
        spark.createDataFrame([], NAME_VALUE_SCHEMA),
        partition_by="name",
    )
    stored_df = spark.read.parquet(str(lake.path(REFINED, "labs")))
    assert (stored_df.columns, stored_df.count()) == (["name", "value"], 0)


def test_partially_written_table_is_treated_as_missing(spark, lake):
    df = spark.createDataFrame([("a", 1)], NAME_VALUE_SCHEMA)
    lake.write(REFINED, "labs", df, built_from="these")
    assert lake.is_complete(REFINED, "labs", "these")
    assert not lake.is_complete(REFINED, "labs", "others")
    with pytest.raises(PySparkException):
        lake.write(REFINED, "labs", inject_failure(df), built_from="these")
    with pytest.raises(FileNotFoundError):
        lake.read(REFINED, "labs")


def test_keyed_table_matches_reference_dict_across_compactions(spark, lake):
    table = KeyedTable(lake.path("keyed"), NAME_VALUE_SCHEMA, ["name"], merge_every=2)
    expected, snapshots = {}, []
    for batch_id, (changed, removed) in enumerate(
        [
            ("abc", ""),
            ("bd", "a"),
            ("a", "c"),
            ("", ""),
            ("ce", "b"),
            ("b", "e"),
            ("f", "d"),
        ]
    ):
        upserts, deletes = (
            [(name, batch_id) for name in names] for names in (changed, removed)
        )
        table.upsert(
            spark.createDataFrame(upserts, NAME_VALUE_SCHEMA),
            removed=spark.createDataFrame(deletes, NAME_VALUE_SCHEMA),
        )
        expected = {
            name: expected[name] for name in expected if name not in removed
        } | dict(upserts)
        snapshots.append((table.read(), expected))
    for snapshot_df, expected_state in snapshots:
        assert collect_multiset(snapshot_df) == Counter(expected_state.items())


def test_failed_or_replayed_batch_leaves_table_unchanged(spark, lake):
    table = KeyedTable(lake.path("keyed"), NAME_VALUE_SCHEMA, ["name"])
    first_df, second_df = (
        spark.createDataFrame([("a", value)], NAME_VALUE_SCHEMA) for value in (1, 2)
    )
    table.upsert(first_df, batch=0)
    table.upsert(second_df, batch=0)
    with pytest.raises(PySparkException):
        table.upsert(inject_failure(second_df))
    assert values(table.read(), "value") == [1]
    table.upsert(second_df)
    assert values(table.read(), "value") == [2]


@pytest.mark.parametrize("wanted", [2, 10, 18])
def test_filter_by_paths_handles_small_and_large_path_sets(strained, wanted):
    files_df = strained.range(20).select(
        col("id").cast("string").alias("file_path"), "id"
    )
    assert values(
        filter_by_paths(files_df, files_df.filter(col("id") < wanted)), "id"
    ) == list(range(wanted))


def test_large_directory_tree_is_listed_in_multiple_passes(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(file_tables, "_FOLDERS_PER_TASK", 2)
    paths = sorted(f"{parent}/{child}/rows.csv" for parent in "abc" for child in "xyz")
    folder = write_files(tmp_path, dict.fromkeys([*paths, "unwanted/rows.csv"], b""))
    assert (
        values(list_files(spark, folder, lambda name: name != "unwanted"), "file_path")
        == paths
    )
