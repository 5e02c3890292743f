"""General-purpose DataFrame helpers."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from wardlake.functions.columns import optimizer_barrier

Item = TypeVar("Item")
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame the optimizer knows is empty, so it is pruned from joins and unions."""
    return spark.range(0).select().to(schema).limit(0)


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter rows while preventing predicate pushdown through the preceding projection.

    Pushdown inlines column expressions into the predicate, so strings would be parsed once per
    reference and again for the output. That is only worthwhile for a highly selective filter.
    """
    return (
        df.withColumn("_keep", optimizer_barrier(condition))
        .filter("_keep")
        .drop("_keep")
    )


def has_more_rows_than(df: DataFrame, limit: int) -> bool:
    """Return whether ``df`` exceeds ``limit`` rows, stopping the scan as soon as that is known."""
    return not df.select().offset(limit).isEmpty()


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run independent Spark actions concurrently, so small jobs do not leave the cluster idle.

    Waits for every action to succeed or fail before raising the first failure.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}
