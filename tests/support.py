"""Test helpers for comparing results and querying the sample tables in DuckDB."""

from collections import Counter
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id


def open_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        file_pattern = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{file_pattern}'")
    return connection


def assert_tables_equal(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and floating-point rounding errors."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    actual = _sort_table(actual)
    expected = _sort_table(expected)
    for name in actual.column_names:
        actual_col = actual[name]
        expected_col = expected[name]
        assert (
            actual_col.type == expected_col.type
        ), f"{name}: {actual_col.type} is not {expected_col.type}"
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name}: nulls differ"
            np.testing.assert_allclose(
                actual_col, expected_col, rtol=1e-9, atol=1e-12, err_msg=name
            )
        elif not actual_col.equals(expected_col):
            pairs = zip(actual.to_pylist(), expected.to_pylist())
            raise AssertionError(
                next(pair for pair in pairs if pair[0][name] != pair[1][name])
            )


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect a DataFrame as a multiset of tuples, optionally selecting only ``columns``."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def values(df: DataFrame, column: str) -> list:
    """Collect a column's values in sorted order, with nulls last."""
    return sorted(
        (row[column] for row in df.collect()), key=lambda value: (value is None, value)
    )


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node: object) -> int:
        if node.nodeName() == "AdaptiveSparkPlan":
            return sum_shuffle_records(node.executedPlan())
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        is_shuffle = node.nodeName() == "Exchange"
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value() if is_shuffle else 0
        )
        return records_written + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def write_files(folder: Path, contents: dict[str, bytes]) -> str:
    """Write files under ``folder``, creating parent directories as needed, and return its path."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def get_max_task_share(df: DataFrame) -> float:
    """Return the largest fraction of a DataFrame's rows produced by a single task."""
    rows_per_task = Counter(
        row.task for row in df.withColumn("task", spark_partition_id()).collect()
    )
    return max(rows_per_task.values()) / rows_per_task.total()


def _sort_table(table: pa.Table) -> pa.Table:
    while struct_columns := [
        field.name for field in table.schema if pa.types.is_struct(field.type)
    ]:
        for name in struct_columns:
            table = table.append_column(f"{name} is null", table[name].is_null())
        table = table.flatten()
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    renamed_table = table.rename_columns(
        [f"c{index}" for index in range(table.num_columns)]
    )
    sort_keys = [
        (f"c{table.column_names.index(field.name)}", "ascending")
        for field in sort_fields
    ]
    return renamed_table.sort_by(sort_keys).rename_columns(table.column_names)
