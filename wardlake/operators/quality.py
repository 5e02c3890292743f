"""Data quality checks: column profiles, orphan events, lookup coverage and feed metrics."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    isnotnull,
    isnull,
    least,
    length,
    lit,
    upper,
    when,
)
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType, StructField

from wardlake.functions.clinical import code_category, normalize_diagnosis_code
from wardlake.functions.columns import quoted
from wardlake.functions.parsing import parse_date, to_number
from wardlake.functions.text import UNKNOWN, folded, is_absent, or_unknown, stripped
from wardlake.operators.cleaning import standardize
from wardlake.operators.diagnoses import expand_chapter_ranges
from wardlake.scaling.frames import union_by_name
from wardlake.scaling.joins import broadcast_if_small
from wardlake.schemas import CHAPTER_RANGES, GENES, LAB_LIMITS, STRING, TIMESTAMP_NTZ

LATE_AFTER_DAYS = 3

_CELL_TYPES = {
    "text": "string",
    "whole": "bigint",
    "number": "double",
    "moment": "timestamp_ntz",
}


def profile_columns(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Profile raw columns: null and exact distinct counts, plus blanks and max length for strings.

    Each table is scanned once: cells are counted by value, then aggregated per column.
    """
    columns, cell_dfs = [], []
    for dataset, raw_df in datasets.items():
        df = standardize(raw_df)
        cell_dfs.append(_unpivot_cells(df, first_place=len(columns)))
        columns += [
            (dataset, field.name, field.dataType == STRING) for field in df.schema
        ]
    is_null = least(*map(isnull, _CELL_TYPES))

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    counts = {
        "row_count": F.sum("count"),
        "null_count": count_rows_where(is_null),
        "distinct_count": count_if(~is_null),
    }
    text_counts = {
        "unknown_count": count_rows_where(col("text") == UNKNOWN),
        "blank_count": count_rows_where(stripped("text") == ""),
    }
    text_metrics = text_counts | {"max_length": F.max(length("text"))}
    metrics_df = (
        union_by_name(cell_dfs)
        .groupBy("place", *_CELL_TYPES)
        .count()
        .groupBy("place")
        .agg(*(metric.alias(name) for name, metric in (counts | text_metrics).items()))
    )
    metadata = pa.table(list(zip(*columns)), ["dataset", "column_name", "is_text"])
    return (
        metrics_df.sparkSession.createDataFrame(
            metadata.append_column("place", [range(len(metadata))])
        )
        .join(metrics_df, "place", "left")
        .fillna(0, [*counts, *text_counts])
        .withColumns({name: when(col("is_text"), col(name)) for name in text_metrics})
        .drop("place", "is_text")
    )


def orphan_events(patients_df: DataFrame, events: Mapping[str, DataFrame]) -> DataFrame:
    """Return unmatched patient IDs per event table, flagging those that match once normalised."""
    known_ids_df = patients_df.select(col("patient_id").alias("known_id")).distinct()
    id_dfs = (
        df.select(lit(name).alias("dataset"), "patient_id")
        for name, df in events.items()
    )
    return (
        union_by_name(id_dfs)
        .groupBy("dataset", "patient_id")
        .agg(count("*").alias("row_count"))
        .join(known_ids_df, col("patient_id") == col("known_id"), "left_anti")
        .join(known_ids_df, upper(stripped("patient_id")) == col("known_id"), "left")
        .select(
            "dataset",
            "patient_id",
            "row_count",
            isnotnull("known_id").alias("repairable"),
        )
    )


def find_lookup_gaps(
    labs_df: DataFrame,
    diagnoses_df: DataFrame,
    variants_df: DataFrame,
    limits_df: DataFrame,
    ranges_df: DataFrame,
    genes_df: DataFrame,
) -> DataFrame:
    """Count rows and patients for each test, diagnosis code and gene missing from its lookup table.

    Anti joins run before deduplication, so only unmatched rows are shuffled.
    """

    def find_unmatched(
        name: str, df: DataFrame, value: Column, join_key: Column, lookup_df: DataFrame
    ) -> DataFrame:
        return df.join(
            lookup_df.toDF("listed"), join_key == col("listed"), "left_anti"
        ).select(
            lit(name).alias("lookup_name"), value.alias("unmatched_value"), "patient_id"
        )

    test = folded("test_name")
    code = normalize_diagnosis_code("icd10_code")
    gene = col("gene")
    categories_df = expand_chapter_ranges(ranges_df).select("category")
    unmatched_dfs = (
        find_unmatched(
            LAB_LIMITS,
            labs_df,
            test,
            test,
            broadcast_if_small(limits_df.select("test_name")),
        ),
        find_unmatched(
            CHAPTER_RANGES,
            diagnoses_df,
            code,
            code_category("icd10_code"),
            categories_df,
        ),
        find_unmatched(
            GENES, variants_df, gene, gene, broadcast_if_small(genes_df.select("gene"))
        ),
    )
    return (
        union_by_name(unmatched_dfs)
        .groupBy("lookup_name", "unmatched_value")
        .agg(
            count("*").alias("row_count"),
            count_distinct("patient_id").alias("patient_count"),
        )
    )


def compute_feed_quality(
    labs_df: DataFrame, late_after_days: int = LATE_AFTER_DAYS
) -> DataFrame:
    """Count lab feed defects by arrival date and site, including duplicates. Supports streaming."""
    delay_days = datediff("received_day", "collected_on")
    return (
        labs_df.withColumns(
            {
                "received_day": col("received_at").cast("date"),
                "site": or_unknown("site"),
                "collected_on": parse_date("collection_date"),
            }
        )
        .groupBy("received_day", "site")
        .agg(
            count("*").alias("rows_in"),
            count_if(is_absent("patient_id")).alias("missing_ids"),
            count_if(to_number("test_value").isNull()).alias("unusable_values"),
            count_if(col("collected_on").isNull()).alias("undated"),
            count_if(delay_days > late_after_days).alias("late_rows"),
        )
    )


def _unpivot_cells(df: DataFrame, first_place: int) -> DataFrame:
    """Unpivot to one row per cell: column index in ``place``, value in a ``_CELL_TYPES`` field."""

    def build_cell_expr(index: int, field: StructField) -> str:
        values = dict.fromkeys(_CELL_TYPES, "NULL")
        values[_get_cell_field(field.dataType)] = quoted(field.name)
        casts = (
            f"cast({values[name]} AS {dtype}) AS {name}"
            for name, dtype in _CELL_TYPES.items()
        )
        return f"struct({index} AS place, {', '.join(casts)})"

    cells_sql = ", ".join(
        build_cell_expr(index, field)
        for index, field in enumerate(df.schema, first_place)
    )
    return df.selectExpr(f"inline(array({cells_sql}))")


def _get_cell_field(dtype: DataType) -> str:
    """Return the cell field for a data type. Common types stay typed to avoid casting to string."""
    if isinstance(dtype, IntegralType):
        return "whole"
    if isinstance(dtype, (DoubleType, FloatType)):
        return "number"
    return "moment" if dtype == TIMESTAMP_NTZ else "text"
