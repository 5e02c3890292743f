"""Parse dates using an ordered list of formats and report the matches per format."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_position,
    coalesce,
    col,
    count_distinct,
    get,
    lit,
    size,
    transform,
    when,
)

from wardlake.functions.parsing import parse_date_with_format
from wardlake.scaling.frames import run_concurrently, union_by_name
from wardlake.schemas import DATE_COLUMNS
from wardlake.storage.lake import REFINED, Lake


def standardize_dates(
    datasets: Mapping[str, DataFrame],
    formats: Sequence[str],
    lake: Lake,
    columns: Mapping[str, Sequence[str]] = DATE_COLUMNS,
) -> DataFrame:
    """Write each dataset with a parsed ``NAME_at`` column added for each date column.

    Each value uses the first format that yields a valid date. Returns the result of
    :func:`build_date_format_report`.
    """

    def write_dataset(dataset: str) -> DataFrame:
        parsed_columns = {
            f"{name}_at": coalesce(
                *(parse_date_with_format(name, fmt) for fmt in formats)
            )
            for name in columns[dataset]
        }
        written_df = lake.write(
            REFINED, f"dated/{dataset}", datasets[dataset].withColumns(parsed_columns)
        )
        dataset_column = lit(dataset).alias("dataset")
        return written_df.unpivot(
            dataset_column, list(columns[dataset]), "column_name", "text"
        )

    return build_date_format_report(
        union_by_name(run_concurrently(lake.spark, write_dataset, datasets).values()),
        formats,
    )


def build_date_format_report(values_df: DataFrame, formats: Sequence[str]) -> DataFrame:
    """Summarise parsed ``text`` values by ``dataset``, ``column_name`` and 1-based format index.

    Index 0 covers null and unparseable values. A value is ambiguous if a later format parses it
    as a different date. Each distinct string is parsed once.
    """
    parse_results = array(*(parse_date_with_format("text", fmt) for fmt in formats))
    format_index = array_position(
        transform("readings", lambda date: date.isNotNull()), True
    )
    distinct_dates = array_distinct(array_compact("readings"))
    return (
        values_df.groupBy("dataset", "column_name", "text")
        .count()
        .withColumn("readings", parse_results)
        .withColumns(
            {"date": get(distinct_dates, 0), "ambiguous": size(distinct_dates) > 1}
        )
        .groupBy(
            "dataset", "column_name", format_index.cast("int").alias("spelling_no")
        )
        .agg(
            F.sum("count").alias("value_count"),
            count_distinct(col("date").cast("date")).alias("day_count"),
            F.sum(when(col("ambiguous"), col("count")).otherwise(0)).alias(
                "ambiguous_count"
            ),
            F.min("date").alias("earliest"),
            F.max("date").alias("latest"),
        )
    )
