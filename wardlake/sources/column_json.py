"""Parser for column-oriented JSON: ``{"NAME": {"ROW LABEL": value, ...}, ...}``."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, translate, when
from pyspark.sql.types import StructField, StructType

from wardlake.functions.parsing import parse_as_type, to_system_time
from wardlake.functions.text import folded
from wardlake.schemas import STRING, TIMESTAMP_NTZ
from wardlake.sources.lookups import with_json_objects


def parse_column_json(files_df: DataFrame, schema: StructType) -> DataFrame:
    """Parse files into ``schema``, with one row per file and ``row_label`` found in any column.

    Cells are grouped by row label. Missing cells and columns are null, and malformed files
    produce no rows; see :func:`find_malformed_column_json`.
    """
    normalized_name = translate(folded("name"), " ", "_")
    cells_df = (
        with_json_objects(files_df)
        .select("file_path", explode("objects").alias("name", "cells"))
        .select(
            "file_path",
            normalized_name.alias("name"),
            explode("cells").alias("row_label", "value"),
        )
    )

    def parse_field(field: StructField) -> Column:
        raw_value = F.min(
            when(col("name") == field.name, col("value").try_cast(STRING))
        )
        value = (
            to_system_time(raw_value)
            if field.dataType == TIMESTAMP_NTZ
            else parse_as_type(raw_value, field.dataType)
        )
        return value.alias(field.name)

    return cells_df.groupBy("file_path", "row_label").agg(*map(parse_field, schema))


def find_malformed_column_json(files_df: DataFrame) -> DataFrame:
    """Return ``file_path`` and ``error`` for files that are not valid column-oriented JSON."""
    error = lit("the document is not one UTF-8 object of objects").alias("error")
    return (
        with_json_objects(files_df).filter(isnull("objects")).select("file_path", error)
    )
