"""Incremental monthly lab report that recomputes only the months affected by new rows."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    substring,
)

from wardlake.functions.parsing import parse_date
from wardlake.operators.cleaning import deduplicate_rows
from wardlake.operators.labs import is_abnormal, readings, with_limits
from wardlake.scaling.frames import filter_without_pushdown
from wardlake.scaling.layout import gathered_by
from wardlake.scaling.quantiles import quantiles, value_counts
from wardlake.scaling.scratch import checkpoint
from wardlake.schemas import DOUBLE, STRING, LONG, make_struct_type
from wardlake.storage.lake import CONSUMPTION, REFINED, Lake, read_table

MONTH_COLUMN = "collection_month"

_REPORT_SCHEMA = make_struct_type(
    collection_month=STRING,
    test_name=STRING,
    reading_count=LONG,
    patient_count=LONG,
    median_value=DOUBLE,
    abnormal_count=LONG,
    refreshed_by=STRING,
)


def compute_monthly_statistics(readings_df: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute reading, patient and abnormal counts and the exact median per month and test."""
    keys = [MONTH_COLUMN, "test_name"]
    values_df = checkpoint(readings_df.select(*keys, "patient_id", "test_value"))
    counts_df = (
        with_limits(values_df, limits)
        .groupBy(*keys)
        .agg(
            count("*").alias("reading_count"),
            count_distinct("patient_id").alias("patient_count"),
            count_if(is_abnormal()).alias("abnormal_count"),
        )
    )
    medians_df = quantiles(
        value_counts(values_df, keys, "test_value"), keys, {"median_value": 0.5}
    )
    return counts_df.join(medians_df, keys, "left")


class MonthlyLabReport:
    """Monthly report and its source lab rows, both partitioned by collection month.

    Medians and distinct counts are not additive, so each affected month is recomputed from its
    stored rows. Rows are deduplicated against those already stored, so a refresh is idempotent.
    """

    def __init__(self, lake: Lake, limits: DataFrame):
        self._limits = limits
        self._rows = lake.path(REFINED, "lab_results_by_month")
        self._report = lake.path(CONSUMPTION, "monthly_lab_report").make_folder()

    def refresh(self, labs_df: DataFrame, run: str) -> list[str]:
        """Ingest null-filled lab rows, overwrite their report partitions and return those months.

        Recomputed report rows have ``refreshed_by`` set to ``run``.
        """
        month = substring(parse_date("collection_date").cast("string"), 1, 7)
        with_month_df = labs_df.withColumn(MONTH_COLUMN, month)
        months = sorted(with_month_df.agg(collect_set(MONTH_COLUMN)).first()[0])
        if not months:
            return months

        def read_affected_partitions() -> DataFrame:
            return read_table(self._rows, with_month_df.schema).filter(
                col(MONTH_COLUMN).isin(months)
            )

        new_df = filter_without_pushdown(
            deduplicate_rows(labs_df).withColumn(MONTH_COLUMN, month),
            isnotnull(MONTH_COLUMN),
        )
        if self._rows.exists():
            new_df = new_df.exceptAll(read_affected_partitions())
        gathered_by(new_df, MONTH_COLUMN).write.parquet(
            str(self._rows), mode="append", partitionBy=MONTH_COLUMN
        )
        report_df = compute_monthly_statistics(
            readings(read_affected_partitions()), self._limits
        )
        partitioned_df = report_df.repartition(len(months), MONTH_COLUMN).withColumn(
            "refreshed_by", lit(run)
        )
        partitioned_df.write.option("partitionOverwriteMode", "dynamic").parquet(
            str(self._report), mode="overwrite", partitionBy=MONTH_COLUMN
        )
        return months

    def read(self) -> DataFrame:
        """Return the stored report."""
        return read_table(self._report, _REPORT_SCHEMA, MONTH_COLUMN)
