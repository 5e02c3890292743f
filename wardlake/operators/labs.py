"""Lab result operators: type casting, reference range checks, statistics and patient trends."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    isnotnull,
    least,
    lit,
    max_by,
    min_by,
    stddev_samp,
    when,
)

from wardlake.functions.clinical import is_out_of_range, classify_trend
from wardlake.functions.columns import nulls_last_sort_key
from wardlake.functions.parsing import epoch_seconds, coerce_column
from wardlake.functions.text import UNKNOWN, folded
from wardlake.scaling.frames import union_by_name, filter_without_pushdown
from wardlake.scaling.joins import broadcast_if_small
from wardlake.scaling.ordering import with_position
from wardlake.scaling.quantiles import quantiles, value_counts
from wardlake.scaling.spans import merge_intervals
from wardlake.schemas import DOUBLE, TIMESTAMP_NTZ, LONG

HBA1C = "hba1c"
CREATININE = "creatinine"
TREND_TESTS = (HBA1C, CREATININE)
HBA1C_THRESHOLD = 7.0
EPISODE_GAP_HOURS = 72

NUMERIC_COLUMNS = ("test_value", "reference_range_low", "reference_range_high")
# Sort order of readings within a patient and test, with nulls last.
READING_ORDER = ("collected_at", "record_id", "test_value")


def refine_labs(labs: DataFrame) -> DataFrame:
    """Cast the value and reference range columns of cleaned lab rows to double, if present."""
    present_columns = (name for name in NUMERIC_COLUMNS if name in labs.columns)
    return labs.withColumns(
        {name: coerce_column(labs, name, DOUBLE) for name in present_columns}
    )


def readings(labs: DataFrame) -> DataFrame:
    """Prepare cleaned or refined lab rows for analysis.

    ``test_name`` is case-folded, ``test_value`` is numeric and ``collected_at`` is a timestamp.
    """
    return refine_labs(labs).withColumns(
        {
            "record_id": coerce_column(labs, "record_id", LONG),
            "test_name": folded("test_name"),
            "collected_at": coerce_column(labs, "collection_date", TIMESTAMP_NTZ),
        }
    )


def select_test(
    labs: DataFrame, test_name: str, threshold: float | None = None
) -> DataFrame:
    """Filter refined rows or readings by normalized test name.

    If ``threshold`` is set, only values strictly above it are kept. On the stored table, partition
    pruning limits the scan to that test.
    """
    filtered = labs.filter(folded("test_name") == test_name)
    return (
        filtered
        if threshold is None
        else filtered.filter(col("test_value") > threshold)
    )


def filter_dated_numeric_readings(lab_readings: DataFrame) -> DataFrame:
    """Keep readings with a non-null value and timestamp, and add the collection date as ``day``."""
    complete = filter_without_pushdown(
        lab_readings, isnotnull("test_value") & isnotnull("collected_at")
    )
    return complete.withColumn("day", col("collected_at").cast("date"))


def with_limits(
    lab_readings: DataFrame, limits: DataFrame, how: str = "left"
) -> DataFrame:
    """Join readings to their test's limits, renaming the lookup's ``unit`` to ``listed_unit``."""
    lookup = broadcast_if_small(limits.withColumnRenamed("unit", "listed_unit"))
    return lab_readings.join(lookup, "test_name", how)


def is_abnormal() -> Column:
    """Check if a reading is outside the normal range. False if the value or limits are null."""
    return is_out_of_range("test_value", "normal_low", "normal_high")


def is_critical() -> Column:
    """Check if a reading is outside the critical range. False if the value or limits are null."""
    return is_out_of_range("test_value", "critical_low", "critical_high")


def flag_readings(lab_readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Return readings with normal limits and abnormal and critical flags. Units are ignored."""
    return with_limits(lab_readings, limits).select(
        "record_id",
        "patient_id",
        "test_name",
        "test_value",
        "normal_low",
        "normal_high",
        is_abnormal().alias("outside_reference_range"),
        is_critical().alias("is_critical"),
    )


def filter_critical_readings(lab_readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Keep readings outside their critical range.

    The semi join is pushed down below deduplication, so most rows are dropped before that step.
    """
    lookup = limits.select(
        col("test_name").alias("listed_test"), "critical_low", "critical_high"
    )
    join_condition = (col("test_name") == col("listed_test")) & is_critical()
    return lab_readings.join(broadcast_if_small(lookup), join_condition, "left_semi")


def find_critical_limit_breaches(
    lab_readings: DataFrame, limits: DataFrame
) -> DataFrame:
    """Return critical readings with the breached limit and direction. Supports streaming input."""
    is_low = col("test_value") < col("critical_low")
    limit = when(is_low, col("critical_low")).otherwise(col("critical_high"))
    return filter_without_pushdown(
        with_limits(lab_readings, limits, "inner"), is_critical()
    ).select(
        "record_id",
        "patient_id",
        "test_name",
        # Adding zero normalizes -0.0 to 0.0, so equal values produce identical rows.
        (col("test_value") + 0.0).alias("test_value"),
        when(is_low, "low").otherwise("high").alias("direction"),
        limit.alias("critical_limit"),
    )


def compute_value_statistics(lab_readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Compute the mean, exact median, sample standard deviation and abnormal count per test."""
    moments = (
        with_limits(lab_readings, limits)
        .groupBy("test_name")
        .agg(
            avg("test_value").alias("mean"),
            stddev_samp("test_value").alias("std"),
            count_if(is_abnormal()).alias("abnormal_count"),
        )
    )
    counts = value_counts(lab_readings, ["test_name"], "test_value")
    medians = quantiles(counts, ["test_name"], {"median": 0.5})
    return moments.join(medians, "test_name", "left").select(
        "test_name", "mean", "median", "std", "abnormal_count"
    )


def first_and_last_values() -> tuple[Column, Column]:
    """Return aggregate expressions for a group's earliest and latest values; either may be null."""
    sort_key = nulls_last_sort_key(*READING_ORDER)
    return (
        min_by("test_value", sort_key).alias("first_value"),
        max_by("test_value", sort_key).alias("last_value"),
    )


def patient_trends(
    lab_readings: DataFrame, test_names: Sequence[str] = TREND_TESTS
) -> DataFrame:
    """Compute first value, last value and trend per patient and test with at least two readings."""
    return (
        lab_readings.filter(col("test_name").isin(*test_names))
        .groupBy("patient_id", "test_name")
        .agg(*first_and_last_values(), count("*").alias("rows"))
        .filter(col("rows") > 1)
        .drop("rows")
        .withColumn("trend", classify_trend("first_value", "last_value"))
    )


def lab_statistics(
    lab_readings: DataFrame, limits: DataFrame, test_names: Sequence[str] = TREND_TESTS
) -> DataFrame:
    """Union per-test statistics and per-patient trends into a report tagged by ``metric_type``."""
    reports = {
        "lab_statistics": compute_value_statistics(lab_readings, limits),
        "patient_trend": patient_trends(lab_readings, test_names),
    }
    return union_by_name(
        df.withColumn("metric_type", lit(name)) for name, df in reports.items()
    )


def build_reading_timeline(
    lab_readings: DataFrame, sample_from: DataFrame | None = None
) -> DataFrame:
    """Number readings per patient and test, and compute the change from the previous reading.

    Skewed keys, such as placeholder IDs, are split into ranges. ``sample_from`` is an optional,
    cheaper DataFrame from which to sample the range boundaries.
    """
    # Sorting by arrival time does not affect the output, but lets large runs of duplicates be split.
    sort_columns = [*READING_ORDER, *({"received_at"} & set(lab_readings.columns))]
    ranked = with_position(
        lab_readings, ["patient_id", "test_name"], sort_columns, sample_from=sample_from
    )
    return ranked.select(
        "patient_id",
        "test_name",
        (col("preceding") + 1).alias("reading_no"),
        "record_id",
        "collected_at",
        "test_value",
        (col("test_value") - col("previous.test_value")).alias("value_change"),
        datediff("collected_at", "previous.collected_at").alias("days_since_previous"),
    )


def summarize_range_mismatches(lab_readings: DataFrame, limits: DataFrame) -> DataFrame:
    """Count unit and reference range disagreements with the lookup, per site and listed test."""
    unit = folded("unit")
    comparable = least(*map(isnotnull, NUMERIC_COLUMNS))
    flagged = with_limits(lab_readings, limits, "inner").withColumns(
        {
            "other_unit": (unit != UNKNOWN) & (unit != folded("listed_unit")),
            "comparable": comparable,
            "by_site": is_out_of_range(*NUMERIC_COLUMNS),
            "by_lookup": is_abnormal(),
        }
    )
    comparable, site_flag, lookup_flag = map(
        col, ("comparable", "by_site", "by_lookup")
    )
    return flagged.groupBy("site", "test_name").agg(
        count("*").alias("reading_count"),
        count_if("other_unit").alias("unit_mismatches"),
        count_if(comparable).alias("comparable_count"),
        count_if(comparable & site_flag & ~lookup_flag).alias("abnormal_by_site_only"),
        count_if(comparable & lookup_flag & ~site_flag).alias(
            "abnormal_by_lookup_only"
        ),
    )


def sessionize_readings(
    lab_readings: DataFrame, gap_hours: int = EPISODE_GAP_HOURS
) -> DataFrame:
    """Group each patient's dated readings into sessions, split at gaps of ``gap_hours`` or more."""
    intervals = filter_without_pushdown(
        lab_readings, isnotnull("collected_at")
    ).withColumns({"start": col("collected_at"), "end": col("collected_at")})
    merged = merge_intervals(
        intervals, ["patient_id"], epoch_seconds, gap_hours * 3600, "record_id"
    )
    return merged.toDF("patient_id", "episode_start", "episode_end", "reading_count")
