"""Medication operators: treatment episodes and the lab readings during and around them.

Readings and prescriptions are aggregated to daily granularity before they are joined, so the work
per patient is bounded by the number of days rather than the number of rows.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    desc,
    explode,
    floor,
    isnotnull,
    last,
    lit,
    unix_date,
    when,
)

from wardlake.functions.clinical import classify_trend
from wardlake.functions.parsing import parse_date
from wardlake.functions.text import folded
from wardlake.operators.labs import (
    HBA1C,
    filter_dated_numeric_readings,
    first_and_last_values,
    is_abnormal,
    select_test,
    with_limits,
)
from wardlake.scaling.frames import union_by_name, filter_without_pushdown
from wardlake.scaling.scratch import checkpoint
from wardlake.scaling.spans import merge_intervals

_TREATMENT_KEYS = ["patient_id", "medication_name"]
# Prescriptions two days apart leave one day uncovered, which ends an episode.
_EPISODE_GAP_DAYS = 2
# Marks an open-ended interval: the epoch day after the maximum date the data can contain.
_OPEN_END_SENTINEL = (date.max - date(1970, 1, 1)).days + 1
_PERIOD_DAYS = 92


def parse_prescriptions(medications: DataFrame) -> DataFrame:
    """Normalize medication names, parse ``start`` and ``end``, and drop rows with a null start."""
    parsed = medications.withColumns(
        {
            "medication_name": folded("medication_name"),
            "start": parse_date("start_date"),
            "end": parse_date("end_date"),
        }
    )
    return filter_without_pushdown(parsed, isnotnull("start"))


def medication_episodes(medications: DataFrame) -> DataFrame:
    """Merge overlapping and adjacent prescriptions into episodes per patient and medication.

    A prescription without an end date makes its episode open-ended, with a null ``episode_end``.
    """
    return _merge_prescriptions(medications, member="record_id").select(
        *_TREATMENT_KEYS,
        col("start").alias("episode_start"),
        when(unix_date("end") < _OPEN_END_SENTINEL, col("end")).alias("episode_end"),
        col("members").alias("prescription_count"),
    )


def summarize_labs_during_medication(
    lab_readings: DataFrame, medications: DataFrame, limits: DataFrame
) -> DataFrame:
    """Summarize the readings taken during treatment episodes, per medication and test.

    Episodes do not overlap, so a reading matches each medication at most once. The range join is
    bucketed by patient and quarter, using only quarters in which the patient has readings.
    """
    daily_stats = checkpoint(
        with_limits(filter_dated_numeric_readings(lab_readings), limits)
        .groupBy("patient_id", "test_name", "day")
        .agg(
            count("*").alias("readings"),
            F.sum("test_value").alias("total"),
            count_if(is_abnormal()).alias("abnormal"),
        )
        .withColumn("period", _get_period_bucket("day"))
    )
    lab_periods = daily_stats.groupBy("patient_id").agg(
        collect_set("period").alias("periods")
    )
    covered_periods = F.filter(
        "periods",
        lambda period: period.between(
            _get_period_bucket("start"), _get_period_bucket("end")
        ),
    )
    bucketed_episodes = (
        _merge_prescriptions(medications)
        .join(lab_periods, "patient_id")
        .select(
            *_TREATMENT_KEYS, "start", "end", explode(covered_periods).alias("period")
        )
    )
    return (
        daily_stats.join(bucketed_episodes, ["patient_id", "period"])
        .filter(col("day").between(col("start"), col("end")))
        .groupBy("medication_name", "test_name")
        .agg(
            F.sum("readings").alias("reading_count"),
            count_distinct("patient_id").alias("patient_count"),
            (F.sum("total") / F.sum("readings")).alias("mean_value"),
            F.sum("abnormal").alias("abnormal_count"),
        )
    )


def find_readings_around_start(
    lab_readings: DataFrame, medications: DataFrame, test_name: str = HBA1C
) -> DataFrame:
    """Find a patient's last value on or before each medication's start, and the first after it.

    Implements a bidirectional as-of join by windowing over the union of starts and daily readings.
    """
    daily_values = (
        filter_dated_numeric_readings(select_test(lab_readings, test_name))
        .groupBy("patient_id", "day")
        .agg(*first_and_last_values())
    )
    starts = (
        parse_prescriptions(medications)
        .groupBy(*_TREATMENT_KEYS)
        .agg(F.min("start").alias("day"))
    )
    # Readings have a null medication name, so they sort before medication starts on the same day.
    asc_window = Window.partitionBy("patient_id").orderBy("day", "medication_name")
    desc_window = Window.partitionBy("patient_id").orderBy(
        desc("day"), desc("medication_name")
    )
    before = col("value_before")
    after = col("value_after")
    return (
        union_by_name([daily_values, starts])
        .select(
            *_TREATMENT_KEYS,
            col("day").alias("started_on"),
            last("last_value", ignorenulls=True).over(asc_window).alias("value_before"),
            last("first_value", ignorenulls=True)
            .over(desc_window)
            .alias("value_after"),
        )
        .filter(col("medication_name").isNotNull())
        .withColumn(
            "trend",
            when(before.isNotNull() & after.isNotNull(), classify_trend(before, after)),
        )
    )


def _merge_prescriptions(
    medications: DataFrame, member: str | None = None
) -> DataFrame:
    end = coalesce("end", date_from_unix_date(lit(_OPEN_END_SENTINEL)))
    intervals = parse_prescriptions(medications).withColumn("end", end)
    intervals = filter_without_pushdown(intervals, col("start") <= col("end"))
    return merge_intervals(
        intervals, _TREATMENT_KEYS, unix_date, _EPISODE_GAP_DAYS, member
    )


def _get_period_bucket(date_column: str) -> Column:
    return floor(unix_date(date_column) / _PERIOD_DAYS)
