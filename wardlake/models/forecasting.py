"""Forecast a patient's next HbA1c from their previous readings."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    greatest,
    least,
    lit,
    max_by,
    median,
    min_by,
    when,
)

from wardlake.models.training import TRAIN, is_held_out_patient, split_of
from wardlake.operators.labs import HBA1C, filter_dated_numeric_readings, select_test
from wardlake.scaling.scratch import checkpoint

# Model inputs are clamped to this range so that sentinel values such as 9999 cannot distort the fit.
VALID_HBA1C_RANGE = (2.0, 20.0)
HALF_LIFE_DAYS = 180


def forecast_next_hba1c(
    measurements: DataFrame, valid_range: tuple[float, float] = VALID_HBA1C_RANGE
) -> DataFrame:
    """Forecast the last day's HbA1c for each patient with readings on two or more days.

    A linear model, fitted on the training patients, combines the latest value, median and
    recency-weighted mean of the earlier days, and learns how much to shrink short histories
    towards the population mean. Model inputs are clamped to ``valid_range``; ``actual`` is not.
    """
    histories = checkpoint(_summarize_histories(measurements, valid_range))
    sparsity = 1 / col("earlier_days")
    gap_years = col("gap_days") / 365
    derived_features = {
        "sparse": sparsity,
        "sparse_level": sparsity * col("median"),
        "years": gap_years,
        "drift": gap_years * col("median"),
    }
    feature_columns = ["latest", "median", "fading_mean", *derived_features]
    examples = VectorAssembler(
        inputCols=feature_columns, outputCol="features"
    ).transform(
        histories.withColumns(
            {**derived_features, "label": _clamp(col("actual"), *valid_range)}
        )
    )
    training = examples.filter(col("split") == TRAIN)
    if training.isEmpty():
        predictions = examples.withColumn("forecast", col("fading_mean"))
    else:
        estimator = LinearRegression(
            predictionCol="forecast", solver="normal", regParam=1e-3
        )
        predictions = estimator.fit(training).transform(examples)
    return predictions.select("patient_id", "target_day", "actual", "split", "forecast")


def _summarize_histories(
    measurements: DataFrame, valid_range: tuple[float, float]
) -> DataFrame:
    """Return each patient's last reading day with summary statistics of the earlier days.

    Readings are aggregated first, so each patient's window partition has one row per day.
    """
    daily_readings = (
        filter_dated_numeric_readings(select_test(measurements, HBA1C))
        .groupBy("patient_id", "day")
        .agg(F.max("test_value").alias("value"))
        .withColumn("target_day", F.max("day").over(Window.partitionBy("patient_id")))
    )
    days_before = when(col("day") < col("target_day"), datediff("target_day", "day"))
    prior_value = when(days_before.isNotNull(), _clamp(col("value"), *valid_range))
    weight = 1 / (1 + days_before / HALF_LIFE_DAYS)
    return (
        daily_readings.groupBy("patient_id", "target_day")
        .agg(
            max_by("value", "day").alias("actual"),
            count(prior_value).alias("earlier_days"),
            F.min(days_before).alias("gap_days"),
            min_by(prior_value, days_before).alias("latest"),
            median(prior_value).alias("median"),
            (F.sum(prior_value * weight) / F.sum(weight)).alias("fading_mean"),
        )
        .filter(col("earlier_days") > 0)
        .withColumn("split", split_of(col("actual"), is_held_out_patient()))
    )


def _clamp(value: Column, low: float, high: float) -> Column:
    return least(greatest(value, lit(low)), lit(high))
