"""Forecast next month's spend per vendor."""

from datetime import date

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expm1, greatest, lit

from billsentry.models.lookback import (
    LAGS,
    LOOKBACK_MONTHS,
    billed,
    build_vendor_lag_features,
)
from billsentry.schema import VENDOR
from billsentry.session import materialize


def forecast_spend(
    headers: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return forecast, actual and baseline spend per vendor for each month in a range.

    Each month is predicted from the preceding months by a ridge regression on log spend, trained on
    all months before ``first_month``. The baseline is a trailing average, which spreads quarterly
    bills over the year and keeps predicting spend for churned vendors. The model instead learns
    from the billing pattern whether a typical bill is due at all. Without training data, the
    forecast falls back to the baseline.
    """
    month = col("period_start")
    dataset = materialize(
        build_vendor_lag_features(headers)
        .filter(month <= last_month)
        .withColumn("billed_months", sum(map(billed, LAGS)))
        .withColumn("level", sum(map(_lagged_log_spend, LAGS)) / col("billed_months"))
        .select(
            VENDOR,
            month,
            col("spend").alias("actual_spend"),
            (col("earlier_spend").cast("double") / LOOKBACK_MONTHS).alias("average"),
            col("log_spend").alias("label"),
            array_to_vector(array(*_feature_columns())).alias("features"),
        )
    )
    training_df = dataset.filter(month < first_month)
    scoring_df = dataset.filter(month >= first_month)

    forecast = col("average")
    if not training_df.isEmpty():
        scoring_df = (
            LinearRegression(solver="normal", regParam=1e-3)
            .fit(training_df)
            .transform(scoring_df)
        )
        forecast = F.round(expm1("prediction"), 2)
    return scoring_df.select(
        VENDOR,
        month,
        "actual_spend",
        col("average").alias("baseline_spend"),
        greatest(forecast, lit(0.0)).alias("forecast_spend"),
    )


def _lagged_log_spend(age: int) -> Column:
    return col(f"log_spend_{age}")


def _feature_columns() -> list[Column]:
    """Return lagged log spend and the interactions of mean log spend with cadence indicators."""
    idle_last_two_months = (1 - billed(1)) * (1 - billed(2))
    frequency = col("billed_months") / LOOKBACK_MONTHS
    cadence_indicators = [
        lit(1.0),
        billed(1),
        billed(2),
        billed(1) * billed(2),
        billed(1) * billed(2) * billed(3),
        billed(1) * frequency,
        billed(2) * frequency,
        idle_last_two_months * frequency,
        idle_last_two_months * billed(3),
        idle_last_two_months * billed(3) * billed(4),
        idle_last_two_months * billed(3) * billed(6),
        billed(12) / col("billed_months"),
        frequency * frequency,
    ]
    return [
        *map(_lagged_log_spend, LAGS),
        *(col("level") * indicator for indicator in cadence_indicators),
    ]
