"""Estimate the probability that an expected monthly bill never arrives."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, exp, floor, greatest, least, lit, signum

from billsentry.models.lookback import LAGS, billed, build_vendor_lag_features
from billsentry.schema import VENDOR
from billsentry.session import materialize

STREAK_LAGS = (1, 2, 3)


def missed_bill_risk(
    headers: DataFrame, first_month: date, last_month: date
) -> DataFrame:
    """Return the actual ``missed`` flag and predicted ``risk`` per vendor and month in a range.

    Only months that follow three consecutive billed months are included. The model is a logistic
    regression trained on such months before ``first_month``. The features have low cardinality, so
    it is fitted on distinct combinations weighted by count rather than on every row. Unless the
    training data contains both classes, the risk falls back to the smoothed miss rate.
    """
    month = col("period_start")
    dataset = materialize(
        build_vendor_lag_features(headers)
        .filter(
            (month <= last_month) & (sum(map(billed, STREAK_LAGS)) == len(STREAK_LAGS))
        )
        .withColumns(
            {"label": 1 - signum("rows"), "traits": array(*_feature_columns())}
        )
        .select(VENDOR, month, "label", "traits")
    )
    features = array_to_vector(col("traits"))
    training_df = materialize(
        dataset.filter(month < first_month).groupBy("label", "traits").count()
    )
    scoring_df = dataset.filter(month >= first_month)

    label_counts = dict(training_df.groupBy("label").sum("count").collect())
    risk = lit((label_counts.get(1.0, 0) + 1) / (sum(label_counts.values()) + 2))
    if len(label_counts) == 2:
        estimator = LogisticRegression(weightCol="count", regParam=1e-3)
        model = estimator.fit(training_df.withColumn("features", features))
        # Score manually: ``model.transform`` would send the training summary to the tasks, along
        # with the session, which cannot be serialised once it has observed a query.
        weights = model.coefficients.toArray().tolist()
        terms = (col("traits")[i] * weight for i, weight in enumerate(weights))
        risk = F.round(1 / (1 + exp(-(sum(terms) + model.intercept))), 6)
    return scoring_df.select(
        VENDOR, month, (col("label") == 1).alias("missed"), risk.alias("risk")
    )


def _feature_columns() -> list[Column]:
    """Return features for the vendor's billing tenure, regularity, recent frequency and recency."""
    history_months = greatest(*(billed(age) * age for age in LAGS))
    idle_share = 1 - sum(map(billed, LAGS)) / history_months
    recent_rows = sum(col(f"rows_{age}") for age in STREAK_LAGS)
    return [
        1 / history_months,
        idle_share,
        (idle_share > 0).cast("double"),
        (recent_rows == len(STREAK_LAGS)).cast("double"),
        least(recent_rows, lit(12)).cast("double"),
        floor(col("silent_days") / 8).cast("double"),
    ]
