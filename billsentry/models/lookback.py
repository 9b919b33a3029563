"""Twelve-month lag features per vendor and month, used by the monthly models."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    col,
    datediff,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    log1p,
    signum,
    when,
)

from billsentry.functions.money import coalesce_zero
from billsentry.functions.periods import MONTH, month_index
from billsentry.operators.activity import (
    filter_attributed,
    spend_in_months,
    aggregate_vendor_periods,
)
from billsentry.operators.joins import spread
from billsentry.schema import VENDOR

LOOKBACK_MONTHS = 12
LAGS = range(1, LOOKBACK_MONTHS + 1)


def build_vendor_lag_features(headers: DataFrame) -> DataFrame:
    """Return one row per vendor and month with a bill in the preceding ``LOOKBACK_MONTHS``.

    ``spend``, ``log_spend`` and ``rows`` describe the month itself, so using them as features would
    leak the target. ``log_spend_<n>`` and ``rows_<n>`` are lagged by ``n`` months, and
    ``earlier_spend`` is the total over the lookback window. ``silent_days`` is the number of days
    from the most recent earlier invoice to the start of the month.
    """
    vendor_window = Window.partitionBy(VENDOR).orderBy("month_index")
    previous_invoice_date = lag("last_invoice_date").over(vendor_window)
    lag_columns = (
        lag(name, age, 0).over(vendor_window).alias(f"{name}_{age}")
        for name in ("log_spend", "rows")
        for age in LAGS
    )
    return (
        _with_idle_months(
            spread(aggregate_vendor_periods(filter_attributed(headers)), VENDOR)
        )
        .withColumn("log_spend", log1p(greatest(col("spend").cast("double"), lit(0.0))))
        .withColumn("month_index", month_index("period_start"))
        .select(
            "*",
            *lag_columns,
            spend_in_months(-LOOKBACK_MONTHS, -1).alias("earlier_spend"),
            previous_invoice_date.alias("last_earlier_date"),
        )
        .filter(
            col("last_earlier_date") >= MONTH.shift("period_start", -LOOKBACK_MONTHS)
        )
        .withColumn("silent_days", datediff("period_start", "last_earlier_date"))
    )


def billed(age: int) -> Column:
    """Return 1 if the vendor billed ``age`` months earlier, else 0."""
    return signum(f"rows_{age}")


def _with_idle_months(vendor_months: DataFrame) -> DataFrame:
    """Add zero-filled rows for up to ``LOOKBACK_MONTHS`` idle months after each billed month."""
    next_billed_month = lead("billed").over(
        Window.partitionBy(VENDOR).orderBy("billed")
    )
    last_idle_month = least(
        MONTH.shift(next_billed_month, -1), MONTH.shift("billed", LOOKBACK_MONTHS)
    )
    is_billed = col("period_start") == col("billed")
    return (
        vendor_months.withColumnRenamed("period_start", "billed")
        .withColumn("last_idle", last_idle_month)
        .withColumn("period_start", explode(MONTH.series("billed", "last_idle")))
        .select(
            VENDOR,
            "period_start",
            "last_invoice_date",
            coalesce_zero(when(is_billed, col("spend"))).alias("spend"),
            when(is_billed, col("invoice_rows")).otherwise(0).alias("rows"),
        )
    )
