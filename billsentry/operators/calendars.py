"""Calendar bounds of a table, and gap-filled vendor time series within them.

Series are aggregated before they are densified, so the dense grid is never shuffled.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    explode,
    greatest,
    lead,
    least,
    lit,
    row_number,
    sequence,
    when,
    year,
)

from billsentry.functions.money import coalesce_zero
from billsentry.functions.periods import MONTH, Grain, month_index
from billsentry.operators.activity import spend_in_months, aggregate_vendor_periods
from billsentry.operators.joins import spread
from billsentry.schema import VENDOR


def latest_invoice_date(df: DataFrame) -> Column:
    """Return the table's latest ``invoice_date``, which reports use as their as-of date.

    As a scalar subquery, it shares any shuffle upstream of ``df`` with the rest of the plan.
    """
    return df.agg(F.max("invoice_date")).scalar()


@dataclass(frozen=True)
class Calendar:
    """The date range over which all vendors are assessed. Bounds are null if no row has a date."""

    start: Column
    horizon: Column

    @classmethod
    def of(cls, df: DataFrame) -> "Calendar":
        """Build a calendar from the earliest month's first day through the day after the latest month.

        ``df`` holds headers or vendor days; rows without a vendor are included. This eagerly scans
        the dates once, so the bounds are literals that can be constant-folded into every filter.
        """
        bounds = df.agg(F.min("invoice_date"), F.max("invoice_date")).first()
        earliest, latest = (lit(day).cast("date") for day in bounds)
        return cls(MONTH.start(earliest), MONTH.shift(MONTH.start(latest), 1))

    def widened(self, other: "Calendar") -> "Calendar":
        """Return a calendar that spans both this one and ``other``."""
        return Calendar(
            least(self.start, other.start), greatest(self.horizon, other.horizon)
        )

    def first_period(self, grain: Grain) -> Column:
        """Return the first period that starts on or after the calendar's start."""
        return grain.shift(grain.start(date_sub(self.start, 1)), 1)


def build_vendor_calendar(headers: DataFrame, grain: Grain | None = None) -> DataFrame:
    """Return one row per vendor and calendar period, or per vendor and day if ``grain`` is None."""
    calendar = Calendar.of(headers)
    start = calendar.first_period(grain) if grain else calendar.start
    end = calendar.horizon
    periods = grain.series(start, end) if grain else sequence(start, end)
    vendors = headers.select(VENDOR).dropna().distinct()
    return spread(vendors, VENDOR).withColumn(
        "period_start", explode(when(start <= end, periods))
    )


def monthly_spend(headers: DataFrame) -> DataFrame:
    """Return spend per vendor and calendar month, filling missing months with 0."""
    return _densify_vendor_series(headers, MONTH, "spend").withColumn(
        "spend", coalesce_zero("spend")
    )


def trailing_spend_average(headers: DataFrame, months: int = 12) -> DataFrame:
    """Return :func:`monthly_spend` with its moving average, null until the window is full."""
    is_window_full = (
        row_number().over(Window.partitionBy(VENDOR).orderBy("month_index")) >= months
    )
    average = spend_in_months(1 - months, 0).cast("double") / months
    return (
        monthly_spend(headers)
        .withColumn("month_index", month_index("period_start"))
        .select(
            VENDOR,
            "period_start",
            "spend",
            when(is_window_full, average).alias("avg_spend"),
        )
    )


def period_activity(headers: DataFrame, grain: Grain) -> DataFrame:
    """Return an ``invoiced`` flag and the first invoice date per vendor and calendar period."""
    return _densify_vendor_series(headers, grain, "first_invoice_date").withColumn(
        "invoiced", col("first_invoice_date").isNotNull()
    )


def billing_streak(headers: DataFrame, grain: Grain, streak_length: int) -> DataFrame:
    """Return :func:`period_activity` with an ``expected`` flag.

    The flag is true if all of the preceding ``streak_length`` periods were invoiced.
    """
    lookback_window = (
        Window.partitionBy(VENDOR)
        .orderBy("period_start")
        .rowsBetween(-streak_length, -1)
    )
    return period_activity(headers, grain).withColumn(
        "expected", count("first_invoice_date").over(lookback_window) == streak_length
    )


def with_running_totals(
    series: DataFrame, date_col: str, delta_cols: dict[str, str]
) -> DataFrame:
    """Add running totals to a series with one row per ``date_col`` value.

    ``delta_cols`` maps each output column to the column that it sums. The window is partitioned by
    year, and each year starts from the carried-forward sum of all earlier years.
    """
    with_year = series.withColumn("year", year(date_col))
    max_year = with_year.agg(F.max("year")).scalar()
    carryover = (
        _sum_by_key(with_year, "year", delta_cols.values())
        .withColumn("last_year", max_year)
        .filter(col("year") < col("last_year"))
        .withColumn("year", explode(sequence(col("year") + 1, "last_year")))
    )
    year_window = Window.partitionBy("year").orderBy(col(date_col).asc_nulls_first())
    return (
        with_year.unionByName(carryover.drop("last_year"), allowMissingColumns=True)
        .withColumns(
            {
                name: F.sum(delta_col).over(year_window)
                for name, delta_col in delta_cols.items()
            }
        )
        .filter(col(date_col).isNotNull())
        .drop("year")
    )


def _sum_by_key(df: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    return df.groupBy(key).agg(*(F.sum(name).alias(name) for name in columns))


def _densify_vendor_series(headers: DataFrame, grain: Grain, measure: str) -> DataFrame:
    """Return one :func:`aggregate_vendor_periods` measure per vendor and period, null if inactive.

    Each aggregate row expands to the periods up to the vendor's next row, and a vendor's first row
    also covers the periods before it. Rows that are undated or precede the calendar are only
    placeholders.
    """
    calendar = Calendar.of(headers)
    vendor_window = Window.partitionBy(VENDOR).orderBy("billed")
    range_start = when(row_number().over(vendor_window) > 1, col("billed"))
    range_end = grain.shift(lead("billed").over(vendor_window), -1)
    vendor_periods = aggregate_vendor_periods(
        headers.filter(col(VENDOR).isNotNull()), grain
    )
    return (
        spread(vendor_periods.withColumnRenamed("period_start", "billed"), VENDOR)
        .withColumns({"first": range_start, "last": range_end})
        .withColumn("first", greatest("first", calendar.first_period(grain)))
        .withColumn("last", coalesce("last", calendar.horizon))
        .filter(col("first") <= col("last"))
        .withColumn("period_start", explode(grain.series("first", "last")))
        .select(
            VENDOR,
            "period_start",
            when(col("period_start") == col("billed"), col(measure)).alias(measure),
        )
    )
