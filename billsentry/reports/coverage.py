"""Service period reports by vendor and item: gaps, overlaps and upcoming renewals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    datediff,
    greatest,
    least,
    min_by,
    struct,
    unix_date,
    when,
)

from billsentry.operators.activity import filter_attributed
from billsentry.operators.calendars import latest_invoice_date
from billsentry.operators.current import get_billed_lines, get_current_headers
from billsentry.operators.joins import lookup_join
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.schema import ITEM, VENDOR


def service_period_breaks(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Find gaps and overlaps between the billed service periods of each vendor and item.

    Periods are ordered by start date, end date and invoice id. The window runs over distinct date
    ranges, so its size is bounded by the calendar. Additional invoices for the same range count
    as full overlaps.
    """
    start, end, covered_until = map(
        col, ("period_start_date", "period_end_date", "covered_until")
    )
    range_keys = [VENDOR, ITEM, "period_start_date", "period_end_date"]
    periods = (
        get_billed_lines(headers, lines, through="period_end_date")
        .filter(col(VENDOR).isNotNull() & col(ITEM).isNotNull() & (start <= end))
        .select(VENDOR, ITEM, "invoice_id", start, end)
        .distinct()
    )
    preceding_window = (
        Window.partitionBy(VENDOR, ITEM)
        .orderBy(start, end)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    distinct_ranges = (
        periods.groupBy(range_keys)
        .agg(F.min("invoice_id").alias("first_invoice_id"))
        .withColumn("earlier_end", F.max(end).over(preceding_window))
    )
    duplicate_end = when(col("invoice_id") != col("first_invoice_id"), end)
    is_overlap = start <= covered_until
    overlap_days = datediff(least(covered_until, end), start) + 1
    gap_days = datediff(start, covered_until) - 1
    return (
        lookup_join(periods, distinct_ranges, range_keys)
        .select(
            *periods.columns,
            greatest("earlier_end", duplicate_end).alias("covered_until")
        )
        .filter(gap_days != 0)
        .withColumn("break_type", when(is_overlap, "overlap").otherwise("gap"))
        .withColumn("break_days", when(is_overlap, overlap_days).otherwise(gap_days))
    )


def renewals_due(
    headers: DataFrame,
    lines: DataFrame,
    items: DataFrame,
    within_days: int = 90,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find prepaid services that end within ``within_days`` and have no later period billed.

    The as-of date is the latest invoice date among current headers. For each vendor and item, the
    line that ends last is used, with ties broken by latest invoice date, then smallest line id.
    """
    as_of_date = latest_invoice_date(
        get_current_headers(headers, through="invoice_date")
    )
    sort_key = struct(-col("days_left"), -unix_date("invoice_date"), "line_item_id")
    line_struct = struct(
        "invoice_id", "invoice_date", "ends_on", "days_left", "total_amount"
    )
    expiring_lines = (
        filter_attributed(get_billed_lines(headers, lines))
        .withColumnRenamed("period_end_date", "ends_on")
        .withColumn("days_left", datediff("ends_on", as_of_date))
        .filter(col(ITEM).isNotNull() & (col("days_left") > 0))
        .groupBy(VENDOR, ITEM)
        .agg(min_by(line_struct, sort_key).alias("line"))
        .select(VENDOR, ITEM, "line.*")
        .filter(col("days_left") <= within_days)
        .filter(datediff("ends_on", "invoice_date") > settings.accrual_days)
    )
    return lookup_join(expiring_lines, items, [ITEM], "left").select(
        VENDOR, ITEM, "item_name", "invoice_id", "ends_on", "days_left", "total_amount"
    )
