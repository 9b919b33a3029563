"""Queries for the rules' intermediate tables: gaps, service ends, calendars and time series."""

from pyspark.sql import DataFrame, SparkSession

from billsentry.functions.periods import MONTH, QUARTER
from billsentry.operators import activity, calendars, service
from billsentry.rules.settings import DEFAULT_SETTINGS
from billsentry.sources.ledger import Ledger


def invoice_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with the number of days since its vendor's previous invoice."""
    return activity.invoice_gaps(Ledger(spark, data_dir).headers)


def invoice_line_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join invoices to their lines and service end dates, for tracing accrual alerts."""
    ledger = Ledger(spark, data_dir)
    return service.invoice_line_detail(ledger.headers, ledger.lines)


def latest_period_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice's latest service end date across its headers and lines."""
    ledger = Ledger(spark, data_dir)
    return service.latest_period_end(ledger.headers, ledger.lines)


def vendor_calendar_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vendor and calendar day."""
    return calendars.build_vendor_calendar(Ledger(spark, data_dir).headers)


def vendor_calendar_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vendor and calendar month."""
    return calendars.build_vendor_calendar(Ledger(spark, data_dir).headers, MONTH)


def vendor_calendar_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per vendor and quarter that starts within the calendar's date range."""
    return calendars.build_vendor_calendar(Ledger(spark, data_dir).headers, QUARTER)


def monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend per vendor and month, filling inactive months with 0."""
    return calendars.monthly_spend(Ledger(spark, data_dir).headers)


def trailing_spend_average(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly spend per vendor with its 12-month moving average."""
    headers = Ledger(spark, data_dir).headers
    return calendars.trailing_spend_average(headers, DEFAULT_SETTINGS.average_months)


def usual_billing_day_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's most frequent billing day of the month."""
    return activity.usual_billing_day(Ledger(spark, data_dir).headers, MONTH)


def usual_billing_day_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's most frequent billing day of the quarter."""
    return activity.usual_billing_day(Ledger(spark, data_dir).headers, QUARTER)


def period_activity_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each vendor invoiced in each month, with the first invoice date."""
    return calendars.period_activity(Ledger(spark, data_dir).headers, MONTH)


def period_activity_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each vendor invoiced in each quarter, with the first invoice date."""
    return calendars.period_activity(Ledger(spark, data_dir).headers, QUARTER)


def billing_streak_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify months in which a bill is expected because the previous three were invoiced."""
    headers = Ledger(spark, data_dir).headers
    return calendars.billing_streak(headers, MONTH, DEFAULT_SETTINGS.monthly_streak)


def billing_streak_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify quarters in which a bill is expected because the previous two were invoiced."""
    headers = Ledger(spark, data_dir).headers
    return calendars.billing_streak(headers, QUARTER, DEFAULT_SETTINGS.quarterly_streak)
