"""Queries for the individual alert rules and the combined alert feed."""

from pyspark.sql import DataFrame, SparkSession

from billsentry.functions.periods import MONTH, QUARTER
from billsentry.jobs.feed import read_feed, run_alert_job, run_upload_job
from billsentry.jobs.notices import publish_notices
from billsentry.jobs.publish import publish_alerts, read_published_alerts
from billsentry.operators import vendor_groups
from billsentry.operators.activity import aggregate_vendor_days
from billsentry.operators.calendars import Calendar
from billsentry.rules.accrual import accrual_alerts
from billsentry.rules.feed import alert_feed, numbered_feed, vendor_group_feed
from billsentry.rules.increase import increase_alerts
from billsentry.rules.overdue import overdue_alerts
from billsentry.rules.silence import inactivity_alerts
from billsentry.session import new_work_dir
from billsentry.sources.ledger import Ledger


def vendor_not_seen_in_a_while(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for a vendor's first invoice after more than 90 days of inactivity."""
    return inactivity_alerts(aggregate_vendor_days(Ledger(spark, data_dir).headers))


def accrual_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for invoices whose service period ends over 90 days after the invoice date."""
    ledger = Ledger(spark, data_dir)
    return accrual_alerts(ledger.headers, ledger.lines)


def large_month_increase_mtd(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for monthly spend above a tiered multiple of its 12-month average."""
    headers = Ledger(spark, data_dir).headers
    return increase_alerts(aggregate_vendor_days(headers), Calendar.of(headers))


def no_invoice_received_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily overdue alerts for vendors that billed in each of the previous three months."""
    headers = Ledger(spark, data_dir).headers
    return overdue_alerts(aggregate_vendor_days(headers), Calendar.of(headers), MONTH)


def no_invoice_received_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily overdue alerts for vendors that billed in each of the previous two quarters."""
    headers = Ledger(spark, data_dir).headers
    return overdue_alerts(aggregate_vendor_days(headers), Calendar.of(headers), QUARTER)


def numbered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the numbered feed for all five rules directly from the input tables."""
    ledger = Ledger(spark, data_dir)
    return numbered_feed(ledger.headers, ledger.lines)


def all_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job end to end on a CSV export of the tables and read back its CSV feed."""
    export_dir = new_work_dir(spark, "export")
    output_dir = new_work_dir(spark, "feed")
    Ledger(spark, data_dir).export_csv(export_dir, compression="gzip")
    run_alert_job(spark, export_dir, output_dir)
    return read_feed(spark, output_dir)


def alerts_from_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alert job end to end on the uploaded files, rejecting invalid files and records."""
    output_dir = new_work_dir(spark, "feed")
    run_upload_job(Ledger(spark, data_dir).uploads, output_dir)
    return read_feed(spark, output_dir)


def publish_alert_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the alert table, with stable UUIDs and type and location names."""
    ledger = Ledger(spark, data_dir)
    table_dir = new_work_dir(spark, "published")
    publish_alerts(alert_feed(ledger.headers, ledger.lines), table_dir)
    return read_published_alerts(spark, table_dir)


def vendor_alert_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch each vendor's alerts into at most one notice per week and return the outbox."""
    ledger = Ledger(spark, data_dir)
    outbox_dir = new_work_dir(spark, "outbox")
    return spark.read.parquet(
        publish_notices(alert_feed(ledger.headers, ledger.lines), outbox_dir)
    )


def linked_vendor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every vendor id with its group, following vendor links transitively."""
    ledger = Ledger(spark, data_dir)
    return vendor_groups.linked_vendor_groups(ledger.headers, ledger.links)


def alerts_by_vendor_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all five rules per vendor group, so a vendor id change raises no false alerts."""
    ledger = Ledger(spark, data_dir)
    return vendor_group_feed(ledger.headers, ledger.lines, ledger.links)
