"""Queries that write a table, update it with new rows or corrections, and read it back."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from billsentry.jobs.backfill import MonthlyFeed, MonthRange
from billsentry.jobs.corrections import InvoiceTable, apply_corrections, publish_history
from billsentry.jobs.refresh import AlertStore
from billsentry.operators.current import received_before
from billsentry.reports import restatements
from billsentry.reports.alert_views import diff_feeds
from billsentry.rules.feed import alert_feed
from billsentry.session import materialize, new_work_dir
from billsentry.sources.ledger import Ledger


def apply_invoice_corrections(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[date] = (date(2023, 1, 1), date(2024, 1, 1)),
) -> DataFrame:
    """Merge all corrections into the invoice table in batches and return the current invoices.

    Each date in ``cutoffs`` starts a new batch, which includes the corrections made on that date.
    """
    ledger = Ledger(spark, data_dir)
    table = InvoiceTable(spark, new_work_dir(spark, "invoices"))
    table.load(ledger.headers)
    batch_id_col = sum(
        ((to_date("corrected_at") >= cutoff).cast("int") for cutoff in cutoffs), lit(0)
    )
    for batch_id in range(len(cutoffs) + 1):
        table.merge(ledger.corrections.filter(batch_id_col == batch_id), str(batch_id))
    return table.read()


def invoice_correction_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return every version of each invoice with its validity interval (SCD Type 2)."""
    ledger = Ledger(spark, data_dir)
    table_path = publish_history(
        ledger.headers, ledger.corrections, new_work_dir(spark, "history")
    )
    return spark.read.parquet(table_path)


def correction_alert_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts added or removed by deduplicating redeliveries and applying corrections."""
    ledger = Ledger(spark, data_dir)
    corrected = materialize(apply_corrections(ledger.headers, ledger.corrections))
    return diff_feeds(
        alert_feed(ledger.headers, ledger.lines), alert_feed(corrected, ledger.lines)
    )


def closed_month_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when and by how much late invoices and corrections restated vendors' closed months."""
    ledger = Ledger(spark, data_dir)
    return restatements.closed_month_restatements(ledger.headers, ledger.corrections)


def incremental_alert_refresh(
    spark: SparkSession, data_dir: str, first_run: date = date(2024, 7, 1)
) -> DataFrame:
    """Write the feed as of ``first_run``, then refresh it incrementally with later rows."""
    ledger = Ledger(spark, data_dir)
    in_initial_load = received_before(first_run)
    store = AlertStore(spark, new_work_dir(spark, "alert-store"))
    store.refresh(*_rows(ledger, in_initial_load), f"before-{first_run}")
    store.refresh(*_rows(ledger, ~in_initial_load), f"since-{first_run}")
    return store.read()


def backfill_alert_months(
    spark: SparkSession,
    data_dir: str,
    first_run: date = date(2024, 4, 1),
    months: str = "2024-01..2024-03",
) -> DataFrame:
    """Write the feed as of ``first_run``, then backfill ``months`` from all available rows."""
    ledger = Ledger(spark, data_dir)
    feed = MonthlyFeed(spark, new_work_dir(spark, "monthly-feed"))
    feed.store(alert_feed(*_rows(ledger, received_before(first_run))))
    feed.backfill(alert_feed(ledger.headers, ledger.lines), MonthRange.parse(months))
    return feed.read()


def _rows(ledger: Ledger, condition: Column) -> tuple[DataFrame, DataFrame]:
    return ledger.headers.filter(condition), ledger.lines.filter(condition)
