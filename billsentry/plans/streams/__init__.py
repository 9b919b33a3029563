"""Queries that replay the input tables through a streaming job and return its final output."""

from pyspark.sql import DataFrame, SparkSession

from billsentry.session import new_work_dir
from billsentry.sources.ledger import Ledger
from billsentry.streaming.alerts import (
    AccrualAlerts,
    IncreaseAlerts,
    OverdueAlerts,
    SilenceAlerts,
)
from billsentry.streaming.arrivals import replay_table
from billsentry.streaming.job import StreamingJob
from billsentry.streaming.totals import ArrivalLateness, InvoiceIngestion, MonthlySpend


def stream_invoice_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest incoming invoices into a typed table, deduplicating redeliveries."""
    return _replay_stream(InvoiceIngestion, spark, data_dir)


def stream_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally maintain each vendor's monthly spend and first invoice date."""
    return _replay_stream(MonthlySpend, spark, data_dir)


def stream_arrival_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure invoice arrival delay over sliding one-week windows."""
    return _replay_stream(ArrivalLateness, spark, data_dir)


def stream_vendor_not_seen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit inactivity alerts and retract them when a late-arriving invoice fills the gap."""
    return _replay_stream(SilenceAlerts, spark, data_dir)


def stream_accrual_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit accrual alerts from the header and line streams, regardless of arrival order."""
    return _replay_stream(AccrualAlerts, spark, data_dir)


def stream_large_month_increase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit spend increase alerts and update them when a late invoice changes an average."""
    return _replay_stream(IncreaseAlerts, spark, data_dir)


def stream_no_invoice_received(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit monthly and quarterly overdue alerts, including for vendors with no new invoices."""
    return _replay_stream(OverdueAlerts, spark, data_dir)


def _replay_stream(
    kind: type[StreamingJob], spark: SparkSession, data_dir: str
) -> DataFrame:
    job = kind(spark, new_work_dir(spark, "stream"))
    job.run(*(replay_table(Ledger(spark, data_dir), table) for table in job.inputs))
    return job.read()
