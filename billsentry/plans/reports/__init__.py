"""Queries for the alert, vendor, spend and accounting reports."""

from pyspark.sql import DataFrame, SparkSession

from billsentry.reports import (
    alert_views,
    balances,
    coverage,
    overdue,
    spend,
    suspects,
    tuning,
    vendors,
)
from billsentry.rules.feed import alert_feed
from billsentry.sources.ledger import Ledger


def alert_volume_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count alerts and affected vendors by month and type, with all subtotals."""
    ledger = Ledger(spark, data_dir)
    return alert_views.alert_volume(alert_feed(ledger.headers, ledger.lines))


def vendor_alert_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each vendor's spend, alerts by type and latest alert for the vendor page."""
    ledger = Ledger(spark, data_dir)
    return alert_views.vendor_digest(
        ledger.headers, alert_feed(ledger.headers, ledger.lines)
    )


def invoice_alert_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each invoice with its alerts and its vendor's recent alerts for the invoice page."""
    ledger = Ledger(spark, data_dir)
    return alert_views.invoice_context(
        ledger.headers, alert_feed(ledger.headers, ledger.lines)
    )


def alert_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 50 random alerts per type and year for review."""
    ledger = Ledger(spark, data_dir)
    return alert_views.sample_alerts_for_audit(alert_feed(ledger.headers, ledger.lines))


def overdue_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one episode per overdue bill, with its outcome."""
    return overdue.overdue_episodes(Ledger(spark, data_dir).headers)


def missing_bill_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the expected bills missing from each closed month and estimate the amounts to accrue."""
    return overdue.missing_bill_estimate(Ledger(spark, data_dir).headers)


def point_in_time_overdue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the monthly overdue rule using only the invoices received at each point in time."""
    return overdue.point_in_time_overdue(Ledger(spark, data_dir).headers)


def month_to_date_first_crossing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the first day on which month-to-date spend triggers the spend increase rule."""
    return tuning.month_to_date_first_crossing(Ledger(spark, data_dir).headers)


def day_threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count yearly alerts for the two 90-day rules under alternative thresholds."""
    ledger = Ledger(spark, data_dir)
    return tuning.day_threshold_sweep(ledger.headers, ledger.lines)


def spend_multiple_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count spend increase alerts per tier under alternative multiples of the average."""
    return tuning.spend_multiple_sweep(Ledger(spark, data_dir).headers)


def overdue_grace_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the overdue alerts and false positives that remain under different grace periods."""
    return tuning.overdue_grace_sweep(Ledger(spark, data_dir).headers)


def spend_increase_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three items with the largest spend increase for each spend alert."""
    ledger = Ledger(spark, data_dir)
    return spend.increase_drivers(ledger.headers, ledger.lines, ledger.items)


def top_vendors_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each quarter's top ten vendors by spend, with their share and previous rank."""
    return spend.top_vendors_by_quarter(Ledger(spark, data_dir).headers)


def item_spend_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate line spend by year, category and item, with subtotals."""
    ledger = Ledger(spark, data_dir)
    return spend.item_spend_rollup(ledger.headers, ledger.lines, ledger.items)


def duplicate_invoice_suspects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate invoices entered under different ids."""
    return suspects.duplicate_suspects(Ledger(spark, data_dir).headers)


def credit_note_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each credit note to the invoice it reverses, if any."""
    return suspects.match_credits(Ledger(spark, data_dir).headers)


def invoice_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find individual invoices far above their vendor's typical amount."""
    return suspects.find_amount_outliers(Ledger(spark, data_dir).headers)


def accrual_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amortize prepaid lines into expense per vendor and service month."""
    ledger = Ledger(spark, data_dir)
    return balances.accrual_schedule(ledger.headers, ledger.lines)


def prepaid_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's month-end balance of services billed but not yet delivered."""
    return balances.prepaid_balance(Ledger(spark, data_dir).headers)


def payables_not_yet_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily payables that are not yet past due, and the portion due within a week."""
    return balances.payables_not_yet_due(Ledger(spark, data_dir).headers)


def service_period_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find overlaps and gaps in billed service periods, per vendor and item."""
    ledger = Ledger(spark, data_dir)
    return coverage.service_period_breaks(ledger.headers, ledger.lines)


def contract_renewals_due(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find prepaid services that expire within 90 days and have not been billed again."""
    ledger = Ledger(spark, data_dir)
    return coverage.renewals_due(ledger.headers, ledger.lines, ledger.items)


def vendor_cadence_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each vendor's billing cadence."""
    return vendors.cadence_profile(Ledger(spark, data_dir).headers)


def vendor_lifecycle_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, returning, lapsed and active vendors per month."""
    return vendors.lifecycle_by_month(Ledger(spark, data_dir).headers)


def clipped_spend_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each vendor's baseline monthly spend, excluding outlier months."""
    return vendors.clipped_spend_baseline(Ledger(spark, data_dir).headers)


def spend_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect sustained rises or falls in vendors' monthly spend, as opposed to one-off spikes."""
    return vendors.spend_level_shifts(Ledger(spark, data_dir).headers)
