"""Queries backed by approximate sketches and ML models. Few can be expressed in SQL."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from billsentry.models import (
    forecast,
    item_mapping,
    missed_bills,
    recurring,
    segments,
    unusual,
    vendor_matches,
)
from billsentry.reports import sketches
from billsentry.schema import ITEM, VENDOR
from billsentry.session import materialize
from billsentry.sources.ledger import Ledger

# Default holdout period: models are trained on earlier data and evaluated on these months.
FIRST_HOLDOUT_MONTH = date(2024, 1, 1)
LAST_HOLDOUT_MONTH = date(2024, 6, 1)


def approx_active_vendors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly distinct invoices and trailing 1-, 3- and 12-month distinct vendors."""
    return sketches.active_vendors(Ledger(spark, data_dir).headers)


def approx_line_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate line amount quantiles for each canonical item."""
    return sketches.line_amount_quantiles(Ledger(spark, data_dir).lines)


def approx_frequent_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent line descriptions, whose mappings are worth curating first."""
    return sketches.frequent_charges(Ledger(spark, data_dir).lines)


def forecast_vendor_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each vendor's spend one month ahead, alongside its actual and average spend."""
    headers = Ledger(spark, data_dir).headers
    return forecast.forecast_spend(headers, FIRST_HOLDOUT_MONTH, LAST_HOLDOUT_MONTH)


def missed_invoice_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the risk that an expected monthly bill is missed, alongside the actual outcome."""
    headers = Ledger(spark, data_dir).headers
    return missed_bills.missed_bill_risk(
        headers, FIRST_HOLDOUT_MONTH, LAST_HOLDOUT_MONTH
    )


def map_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the canonical item of each unmapped or new line from its description."""
    return item_mapping.map_line_items(
        Ledger(spark, data_dir).lines, FIRST_HOLDOUT_MONTH
    )


def vendor_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster vendors into six segments by frequency, regularity, size and prepayment."""
    return segments.segment_vendors(Ledger(spark, data_dir).headers)


def unusual_invoice_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all invoices by how anomalous they are relative to their vendor's other invoices."""
    ledger = Ledger(spark, data_dir)
    return unusual.rank_unusual_invoices(ledger.headers, ledger.lines)


def recurring_charge_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each vendor's recurring charge series and their next expected dates."""
    ledger = Ledger(spark, data_dir)
    return recurring.detect_recurring_series(ledger.headers, ledger.lines)


def subscription_plans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect concurrent plans in the subscription ledger, which has no line items."""
    return _series_to_plans(
        recurring.detect_recurring_series(Ledger(spark, data_dir).subscriptions)
    )


def missed_plan_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find per-plan billing gaps, which overdue rules miss while the vendor bills other plans."""
    plans = recurring.RecurringCharges.find(Ledger(spark, data_dir).subscriptions)
    return _series_to_plans(plans.silences()).select(
        "invoice_id",
        VENDOR,
        "plan_id",
        "cadence",
        "usual_amount",
        "expected_date",
        "resumed_on",
    )


def suggest_vendor_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest each vendor's most likely duplicate id and flag vendors that are already linked."""
    ledger = Ledger(spark, data_dir)
    suggestions = vendor_matches.suggest_links(ledger.headers, ledger.lines)
    return vendor_matches.with_linked_flag(materialize(suggestions), ledger.links)


def _series_to_plans(series: DataFrame) -> DataFrame:
    plans = series.withColumn(
        "typical_amount", series["typical_amount"].cast("double")
    ).drop(ITEM)
    return plans.withColumnsRenamed(
        {"series_id": "plan_id", "typical_amount": "usual_amount"}
    )
