"""Rule 1: a vendor sends an invoice after a long period of inactivity."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from billsentry.functions.money import format_decimal
from billsentry.operators.activity import filter_attributed, days_since_previous
from billsentry.rules import messages
from billsentry.rules.alert import AlertType, alert_columns
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.schema import VENDOR

DAYS_PER_MONTH = 30


def find_returns_after_inactivity(
    vendor_days: DataFrame, threshold_days: int
) -> DataFrame:
    """Return vendor days more than ``threshold_days`` after the previous one, with ``gap_days``."""
    return (
        filter_attributed(vendor_days)
        .withColumn("gap_days", days_since_previous(VENDOR))
        .filter(col("gap_days") > threshold_days)
    )


def inactivity_alerts(
    vendor_days: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one alert each time a vendor resumes billing, on that day's smallest invoice id."""
    gap_months = format_decimal(col("gap_days") / DAYS_PER_MONTH)
    text = messages.render_template(
        messages.NOT_SEEN_TEMPLATE, months=gap_months, vendor=col(VENDOR)
    )
    return find_returns_after_inactivity(vendor_days, settings.silence_days).select(
        alert_columns(AlertType.VENDOR_NOT_SEEN_IN_A_WHILE, "invoice_date", text)
    )
