"""Rule 2: an invoice covers service far in the future, so its expense should be amortized."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from billsentry.operators.service import get_prepaid_headers
from billsentry.rules import messages
from billsentry.rules.alert import AlertType, alert_columns
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.schema import VENDOR


def accrual_alerts(
    headers: DataFrame, lines: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one alert per prepaid header row. This is the only rule that can emit duplicates."""
    return get_prepaid_headers(headers, lines, settings.accrual_days).select(
        accrual_alert_columns()
    )


def accrual_alert_columns() -> list[Column]:
    """Build the alert columns to select from the output of :func:`get_prepaid_headers`."""
    vendor = coalesce(VENDOR, lit(messages.UNKNOWN_VENDOR))
    text = messages.render_template(
        messages.ACCRUAL_TEMPLATE, vendor=vendor, end=col("latest_period_end_date")
    )
    return alert_columns(AlertType.ACCRUAL_ALERT, "invoice_date", text)
