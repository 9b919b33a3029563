"""Alert types and the output schema shared by all rules."""

from enum import IntEnum

from pyspark.sql import Column
from pyspark.sql.functions import col, lit

from billsentry.schema import VENDOR


class AlertLocation(IntEnum):
    """The page on which an alert is shown, stored in ``alert_location``."""

    INVOICE = 1
    VENDOR = 2


class AlertType(IntEnum):
    """The category of an alert, stored in ``alert_type``."""

    VENDOR_NOT_SEEN_IN_A_WHILE = 1
    ACCRUAL_ALERT = 2
    LARGE_MONTH_INCREASE_MTD = 3
    NO_INVOICE_RECEIVED = 4

    @property
    def location(self) -> AlertLocation:
        invoice_level_types = (
            AlertType.VENDOR_NOT_SEEN_IN_A_WHILE,
            AlertType.ACCRUAL_ALERT,
        )
        return (
            AlertLocation.INVOICE
            if self in invoice_level_types
            else AlertLocation.VENDOR
        )


def has_type(alert_type: AlertType) -> Column:
    return col("alert_type") == alert_type.value


def alert_columns(alert_type: AlertType, date_col: str, text: Column) -> list[Column]:
    """Build the six alert columns. ``invoice_id`` is null for vendor-level alerts."""
    is_invoice_level = alert_type.location is AlertLocation.INVOICE
    return [
        col(date_col).alias("alert_date"),
        text.alias("alert_text"),
        lit(alert_type.value).alias("alert_type"),
        lit(alert_type.location.value).alias("alert_location"),
        (
            col("invoice_id")
            if is_invoice_level
            else lit(None).cast("string").alias("invoice_id")
        ),
        col(VENDOR),
    ]
