"""Rules 4 and 5: an expected invoice from a regular monthly or quarterly vendor is overdue."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    sequence,
)

from billsentry.functions.periods import Grain
from billsentry.operators.activity import build_vendor_timelines, with_usual_day
from billsentry.operators.calendars import Calendar
from billsentry.rules import messages
from billsentry.rules.alert import AlertType, alert_columns
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.schema import VENDOR


def find_overdue_intervals(
    vendor_days: DataFrame,
    calendar: Calendar,
    grain: Grain,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one row per vendor and period in which an expected invoice was overdue.

    An invoice is expected in the period after a streak of billed periods within the calendar range.
    It is overdue from the day after the vendor's usual billing day until the day before it arrives,
    the end of the period or the calendar horizon, whichever is earliest. Computing these intervals
    avoids evaluating every vendor on every day.
    """
    streak_length = settings.streak(grain)
    vendor_window = Window.partitionBy(VENDOR).orderBy("billed")
    expected_period = grain.shift("billed", 1)
    end_exclusive = least("next_invoice_date", grain.shift("billed", 2))
    return (
        with_usual_day(build_vendor_timelines(vendor_days), grain)
        .groupBy(VENDOR, "usual_day", grain.start("invoice_date").alias("billed"))
        .agg(F.min("invoice_date").alias("first_invoice_date"))
        .select(
            "*",
            lag("billed", streak_length - 1).over(vendor_window).alias("streak_start"),
            lead("first_invoice_date").over(vendor_window).alias("next_invoice_date"),
        )
        .filter(col("streak_start") == grain.shift("billed", 1 - streak_length))
        .filter(col("streak_start") >= calendar.start)
        .select(
            VENDOR,
            lit(grain.name).alias("grain"),
            expected_period.alias("period_start"),
            "usual_day",
            date_add(expected_period, "usual_day").alias("first_alert_date"),
            least(date_sub(end_exclusive, 1), calendar.horizon).alias(
                "last_alert_date"
            ),
            "next_invoice_date",
        )
        .withColumn("alert_days", datediff("last_alert_date", "first_alert_date") + 1)
        .filter(col("alert_days") > 0)
    )


def overdue_alerts(
    vendor_days: DataFrame,
    calendar: Calendar,
    grain: Grain,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one alert for each day of each overdue interval."""
    return (
        find_overdue_intervals(vendor_days, calendar, grain, settings)
        .withColumn("day", explode(sequence("first_alert_date", "last_alert_date")))
        .select(
            alert_columns(
                AlertType.NO_INVOICE_RECEIVED, "day", overdue_text(col("day"))
            )
        )
    )


def overdue_text(alert_date: Column) -> Column:
    """Render the alert text of an overdue interval for ``alert_date``."""
    return messages.render_template(
        messages.OVERDUE_TEMPLATE,
        vendor=col(VENDOR),
        usual_day=col("usual_day"),
        grain=col("grain"),
        day=alert_date,
    )
