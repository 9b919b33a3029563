"""Rule 3: monthly spend with a vendor is high relative to its moving average."""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from billsentry.functions.money import format_decimal, percent, total
from billsentry.functions.periods import MONTH, month_index
from billsentry.operators.activity import spend_in_months, build_vendor_timelines
from billsentry.operators.calendars import Calendar
from billsentry.rules import messages
from billsentry.rules.alert import AlertType, alert_columns
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings, SpendTier
from billsentry.schema import VENDOR


def in_tier(spend: Column, tier: SpendTier, settings: RuleSettings) -> Column:
    """Check whether ``spend`` meets the spend floor and is strictly within the tier's bounds."""
    meets_minimum = (spend >= settings.spend_floor) & (spend > tier.above)
    return meets_minimum if tier.below is None else meets_minimum & (spend < tier.below)


def is_large_increase(
    spend: Column, window_spend: Column, settings: RuleSettings
) -> Column:
    """Check whether ``spend`` exceeds its tier's multiple of the moving average.

    ``window_spend`` is the total over the averaging window. Scaling ``spend`` instead of dividing
    that total keeps the comparison exact.
    """
    scaled_spend = spend * settings.average_months
    tier_conditions = (
        in_tier(spend, tier, settings) & (scaled_spend > window_spend * tier.multiple)
        for tier in settings.spend_tiers
    )
    return reduce(or_, tier_conditions, lit(False))


def first_assessed_month(calendar: Calendar, settings: RuleSettings) -> Column:
    """Return the first month whose averaging window is entirely within the calendar range."""
    return MONTH.shift(calendar.start, settings.average_months - 1)


def get_assessed_months(
    vendor_days: DataFrame, calendar: Calendar, settings: RuleSettings
) -> DataFrame:
    """Return billed vendor months that have a full window, with ``spend`` and ``window_spend``.

    Months without invoices add no spend and cannot trigger the rule, so they are not gap-filled.
    """
    return (
        build_vendor_timelines(vendor_days)
        .groupBy(VENDOR, MONTH.start("invoice_date").alias("period_start"))
        .agg(total("spend").alias("spend"))
        .withColumn("month_index", month_index("period_start"))
        .withColumn("window_spend", spend_in_months(1 - settings.average_months, 0))
        .filter(col("period_start") >= first_assessed_month(calendar, settings))
    )


def find_large_increase_months(
    vendor_days: DataFrame,
    calendar: Calendar,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the rows of :func:`get_assessed_months` that trigger the rule."""
    is_triggered = is_large_increase(col("spend"), col("window_spend"), settings)
    return get_assessed_months(vendor_days, calendar, settings).filter(is_triggered)


def increase_alerts(
    vendor_days: DataFrame,
    calendar: Calendar,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return one alert per vendor month with a large increase, dated the first of the month.

    The alert text reports spend as a percentage of the moving average.
    """
    percent_of_average = percent(
        col("spend") * settings.average_months, col("window_spend")
    )
    text = messages.render_template(
        messages.INCREASE_TEMPLATE,
        vendor=col(VENDOR),
        spend=format_decimal(col("spend")),
        percent=coalesce(
            format_decimal(percent_of_average), lit(messages.INFINITE_PERCENT)
        ),
    )
    return find_large_increase_months(vendor_days, calendar, settings).select(
        alert_columns(AlertType.LARGE_MONTH_INCREASE_MTD, "period_start", text)
    )
