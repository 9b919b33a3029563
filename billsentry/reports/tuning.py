"""Sensitivity analysis of the alert rules to their thresholds and evaluation timing."""

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    lit,
    max_by,
    min_by,
    when,
    year,
)

from billsentry.functions.money import coalesce_zero, total
from billsentry.functions.periods import MONTH, month_index
from billsentry.operators.activity import (
    spend_in_months,
    aggregate_vendor_days,
    build_vendor_timelines,
)
from billsentry.operators.calendars import Calendar
from billsentry.operators.service import get_prepaid_headers
from billsentry.reports.overdue import overdue_episodes
from billsentry.rules.alert import AlertType
from billsentry.rules.increase import (
    get_assessed_months,
    first_assessed_month,
    in_tier,
    is_large_increase,
)
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.rules.silence import find_returns_after_inactivity
from billsentry.schema import AMOUNT_TYPE, VENDOR

DEFAULT_THRESHOLDS = (30, 45, 60, 90, 120, 180, 365)
DEFAULT_MULTIPLES = tuple(map(Decimal, ("0.5", "1", "1.5", "2", "3", "5", "8")))
DEFAULT_GRACE_DAYS = (0, 3, 7, 14, 30)


def day_threshold_sweep(
    headers: DataFrame, lines: DataFrame, thresholds: Sequence[int] = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Count alerts and vendors per year and threshold for the inactivity and accrual rules.

    Each rule runs once, at the lowest threshold.
    """

    def select_rule_days(
        df: DataFrame, alert_type: AlertType, days_col: str
    ) -> DataFrame:
        return df.select(
            lit(alert_type.name.lower()).alias("rule_name"),
            year("invoice_date").alias("alert_year"),
            VENDOR,
            col(days_col).alias("days"),
        )

    returning = find_returns_after_inactivity(
        aggregate_vendor_days(headers), min(thresholds)
    )
    prepaid = get_prepaid_headers(headers, lines, min(thresholds))
    return (
        select_rule_days(returning, AlertType.VENDOR_NOT_SEEN_IN_A_WHILE, "gap_days")
        .unionByName(select_rule_days(prepaid, AlertType.ACCRUAL_ALERT, "days_ahead"))
        .withColumn("threshold_days", explode(lit(sorted(set(thresholds)))))
        .filter(col("days") > col("threshold_days"))
        .groupBy("rule_name", "threshold_days", "alert_year")
        .agg(count("*").alias("alerts"), count_distinct(VENDOR).alias("vendor_count"))
    )


def spend_multiple_sweep(
    headers: DataFrame,
    multiples: Sequence[Decimal] = DEFAULT_MULTIPLES,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count alerts and vendors per spend tier and multiple for the increase rule.

    A tier is identified by its lower bound. Comparing ``alerts`` with ``assessed_months`` shows
    where a multiple is so low that even flat spend triggers the rule.
    """
    spend = col("spend")
    tier_bounds = (
        when(in_tier(spend, tier, settings), tier.above)
        for tier in settings.spend_tiers
    )
    is_triggered = spend * settings.average_months > col("window_spend") * col(
        "multiple"
    )
    return (
        get_assessed_months(
            aggregate_vendor_days(headers), Calendar.of(headers), settings
        )
        .withColumn(
            "tier_above", explode(array(*tier_bounds).cast(f"array<{AMOUNT_TYPE}>"))
        )
        .filter(col("tier_above").isNotNull())
        .withColumn(
            "multiple", explode(lit(list(set(multiples))).cast("array<decimal(6,2)>"))
        )
        .groupBy("tier_above", "multiple")
        .agg(
            count("*").alias("assessed_months"),
            count_if(is_triggered).alias("alerts"),
            count_distinct(when(is_triggered, col(VENDOR))).alias("vendor_count"),
        )
    )


def overdue_grace_sweep(
    headers: DataFrame,
    grace_periods: Sequence[int] = DEFAULT_GRACE_DAYS,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Count the overdue alerts, episodes and vendors that remain after each grace period, in days.

    ``false_alarms`` counts the remaining episodes whose invoice still arrived within its period.
    """
    remaining_alerts = col("alert_days") - col("grace_days")
    return (
        overdue_episodes(headers, settings)
        .withColumn("grace_days", explode(lit(sorted(set(grace_periods)))))
        .filter(remaining_alerts > 0)
        .groupBy("grain", "grace_days")
        .agg(
            F.sum(remaining_alerts).alias("alerts"),
            count("*").alias("episodes"),
            count_if(col("outcome") == "late").alias("false_alarms"),
            count_distinct(VENDOR).alias("vendor_count"),
        )
    )


def month_to_date_first_crossing(
    headers: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the first day per vendor and month when month-to-date spend triggers the increase rule.

    Later invoices can move the month into another tier and credits can reverse the increase, so
    ``holds_at_month_end`` indicates whether the full month still triggers the rule.
    """
    mtd_window = Window.partitionBy(VENDOR, "period_start").orderBy("invoice_date")
    is_triggered = is_large_increase(
        col("mtd_spend"), col("mtd_spend") + col("earlier_spend"), settings
    )
    trigger_date = when(col("trips"), col("invoice_date"))
    return (
        build_vendor_timelines(aggregate_vendor_days(headers))
        .withColumn("period_start", MONTH.start("invoice_date"))
        .withColumn("month_index", month_index("invoice_date"))
        .withColumn("earlier_spend", spend_in_months(1 - settings.average_months, -1))
        .withColumn("mtd_spend", coalesce_zero(F.sum("spend").over(mtd_window)))
        .withColumn("trips", is_triggered)
        .filter(
            col("period_start") >= first_assessed_month(Calendar.of(headers), settings)
        )
        .groupBy(VENDOR, "period_start")
        .agg(
            F.min(trigger_date).alias("crossing_date"),
            min_by("mtd_spend", trigger_date).alias("mtd_spend"),
            total("spend").alias("month_spend"),
            max_by("trips", "invoice_date").alias("holds_at_month_end"),
        )
        .filter(col("crossing_date").isNotNull())
    )
