"""Missing invoice reports: overdue episodes, month-end accruals and point-in-time intervals."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    date_sub,
    datediff,
    dayofmonth,
    explode,
    expr,
    greatest,
    lag,
    last_day,
    lead,
    least,
    sort_array,
    struct,
    to_date,
    when,
)

from billsentry.functions.periods import MONTH, QUARTER
from billsentry.operators.activity import (
    filter_attributed,
    build_shared_timelines,
    aggregate_vendor_days,
    aggregate_vendor_periods,
)
from billsentry.operators.calendars import Calendar, latest_invoice_date
from billsentry.operators.current import get_current_headers
from billsentry.rules.overdue import find_overdue_intervals
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.schema import VENDOR
from billsentry.session import materialize


def overdue_episodes(
    headers: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per overdue invoice instead of one alert per day.

    The ``outcome`` is ``late`` if the next invoice is dated in the same period, ``skipped`` if it
    is dated in a later period and ``silent`` if there is no next invoice.
    """
    timelines = build_shared_timelines(aggregate_vendor_days(headers))
    calendar = Calendar.of(headers)
    monthly, quarterly = (
        find_overdue_intervals(timelines, calendar, grain, settings)
        for grain in (MONTH, QUARTER)
    )
    outcome = (
        when(col("next_invoice_date").isNull(), "silent")
        .when(expr("trunc(next_invoice_date, grain) = period_start"), "late")
        .otherwise("skipped")
    )
    return monthly.unionByName(quarterly).select(
        VENDOR,
        "grain",
        "period_start",
        "first_alert_date",
        "last_alert_date",
        "alert_days",
        "next_invoice_date",
        outcome.alias("outcome"),
    )


def missing_bill_estimate(headers: DataFrame) -> DataFrame:
    """Estimate the amount to accrue for each expected invoice missing from a closed month.

    An invoice is expected after three consecutive billed months, and the estimate is their median
    spend. A month is closed once any current header is dated in a later month.
    """
    vendor_months = materialize(aggregate_vendor_periods(get_current_headers(headers)))
    open_month = vendor_months.agg(F.max("period_start")).scalar()
    vendor_window = Window.partitionBy(VENDOR).orderBy("period_start")
    trailing_spends = array(
        *(lag("spend", offset).over(vendor_window) for offset in range(3))
    )
    expected_month = MONTH.shift("period_start", 1)
    return (
        vendor_months.dropna(subset=[VENDOR, "period_start"])
        .select(
            "*",
            sort_array(trailing_spends).alias("spends"),
            lag("period_start", 2).over(vendor_window).alias("streak_start"),
            lead("period_start").over(vendor_window).alias("next_billed"),
        )
        .filter(col("streak_start") == MONTH.shift("period_start", -2))
        .filter(expected_month < least("next_billed", open_month))
        .select(
            VENDOR,
            expected_month.alias("period_start"),
            col("spends")[1].alias("estimated_amount"),
            col("spends")[0].alias("low_amount"),
            col("spends")[2].alias("high_amount"),
            "last_invoice_date",
        )
    )


def point_in_time_overdue(
    headers: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly overdue intervals using only the data available at the time.

    A row is known from the first month that starts after both its invoice date and its arrival
    date. Only known rows determine whether an invoice is expected and on which day. An interval
    ends when an invoice dated in that month arrives, not on its invoice date.
    """
    invoices = filter_attributed(headers)
    arrival_date = coalesce(to_date("received_at"), expr("date '0001-01-01'"))
    known_from = MONTH.shift(MONTH.start(greatest("invoice_date", arrival_date)), 1)
    arrivals = (
        invoices.groupBy(VENDOR, "invoice_date", known_from.alias("known_from"))
        .agg(count("*").alias("invoice_rows"), F.min(arrival_date).alias("arrival"))
        .repartition(VENDOR)
    )

    # Counts only increase, so the modal day at any time has the highest running count so far.
    running_count = F.sum("invoice_rows").over(
        Window.partitionBy(VENDOR, "day").orderBy("known_from")
    )
    day_counts = arrivals.withColumn("day", dayofmonth("invoice_date")).withColumn(
        "tally", running_count
    )

    # A row affects its invoice month, the months whose streak includes it and its known_from month.
    invoice_month = MONTH.start("invoice_date")
    month = col("period_start")
    streak_end = MONTH.shift(invoice_month, settings.monthly_streak)
    affected_months = array_union(
        MONTH.series(invoice_month, streak_end), array("known_from")
    )
    in_streak = month.between(col("known_from"), streak_end)
    mode_candidate = when(month == col("known_from"), struct(-col("tally"), "day"))
    vendor_months = (
        day_counts.withColumn("period_start", explode(affected_months))
        .groupBy(VENDOR, "period_start")
        .agg(
            count_distinct(when(in_streak, invoice_month)).alias("streak"),
            F.min(when(month == invoice_month, col("arrival"))).alias("arrival"),
            F.min(mode_candidate).alias("vote"),
        )
    )

    usual_day = F.min("vote").over(Window.partitionBy(VENDOR).orderBy(month))["day"]
    return (
        vendor_months.withColumn("usual_day", usual_day)
        .filter(
            (col("streak") == settings.monthly_streak)
            & (month <= latest_invoice_date(invoices))
        )
        .select(
            VENDOR,
            month,
            "usual_day",
            date_add(month, "usual_day").alias("first_alert_date"),
            least(last_day(month), date_sub("arrival", 1)).alias("last_alert_date"),
        )
        .withColumn("alert_days", datediff("last_alert_date", "first_alert_date") + 1)
        .filter(col("alert_days") > 0)
    )
