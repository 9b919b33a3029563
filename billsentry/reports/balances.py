"""Accounting reports over time: expense schedules, prepaid balances and open payables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    inline,
    last_day,
    least,
    lit,
    sequence,
    struct,
)

from billsentry.functions.money import coalesce_zero, prorate, total
from billsentry.functions.periods import MONTH
from billsentry.operators.activity import filter_attributed
from billsentry.operators.calendars import latest_invoice_date, with_running_totals
from billsentry.operators.current import get_billed_lines, get_current_headers
from billsentry.operators.joins import spread
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.schema import VENDOR
from billsentry.session import materialize

DAYS_PER_WEEK = 7


def accrual_schedule(
    headers: DataFrame, lines: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Amortize prepaid lines over their service period and sum the expense by vendor and month.

    Each month's expense is the difference between two rounded cumulative amounts, so a line's
    monthly expenses sum exactly to its total.
    """
    prepaid_lines = (
        filter_attributed(get_billed_lines(headers, lines))
        .filter(_has_priced_period())
        .filter(datediff("period_end_date", "invoice_date") > settings.accrual_days)
    )
    service_months = MONTH.series(MONTH.start("period_start_date"), "period_end_date")

    def cumulative_expense(day: Column) -> Column:
        return prorate(col("total_amount"), _elapsed_service_days(day), _period_days())

    monthly_expense = cumulative_expense(last_day("period_start")) - cumulative_expense(
        date_sub("period_start", 1)
    )
    return (
        spread(prepaid_lines, "line_item_id")
        .withColumn("period_start", explode(service_months))
        .groupBy(VENDOR, "period_start")
        .agg(total(monthly_expense).alias("expense"), count("*").alias("line_count"))
    )


def prepaid_balance(headers: DataFrame) -> DataFrame:
    """Return the amount billed for undelivered service, per vendor and month end to date."""
    invoices = get_current_headers(headers)
    latest_month = MONTH.start(latest_invoice_date(invoices))
    last_open_month = least(
        MONTH.shift(MONTH.start("period_end_date"), -1), latest_month
    )
    remaining_days = _period_days() - _elapsed_service_days(col("month_end"))
    return (
        filter_attributed(invoices)
        .filter(_has_priced_period())
        .withColumns(
            {"first_open": MONTH.start("invoice_date"), "last_open": last_open_month}
        )
        .filter(col("first_open") <= col("last_open"))
        .withColumn("month", explode(MONTH.series("first_open", "last_open")))
        .withColumn("month_end", last_day("month"))
        .groupBy(VENDOR, "month_end")
        .agg(
            total(prorate(col("total_amount"), remaining_days, _period_days())).alias(
                "balance"
            ),
            count("*").alias("open_invoices"),
        )
    )


def payables_not_yet_due(headers: DataFrame) -> DataFrame:
    """Return daily totals of invoices issued and not past due, and the amount due within a week.

    Each invoice produces three deltas: when it is issued, when it becomes due within a week and
    when it becomes past due. Running totals of the daily deltas avoid a range join with the dates.
    """
    invoice_totals = materialize(
        get_current_headers(headers)
        .groupBy("invoice_date", "due_date")
        .agg(count("*").alias("bills"), total("total_amount").alias("amount"))
    )

    def build_delta(day: Column, open_sign: int, due_soon_sign: int) -> Column:
        return struct(
            day.alias("as_of_date"),
            (col("bills") * open_sign).alias("bills"),
            (col("amount") * open_sign).alias("amount"),
            (col("amount") * due_soon_sign).alias("nearing"),
        )

    due_soon_date = greatest("invoice_date", date_sub("due_date", DAYS_PER_WEEK - 1))
    deltas = array(
        build_delta(col("invoice_date"), open_sign=1, due_soon_sign=0),
        build_delta(due_soon_date, open_sign=0, due_soon_sign=1),
        build_delta(date_add("due_date", 1), open_sign=-1, due_soon_sign=-1),
    )
    date_spine = invoice_totals.agg(
        sequence(F.min("invoice_date"), F.max("invoice_date")).alias("days")
    )
    daily_deltas = (
        invoice_totals.filter(col("due_date") >= col("invoice_date"))
        .select(inline(deltas))
        .groupBy("as_of_date")
        .agg(*(F.sum(name).alias(name) for name in ("bills", "amount", "nearing")))
        .join(
            date_spine.select(explode("days").alias("as_of_date")),
            "as_of_date",
            "right",
        )
    )
    totals = {
        "open_invoices": "bills",
        "open_amount": "amount",
        "due_in_week_amount": "nearing",
    }
    return with_running_totals(daily_deltas, "as_of_date", totals).select(
        "as_of_date",
        coalesce("open_invoices", lit(0)).alias("open_invoices"),
        coalesce_zero("open_amount").alias("open_amount"),
        coalesce_zero("due_in_week_amount").alias("due_in_week_amount"),
    )


def _has_priced_period() -> Column:
    return col("total_amount").isNotNull() & (_period_days() > 0)


def _period_days() -> Column:
    return datediff("period_end_date", "period_start_date") + 1


def _elapsed_service_days(day: Column) -> Column:
    """Return the number of service days elapsed up to and including ``day``."""
    elapsed_days = datediff(least(day, "period_end_date"), "period_start_date") + 1
    return greatest(elapsed_days, lit(0))
