"""Invoices to review: suspected duplicates, credit reversals and amount outliers."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, datediff, lag, struct, when

from billsentry.operators.activity import filter_attributed
from billsentry.operators.current import get_current_headers
from billsentry.operators.joins import broadcast_if_small, lookup_join
from billsentry.operators.ordering import (
    exact_medians,
    with_row_number,
    with_adjacent_value,
)
from billsentry.schema import VENDOR
from billsentry.session import materialize


def duplicate_suspects(headers: DataFrame, within_days: int = 7) -> DataFrame:
    """Find likely duplicates: same vendor and amount, different id, at most ``within_days`` apart.

    Each invoice is compared only with its predecessor by date and id, avoiding pairwise comparison.
    """
    invoices = (
        filter_attributed(get_current_headers(headers))
        .filter(col("total_amount") > 0)
        .drop("due_date")
    )
    match_keys = [VENDOR, "total_amount"]
    numbered = with_row_number(
        invoices, [*match_keys, "invoice_date", "invoice_id"], "position"
    )
    invoice_struct = struct(
        "invoice_id", "invoice_date", "period_start_date", "period_end_date"
    )
    same_period = (col("period_start_date") == col("earlier.period_start_date")) & (
        col("period_end_date") == col("earlier.period_end_date")
    )
    return (
        with_adjacent_value(
            numbered, "position", match_keys, invoice_struct, "earlier", step=-1
        )
        .select(
            "invoice_id",
            VENDOR,
            "invoice_date",
            "total_amount",
            col("earlier.invoice_id").alias("earlier_invoice_id"),
            datediff("invoice_date", "earlier.invoice_date").alias("days_apart"),
            same_period.eqNullSafe(True).alias("same_period"),
        )
        .filter(col("days_apart") <= within_days)
    )


def match_credits(headers: DataFrame) -> DataFrame:
    """Match each credit to the invoice it reverses, or to null if no unmatched invoice remains.

    The match is the vendor's latest invoice of the same amount, dated on or before the credit, that
    no earlier credit has reversed. Within a day, invoices sort before credits, then by id. An
    invoice reversed in a later month still counts in its own month and can raise a spend alert.

    Unmatched invoices form a LIFO stack, so a credit and its invoice are adjacent among the entries
    at the same stack height. Heights come from a running balance of daily counts, so no task has to
    sort all of a vendor's rows.
    """
    amount = col("total_amount")
    match_keys = [VENDOR, "size"]
    invoices = materialize(
        filter_attributed(get_current_headers(headers)).select(
            "invoice_id", VENDOR, "invoice_date", amount, F.abs(amount).alias("size")
        )
    )
    entries = lookup_join(
        invoices,
        invoices.filter(amount < 0).select(match_keys).distinct(),
        match_keys,
        "semi",
    )
    daily_keys = [*match_keys, "invoice_date", "is_credit"]
    entries = entries.withColumn("is_credit", amount < 0)
    entries = with_row_number(entries, [*daily_keys, "invoice_id"], "place")

    order_columns = ("invoice_date", "is_credit")
    delta = when(col("is_credit"), -col("entries")).otherwise(col("entries"))
    running_balance = F.sum(delta).over(
        Window.partitionBy(match_keys).orderBy(*order_columns)
    )
    daily_balances = (
        entries.groupBy(daily_keys)
        .agg(count("*").alias("entries"), F.min("place").alias("first_place"))
        .withColumn("before", running_balance - delta)
    )
    offset = col("place") - col("first_place")
    stack_height = col("before") + when(col("is_credit"), -offset).otherwise(offset + 1)
    height_window = Window.partitionBy(*match_keys, "height").orderBy(*order_columns)
    return (
        lookup_join(entries, daily_balances, daily_keys)
        .withColumn("height", stack_height)
        .select(
            "invoice_id",
            VENDOR,
            "invoice_date",
            amount,
            lag("invoice_id").over(height_window).alias("reversed_invoice_id"),
            lag("invoice_date").over(height_window).alias("reversed_invoice_date"),
        )
        .filter(amount < 0)
    )


def find_amount_outliers(
    headers: DataFrame,
    min_invoices: int = 8,
    median_multiplier: int = 2,
    mad_multiplier: int = 5,
) -> DataFrame:
    """Find invoices far above their vendor's median, for vendors with at least ``min_invoices``.

    An outlier must exceed both ``median_multiplier`` times the median and the median plus
    ``mad_multiplier`` median absolute deviations (MAD). Both medians are exact at any vendor size.
    """
    amount = col("total_amount")
    median = col("median_amount")
    invoices = materialize(
        get_current_headers(headers)
        .filter(col(VENDOR).isNotNull() & (amount > 0))
        .select("invoice_id", VENDOR, amount)
    )
    medians = exact_medians(invoices, VENDOR, "total_amount", "median_amount")
    eligible_vendors = medians.filter(col("group_size") >= min_invoices).drop(
        "group_size"
    )
    with_median = materialize(
        lookup_join(invoices, broadcast_if_small(eligible_vendors), [VENDOR])
    )
    deviations = with_median.withColumn("distance", F.abs(amount - median))
    median_deviations = exact_medians(
        deviations, VENDOR, "distance", "median_deviation"
    )
    return (
        lookup_join(
            with_median.filter(amount > median * median_multiplier),
            median_deviations,
            [VENDOR],
        )
        .filter(amount > median + col("median_deviation") * mad_multiplier)
        .select(
            "invoice_id",
            VENDOR,
            amount,
            median.cast("double"),
            col("median_deviation").cast("double"),
        )
    )
