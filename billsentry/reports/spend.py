"""Spend reports: top vendors, item rollups and the drivers of spend increase alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    count_distinct,
    desc,
    explode,
    grouping,
    row_number,
    struct,
    when,
    year,
)

from billsentry.functions.money import total
from billsentry.functions.periods import MONTH, QUARTER
from billsentry.operators.activity import (
    filter_attributed,
    aggregate_vendor_days,
    aggregate_vendor_periods,
)
from billsentry.operators.calendars import Calendar
from billsentry.operators.current import get_billed_lines, get_current_headers
from billsentry.operators.joins import lookup_join
from billsentry.rules.increase import find_large_increase_months
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.schema import ITEM, TOTAL_TYPE, VENDOR
from billsentry.session import materialize


def top_vendors_by_quarter(headers: DataFrame, top: int = 10) -> DataFrame:
    """Return each quarter's top vendors by positive spend, with spend share and previous rank.

    This avoids ranking a whole quarter. Each task emits only its local top rows, and a vendor's
    rank in the previous quarter is computed by counting the vendors that were ahead of it.
    """
    quarterly_spend = materialize(
        aggregate_vendor_periods(
            filter_attributed(get_current_headers(headers)), QUARTER
        )
        .filter(col("spend") > 0)
        .select("period_start", VENDOR, "spend")
    )
    sort_key = struct((-col("spend").cast("decimal(30,2)")).alias("order"), col(VENDOR))
    previous_quarter = quarterly_spend.select(
        QUARTER.shift("period_start", 1).alias("period_start"),
        VENDOR,
        sort_key.alias("standing"),
    )
    rank_window = Window.partitionBy("period_start").orderBy(desc("spend"), VENDOR)
    top_vendors = materialize(
        quarterly_spend.withColumn("spend_rank", row_number().over(rank_window))
        .filter(col("spend_rank") <= top)
        .join(previous_quarter, ["period_start", VENDOR], "left")
    )

    # At most ``top`` rows per calendar quarter are broadcast.
    rank_keys = ["period_start", "spend_rank"]
    previous_ranks = (
        previous_quarter.select("period_start", col("standing").alias("rival"))
        .join(broadcast(top_vendors), "period_start")
        .filter(col("rival") <= col("standing"))
        .groupBy(rank_keys)
        .agg(count("*").alias("previous_rank"))
    )
    totals = quarterly_spend.groupBy("period_start").agg(
        F.sum("spend").alias("quarter_spend")
    )
    spend_share = col("spend").cast("double") / col("quarter_spend").cast("double")
    return (
        top_vendors.join(totals, "period_start")
        .join(previous_ranks, rank_keys, "left")
        .select(
            *rank_keys,
            VENDOR,
            "spend",
            spend_share.alias("spend_share"),
            "previous_rank"
        )
    )


def item_spend_rollup(
    headers: DataFrame, lines: DataFrame, items: DataFrame
) -> DataFrame:
    """Roll up line count, spend and vendor count by year, category and item, with subtotals.

    Unmapped, unlisted and uncategorized items are grouped under the category ``unknown``.
    """
    vendor_item_spend = (
        get_billed_lines(headers, lines)
        .filter(col("invoice_date").isNotNull())
        .groupBy(year("invoice_date").alias("invoice_year"), ITEM, VENDOR)
        .agg(count("*").alias("line_count"), F.sum("total_amount").alias("spend"))
    )
    group_keys = ["invoice_year", "category", ITEM]
    rollup_level = (
        when(grouping("category") == 1, "year")
        .when(grouping(ITEM) == 1, "category")
        .otherwise("item")
    )
    return (
        lookup_join(vendor_item_spend, items, [ITEM], "left")
        .fillna({"category": "unknown"})
        .groupingSets([group_keys[:1], group_keys[:2], group_keys], *group_keys)
        .agg(
            rollup_level.alias("rollup_level"),
            F.sum("line_count").alias("line_count"),
            total("spend").alias("spend"),
            count_distinct(VENDOR).alias("vendor_count"),
        )
        .select("rollup_level", *group_keys, "line_count", "spend", "vendor_count")
    )


def increase_drivers(
    headers: DataFrame,
    lines: DataFrame,
    items: DataFrame,
    top: int = 3,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the items with the largest month-over-month increase for each spend alert.

    An item's monthly spend is matched to alerts in both that month and the next, so an item with
    only a credit in the previous month also shows an increase.
    """
    alert_keys = [VENDOR, "alert_date"]
    alerts = find_large_increase_months(
        aggregate_vendor_days(headers), Calendar.of(headers), settings
    ).select(VENDOR, col("period_start").alias("alert_date"))
    monthly_item_spend = (
        filter_attributed(get_billed_lines(headers, lines))
        .filter(col(ITEM).isNotNull())
        .groupBy(VENDOR, ITEM, MONTH.start("invoice_date").alias("month"))
        .agg(F.sum("total_amount").alias("spend"))
        .withColumn("alert_date", explode(array("month", MONTH.shift("month", 1))))
    )
    in_alert_month = col("month") == col("alert_date")
    rank_window = Window.partitionBy(alert_keys).orderBy(desc("increase"), ITEM)
    top_increases = (
        lookup_join(monthly_item_spend, alerts, alert_keys, "semi")
        .groupBy(*alert_keys, ITEM)
        .agg(
            total(when(in_alert_month, col("spend"))).alias("item_spend"),
            total(when(~in_alert_month, col("spend"))).alias("previous_spend"),
        )
        .withColumn(
            "increase", (col("item_spend") - col("previous_spend")).cast(TOTAL_TYPE)
        )
        .filter(col("increase") > 0)
        .withColumn("driver_rank", row_number().over(rank_window))
        .filter(col("driver_rank") <= top)
    )
    return lookup_join(top_increases, items, [ITEM], "left").select(
        *alert_keys,
        "driver_rank",
        ITEM,
        "item_name",
        "item_spend",
        "previous_spend",
        "increase"
    )
