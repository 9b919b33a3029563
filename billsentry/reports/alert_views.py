"""Alert feed reports: volume, vendor and invoice pages, audit samples and feed diffs."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    col,
    count,
    count_distinct,
    count_if,
    date_format,
    lit,
    row_number,
    struct,
    unix_date,
    when,
    xxhash64,
    year,
)

from billsentry.functions.money import total
from billsentry.functions.periods import MONTH
from billsentry.operators.activity import filter_attributed
from billsentry.operators.current import get_current_headers
from billsentry.operators.joins import lookup_join
from billsentry.rules.alert import AlertType, AlertLocation, has_type
from billsentry.schema import ALERT_COLUMNS, VENDOR


def alert_volume(alerts: DataFrame) -> DataFrame:
    """Count alerts, vendors and invoices by month and alert type, including all subtotals.

    Totals across months use the month ``all``; totals across types use the type 0.
    """
    # Pre-aggregate the daily alerts of each overdue interval so the cube expands far fewer rows.
    monthly_counts = alerts.groupBy(
        MONTH.start("alert_date").alias("month"), "alert_type", VENDOR, "invoice_id"
    ).count()
    return (
        monthly_counts.cube("month", "alert_type")
        .agg(
            F.sum("count").alias("alerts"),
            count_distinct(VENDOR).alias("vendor_count"),
            count_distinct("invoice_id").alias("invoice_count"),
        )
        .withColumn("month", date_format("month", "yyyy-MM"))
        .fillna({"month": "all", "alert_type": 0})
        .withColumnRenamed("month", "alert_month")
    )


def vendor_digest(headers: DataFrame, alerts: DataFrame) -> DataFrame:
    """Build the vendor page: row count, spend, alert counts by type and latest alert per vendor.

    Ties on the latest alert date are broken by the lowest alert type, then the smallest text.
    """
    alert_type_by_column = {
        "not_seen_alerts": AlertType.VENDOR_NOT_SEEN_IN_A_WHILE,
        "accrual_alerts": AlertType.ACCRUAL_ALERT,
        "increase_alerts": AlertType.LARGE_MONTH_INCREASE_MTD,
        "overdue_alerts": AlertType.NO_INVOICE_RECEIVED,
    }
    latest_alert = F.min(struct(-unix_date("alert_date"), "alert_type", "alert_text"))
    alert_summary = alerts.groupBy(VENDOR).agg(
        *(
            count_if(has_type(type_)).alias(name)
            for name, type_ in alert_type_by_column.items()
        ),
        F.max("alert_date").alias("latest_alert_date"),
        latest_alert["alert_text"].alias("latest_alert_text"),
    )
    return (
        headers.filter(col(VENDOR).isNotNull())
        .groupBy(VENDOR)
        .agg(count("*").alias("invoice_rows"), total("total_amount").alias("spend"))
        .join(alert_summary, VENDOR, "left")
        .fillna(0, list(alert_type_by_column))
    )


def invoice_context(
    headers: DataFrame, alerts: DataFrame, recent_days: int = 30
) -> DataFrame:
    """Build the invoice page: current headers with their alert flags and recent vendor alerts.

    Invoice dates and alert dates are unioned into one timeline per vendor, with one row per day.
    Window functions over that timeline avoid a range join between invoices and vendor alerts.
    """
    is_vendor_alert = col("alert_location") == AlertLocation.VENDOR.value
    invoice_flags = (
        alerts.filter(~is_vendor_alert)
        .groupBy("invoice_id")
        .agg(
            bool_or(has_type(AlertType.VENDOR_NOT_SEEN_IN_A_WHILE)).alias(
                "not_seen_alert"
            ),
            bool_or(has_type(AlertType.ACCRUAL_ALERT)).alias("accrual_alert"),
        )
    )

    vendor_alert_dates = alerts.filter(is_vendor_alert).select(
        VENDOR, col("alert_date").alias("invoice_date"), "alert_date"
    )
    vendor_window = Window.partitionBy(VENDOR).orderBy(unix_date("invoice_date"))
    recent_window = vendor_window.rangeBetween(-recent_days, 0)
    timeline = (
        filter_attributed(headers)
        .select(VENDOR, "invoice_date")
        .unionByName(vendor_alert_dates, allowMissingColumns=True)
        .groupBy(VENDOR, "invoice_date")
        .agg(
            count("alert_date").alias("alerts"),
            F.max("alert_date").alias("alert_date"),
            bool_or(col("alert_date").isNull()).alias("invoiced"),
        )
        .select(
            VENDOR,
            "invoice_date",
            "invoiced",
            F.sum("alerts").over(recent_window).alias("recent_vendor_alerts"),
            F.max("alert_date").over(vendor_window).alias("last_vendor_alert_date"),
        )
        .filter(col("invoiced") & col("last_vendor_alert_date").isNotNull())
        .drop("invoiced")
    )

    flagged = get_current_headers(headers, through="invoice_date").join(
        invoice_flags, "invoice_id", "left"
    )
    return lookup_join(flagged, timeline, [VENDOR, "invoice_date"], "left").fillna(
        {"not_seen_alert": False, "accrual_alert": False, "recent_vendor_alerts": 0}
    )


def sample_alerts_for_audit(
    alerts: DataFrame, per_stratum: int = 50, seed: int = 0
) -> DataFrame:
    """Return a random sample of distinct alerts, stratified by alert type and year.

    Rows are ordered by a seeded hash, so the sample is deterministic. Spark keeps only the first
    ``per_stratum`` rows of each stratum per task before the window shuffle.
    """
    stratum_keys = ["alert_type", "alert_year"]
    population = alerts.distinct().withColumn("alert_year", year("alert_date"))
    stratum_sizes = population.groupBy(stratum_keys).agg(
        count("*").alias("stratum_size")
    )
    row_hash = xxhash64(lit(seed), *ALERT_COLUMNS)
    rank = row_number().over(
        Window.partitionBy(stratum_keys).orderBy(row_hash, *ALERT_COLUMNS)
    )
    return (
        population.withColumn("draw", rank)
        .filter(col("draw") <= per_stratum)
        .join(stratum_sizes, stratum_keys)
        .select(*ALERT_COLUMNS, "alert_year", "draw", "stratum_size")
    )


def diff_feeds(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return distinct alerts found in only one feed, with ``status`` ``withdrawn`` or ``added``."""
    combined = before.withColumn("is_new", lit(False)).unionByName(
        after.withColumn("is_new", lit(True))
    )
    return (
        combined.groupBy(*ALERT_COLUMNS)
        .agg(bool_and("is_new").alias("only_new"), bool_or("is_new").alias("any_new"))
        .filter(col("only_new") == col("any_new"))
        .select(
            *ALERT_COLUMNS,
            when(col("only_new"), "added").otherwise("withdrawn").alias("status"),
        )
    )
