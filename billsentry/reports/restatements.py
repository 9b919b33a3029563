"""Restatements of closed months caused by late invoices, reissues and corrections."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag

from billsentry.functions.periods import MONTH
from billsentry.jobs.corrections import union_header_versions, version_sort_key
from billsentry.schema import TOTAL_TYPE, VENDOR


def closed_month_restatements(headers: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return one row per vendor, month and later close at which that month's spend changed.

    The ledger at a month's close consists of the corrected invoices as known before the next month
    began. To avoid rebuilding a snapshot for every close, each invoice posts a reversal and a new
    entry in each month in which a version arrived. Spend is the running total of these postings.
    """
    close_month = MONTH.start(
        coalesce("corrected_at", "received_at").cast("date")
    ).alias("close_month")
    # Migrated headers have a null close month. Nulls sort first, so they form the opening balance.
    invoice_window = Window.partitionBy("invoice_id").orderBy("close_month")
    postings = (
        union_header_versions(headers, corrections)
        .filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id", close_month)
        .agg(F.max(version_sort_key("received_at")).alias("news"))
        .withColumn("booked", F.max("news").over(invoice_window))
        .withColumn("replaced", lag("booked").over(invoice_window))
        .selectExpr("close_month", "stack(2, 1, booked, -1, replaced) AS (sign, bill)")
        .select("close_month", "sign", "bill.*")
        .filter(~col("voided"))
        .dropna(subset=[VENDOR, "invoice_date", "total_amount"])
    )
    adjustment = col("adjustment")
    vendor_month_window = Window.partitionBy(VENDOR, "period_start").orderBy(
        "close_month"
    )
    running_spend = F.sum(adjustment).over(vendor_month_window)
    return (
        postings.groupBy(
            VENDOR, MONTH.start("invoice_date").alias("period_start"), "close_month"
        )
        .agg(
            F.sum(col("sign") * col("total_amount"))
            .cast(TOTAL_TYPE)
            .alias("adjustment")
        )
        .select(
            VENDOR,
            "period_start",
            "close_month",
            (running_spend.cast(TOTAL_TYPE) - adjustment)
            .cast(TOTAL_TYPE)
            .alias("previous_spend"),
            running_spend.cast(TOTAL_TYPE).alias("restated_spend"),
            adjustment,
        )
        .filter((col("close_month") > col("period_start")) & (adjustment != 0))
    )
