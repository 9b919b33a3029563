"""Service period end dates of invoices, and how far they extend past the invoice date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, greatest, lit

from billsentry.operators.joins import lookup_join
from billsentry.schema import ITEM, VENDOR


def latest_period_end(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the latest ``period_end_date`` across headers and lines for each id with a header."""
    service_ends = _aggregate_service_ends(headers, lines).filter("has_header")
    return service_ends.select("invoice_id", "latest_period_end_date")


def get_prepaid_headers(
    headers: DataFrame, lines: DataFrame, min_days: int
) -> DataFrame:
    """Return the headers whose service period ends more than ``min_days`` after their invoice date.

    Adds ``latest_period_end_date`` and ``days_ahead``. Headers with the same id share an end date
    but are evaluated individually. Ids whose earliest header does not qualify are filtered out
    before the join.
    """
    candidates = (
        _aggregate_service_ends(headers, lines)
        .filter(datediff("latest_period_end_date", "earliest_invoice_date") > min_days)
        .select("invoice_id", "latest_period_end_date")
    )
    return (
        lookup_join(headers, candidates, ["invoice_id"])
        .withColumn("days_ahead", datediff("latest_period_end_date", "invoice_date"))
        .filter(col("days_ahead") > min_days)
    )


def invoice_line_detail(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Left join headers to lines, adding the later end date and its days past the invoice date.

    A header without lines appears once. The left join is written as the union of an inner join and
    an anti join, because Spark can split an invoice with very many lines only in an inner join.
    """
    invoices = headers.select(
        "invoice_id",
        VENDOR,
        "invoice_date",
        col("period_end_date").alias("header_end_date"),
    )
    line_items = lines.select(
        "invoice_id",
        "line_item_id",
        ITEM,
        col("period_end_date").alias("line_end_date"),
    ).filter(col("invoice_id").isNotNull())
    without_lines = lookup_join(
        invoices, line_items.select("invoice_id").distinct(), ["invoice_id"], "anti"
    )
    later_end = greatest("header_end_date", "line_end_date")
    return (
        invoices.join(line_items, "invoice_id")
        .unionByName(without_lines, allowMissingColumns=True)
        .select(
            "invoice_id",
            VENDOR,
            "invoice_date",
            "line_item_id",
            ITEM,
            "header_end_date",
            "line_end_date",
            later_end.alias("later_end_date"),
            datediff(later_end, "invoice_date").alias("days_ahead"),
        )
    )


def _aggregate_service_ends(headers: DataFrame, lines: DataFrame) -> DataFrame:
    # Union and aggregate instead of joining, to avoid a many-to-many fan-out of headers and lines.
    header_ends = headers.select(
        "invoice_id", "period_end_date", "invoice_date", lit(True).alias("has_header")
    )
    line_ends = lines.select("invoice_id", "period_end_date").filter(
        col("period_end_date").isNotNull()
    )
    return (
        header_ends.unionByName(line_ends, allowMissingColumns=True)
        .filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.max("period_end_date").alias("latest_period_end_date"),
            F.min("invoice_date").alias("earliest_invoice_date"),
            F.max("has_header").alias("has_header"),
        )
    )
