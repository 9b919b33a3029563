"""Per-vendor aggregates of invoice headers, by day and by period.

All per-vendor windows run on these aggregates rather than on invoices. The row count per
vendor is bounded by the date range, regardless of how many invoices the vendor sends.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    inline_outer,
    lag,
    lit,
    min_by,
    mode,
    pmod,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from billsentry.functions.money import coalesce_zero, total
from billsentry.functions.periods import MONTH, Grain
from billsentry.operators.joins import spread
from billsentry.schema import TOTAL_TYPE, VENDOR
from billsentry.session import get_shuffle_partitions

VENDOR_DAY_SCHEMA = f"{VENDOR} string, invoice_date date, invoice_rows bigint, spend {TOTAL_TYPE}, invoice_id string"


def aggregate_vendor_days(headers: DataFrame) -> DataFrame:
    """Return the row count, spend and minimum invoice id per vendor and date.

    Null keys are kept: rows without a vendor still affect the calendar bounds, and rows without
    a date still contribute to the vendor list.
    """
    return headers.groupBy(VENDOR, "invoice_date").agg(
        count("*").alias("invoice_rows"),
        total("total_amount").alias("spend"),
        F.min("invoice_id").alias("invoice_id"),
    )


def merge_vendor_days(days: DataFrame) -> DataFrame:
    """Merge partial :func:`aggregate_vendor_days` results into one row per vendor and date."""
    return days.groupBy(VENDOR, "invoice_date").agg(
        F.sum("invoice_rows").alias("invoice_rows"),
        total("spend").alias("spend"),
        F.min("invoice_id").alias("invoice_id"),
    )


def aggregate_vendor_periods(headers: DataFrame, grain: Grain = MONTH) -> DataFrame:
    """Return row count, spend and first and last date per vendor and period, keeping null keys."""
    return headers.groupBy(
        VENDOR, grain.start("invoice_date").alias("period_start")
    ).agg(
        count("*").alias("invoice_rows"),
        total("total_amount").alias("spend"),
        F.min("invoice_date").alias("first_invoice_date"),
        F.max("invoice_date").alias("last_invoice_date"),
    )


def filter_attributed(df: DataFrame) -> DataFrame:
    """Keep the headers or vendor days that have a non-null vendor and invoice date."""
    return df.filter(col(VENDOR).isNotNull() & col("invoice_date").isNotNull())


def build_vendor_timelines(days: DataFrame) -> DataFrame:
    """Repartition attributed vendor days by vendor so later per-vendor steps share one shuffle."""
    return spread(filter_attributed(days), VENDOR)


def build_shared_timelines(days: DataFrame) -> DataFrame:
    """Like :func:`build_vendor_timelines`, but computed once for multiple rules in the same plan.

    Spark reuses an exchange only between consumers that need identical columns. Each row is packed
    into a one-element array for the shuffle, so that column pruning cannot prevent reuse.
    """
    payload = struct(*(name for name in days.columns if name != VENDOR))
    packed = filter_attributed(days).select(VENDOR, array(payload).alias("day"))
    return spread(packed, VENDOR).select(VENDOR, inline_outer("day"))


def days_since_previous(*partition_cols: Column | str) -> Column:
    """Window expression: days since the previous row's date, null for a partition's first row."""
    date_window = Window.partitionBy(*partition_cols).orderBy("invoice_date")
    return datediff("invoice_date", lag("invoice_date").over(date_window))


def spend_in_months(start_offset: int, end_offset: int) -> Column:
    """Window expression: vendor spend from ``start_offset`` to ``end_offset`` months after the row.

    Requires ``spend`` and ``month_index`` columns. Computed as a difference of running totals,
    because a sliding frame would be re-aggregated for each row.
    """
    month_window = Window.partitionBy(VENDOR).orderBy("month_index")

    def cumulative_spend(offset: int) -> Column:
        return coalesce_zero(
            F.sum("spend").over(
                month_window.rangeBetween(Window.unboundedPreceding, offset)
            )
        )

    return (cumulative_spend(end_offset) - cumulative_spend(start_offset - 1)).cast(
        TOTAL_TYPE
    )


def invoice_gaps(headers: DataFrame) -> DataFrame:
    """Return each header with ``gap_days``, the days since its vendor's previous header.

    Headers are ordered by date, then id with nulls last. Subsequent headers on the same date get 0.
    A vendor's first header gets null, as do headers without a vendor or date.

    Each vendor day is salted into buckets. Only the first row of a bucket can be the day's first,
    so only those rows are shuffled again for the per-vendor window.
    """
    id_order = col("invoice_id").asc_nulls_last()
    is_attributed = col(VENDOR).isNotNull() & col("invoice_date").isNotNull()
    num_buckets = get_shuffle_partitions(headers.sparkSession)
    bucket_window = Window.partitionBy(VENDOR, "invoice_date", "slice").orderBy(
        id_order
    )
    # Use a running count: the optimizer would rewrite a row number in one of the two branches
    # below, which would stop them from sharing their scan and shuffle.
    running_count = count_if(is_attributed).over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    salted = (
        headers.select("invoice_id", VENDOR, "invoice_date")
        .withColumn(
            "slice", pmod(xxhash64("invoice_id", spark_partition_id()), num_buckets)
        )
        .withColumn("leads", running_count == 1)
    )
    previous_date = lag("invoice_date").over(
        Window.partitionBy(VENDOR).orderBy("invoice_date", id_order)
    )
    first_rows = salted.filter("leads").withColumn(
        "gap_days", datediff("invoice_date", previous_date)
    )
    remaining_rows = salted.filter("NOT leads").withColumn(
        "gap_days", when(is_attributed, 0)
    )
    return first_rows.union(remaining_rows).drop("slice", "leads")


def usual_billing_day(headers: DataFrame, grain: Grain) -> DataFrame:
    """Return each vendor's most frequent billing day within the period.

    Every header is counted and ties resolve to the smallest day. A vendor with no dates gets 0.
    """
    modal_day = mode(grain.day_number("invoice_date"), deterministic=True)
    return (
        headers.filter(col(VENDOR).isNotNull())
        .groupBy(VENDOR)
        .agg(coalesce(modal_day, lit(0)).alias("usual_day"))
    )


def with_usual_day(timelines: DataFrame, grain: Grain) -> DataFrame:
    """Add :func:`usual_billing_day` to each vendor day, without a join."""
    invoice_count = F.sum("invoice_rows").over(Window.partitionBy(VENDOR, "day_number"))
    modal_day = min_by("day_number", struct(-col("votes"), "day_number"))
    return (
        timelines.withColumn("day_number", grain.day_number("invoice_date"))
        .withColumn("votes", invoice_count)
        .withColumn("usual_day", modal_day.over(Window.partitionBy(VENDOR)))
        .drop("day_number", "votes")
    )
