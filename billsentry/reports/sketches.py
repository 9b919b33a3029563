"""Approximate reports that use fixed-size sketches to avoid shuffling every distinct value."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    explode,
    expr,
    floor,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_quantile_bigint,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
    when,
)

from billsentry.functions.periods import MONTH
from billsentry.schema import AMOUNT_TYPE, ITEM, VENDOR
from billsentry.session import materialize, get_shuffle_partitions

TRAILING_MONTHS = (1, 3, 12)
PERCENTILES = (10, 50, 90, 99)
# Each scan task produces one sketch per grouping key. Merging in two stages, first by task group,
# prevents a single task from having to merge every sketch for a key.
TASKS_PER_BUNDLE = 1000


def active_vendors(headers: DataFrame, log2_entries: int = 14) -> DataFrame:
    """Estimate distinct invoices per month and distinct vendors over trailing 1, 3 and 12 months.

    Each month is sketched once, and the trailing windows are unions of those sketches. Theta
    sketches are exact up to ``2 ** log2_entries`` values, have a standard error of 0.8% beyond
    that at the default size, and are unaffected by row order or duplicates.
    """
    monthly_sketches = materialize(
        headers.filter(col("invoice_date").isNotNull())
        .withColumn("bundle", _task_group_id())
        .groupBy(MONTH.start("invoice_date").alias("month"), "bundle")
        .agg(
            count("*").alias("invoice_rows"),
            theta_sketch_agg("invoice_id", log2_entries).alias("ids"),
            theta_sketch_agg(VENDOR, log2_entries).alias("vendors"),
        )
        .groupBy("month")
        .agg(
            F.sum("invoice_rows").alias("invoice_rows"),
            theta_sketch_estimate(theta_union_agg("ids", log2_entries)).alias("ids"),
            theta_union_agg("vendors", log2_entries).alias("vendors"),
        )
    )

    def value_in_window(window_months: int, col_name: str) -> Column:
        return when(col("age") < window_months, col(col_name))

    def estimate_vendor_count(window_months: int) -> Column:
        merged_sketch = theta_union_agg(
            value_in_window(window_months, "vendors"), log2_entries
        )
        return theta_sketch_estimate(merged_sketch).alias(f"vendors_{window_months}m")

    month_spine = monthly_sketches.agg(
        MONTH.series(F.min("month"), F.max("month")).alias("months")
    )
    return (
        monthly_sketches.withColumn(
            "age", explode(lit(list(range(max(TRAILING_MONTHS)))))
        )
        .groupBy(add_months("month", "age").alias("period_start"))
        .agg(
            F.sum(value_in_window(1, "invoice_rows")).alias("invoice_rows"),
            F.sum(value_in_window(1, "ids")).alias("invoices_1m"),
            *map(estimate_vendor_count, TRAILING_MONTHS),
        )
        .join(
            month_spine.select(explode("months").alias("period_start")),
            "period_start",
            "right",
        )
        .fillna(0)
    )


def line_amount_quantiles(lines: DataFrame, sketch_size: int = 4096) -> DataFrame:
    """Estimate percentiles of positive line amounts per canonical item, as a price benchmark.

    The KLL sketch stores integer cents, so every estimate is an amount that was actually charged.
    The rank error is below 0.1% at the default size.
    """
    cents = (col("total_amount") * 100).cast("bigint")

    def estimate_percentile(percentile: int) -> Column:
        estimate = kll_sketch_get_quantile_bigint("sketch", lit(percentile / 100))
        return (
            (estimate * expr("0.01")).cast(AMOUNT_TYPE).alias(f"p{percentile}_amount")
        )

    return (
        lines.filter(col(ITEM).isNotNull() & (col("total_amount") > 0))
        .withColumn("bundle", _task_group_id())
        .groupBy(ITEM, "bundle")
        .agg(
            count("*").alias("line_count"),
            F.min("total_amount").alias("min_amount"),
            F.max("total_amount").alias("max_amount"),
            kll_sketch_agg_bigint(cents, sketch_size).alias("sketch"),
        )
        .groupBy(ITEM)
        .agg(
            F.sum("line_count").alias("line_count"),
            F.min("min_amount").alias("min_amount"),
            F.max("max_amount").alias("max_amount"),
            kll_merge_agg_bigint("sketch", sketch_size).alias("sketch"),
        )
        .select(
            ITEM,
            "line_count",
            "min_amount",
            *map(estimate_percentile, PERCENTILES),
            "max_amount",
        )
    )


def frequent_charges(lines: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Count the descriptions that appear on at least ``min_share`` of lines with a description.

    A Misra-Gries summary yields at most ``2 / min_share`` candidates, with no false negatives. A
    second scan counts only those candidates, so the long tail of descriptions is never shuffled.
    """
    descriptions = lines.select("description").dropna()
    # Coalesce so the number of per-task summaries to merge scales with the cluster, not the data.
    summary = descriptions.coalesce(
        get_shuffle_partitions(lines.sparkSession)
    ).freqItems(["description"], min_share / 2)
    candidates = summary.select(explode("description_freqItems").alias("candidate"))
    counts = materialize(
        descriptions.join(
            broadcast(candidates), col("description") == col("candidate"), "left"
        )
        .groupBy(col("candidate").alias("description"))
        .agg(count("*").alias("estimated_lines"))
    )
    return (
        counts.withColumn("total_lines", counts.agg(F.sum("estimated_lines")).scalar())
        .filter(col("description").isNotNull())
        .filter(col("estimated_lines") / col("total_lines") >= min_share)
    )


def _task_group_id() -> Column:
    return floor(spark_partition_id() / TASKS_PER_BUNDLE)
