"""Vendor reports: billing cadence, lifecycle, baseline spend and spend level shifts."""

from decimal import Decimal
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    count_if,
    date_add,
    dense_rank,
    desc,
    exp,
    explode,
    greatest,
    inline,
    lag,
    lead,
    lit,
    median,
    rank,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from billsentry.functions.periods import MONTH, month_index
from billsentry.operators.activity import (
    filter_attributed,
    days_since_previous,
    aggregate_vendor_days,
    aggregate_vendor_periods,
)
from billsentry.operators.calendars import with_running_totals
from billsentry.operators.current import get_current_headers
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.schema import VENDOR
from billsentry.session import materialize

# Inclusive range of the median invoice gap, in days, for each regular cadence.
CADENCE_GAP_RANGES = {"monthly": (25, 35), "quarterly": (80, 100), "yearly": (350, 380)}


def cadence_profile(headers: DataFrame) -> DataFrame:
    """Classify each vendor's billing cadence from the gaps between its distinct invoice dates.

    ``cadence`` is a key of ``CADENCE_GAP_RANGES``, ``single`` (one date), ``frequent``
    (more often than monthly) or ``irregular``.
    """
    # Gaps and islands: month index minus rank is constant within a run of consecutive months.
    month = month_index("invoice_date")
    run_id = month - dense_rank().over(Window.partitionBy(VENDOR).orderBy(month))
    months_into_run = dense_rank().over(
        Window.partitionBy(VENDOR, "run").orderBy(month)
    )

    median_gap = col("median_gap_days")
    is_frequent = median_gap < min(CADENCE_GAP_RANGES["monthly"])
    cadence = when(median_gap.isNull(), "single").when(is_frequent, "frequent")
    for name, (min_gap, max_gap) in CADENCE_GAP_RANGES.items():
        cadence = cadence.when(median_gap.between(min_gap, max_gap), name)

    return (
        filter_attributed(aggregate_vendor_days(headers))
        .withColumns({"gap_days": days_since_previous(VENDOR), "run": run_id})
        .withColumn("months_into_run", months_into_run)
        .groupBy(VENDOR)
        .agg(
            F.count("*").alias("billing_days"),
            F.min("invoice_date").alias("first_invoice_date"),
            F.max("invoice_date").alias("last_invoice_date"),
            median("gap_days").alias("median_gap_days"),
            F.max("gap_days").alias("max_gap_days"),
            F.max("months_into_run").alias("longest_month_run"),
        )
        .withColumn("cadence", cadence.otherwise("irregular"))
    )


def lifecycle_by_month(
    headers: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count new, returning, lapsed and active vendors per month.

    A vendor lapses on the first day on which a new invoice would trigger an inactivity alert.
    """
    vendor_window = Window.partitionBy(VENDOR).orderBy("invoice_date")
    lapse_date = date_add("invoice_date", settings.silence_days + 1)
    is_retained = lead("invoice_date").over(vendor_window) < lapse_date
    gap = col("gap_days")
    event_type = when(gap.isNull(), "new").when(
        gap > settings.silence_days, "returning"
    )
    events = array(
        struct(event_type.alias("kind"), col("invoice_date").alias("day")),
        struct(lit("lapsed").alias("kind"), col("lapses_on").alias("day")),
    )
    daily_counts = materialize(
        filter_attributed(aggregate_vendor_days(headers))
        .withColumn("gap_days", days_since_previous(VENDOR))
        .withColumn("lapses_on", when(is_retained, None).otherwise(lapse_date))
        .select(inline(events))
        .groupBy("kind", "day")
        .count()
    )

    billing_days = daily_counts.filter(~col("kind").eqNullSafe("lapsed"))
    month_spine = billing_days.agg(
        MONTH.series(MONTH.start(F.min("day")), F.max("day")).alias("months")
    )
    event_types = ("new", "returning", "lapsed")
    monthly_counts = (
        daily_counts.filter(col("day") <= billing_days.agg(F.max("day")).scalar())
        .groupBy(MONTH.start("day").alias("period_start"))
        .agg(
            *(
                F.sum(when(col("kind") == name, col("count"))).alias(name)
                for name in event_types
            )
        )
        .join(
            month_spine.select(explode("months").alias("period_start")),
            "period_start",
            "right",
        )
        .fillna(0)
        .withColumn("change", col("new") + col("returning") - col("lapsed"))
    )
    return with_running_totals(
        monthly_counts, "period_start", {"active": "change"}
    ).select(
        "period_start",
        *(col(name).alias(f"{name}_vendors") for name in (*event_types, "active")),
    )


def clipped_spend_baseline(
    headers: DataFrame, sigma: Decimal = Decimal("2.7")
) -> DataFrame:
    """Compute each vendor's baseline monthly spend by sigma clipping its billed months.

    Months more than ``sigma`` standard deviations from the mean are dropped until convergence.
    A vendor has at most one value per calendar month, so all iterations run on one small array and
    need a single shuffle. They use Python integers, as exact squares overflow any decimal type.
    """
    sigma_squared = Fraction(sigma) ** 2

    def sigma_clip(cents: list[int]) -> dict:
        retained, iterations = cents, 0
        while True:
            count, sum_cents = len(retained), sum(retained)
            bound = int(
                sigma_squared
                * (
                    count * sum(value * value for value in retained)
                    - sum_cents * sum_cents
                )
            )
            inliers = [
                value for value in retained if (count * value - sum_cents) ** 2 <= bound
            ]
            if len(inliers) in (0, count):
                break
            retained, iterations = inliers, iterations + 1
        mean = sum_cents / (100 * count)
        return {
            "first": cents.index(retained[0]),
            "kept": count,
            "passes": iterations,
            "mean": mean,
        }

    @arrow_udf("first int, kept int, passes int, mean double")
    def sigma_clip_udf(batch: pa.Array) -> pa.Array:
        return pa.array(
            [
                sigma_clip([int(100 * spend) for spend in vendor_spends])
                for vendor_spends in batch.to_pylist()
            ]
        )

    spends = col("spends")
    return (
        aggregate_vendor_periods(filter_attributed(headers))
        .groupBy(VENDOR)
        .agg(sort_array(collect_list("spend")).alias("spends"))
        .withColumn("clipped", sigma_clip_udf(spends))
        .select(
            VENDOR,
            size(spends).alias("billed_months"),
            col("clipped.kept").alias("kept_months"),
            col("clipped.passes").alias("rounds"),
            col("clipped.mean").alias("baseline_spend"),
            spends[col("clipped.first")].alias("low_spend"),
            spends[col("clipped.first") + col("clipped.kept") - 1].alias("high_spend"),
        )
    )


def spend_level_shifts(
    headers: DataFrame,
    significance: float = 0.05,
    min_change: float = 0.15,
    recent_months: int = 3,
) -> DataFrame:
    """Detect vendors with a sustained level shift in monthly spend, and the month it began.

    A billed month's spend is averaged over that month and the inactive months before it, so billing
    the same amount less often counts as a decrease. The change point is found by applying the rank
    test of Pettitt, "A Non-Parametric Approach to the Change-Point Problem" (1979), to these
    monthly rates, computed from current headers. The test is robust to a single spike, which would
    be enough to trigger a spend alert. Ties resolve to the earliest change point.

    The medians before and after the change point must differ by more than ``min_change`` times the
    larger one, and the median of the last ``recent_months`` billed months must still be on the new
    level's side of their midpoint.
    """
    vendor_window = Window.partitionBy(VENDOR)
    month_window = vendor_window.orderBy("period_start")
    month = month_index("period_start")
    months_covered = coalesce(
        month - lag(month).over(month_window), lead(month).over(month_window) - month
    )
    # Number of the vendor's months with a lower rate, minus the number with a higher rate.
    rate_asc_window = vendor_window.orderBy("rate")
    rate_desc_window = vendor_window.orderBy(desc("rate"))
    rank_score = rank().over(rate_asc_window) - rank().over(rate_desc_window)
    preceding_window = month_window.rowsBetween(Window.unboundedPreceding, -1)
    change_point = struct(
        (-F.abs("rise")).alias("order"), col("period_start").alias("month"), "rise"
    )
    month_count = F.count("*").over(vendor_window)
    p_value = 2 * exp(-6 * col("split.rise") ** 2 / (month_count**3 + month_count**2))
    is_post_shift = col("period_start") >= col("split.month")

    median_before = col("median_before")
    median_since = col("median_since")
    sign = when(col("direction") == "up", 1).otherwise(-1)
    return (
        aggregate_vendor_periods(filter_attributed(get_current_headers(headers)))
        .withColumn("rate", col("spend").cast("double") / months_covered)
        .withColumn("is_recent", lead(month, recent_months).over(month_window).isNull())
        .withColumn("standing", rank_score)
        .withColumn("rise", zeroifnull(-F.sum("standing").over(preceding_window)))
        .withColumn("split", F.min(change_point).over(vendor_window))
        .withColumn("p_value", p_value)
        .filter(col("p_value") < significance)
        .groupBy(
            VENDOR,
            col("split.month").alias("shift_month"),
            when(col("split.rise") > 0, "up").otherwise("down").alias("direction"),
            "p_value",
        )
        .agg(
            count_if(~is_post_shift).alias("months_before"),
            count_if(is_post_shift).alias("months_since"),
            median(when(~is_post_shift, col("rate"))).alias("median_before"),
            median(when(is_post_shift, col("rate"))).alias("median_since"),
            median(when(col("is_recent"), col("rate"))).alias("recent"),
        )
        .filter(
            sign * (median_since - median_before)
            > min_change * greatest(F.abs(median_before), F.abs(median_since))
        )
        .filter(sign * (col("recent") - (median_before + median_since) / 2) > 0)
        .drop("recent")
    )
