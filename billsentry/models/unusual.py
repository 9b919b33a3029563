"""Detect invoices that are anomalous for their vendor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    datediff,
    desc,
    exp,
    greatest,
    lit,
    log,
    log1p,
    monotonically_increasing_id,
    percentile,
    rint,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)

from billsentry.operators.activity import filter_attributed, days_since_previous
from billsentry.operators.current import get_current_headers, get_current_lines
from billsentry.operators.joins import broadcast_if_small, lookup_join
from billsentry.operators.ordering import with_row_number
from billsentry.schema import ITEM, VENDOR
from billsentry.session import stage_table

FACETS = ("amount", "timing", "terms", "service", "items")
# Each vendor's variance is shrunk towards a cross-vendor prior with the weight of this many invoices.
PRIOR_INVOICES = 3
MIN_VARIANCE = 0.04
# Use heavy tails so that one extreme facet does not outweigh anomalies across several facets.
TAIL_DEGREES_OF_FREEDOM = 4

_NUM_QUANTILES = 20
# Converts a median absolute deviation to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826
_BILL_COLUMNS = ("invoice_id", VENDOR, "invoice_date", "total_amount")


def rank_unusual_invoices(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Rank all current headers that have a vendor by anomaly score, highest first.

    Each invoice is scored on five facets: amount, time since the vendor's previous bill, payment
    terms, service period length, and the rarity of its items for that vendor. A facet's score is
    the negative log density (shifted to a minimum of 0) under a Student's t distribution fitted to
    the vendor's median and median absolute deviation, which are robust to outliers. ``score`` is
    the sum of the facet scores and ``main_reason`` names the largest.
    """
    invoice_facets = stage_table(_compute_facets(headers, lines), "facets")
    profiles = broadcast_if_small(_build_vendor_profiles(invoice_facets))
    prior_variances = profiles.agg(
        *(_geometric_mean_variance(facet).alias(facet) for facet in FACETS)
    ).first()

    scores = {
        f"{facet}_score": _anomaly_score(facet, prior_variances[facet])
        for facet in FACETS
    }
    reasons = (
        struct(col(f"{facet}_score").alias("score"), lit(facet).alias("facet"))
        for facet in FACETS
    )
    scored = (
        lookup_join(invoice_facets, profiles, [VENDOR])
        .withColumns(scores)
        .withColumn("score", _round_score(sum(map(col, scores))))
        .withColumn("main_reason", when(col("score") > 0, greatest(*reasons)["facet"]))
        .select(*_BILL_COLUMNS, "score", "main_reason", *scores)
    )
    ranked = with_row_number(scored, [desc("score"), "invoice_id"], "position")
    return ranked.select((col("position") + 1).alias("unusual_rank"), *scored.columns)


def _compute_facets(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Compute the facet values of each invoice, with null where the inputs are missing.

    Amounts and durations are log-scaled, and credits use their absolute amount. Item rarity levels
    off after a few purchases, so that a vendor's second most common item is not flagged.
    """
    # Use numeric surrogate keys instead of the long IDs until the facets are joined back.
    surrogate_keys = {"bill": monotonically_increasing_id(), "vendor": xxhash64(VENDOR)}
    bills = get_current_headers(headers).filter(col(VENDOR).isNotNull())
    bills = stage_table(
        bills.sortWithinPartitions("invoice_id").withColumns(surrogate_keys), "bills"
    )
    dated_bills = filter_attributed(bills).select("bill", "vendor", "invoice_date")
    gaps = (
        dated_bills.drop("bill")
        .distinct()
        .withColumn("gap_days", days_since_previous("vendor"))
    )
    gaps = lookup_join(dated_bills, gaps, ["vendor", "invoice_date"]).select(
        "bill", "gap_days"
    )

    items = get_current_lines(lines, through=ITEM).select("invoice_id", ITEM).dropna()
    items = items.withColumn(ITEM, xxhash64(ITEM))
    purchases = lookup_join(
        items, bills.select("invoice_id", *surrogate_keys), ["invoice_id"]
    )
    purchases = purchases.select(
        "bill", xxhash64("vendor", ITEM).alias("habit")
    ).distinct()
    purchases = stage_table(purchases, "purchases")
    vendor_item_counts = purchases.groupBy("habit").agg(
        count("*").alias("times_bought")
    )
    item_rarity = (
        lookup_join(purchases, vendor_item_counts, ["habit"])
        .groupBy("bill")
        .agg(avg(1 / sqrt("times_bought")).alias("items"))
    )
    return (
        bills.join(gaps, "bill", "left")
        .join(item_rarity, "bill", "left")
        .select(
            *_BILL_COLUMNS,
            asinh(F.abs("total_amount")).alias("amount"),
            _log_months(col("gap_days")).alias("timing"),
            _log_months(datediff("due_date", "invoice_date")).alias("terms"),
            _log_months(datediff("period_end_date", "period_start_date")).alias(
                "service"
            ),
            "items",
        )
    )


def _log_months(days: Column) -> Column:
    """Scale days linearly below a month and logarithmically above, so a day or two stays small."""
    return asinh(days / 30)


def _build_vendor_profiles(invoice_facets: DataFrame) -> DataFrame:
    """Compute the count, median and robust variance of each facet per vendor.

    Values are first rounded to two decimals. This bounds their cardinality, so exact quantiles can
    be computed from partial aggregates in one pass, regardless of vendor size.
    """
    quantile_levels = lit([step / _NUM_QUANTILES for step in range(_NUM_QUANTILES + 1)])

    def summarize_facet(facet: str) -> Column:
        quantiles = percentile(rint(col(facet) * 100) / 100, quantile_levels)
        median = quantiles[_NUM_QUANTILES // 2]
        abs_deviations = sort_array(
            transform(quantiles, lambda value: F.abs(value - median))
        )
        variance = (_MAD_SCALE_FACTOR * abs_deviations[_NUM_QUANTILES // 2]) ** 2
        return struct(
            count(facet).alias("n"), median.alias("median"), variance.alias("variance")
        )

    return invoice_facets.groupBy(VENDOR).agg(
        *(summarize_facet(facet).alias(f"usual_{facet}") for facet in FACETS)
    )


def _geometric_mean_variance(facet: str) -> Column:
    """Aggregate vendor variances by geometric mean, so that no single large vendor dominates."""
    stats = col(f"usual_{facet}")
    variance = when(stats["n"] > 1, stats["variance"] + MIN_VARIANCE)
    return coalesce(exp(avg(log(variance))), lit(MIN_VARIANCE))


def _anomaly_score(facet: str, prior_variance: float) -> Column:
    stats = col(f"usual_{facet}")
    other_count = stats["n"] - 1
    sum_of_squares = (
        other_count * (stats["variance"] + MIN_VARIANCE)
        + PRIOR_INVOICES * prior_variance
    )
    squared_z_score = (
        (col(facet) - stats["median"]) ** 2
        * (other_count + PRIOR_INVOICES)
        / sum_of_squares
    )
    neg_log_density = (
        (TAIL_DEGREES_OF_FREEDOM + 1)
        / 2
        * log1p(squared_z_score / TAIL_DEGREES_OF_FREEDOM)
    )
    return coalesce(when(other_count > 0, _round_score(neg_log_density)), lit(0.0))


def _round_score(score: Column) -> Column:
    """Round to four decimals so summation order cannot affect ranks. Cheaper than ``round``."""
    return rint(score * 1e4) / 1e4
