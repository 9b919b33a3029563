"""Find likely duplicate vendor ids from their billing patterns and line descriptions."""

from math import sqrt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    datediff,
    dayofmonth,
    explode,
    floor,
    inline,
    lit,
    log1p,
    log2,
    min_by,
    regexp_replace,
    struct,
    when,
    xxhash64,
)

from billsentry.operators.activity import filter_attributed
from billsentry.operators.current import get_current_headers, get_current_lines
from billsentry.operators.joins import lookup_join
from billsentry.operators.similarity import VECTORS_PER_BLOCK, find_top_matches
from billsentry.schema import VENDOR
from billsentry.session import stage_table

MIN_BILLING_DAYS = 3
# Weight of each feature group in the similarity. Descriptions are least likely to match by chance.
FEATURE_GROUP_WEIGHTS = {
    "wording": 3.0,
    "terms": 1.0,
    "day": 1.0,
    "amount": 1.0,
    "service": 0.5,
}
FEATURE_GROUP_NORMS = [
    sqrt(weight / sum(FEATURE_GROUP_WEIGHTS.values()))
    for weight in FEATURE_GROUP_WEIGHTS.values()
]
# Minimum weighted similarity, from 0 to 1, for a plausible match. Neither descriptions nor
# billing patterns can reach it alone.
MIN_SIMILARITY = 0.6


def suggest_links(
    headers: DataFrame,
    lines: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    block_vendors: int = VECTORS_PER_BLOCK,
) -> DataFrame:
    """Return each vendor with enough ``billing_days``, with its best match and ``score``, or nulls.

    Similarity is the weighted mean of the cosine similarities per feature group, computed on the
    vectors from :func:`build_vendor_profiles`. The score is the best match's similarity plus its
    margin over the runner-up, or over ``min_similarity`` if no other match reaches that threshold.
    A vendor with many similar candidates therefore ranks below one with a single clear match.

    The top two matches are exact, although only vendors that share a discriminative feature are
    compared. Vendors that share a common feature are compared in blocks of ``block_vendors``, which
    does not affect the result.
    """
    vendors, profiles = build_vendor_profiles(headers, lines)
    matches = find_top_matches(
        profiles, FEATURE_GROUP_NORMS, min_similarity, 2, block_vendors
    )
    runner_up = F.max(
        when(col("rank") > 1, col("similarity")).otherwise(min_similarity)
    )
    suggestions = matches.groupBy(col("id").alias(VENDOR)).agg(
        min_by("other", "rank").alias("suggested_vendor_id"),
        (2 * F.max("similarity") - runner_up).alias("score"),
    )
    return vendors.join(suggestions, VENDOR, "left")


def build_vendor_profiles(
    headers: DataFrame, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the vendors with enough ``billing_days`` and their profiles as sparse vectors.

    The features are line descriptions with digits masked, payment terms, days of the month, amounts
    and service periods, each with a TF-IDF-style weight. Features unique to one vendor contribute
    only to its vector norm.
    """
    invoices = stage_table(filter_attributed(get_current_headers(headers)), "bills")
    vendors = (
        invoices.groupBy(VENDOR)
        .agg(count_distinct("invoice_date").alias("billing_days"))
        .filter(col("billing_days") >= MIN_BILLING_DAYS)
    )
    vendors = stage_table(vendors, "vendors")
    features = stage_table(
        lookup_join(_count_vendor_features(invoices, lines), vendors, [VENDOR], "semi"),
        "trait-uses",
    )
    vendor_counts = features.groupBy("kind", "value").agg(count("*").alias("users"))
    tf_idf = F.sqrt("uses") * log1p(vendors.count() / col("users"))
    features = lookup_join(features, vendor_counts, ["kind", "value"]).withColumn(
        "strength", tf_idf
    )
    norms = features.groupBy(VENDOR, "kind").agg(
        F.sqrt(F.sum(F.pow("strength", 2))).alias("length")
    )
    group_index = (
        array_position(lit(list(FEATURE_GROUP_WEIGHTS)), col("kind")).cast("int") - 1
    )
    profiles = lookup_join(
        features.filter("users > 1"), norms, [VENDOR, "kind"]
    ).select(
        col(VENDOR).alias("id"),
        group_index.alias("kind"),
        xxhash64("kind", "value").alias("trait"),
        (lit(FEATURE_GROUP_NORMS)[group_index] * col("strength") / col("length")).alias(
            "weight"
        ),
    )
    return vendors, stage_table(profiles, "vendor-profiles")


def with_linked_flag(vendors: DataFrame, links: DataFrame) -> DataFrame:
    """Add ``linked``, true if the vendor is directly linked to another vendor in ``vendors``."""
    vendor_ids = vendors.select(VENDOR)
    edges = links.filter(col(VENDOR) != col("same_as_vendor_id"))
    edges = lookup_join(edges, vendor_ids, [VENDOR], "semi")
    edges = lookup_join(
        edges, vendor_ids.toDF("same_as_vendor_id"), ["same_as_vendor_id"], "semi"
    )
    linked_ids = edges.select(
        explode(array(VENDOR, "same_as_vendor_id")).alias(VENDOR)
    ).distinct()
    return vendors.join(
        linked_ids.withColumn("linked", lit(True)), VENDOR, "left"
    ).fillna({"linked": False})


def _count_vendor_features(invoices: DataFrame, lines: DataFrame) -> DataFrame:
    """Count occurrences (``uses``) per vendor, feature group (``kind``) and feature ``value``."""
    # Assign each amount to two overlapping buckets so that similar amounts always share one.
    amount_bucket = floor(2 * log2(F.abs("total_amount")))
    billing_features = [
        ("terms", datediff("due_date", "invoice_date")),
        ("day", dayofmonth("invoice_date")),
        ("amount", amount_bucket),
        ("amount", amount_bucket + 1),
        ("service", datediff("period_start_date", "invoice_date")),
    ]
    feature_structs = (
        struct(lit(group).alias("kind"), value.cast("long").alias("value"))
        for group, value in billing_features
    )
    description_hash = xxhash64(regexp_replace("description", r"\d+", "0"))
    hashed_lines = (
        get_current_lines(lines, through="description")
        .filter(col("description").isNotNull())
        .select("invoice_id", description_hash.alias("value"))
    )
    description_features = lookup_join(
        hashed_lines, invoices.select("invoice_id", VENDOR), ["invoice_id"]
    )
    return (
        invoices.select(VENDOR, inline(array(*feature_structs)))
        .unionByName(
            description_features.select(VENDOR, lit("wording").alias("kind"), "value")
        )
        .filter(col("value").isNotNull())
        .groupBy(VENDOR, "kind", "value")
        .agg(count("*").alias("uses"))
    )
