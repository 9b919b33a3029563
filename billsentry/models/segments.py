"""Cluster vendors into segments so that alert settings can vary by segment."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    lit,
    log,
    log1p,
    try_divide,
)

from billsentry.functions.periods import month_index
from billsentry.operators.activity import filter_attributed
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.schema import VENDOR
from billsentry.session import materialize

FEATURES = ["log_days", "regularity", "log_amount", "prepaid_share"]


def build_vendor_features(
    headers: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute each vendor's billing frequency, regularity, mean amount and prepaid share."""
    is_prepaid = datediff("period_end_date", "invoice_date") > settings.accrual_days
    month = month_index("invoice_date")
    mean_amount = try_divide(F.sum("amount").cast("double"), F.sum("priced"))
    return (
        filter_attributed(headers)
        .groupBy(VENDOR, "invoice_date")
        .agg(
            count("*").alias("rows"),
            count("total_amount").alias("priced"),
            F.sum(F.abs("total_amount")).alias("amount"),
            count_if(is_prepaid).alias("prepaid"),
        )
        .repartition(VENDOR)
        .groupBy(VENDOR)
        .agg(
            log(count("*")).alias("log_days"),
            (count_distinct(month) / (F.max(month) - F.min(month) + 1)).alias(
                "regularity"
            ),
            log1p(coalesce(mean_amount, lit(0.0))).alias("log_amount"),
            (F.sum("prepaid") / F.sum("rows")).alias("prepaid_share"),
        )
    )


def segment_vendors(
    headers: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return :func:`build_vendor_features` with a ``segment`` assigned by k-means.

    Features are standardised before clustering. Segments are numbered in ascending order of
    billing frequency.
    """
    vendor_features = materialize(
        build_vendor_features(headers).sortWithinPartitions(VENDOR)
    )
    if vendor_features.isEmpty():
        return vendor_features.withColumn("segment", lit(0))
    model = Pipeline(
        stages=[
            VectorAssembler(inputCols=FEATURES, outputCol="unscaled"),
            StandardScaler(inputCol="unscaled", outputCol="features", withMean=True),
            # The block solver fails when there are fewer distinct vendors than segments.
            KMeans(k=num_segments, seed=seed, maxIter=50, tol=5e-3, solver="row"),
        ]
    ).fit(vendor_features)
    centroids = [tuple(centroid) for centroid in model.stages[-1].clusterCenters()]
    segment_by_cluster = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return model.transform(vendor_features).select(
        VENDOR, *FEATURES, segment_by_cluster[col("prediction")].alias("segment")
    )
