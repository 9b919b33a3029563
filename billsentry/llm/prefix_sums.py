"""Distributed prefix sums over groups too large for one task. Uses only the DataFrame API."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct

from billsentry.operators.joins import lookup_join
from billsentry.session import get_shuffle_partitions


def with_prefix_sums(
    df: DataFrame,
    value_cols: Sequence[str],
    group_cols: Sequence[str],
    tier_cols: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_before``, the exclusive prefix sum within the group, for each of ``value_cols``.

    Rows are ordered by ``tier_cols`` and then ``order_cols``, ascending with nulls first. The
    lowest-level window is partitioned by all tiers; each higher level processes one subtotal per
    value of the next tier. ``df`` is read more than once, so it should be materialized.
    """
    partition_cols = [*group_cols, *tier_cols]
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    local_sums = df.withColumns(
        {
            f"{name}_before": coalesce(F.sum(name).over(preceding_window), lit(0))
            for name in value_cols
        }
    )
    if not tier_cols:
        return local_sums
    subtotals = df.groupBy(*partition_cols).agg(
        *(F.sum(name).alias(name) for name in value_cols)
    )
    prefix_sum_cols = [f"{name}_before" for name in value_cols]
    offsets = with_prefix_sums(
        subtotals, value_cols, group_cols, tier_cols[:-1], tier_cols[-1:]
    )
    return (
        lookup_join(
            local_sums,
            offsets.select(*partition_cols, struct(*prefix_sum_cols).alias("_offset")),
            partition_cols,
        )
        .withColumns(
            {name: col(name) + col("_offset")[name] for name in prefix_sum_cols}
        )
        .drop("_offset")
    )


def tier_bits(spark: SparkSession) -> int:
    """How many leading bits of an evenly spread key give every task several values of a tier."""
    return get_shuffle_partitions(spark).bit_length() + 2
