"""Joins and fan-outs that stay parallel under key skew."""

import warnings
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    least,
    lit,
    octet_length,
    sequence,
    struct,
)

from billsentry.session import materialize, get_shuffle_partitions, is_skew_join_enabled


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows``, which may be skewed, to ``lookup_df``, which must be unique on ``keys``.

    Adaptive query execution (AQE) splits a skewed join partition only if both sides come directly
    from a shuffle and no downstream step relies on their partitioning. A table that was just
    aggregated by ``keys`` needs no shuffle, so a plain join would send a hot key to one task. A
    null-safe join partitions on derived expressions, which meets both conditions. Spark still
    broadcasts ``lookup_df`` when its size is below the session's threshold.

    Null keys match each other.
    """
    if not is_skew_join_enabled(rows.sparkSession):
        warnings.warn(
            "Hot join keys will not be split; apply billsentry.session.DEFAULTS."
        )
    aliases = {key: f"_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(lookup_df.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Materialize an aggregate of a large table, and add a broadcast hint if it is small enough.

    Spark estimates an aggregate's size from its input, so it would otherwise shuffle the other side
    of the join before learning the actual size. The limit is the session's broadcast threshold.
    """
    df = materialize(df)
    is_small = measure_size_bytes(df) <= get_broadcast_threshold(df.sparkSession)
    return broadcast(df) if is_small else df


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the session's auto-broadcast join threshold in bytes."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def measure_size_bytes(df: DataFrame) -> int:
    """Return the approximate in-memory size of ``df`` in bytes, using a full scan."""
    return df.agg(size_bytes_agg(df)).first()[0]


def size_bytes_agg(df: DataFrame) -> Column:
    """Return :func:`measure_size_bytes` as an aggregate expression, for use in an existing scan."""
    # A row takes eight bytes per column, plus variable-length data estimated from its string form.
    row_bytes = 8 * (len(df.columns) + 1) + octet_length(struct("*").cast("string"))
    return coalesce(F.sum(row_bytes), lit(0)).alias("bytes")


def spread(rows: DataFrame, *keys: Column | str) -> DataFrame:
    """Repartition rows across all shuffle partitions ahead of a fan-out.

    The explicit count stops AQE from coalescing partitions that are small only before the fan-out.
    """
    return rows.repartition(get_shuffle_partitions(rows.sparkSession), *keys)


def count_duplicates(rows: DataFrame) -> DataFrame:
    """Return the distinct rows, each with its occurrence count in ``copies``."""
    return rows.groupBy(*rows.columns).agg(count("*").alias("copies"))


def expand_duplicates(row_counts: DataFrame, chunk_rows: int = 10_000) -> DataFrame:
    """Invert :func:`count_duplicates`, adding a zero-based ``copy`` index to each row's duplicates.

    Heavily duplicated rows are expanded in chunks that are distributed across tasks.
    """
    columns = [name for name in row_counts.columns if name != "copies"]
    last_index = col("copies") - 1
    chunks = row_counts.withColumn(
        "_from", explode(sequence(lit(0), last_index, lit(chunk_rows)))
    )
    copy_indices = sequence("_from", least(col("_from") + chunk_rows - 1, last_index))
    return spread(chunks, *columns, "_from").select(
        *columns, explode(copy_indices).alias("copy")
    )
