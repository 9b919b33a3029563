"""Parquet files clustered by key hash, so that lookups avoid shuffling the stored rows.

Small datasets are only sorted by the hash. Large ones are also bucketed. A lookup of a few keys
then reads only the matching buckets, and a lookup of many keys shuffles only the keys.

Spark reads bucketing metadata only from its catalog, so a directory is temporarily registered as an
external table while it is written or opened. This requires permission to create tables in the
current database.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from math import ceil
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    collect_set,
    lit,
    pmod,
    struct,
    xxhash64,
)

from billsentry.operators.joins import size_bytes_agg
from billsentry.session import qualify_path, stage_table

HASH_COLUMN = "_hash"

_PARQUET_OPTIONS = {"parquet.page.row.count.limit": "256", "compression": "zstd"}
# The largest power of two within Spark's default bucket limit.
_MAX_BUCKETS = 1 << 16


class StagedData(NamedTuple):
    """Rows staged in the shared directory before sorting or bucketing, and their in-memory size."""

    rows: DataFrame
    memory_bytes: int


def stage_and_measure(df: DataFrame) -> StagedData:
    """Write ``df`` to a staging table, measuring its size in the same pass."""
    observation = Observation()
    staged_df = stage_table(df.observe(observation, size_bytes_agg(df)), "unsorted")
    return StagedData(staged_df, observation.get["bytes"])


def target_bucket_bytes(spark: SparkSession) -> int:
    """Return the target bucket size, which is ``spark.sql.files.maxPartitionBytes``."""
    return spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()


def compute_bucket_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the bucket count for ``size_bytes``, as a power of two to limit the distinct counts."""
    return min(
        1 << (max(size_bytes - 1, 0) // target_bucket_bytes(spark)).bit_length(),
        _MAX_BUCKETS,
    )


def find_skewed_hashes(df: DataFrame, num_buckets: int) -> list[int]:
    """Return the hashes with more rows than an average bucket, always fewer than ``num_buckets``."""
    # Cheap pre-check on four sub-buckets per bucket: a skewed hash also skews its sub-bucket, and
    # there are far fewer sub-buckets than hashes to count.
    sub_bucket_counts = df.groupBy(pmod(HASH_COLUMN, lit(4 * num_buckets))).count()
    total_rows, max_rows = sub_bucket_counts.agg(F.sum("count"), F.max("count")).first()
    if not total_rows or max_rows * num_buckets <= total_rows:
        return []
    hash_counts = df.groupBy(HASH_COLUMN).count()
    return [
        row[HASH_COLUMN]
        for row in hash_counts.filter(col("count") * num_buckets > total_rows).collect()
    ]


def range_partition_by_size(staged: StagedData, key: str) -> DataFrame:
    """Range-partition by ``key``, with about :func:`target_bucket_bytes` of sort memory per task.

    AQE sizes tasks by compressed bytes, and repetitive text is many times larger in memory, so the
    rows are staged and measured first. A hot key is split across several partitions.
    """
    df = staged.rows
    num_partitions = ceil(staged.memory_bytes / target_bucket_bytes(df.sparkSession))
    if num_partitions <= 1:
        return df.coalesce(1)
    tiebreakers = {
        "_file": xxhash64("_metadata.file_path"),
        "_row": col("_metadata.row_index"),
    }
    return (
        df.withColumns(tiebreakers)
        .repartitionByRange(num_partitions, key, *tiebreakers)
        .drop(*tiebreakers)
    )


def write_sorted(staged: StagedData, path: str) -> None:
    """Write as few files as the data size allows, each sorted by hash."""
    sorted_df = range_partition_by_size(staged, HASH_COLUMN).sortWithinPartitions(
        HASH_COLUMN
    )
    sorted_df.write.options(**_PARQUET_OPTIONS).parquet(path)


def write_buckets(df: DataFrame, path: str, num_buckets: int) -> None:
    """Write one file per bucket, sorted by hash."""
    spark = df.sparkSession
    writer = (
        df.repartition(num_buckets, HASH_COLUMN)
        .write.bucketBy(num_buckets, HASH_COLUMN)
        .sortBy(HASH_COLUMN)
    )
    with _temp_table_name(spark) as table_name:
        writer.saveAsTable(
            table_name, "parquet", path=qualify_path(spark, path), **_PARQUET_OPTIONS
        )


def read_buckets(
    spark: SparkSession, path: str, schema: str, num_buckets: int
) -> DataFrame:
    """Read the output of :func:`write_buckets`, from any session, as a bucketed table."""
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({HASH_COLUMN}) INTO {num_buckets} BUCKETS LOCATION {{path}}",
            path=qualify_path(spark, path),
        )
        return spark.table(table_name)


def lookup_bucketed_rows(
    bucketed_df: DataFrame, keys_df: DataFrame, key: str, num_buckets: int
) -> DataFrame:
    """Null-safe semi-join ``bucketed_df`` to ``keys_df`` on ``key``, shuffling only ``keys_df``.

    Each task holds its bucket's lookup keys in memory as the build side and streams the bucket.
    """
    # A second equi-join condition would make Spark repartition both sides by hash and key. Instead,
    # collect each hash's keys (almost always one) into a set, wrapped in structs to preserve nulls.
    keys_by_hash = (
        keys_df.withColumn("_wanted_hash", F.hash(key))
        .repartition(num_buckets, "_wanted_hash")
        .groupBy("_wanted_hash")
        .agg(collect_set(struct(key)).alias("_keys"))
    )
    join_condition = (col(HASH_COLUMN) == col("_wanted_hash")) & array_contains(
        "_keys", struct(key)
    )
    return bucketed_df.join(keys_by_hash.hint("shuffle_hash"), join_condition, "semi")


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique name for an external table and drop it on exit, leaving its files intact."""
    table_name = f"billsentry_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
