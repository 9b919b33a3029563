"""Streaming file sources that read raw rows from Parquet landing directories."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64

from billsentry.schema import RAW_SCHEMAS
from billsentry.session import new_work_dir
from billsentry.sources.ledger import Ledger


def read_file_stream(
    spark: SparkSession, path: str, table_name: str, files_per_batch: int = 1000
) -> DataFrame:
    """Stream Parquet files recursively from ``path`` using the raw schema of ``table_name``."""
    return (
        spark.readStream.schema(RAW_SCHEMAS[table_name])
        .options(maxFilesPerTrigger=files_per_batch, recursiveFileLookup=True)
        # By default, Spark skips newly moved files whose timestamp is more than a week old.
        .option("maxFileAge", "36500d")
        .parquet(path)
    )


def replay_table(ledger: Ledger, table_name: str, num_batches: int = 3) -> DataFrame:
    """Replay a stored table as several micro-batches to backfill or test a streaming job.

    Rows are hash-partitioned, so every batch spans the full date range. This is the worst case
    for out-of-order arrival.
    """
    raw_df = ledger.raw(table_name)
    staging_dir = new_work_dir(ledger.spark, f"{table_name}-arrivals")
    bucket = pmod(xxhash64("invoice_id", "received_at"), num_batches)
    writer = raw_df.withColumn("delivery", bucket).write.partitionBy("delivery")
    writer.parquet(staging_dir, compression="zstd")
    num_files = len(
        ledger.spark.read.schema(raw_df.schema).parquet(staging_dir).inputFiles()
    )
    return read_file_stream(
        ledger.spark,
        staging_dir,
        table_name,
        max(1, math.ceil(num_files / num_batches)),
    )
