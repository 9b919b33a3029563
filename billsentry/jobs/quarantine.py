"""Validate invoice headers and quarantine the rows that need repair."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, struct, when

from billsentry.functions.cells import typed
from billsentry.operators.joins import lookup_join
from billsentry.schema import HEADER_COLUMNS, HEADER_SCHEMA, VENDOR, string_schema
from billsentry.sources.versions import VersionedFolder

_STORED_SCHEMA = f"{HEADER_SCHEMA}, raw struct<{string_schema(HEADER_COLUMNS)}>, reasons string, verdict string"


def validate_headers(raw_headers: DataFrame) -> DataFrame:
    """Return typed headers with their ``raw`` values and failure ``reasons`` (empty if valid).

    An invoice id is conflicting when its rows differ in any typed value, which is detected by
    comparing its min and max rows. Exact duplicates from redelivery are not conflicts.
    """
    headers = typed(
        raw_headers.select(*HEADER_COLUMNS, struct(*HEADER_COLUMNS).alias("raw"))
    )
    values = struct(*HEADER_COLUMNS[1:])
    conflicting_ids = (
        headers.filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg((F.min(values) != F.max(values)).alias("conflicting"))
        .filter("conflicting")
    )
    failure_conditions = {
        "no_id": col("invoice_id").isNull(),
        "no_vendor": col(VENDOR).isNull(),
        "no_date": col("invoice_date").isNull(),
        "no_amount": col("total_amount").isNull(),
        "due_before_invoice": col("due_date") < col("invoice_date"),
        "period_reversed": col("period_end_date") < col("period_start_date"),
        "conflicting_id": col("conflicting"),
    }
    reasons = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items()),
    )
    return lookup_join(headers, conflicting_ids, ["invoice_id"], "left").select(
        *HEADER_COLUMNS, "raw", reasons.alias("reasons")
    )


def quarantine_headers(raw_headers: DataFrame, table_dir: str) -> str:
    """Publish typed valid rows and raw invalid rows as two table partitions in a single pass."""
    is_valid = col("reasons") == ""
    output_df = validate_headers(raw_headers).select(
        *(when(is_valid, col(name)).alias(name) for name in HEADER_COLUMNS),
        *(when(~is_valid, col(name)).alias(name) for name in ("raw", "reasons")),
        when(is_valid, "sound").otherwise("quarantined").alias("verdict"),
    )
    with VersionedFolder(raw_headers.sparkSession, table_dir).publishing(
        "headers"
    ) as version:
        output_df.write.partitionBy("verdict").parquet(version.path)
    return version.path


def read_valid_headers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the typed headers that passed validation."""
    return _read_partition(spark, table_dir, "sound").select(*HEADER_COLUMNS)


def read_quarantined_headers(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the raw headers that failed validation, with all their failure reasons."""
    return _read_partition(spark, table_dir, "quarantined").select("raw.*", "reasons")


def _read_partition(spark: SparkSession, table_dir: str, verdict: str) -> DataFrame:
    version = VersionedFolder(spark, table_dir).current()
    df = spark.read.schema(_STORED_SCHEMA).parquet(version.path)
    return df.filter(col("verdict") == verdict)
