"""Apply corrections to invoice headers and build each invoice's version history.

An invoice's latest correction takes precedence, with ties broken by the highest correction id. Any
correction overrides the original header, either voiding the invoice or replacing it entirely.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from billsentry.operators.current import get_current_headers
from billsentry.operators.joins import lookup_join
from billsentry.operators.ordering import with_row_number, with_adjacent_value
from billsentry.schema import HEADER_COLUMNS, HEADER_SCHEMA, VENDOR
from billsentry.sources.tables import KeyedTable
from billsentry.sources.versions import publish_table

PRECEDENCE_COLUMNS = ("corrected_at", "correction_id")


def apply_corrections(headers: DataFrame, corrections: DataFrame) -> DataFrame:
    """Apply all corrections and return one header per non-voided invoice."""
    return _drop_voided(
        _get_latest_versions(union_header_versions(headers, corrections), "received_at")
    )


def union_header_versions(headers: DataFrame, corrections: DataFrame) -> DataFrame:
    """Union the original headers with their corrections."""
    return _add_version_columns(headers).unionByName(
        corrections, allowMissingColumns=True
    )


def version_sort_key(*tiebreakers: str) -> Column:
    """Return a version's values as a struct whose maximum is the version that takes precedence."""
    return struct(*PRECEDENCE_COLUMNS, *tiebreakers, "voided", *HEADER_COLUMNS[1:])


class InvoiceTable:
    """A stored table of current invoices into which corrections are merged.

    Each row records the correction that produced it, and voided invoices are kept as tombstones.
    Merges are therefore idempotent, and batches may arrive in any order.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        schema = f"{HEADER_SCHEMA}, corrected_at timestamp_ntz, correction_id bigint, voided boolean"
        self._open = partial(KeyedTable, spark, table_dir, schema, ["invoice_id"])

    def load(self, headers: DataFrame) -> None:
        """Initialize the table with each invoice's current header. No-op if already loaded."""
        self._open().upsert(
            _add_version_columns(get_current_headers(headers)), "headers"
        )

    def is_loaded(self) -> bool:
        return self._open().has("headers")

    def merge(self, corrections: DataFrame, batch_id: str) -> None:
        """Upsert the corrections that supersede stored rows. ``batch_id`` identifies the batch."""
        table = self._open()
        if not table.has("headers"):
            raise ValueError("Load the invoice headers before merging corrections.")
        existing = table.read(only=corrections)
        table.upsert(
            _get_latest_versions(existing.unionByName(corrections)),
            f"corrections-{batch_id}",
        )

    def read(self) -> DataFrame:
        """Read the invoices that are not voided."""
        return _drop_voided(self._open().read())


def build_correction_history(headers: DataFrame, corrections: DataFrame) -> DataFrame:
    """Return every version of each invoice, numbered from 1, with its validity interval (SCD2).

    The current header comes first, followed by each distinct correction. Corrections are sorted
    with range partitioning, so one invoice may have any number of them; headers are never sorted.
    """
    value_cols = (VENDOR, "invoice_date", "total_amount")
    changes = (
        corrections.filter(col("invoice_id").isNotNull())
        .select("invoice_id", *PRECEDENCE_COLUMNS, "voided", *value_cols)
        .distinct()
    )
    changes = with_row_number(changes, ["invoice_id", *PRECEDENCE_COLUMNS], "position")
    first_changes = changes.groupBy("invoice_id").agg(
        F.min("position").alias("first_position"),
        F.min("corrected_at").alias("first_change"),
    )
    original_versions = (
        _add_version_columns(get_current_headers(headers))
        .join(first_changes, "invoice_id", "left")
        .withColumns({"version": lit(1), "valid_to": col("first_change")})
    )
    header_ids = headers.select("invoice_id", lit(2).alias("first_version")).distinct()
    version_offsets = first_changes.join(header_ids, "invoice_id", "left").fillna(
        {"first_version": 1}
    )
    with_valid_to = with_adjacent_value(
        changes, "position", ["invoice_id"], col("corrected_at"), "valid_to", step=1
    )
    corrected_versions = lookup_join(
        with_valid_to, version_offsets, ["invoice_id"]
    ).withColumn(
        "version", col("first_version") + col("position") - col("first_position")
    )
    return original_versions.unionByName(
        corrected_versions, allowMissingColumns=True
    ).select(
        "invoice_id",
        col("version").cast("int"),
        "correction_id",
        col("corrected_at").alias("valid_from"),
        "valid_to",
        "voided",
        *(when(~col("voided"), col(name)).alias(name) for name in value_cols),
    )


def publish_history(headers: DataFrame, corrections: DataFrame, table_dir: str) -> str:
    """Write :func:`build_correction_history` as a new version of a Parquet table."""
    return publish_table(
        build_correction_history(headers, corrections), table_dir, "history"
    )


def _add_version_columns(headers: DataFrame) -> DataFrame:
    # Nulls sort first, so any correction takes precedence over an uncorrected header.
    return headers.withColumns(
        {
            "corrected_at": lit(None).cast("timestamp_ntz"),
            "correction_id": lit(None).cast("bigint"),
            "voided": lit(False),
        }
    )


def _get_latest_versions(versions: DataFrame, *tiebreakers: str) -> DataFrame:
    return (
        versions.filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(F.max(version_sort_key(*tiebreakers)).alias("version"))
        .select("invoice_id", "version.*")
    )


def _drop_voided(versions: DataFrame) -> DataFrame:
    return versions.filter(~col("voided")).select(*HEADER_COLUMNS)
