"""Load a CSV export into a typed table, quarantining malformed records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from billsentry.sources.csv_files import CsvLayout, read_validated_export
from billsentry.sources.csv_records import MAX_RECORD_BYTES
from billsentry.sources.versions import VersionedFolder


def load_export(
    spark: SparkSession,
    input_dir: str,
    layout: CsvLayout,
    table_dir: str,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> str:
    """Publish the export's records as a new version of ``table_dir`` and return its path.

    Each record is written to one of two Parquet directories: as a typed row to ``rows`` or, if it
    has more fields than the header, as raw text to ``quarantine``.

    Raises:
        MissingColumnsError: If a file lacks a required column. Nothing is written.
        CsvFormatError: If a quoted field is unclosed at the end of a file, or a multiline record
            exceeds ``max_record_bytes``. Nothing is written.
    """
    records = read_validated_export(
        spark, input_dir, layout, max_record_bytes=max_record_bytes
    )
    is_valid = col("overlong").isNull()
    with VersionedFolder(spark, table_dir).publishing("export") as version:
        records.filter(is_valid).drop("overlong").write.parquet(f"{version.path}/rows")
        records.filter(~is_valid).select("overlong.*").write.parquet(
            f"{version.path}/quarantine"
        )
    return version.path


def read_loaded_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the typed rows from the latest successful load."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, table_dir).current().path}/rows"
    )


def read_malformed_records(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read each ``file_path`` and raw ``record`` quarantined by the latest successful load."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, table_dir).current().path}/quarantine"
    )
