"""Ingest uploaded CSV files and quarantine rejected files and records."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from billsentry.sources.csv_files import CsvLayout
from billsentry.sources.uploads import UploadedRecords, rejected_files
from billsentry.sources.versions import VersionedFolder

log = logging.getLogger(__name__)


def load_uploads(
    uploads: DataFrame, layout: CsvLayout, report_dir: str, parse_dates: bool = True
) -> DataFrame:
    """Return typed rows from all uploads of a layout. Dates stay strings if ``parse_dates=False``.

    Files missing a required column and records with too many fields are published to
    ``report_dir`` and can be read with :func:`read_rejected_uploads`.
    """
    matching_uploads = uploads.filter(col("file_name") == layout.file_name)
    records = UploadedRecords.of(matching_uploads, layout).materialized()
    with VersionedFolder(uploads.sparkSession, report_dir).publishing(
        "report"
    ) as version:
        write_rejects(
            rejected_files(matching_uploads).unionByName(records.rejected()),
            version.path,
        )
    return records.rows(parse_dates)


def write_rejects(rejects: DataFrame, version_dir: str) -> None:
    """Write rejected files and records to the ``quarantine`` folder and warn if there are any."""
    path = f"{version_dir}/quarantine"
    rejects.write.parquet(path)
    quarantine_df = rejects.sparkSession.read.schema(rejects.schema).parquet(path)
    total_count, record_count = quarantine_df.agg(
        count("*"), count("record_number")
    ).first()
    if total_count:
        log.warning(
            "Set aside %d files and %d records in %s",
            total_count - record_count,
            record_count,
            path,
        )


def read_rejected_uploads(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the files and records quarantined by the latest completed run, with their reasons."""
    return spark.read.parquet(
        f"{VersionedFolder(spark, output_dir).current().path}/quarantine"
    )
