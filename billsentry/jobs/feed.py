"""Alert jobs that read CSV exports or uploads and write the numbered feed as CSV."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from billsentry.jobs.uploads import write_rejects
from billsentry.rules.feed import numbered_feed
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.schema import FEED_SCHEMA, VENDOR
from billsentry.sources.csv_files import (
    INVOICE_CSV,
    LINE_ITEM_CSV,
    read_csv,
    read_export,
    write_csv,
)
from billsentry.sources.csv_records import MAX_RECORD_BYTES
from billsentry.sources.uploads import UploadedRecords, rejected_files
from billsentry.sources.versions import VersionedFolder

_HEADER_INPUT_COLUMNS = (
    "invoice_id",
    VENDOR,
    "invoice_date",
    "period_end_date",
    "total_amount",
)
_LINE_INPUT_COLUMNS = ("invoice_id", "period_end_date")


def run_alert_job(
    spark: SparkSession,
    input_dir: str,
    output_dir: str,
    settings: RuleSettings = DEFAULT_SETTINGS,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> str:
    """Publish the feed for ``invoice.csv`` and ``line_item.csv`` in ``input_dir``.

    Returns the new version of ``output_dir``, whose ``alerts`` folder holds the CSV parts in id
    order. It replaces the output of any earlier run.

    Raises:
        MissingColumnsError: If an input file lacks a needed column. Nothing is written then.
        CsvFormatError: Likewise if a record has too many fields, a quote is left open, or a record
            of several lines is over ``max_record_bytes``.
    """
    read_input = partial(
        read_export, spark, input_dir, max_record_bytes=max_record_bytes
    )
    # Each read runs several short Spark jobs, so read both concurrently to keep the cluster busy.
    with ThreadPoolExecutor(max_workers=2) as pool:
        headers_future = pool.submit(
            read_input, INVOICE_CSV, columns=_HEADER_INPUT_COLUMNS
        )
        lines_future = pool.submit(
            read_input, LINE_ITEM_CSV, columns=_LINE_INPUT_COLUMNS
        )
    feed = numbered_feed(headers_future.result(), lines_future.result(), settings)
    with VersionedFolder(spark, output_dir).publishing("feed") as version:
        write_csv(feed, f"{version.path}/alerts")
    return version.path


def run_upload_job(
    uploads: DataFrame, output_dir: str, settings: RuleSettings = DEFAULT_SETTINGS
) -> str:
    """Publish a single feed for all uploads, like :func:`run_alert_job`.

    Invalid files and records do not fail the job. They are written as Parquet to the
    ``quarantine`` directory next to the feed, with their source upload and rejection reason.
    """
    headers = UploadedRecords.of(uploads, INVOICE_CSV).materialized()
    lines = UploadedRecords.of(uploads, LINE_ITEM_CSV).materialized()
    rejects = (
        rejected_files(uploads)
        .unionByName(headers.rejected())
        .unionByName(lines.rejected())
    )
    with VersionedFolder(uploads.sparkSession, output_dir).publishing(
        "feed"
    ) as version:
        write_rejects(rejects, version.path)
        write_csv(
            numbered_feed(headers.rows(), lines.rows(), settings),
            f"{version.path}/alerts",
        )
    return version.path


def read_feed(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the feed published by the latest successful run."""
    version = VersionedFolder(spark, output_dir).current()
    return read_csv(spark, f"{version.path}/alerts", FEED_SCHEMA)
