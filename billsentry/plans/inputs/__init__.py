"""Queries that read, parse and validate the input data."""

from pyspark.sql import DataFrame, SparkSession

from billsentry.functions import cells
from billsentry.jobs.quarantine import quarantine_headers, read_quarantined_headers
from billsentry.jobs.repair import publish_repaired_headers
from billsentry.jobs.uploads import load_uploads
from billsentry.reports import quality
from billsentry.schema import HEADER_COLUMNS, LINE_COLUMNS
from billsentry.session import new_work_dir
from billsentry.sources.csv_files import INVOICE_CSV, LINE_ITEM_CSV
from billsentry.sources.ledger import Ledger
from billsentry.sources.uploads import UploadedRecords, audit_uploads, rejected_files


def parse_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse invoice header dates and amounts. Invalid values become null; no rows are dropped."""
    return Ledger(spark, data_dir).headers.select(*HEADER_COLUMNS)


def parse_line_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse line item dates and amounts. Invalid values become null; no rows are dropped."""
    return Ledger(spark, data_dir).lines.select(*LINE_COLUMNS)


def parse_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse only the date columns of invoice headers, leaving ids and amounts as exported."""
    return cells.parse_dates(
        Ledger(spark, data_dir).raw("invoices").select(*HEADER_COLUMNS)
    )


def read_invoices(spark: SparkSession, data_dir: str, dates: bool = True) -> DataFrame:
    """Load all uploaded invoice files into one typed table.

    Rejected input is reported in the shared directory. With ``dates=False``, dates remain strings.
    """
    report_dir = new_work_dir(spark, "upload-report")
    return load_uploads(Ledger(spark, data_dir).uploads, INVOICE_CSV, report_dir, dates)


def read_line_items(
    spark: SparkSession, data_dir: str, dates: bool = True
) -> DataFrame:
    """Load all uploaded line item files into one typed table.

    Rejected input is reported in the shared directory. With ``dates=False``, dates remain strings.
    """
    report_dir = new_work_dir(spark, "upload-report")
    return load_uploads(
        Ledger(spark, data_dir).uploads, LINE_ITEM_CSV, report_dir, dates
    )


def rejected_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unreadable uploaded files and records, each with its rejection reason."""
    uploads = Ledger(spark, data_dir).uploads
    return (
        rejected_files(uploads)
        .unionByName(UploadedRecords.of(uploads, INVOICE_CSV).rejected())
        .unionByName(UploadedRecords.of(uploads, LINE_ITEM_CSV).rejected())
    )


def csv_upload_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each upload for missing columns, ragged records and duplicates of earlier uploads."""
    return audit_uploads(Ledger(spark, data_dir).uploads)


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing and unparseable values in every header and line column."""
    ledger = Ledger(spark, data_dir)
    return quality.profile_input_quality(
        {name: ledger.raw(name) for name in ("invoices", "invoice_lines")}
    )


def invoice_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid and invalid headers separately and return the invalid ones with their reasons."""
    table_dir = new_work_dir(spark, "quarantine")
    quarantine_headers(Ledger(spark, data_dir).raw("invoices"), table_dir)
    return read_quarantined_headers(spark, table_dir)


def repair_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the current headers with missing dates and amounts filled in, and return the table."""
    ledger = Ledger(spark, data_dir)
    table_dir = new_work_dir(spark, "repaired")
    return spark.read.parquet(
        publish_repaired_headers(ledger.headers, ledger.lines, table_dir)
    )


def invoice_line_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile line totals with header amounts and flag invoices missing a header or lines."""
    ledger = Ledger(spark, data_dir)
    return quality.reconcile_lines(ledger.headers, ledger.lines)


def line_item_mapping_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find raw lines that are mapped to more than one canonical item."""
    return quality.find_mapping_conflicts(Ledger(spark, data_dir).lines)


def vendor_id_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each spelling variant of a vendor id to its more common spelling."""
    return quality.vendor_id_variants(Ledger(spark, data_dir).headers)


def month_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how complete each month's invoice data was after one, two or more months."""
    return quality.month_completeness(Ledger(spark, data_dir).headers)
