"""Command-line interface: ``python -m billsentry COMMAND INPUT_DIR OUTPUT_DIR``."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import SparkSession

from billsentry.jobs.backfill import MonthlyFeed, MonthRange
from billsentry.jobs.corrections import InvoiceTable
from billsentry.jobs.feed import run_alert_job, run_upload_job
from billsentry.jobs.history import SettingsChangedError
from billsentry.jobs.load import load_export
from billsentry.jobs.notices import publish_notices
from billsentry.jobs.publish import publish_alerts
from billsentry.jobs.quarantine import quarantine_headers
from billsentry.jobs.refresh import AlertStore, UnfinishedRefreshError
from billsentry.jobs.repair import publish_repaired_headers
from billsentry.plans.catalog import QUERIES
from billsentry.rules.feed import alert_feed
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.session import build_session
from billsentry.sources.csv_files import INVOICE_CSV, LINE_ITEM_CSV, MissingColumnsError
from billsentry.sources.csv_records import MAX_RECORD_BYTES, CsvFormatError
from billsentry.sources.ledger import Ledger
from billsentry.sources.versions import publish_table
from billsentry.streaming import alerts, totals
from billsentry.streaming.arrivals import read_file_stream

EXPECTED_ERRORS = (
    CsvFormatError,
    MissingColumnsError,
    SettingsChangedError,
    UnfinishedRefreshError,
)
EXPORT_LAYOUTS = {layout.file_name: layout for layout in (INVOICE_CSV, LINE_ITEM_CSV)}
STREAMING_JOBS = {
    "intake": totals.InvoiceIngestion,
    "monthly-spend": totals.MonthlySpend,
    "lateness": totals.ArrivalLateness,
    "silence": alerts.SilenceAlerts,
    "accrual": alerts.AccrualAlerts,
    "increase": alerts.IncreaseAlerts,
    "overdue": alerts.OverdueAlerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command and print its output path."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("billsentry").setLevel(logging.INFO)
    spark = build_session(config={"spark.app.name": f"billsentry {args.command}"})
    try:
        print(args.run(spark, args) or args.output_dir)
    except EXPECTED_ERRORS as error:
        raise SystemExit(f"billsentry: {error}") from error


def _alerts(spark: SparkSession, args: Namespace) -> str:
    """Read invoice.csv and line_item.csv, and write the numbered feed as CSV."""
    return run_alert_job(
        spark, args.input_dir, args.output_dir, args.settings, args.record_bytes
    )


def _run_uploads(spark: SparkSession, args: Namespace) -> str:
    """Write the feed for the table of uploaded files, quarantining invalid files."""
    return run_upload_job(
        Ledger(spark, args.input_dir).uploads, args.output_dir, args.settings
    )


def _run_load(spark: SparkSession, args: Namespace) -> str:
    """Load one CSV export into a typed table, quarantining records with too many fields."""
    layout = EXPORT_LAYOUTS[args.file]
    return load_export(
        spark, args.input_dir, layout, args.output_dir, args.record_bytes
    )


def _publish(spark: SparkSession, args: Namespace) -> str:
    """Publish the alerts as a table with stable UUIDs."""
    ledger = Ledger(spark, args.input_dir)
    return publish_alerts(
        alert_feed(ledger.headers, ledger.lines, args.settings), args.output_dir
    )


def _run_notices(spark: SparkSession, args: Namespace) -> str:
    """Batch the alerts into an outbox with at most one notice per vendor per week."""
    ledger = Ledger(spark, args.input_dir)
    return publish_notices(
        alert_feed(ledger.headers, ledger.lines, args.settings), args.output_dir
    )


def _run_quarantine(spark: SparkSession, args: Namespace) -> str:
    """Split the invoice headers into valid and quarantined rows."""
    return quarantine_headers(
        Ledger(spark, args.input_dir).raw("invoices"), args.output_dir
    )


def _run_repair(spark: SparkSession, args: Namespace) -> str:
    """Write the current headers with missing dates and amounts filled in."""
    ledger = Ledger(spark, args.input_dir)
    return publish_repaired_headers(ledger.headers, ledger.lines, args.output_dir)


def _run_refresh(spark: SparkSession, args: Namespace) -> None:
    """Incrementally refresh a stored feed from tables that contain only new rows."""
    ledger = Ledger(spark, args.input_dir)
    store = AlertStore(spark, args.output_dir, args.settings)
    store.refresh(ledger.headers, ledger.lines, args.delivery)


def _run_backfill(spark: SparkSession, args: Namespace) -> None:
    """Write the feed partitioned by month or, with --months, backfill only those months."""
    ledger = Ledger(spark, args.input_dir)
    feed = MonthlyFeed(spark, args.output_dir)
    alerts_df = alert_feed(ledger.headers, ledger.lines, args.settings)
    if args.months:
        feed.backfill(alerts_df, args.months)
    else:
        feed.store(alerts_df)


def _run_corrections(spark: SparkSession, args: Namespace) -> None:
    """Merge corrections into the current invoice table, initializing it on the first run."""
    ledger = Ledger(spark, args.input_dir)
    table = InvoiceTable(spark, args.output_dir)
    if not table.is_loaded():
        table.load(ledger.headers)
    table.merge(ledger.corrections, args.delivery)


def _run_stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files arriving in INPUT_DIR/<table name>."""
    job = STREAMING_JOBS[args.job](spark, args.output_dir, args.settings)
    streams = [
        read_file_stream(spark, f"{args.input_dir}/{name}", name) for name in job.inputs
    ]
    job.run(*streams, every=args.every)


def _run_query(spark: SparkSession, args: Namespace) -> str:
    """Write the result of a named query as Parquet."""
    return publish_table(
        QUERIES[args.name](spark, args.input_dir), args.output_dir, args.name
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="billsentry", description="Alerts and reports over invoices."
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Callable, uses_rules: bool = True
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input_dir")
        subparser.add_argument("output_dir")
        if uses_rules:
            subparser.add_argument(
                "--settings",
                type=lambda path: RuleSettings.from_toml(
                    Path(path).read_text(encoding="utf-8")
                ),
                default=DEFAULT_SETTINGS,
                help="TOML file with rule thresholds",
            )
        return subparser

    delivery_opts = {
        "required": True,
        "help": "name of these rows; a name is applied only once",
    }
    limit_opts = {
        "type": int,
        "default": MAX_RECORD_BYTES,
        "help": "most for a record of several lines",
    }
    add_command("alerts", _alerts).add_argument("--record-bytes", **limit_opts)
    add_command("uploads", _run_uploads)
    load_parser = add_command("load", _run_load, uses_rules=False)
    load_parser.add_argument("--file", required=True, choices=EXPORT_LAYOUTS)
    load_parser.add_argument("--record-bytes", **limit_opts)
    add_command("publish", _publish)
    add_command("notices", _run_notices)
    add_command("quarantine", _run_quarantine, uses_rules=False)
    add_command("repair", _run_repair, uses_rules=False)
    add_command("refresh", _run_refresh).add_argument("--delivery", **delivery_opts)
    add_command("correct", _run_corrections, uses_rules=False).add_argument(
        "--delivery", **delivery_opts
    )
    add_command("backfill", _run_backfill).add_argument(
        "--months", type=MonthRange.parse, help="such as 2024-01..2024-03"
    )
    stream_parser = add_command("stream", _run_stream)
    stream_parser.add_argument("--job", required=True, choices=STREAMING_JOBS)
    stream_parser.add_argument(
        "--every", help="such as '1 minute'; by default, stop when caught up"
    )
    add_command("query", _run_query, uses_rules=False).add_argument(
        "--name",
        required=True,
        choices=sorted(QUERIES),
        metavar="NAME",
        help="one of %(choices)s",
    )
    return parser
