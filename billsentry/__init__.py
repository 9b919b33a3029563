"""Alerts, reports and models over vendor invoices, on Apache Spark."""

import sys

from pyspark import cloudpickle

from billsentry.functions.cells import typed
from billsentry.jobs.feed import read_feed, run_alert_job, run_upload_job
from billsentry.rules.feed import alert_feed, numbered_feed
from billsentry.rules.settings import RuleSettings, SpendTier
from billsentry.session import build_session
from billsentry.sources.csv_files import INVOICE_CSV, LINE_ITEM_CSV, read_export
from billsentry.sources.ledger import Ledger

# Pickle task functions by value so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "INVOICE_CSV",
    "LINE_ITEM_CSV",
    "Ledger",
    "RuleSettings",
    "SpendTier",
    "alert_feed",
    "build_session",
    "numbered_feed",
    "read_export",
    "read_feed",
    "run_alert_job",
    "run_upload_job",
    "typed",
]
