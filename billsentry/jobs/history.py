"""Persisted state that the rules need to evaluate new invoices incrementally.

Incremental refreshes and alert streams maintain these summaries instead of rescanning old
invoices. Ingesting a batch identifies the vendors or invoices whose alerts may have changed and
returns the full history of only those. State never expires, because rows can be arbitrarily late.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, lit

from billsentry.functions.periods import MONTH, QUARTER
from billsentry.operators.activity import (
    VENDOR_DAY_SCHEMA,
    filter_attributed,
    merge_vendor_days,
    aggregate_vendor_days,
)
from billsentry.operators.calendars import Calendar
from billsentry.operators.service import get_prepaid_headers
from billsentry.rules.accrual import accrual_alert_columns
from billsentry.rules.settings import RuleSettings
from billsentry.schema import ALERT_COLUMNS, VENDOR
from billsentry.session import materialize, stage_table
from billsentry.sources.tables import SummaryTable
from billsentry.sources.versions import VersionedFolder

# Increment on any change to the stored summaries that is incompatible with existing stores.
_STORE_FORMAT_VERSION = 2


class SettingsChangedError(ValueError):
    """The stored alerts were generated with different settings and cannot be refreshed."""


def pin_settings(spark: SparkSession, store_dir: str, settings: RuleSettings) -> None:
    """Record the settings of a new store, and reject different settings on later runs.

    Only affected vendors are re-evaluated, so a change would mix results from old and new rules.
    """
    folder = VersionedFolder(spark, f"{store_dir}/settings")
    fingerprint = f"{settings.fingerprint()}.{_STORE_FORMAT_VERSION}"
    pinned = next(folder.newest_first(), None)
    if pinned is None:
        folder.publish(folder.next_version(fingerprint))
    elif pinned.label != fingerprint:
        raise SettingsChangedError(
            f"{store_dir} has other settings or layout; use a new folder"
        )


@dataclass(frozen=True)
class AffectedVendors:
    """The ``vendors`` to re-evaluate, all their vendor ``days``, and the global ``calendar``."""

    vendors: DataFrame
    days: DataFrame
    calendar: Calendar


@dataclass(frozen=True)
class AffectedInvoices:
    """A batch's invoice ``ids`` and all their distinct accrual ``alerts`` with ``copies`` counts."""

    ids: DataFrame
    alerts: DataFrame


class VendorHistory:
    """Stored daily vendor aggregates, used by the silence, increase and overdue rules."""

    def __init__(self, spark: SparkSession, path: str, settings: RuleSettings):
        self._table = SummaryTable(spark, path, VENDOR_DAY_SCHEMA, merge_vendor_days)
        self._extremes = SummaryTable(
            spark, f"{path}_span", "invoice_date date", _get_date_bounds
        )
        self._settings = settings

    def latest_label(self) -> str | None:
        """Return the label of the most recently ingested batch."""
        return self._table.latest_label()

    def absorb(self, headers: DataFrame, label: str) -> AffectedVendors:
        """Ingest a batch of typed headers. Idempotent per label.

        The affected vendors are those in the batch and, if the batch extends the calendar, those
        with invoices near the boundary that moved. This is how an inactive vendor gets new overdue
        alerts. The dates of all vendors are scanned only in that case, about once a month.
        """
        prior_days, batch_days = self._table.add(aggregate_vendor_days(headers), label)
        old_calendar, batch_calendar = map(
            Calendar.of, self._extremes.add(_get_date_bounds(batch_days), label)
        )
        new_calendar = old_calendar.widened(batch_calendar)
        boundary_days = prior_days.filter(
            self._near_moved_edge(old_calendar, new_calendar)
        )
        vendors = materialize(
            filter_attributed(batch_days.unionByName(boundary_days))
            .select(VENDOR)
            .distinct()
        )
        # The first batch is the entire history, so no lookup or merge is needed.
        vendor_days = (
            self._table.read(only=vendors)
            if prior_days.inputFiles()
            else filter_attributed(batch_days)
        )
        return AffectedVendors(vendors, vendor_days, new_calendar)

    def _near_moved_edge(
        self, old_calendar: Calendar, new_calendar: Calendar
    ) -> Column:
        # An earlier start completes averaging windows and the first quarter. A later horizon
        # extends the billing gaps after invoices in the old horizon's quarter or the one before.
        invoice_date = col("invoice_date")
        warmup_months = max(self._settings.average_months, QUARTER.months) - 1
        near_start = invoice_date < MONTH.shift(old_calendar.start, warmup_months)
        near_horizon = invoice_date >= QUARTER.shift(
            QUARTER.start(old_calendar.horizon), -1
        )
        return ((new_calendar.start < old_calendar.start) & near_start) | (
            (new_calendar.horizon > old_calendar.horizon) & near_horizon
        )


class ServiceHistory:
    """Stored invoice dates and service period end dates, used by the accrual rule."""

    _SCHEMA = (
        f"invoice_id string, {VENDOR} string, invoice_date date, "
        "period_end_date date, copies bigint"
    )

    def __init__(self, spark: SparkSession, path: str, settings: RuleSettings):
        self._table = SummaryTable(spark, path, self._SCHEMA, _merge_service_facts)
        self._settings = settings

    def absorb(self, facts: DataFrame, label: str) -> AffectedInvoices:
        """Ingest a batch of :func:`build_service_facts` rows. Idempotent per label."""
        _, batch_facts = self._table.add(_merge_service_facts(facts), label)
        invoice_ids = batch_facts.select("invoice_id").distinct()
        prior_facts = stage_table(
            self._table.read_partials(only=invoice_ids, before=label), "service-facts"
        )
        all_facts = batch_facts.unionByName(prior_facts)
        # Line items act as undated headers: they extend the service period but trigger no alert.
        alerts = (
            get_prepaid_headers(
                all_facts, all_facts.limit(0), self._settings.accrual_days
            )
            .select(*accrual_alert_columns(), "copies")
            .groupBy(*ALERT_COLUMNS)
            .agg(F.sum("copies").alias("copies"))
        )
        return AffectedInvoices(invoice_ids, alerts)


def build_service_facts(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Union typed headers and line items, treating each line as a header with no invoice date."""
    return (
        headers.select("invoice_id", VENDOR, "invoice_date", "period_end_date")
        .unionByName(
            lines.select("invoice_id", "period_end_date"), allowMissingColumns=True
        )
        .filter(col("invoice_id").isNotNull())
        .filter(coalesce("invoice_date", "period_end_date").isNotNull())
        .withColumn("copies", lit(1))
    )


def _get_date_bounds(rows: DataFrame) -> DataFrame:
    """Return the min and max invoice dates, the only values the calendar depends on."""
    bounds = rows.agg(
        array(F.min("invoice_date"), F.max("invoice_date")).alias("dates")
    )
    return bounds.select(explode("dates").alias("invoice_date"))


def _merge_service_facts(facts: DataFrame) -> DataFrame:
    """Count headers that yield the same alert, and aggregate each invoice's lines into one row."""
    return facts.groupBy("invoice_id", VENDOR, "invoice_date").agg(
        F.max("period_end_date").alias("period_end_date"),
        F.sum("copies").alias("copies"),
    )
