"""Streaming jobs that incrementally maintain the alerts for a single rule.

Late-arriving rows can update or retract an alert, so the output cannot be append-only. Each
micro-batch is aggregated into the rule's persisted history. The batch rule is then re-evaluated
for the affected vendors or invoices, and its result replaces their stored alerts. After every
micro-batch, the table matches the output of the batch rule over all rows received so far.
"""

from abc import abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from billsentry.functions.cells import typed
from billsentry.functions.periods import MONTH, QUARTER
from billsentry.jobs.history import (
    ServiceHistory,
    VendorHistory,
    pin_settings,
    build_service_facts,
)
from billsentry.operators.calendars import Calendar
from billsentry.operators.joins import expand_duplicates
from billsentry.rules.increase import increase_alerts
from billsentry.rules.overdue import overdue_alerts
from billsentry.rules.silence import inactivity_alerts
from billsentry.schema import ALERT_SCHEMA, VENDOR
from billsentry.sources.tables import KeyedTable
from billsentry.streaming.job import StreamingJob


class AlertStream(StreamingJob):
    """Base class for single-rule alert streams. Resuming requires the original rule settings."""

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        pin_settings(self.spark, self.folder, self.settings)
        return super().start(*streams, every=every)


class VendorAlerts(AlertStream):
    """Base class for rules that evaluate each vendor against its own billing history."""

    schema = ALERT_SCHEMA
    keys = (VENDOR,)

    @abstractmethod
    def rule(self, vendor_days: DataFrame, calendar: Calendar) -> DataFrame:
        """Return alerts for the vendors in ``vendor_days``, which must hold their full history."""

    def transform(self, invoices: DataFrame) -> DataFrame:
        return typed(
            invoices.select("invoice_id", VENDOR, "invoice_date", "total_amount")
        )

    def store(self, table: KeyedTable, batch_df: DataFrame, label: str) -> None:
        history = VendorHistory(self.spark, f"{self.folder}/vendor_days", self.settings)
        affected = history.absorb(batch_df, label)
        alerts = self.rule(affected.days, affected.calendar)
        table.upsert(alerts, label, clear=affected.vendors)


class SilenceAlerts(VendorAlerts):
    """Alerts for vendors billing after long inactivity. Late invoices can split or close a gap."""

    def rule(self, vendor_days: DataFrame, calendar: Calendar) -> DataFrame:
        return inactivity_alerts(vendor_days, self.settings)


class IncreaseAlerts(VendorAlerts):
    """Spend increase alerts. A late invoice changes the average for its month and later months."""

    def rule(self, vendor_days: DataFrame, calendar: Calendar) -> DataFrame:
        return increase_alerts(vendor_days, calendar, self.settings)


class OverdueAlerts(VendorAlerts):
    """Overdue monthly and quarterly invoices. Time advances with the global max invoice date."""

    schema = f"{ALERT_SCHEMA}, grain string"
    # Many rows per key: a vendor gets one alert for each day it is overdue.
    few_keys = True

    def rule(self, vendor_days: DataFrame, calendar: Calendar) -> DataFrame:
        monthly, quarterly = (
            overdue_alerts(vendor_days, calendar, grain, self.settings).withColumn(
                "grain", lit(grain.name)
            )
            for grain in (MONTH, QUARTER)
        )
        return monthly.unionByName(quarterly)


class AccrualAlerts(AlertStream):
    """Alerts for prepaid invoices, whose headers and lines may arrive arbitrarily far apart.

    New rows can only extend an invoice's service period, so alerts are updated but never
    retracted. Duplicate alerts are stored as a single row with a count.
    """

    inputs = ("invoices", "invoice_lines")
    schema = f"{ALERT_SCHEMA}, copies bigint"
    keys = ("invoice_id",)

    def transform(self, invoices: DataFrame, lines: DataFrame) -> DataFrame:
        return build_service_facts(typed(invoices), typed(lines))

    def store(self, table: KeyedTable, batch_df: DataFrame, label: str) -> None:
        history = ServiceHistory(
            self.spark, f"{self.folder}/service_ends", self.settings
        )
        table.upsert(history.absorb(batch_df, label).alerts, label)

    def read(self) -> DataFrame:
        return expand_duplicates(super().read()).drop("copy")
