"""A persisted alert feed that is refreshed incrementally from new rows."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit, struct, when, xxhash64, zeroifnull

from billsentry.jobs.history import (
    ServiceHistory,
    VendorHistory,
    pin_settings,
    build_service_facts,
)
from billsentry.rules.alert import AlertType, has_type
from billsentry.rules.feed import vendor_history_alerts
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.schema import ALERT_COLUMNS, ALERT_SCHEMA, VENDOR
from billsentry.session import get_shuffle_partitions
from billsentry.sources.tables import KeyedTable

_SCHEMA = f"subject string, {ALERT_SCHEMA}, copies_before bigint, copies_after bigint, changed_by string"


class UnfinishedRefreshError(RuntimeError):
    """Raised when an earlier refresh was interrupted and must be rerun first."""


class AlertStore:
    """Stores one row per distinct alert ever raised, with its occurrence count (0 if withdrawn).

    After any sequence of refreshes, the active alerts match a full recomputation over all rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        store_dir: str,
        settings: RuleSettings = DEFAULT_SETTINGS,
    ):
        self._spark = spark
        self._store_dir = store_dir
        self._settings = settings

    def refresh(
        self, new_headers: DataFrame, new_lines: DataFrame, delivery_id: str
    ) -> None:
        """Ingest typed rows not seen by any earlier refresh and upsert the changed alerts.

        Only affected vendors and invoices are re-evaluated. ``delivery_id`` is the idempotency key
        for these rows: reusing it resumes an interrupted refresh and is otherwise a no-op.

        Raises:
            SettingsChangedError: If the store was built with different settings.
            UnfinishedRefreshError: If the refresh of another delivery is still unfinished.
        """
        label = f"delivery-{delivery_id}"
        alerts_table = self._alerts()
        if alerts_table.has(label):
            return
        pin_settings(self._spark, self._store_dir, self._settings)
        vendor_history = VendorHistory(
            self._spark, f"{self._store_dir}/vendor_days", self._settings
        )
        service_history = ServiceHistory(
            self._spark, f"{self._store_dir}/service_ends", self._settings
        )
        last_started_label = vendor_history.latest_label()
        if last_started_label not in (label, alerts_table.latest_label()):
            raise UnfinishedRefreshError(
                f"Run {last_started_label} again before {label}"
            )

        vendor_update = vendor_history.absorb(new_headers, label)
        invoice_update = service_history.absorb(
            build_service_facts(new_headers, new_lines), label
        )

        vendor_alerts = vendor_history_alerts(
            vendor_update.days, vendor_update.calendar, self._settings
        )
        recomputed_alerts = vendor_alerts.withColumn("copies", lit(1)).unionByName(
            invoice_update.alerts
        )

        affected_keys = vendor_update.vendors.select(_alert_entity_key(VENDOR))
        affected_keys = affected_keys.union(
            invoice_update.ids.select(_alert_entity_key("invoice_id"))
        )
        stored_alerts = alerts_table.read(only=affected_keys).filter(
            col("copies_after") > 0
        )

        is_invoice_alert = has_type(AlertType.ACCRUAL_ALERT)
        entity_key = when(is_invoice_alert, _alert_entity_key("invoice_id")).otherwise(
            _alert_entity_key(VENDOR)
        )
        changes = _diff_alert_counts(
            stored_alerts, recomputed_alerts, alerts_table.sorting_tasks()
        )
        alerts_table.upsert(
            changes.withColumns({"subject": entity_key, "changed_by": lit(label)}),
            label,
        )

    def read(self) -> DataFrame:
        """Return each alert with its counts before and after the latest refresh, and a ``status``.

        The status is ``withdrawn`` if the count is 0, ``added`` if the latest refresh raised the
        alert, and ``kept`` otherwise.
        """
        alerts_table = self._alerts()
        latest_label = alerts_table.latest_label()
        count_after = col("copies_after")
        count_before = when(
            col("changed_by") == latest_label, col("copies_before")
        ).otherwise(count_after)
        status = (
            when(count_after == 0, "withdrawn")
            .when(count_before == 0, "added")
            .otherwise("kept")
        )
        return alerts_table.read().select(
            *ALERT_COLUMNS,
            count_before.alias("copies_before"),
            count_after,
            status.alias("status"),
        )

    def _alerts(self) -> KeyedTable:
        key_columns = ("subject", *ALERT_COLUMNS)
        return KeyedTable(
            self._spark, f"{self._store_dir}/alerts", _SCHEMA, key_columns
        )


def _alert_entity_key(key_column: str) -> Column:
    """Build the lookup key for the vendor or invoice whose evaluation raises an alert."""
    return concat(lit(f"{key_column}="), key_column).alias("subject")


def _diff_alert_counts(
    stored_alerts: DataFrame, recomputed_alerts: DataFrame, tasks: int
) -> DataFrame:
    """Return the distinct alerts whose stored and recomputed occurrence counts differ."""
    if not tasks:
        # Joining to an empty store would leave a filter that prevents shuffle reuse across rules.
        zero_count = lit(0).cast("bigint").alias("copies_before")
        return recomputed_alerts.select(
            *ALERT_COLUMNS, zero_count, col("copies").alias("copies_after")
        )
    # Align nullability on both sides; otherwise the join would cast one side and reshuffle it.
    alert_struct = struct(*ALERT_COLUMNS).cast(f"struct<{ALERT_SCHEMA}>").alias("alert")
    # Put the hash first in the join key because a number sorts much faster than a struct.
    join_keys = [xxhash64(*ALERT_COLUMNS).alias("hash"), alert_struct]
    before_df = stored_alerts.select(
        *join_keys, col("copies_after").alias("copies_before")
    )
    after_df = recomputed_alerts.select(*join_keys, col("copies").alias("copies_after"))
    if tasks > 1:
        # An explicit partition count stops AQE from coalescing text data that only appears small.
        tasks = max(tasks, get_shuffle_partitions(stored_alerts.sparkSession))
        before_df, after_df = (
            df.repartition(tasks, "hash", "alert") for df in (before_df, after_df)
        )
    return (
        before_df.join(after_df, ["hash", "alert"], "full")
        .select(
            "alert.*",
            *(
                zeroifnull(name).alias(name)
                for name in ("copies_before", "copies_after")
            ),
        )
        .filter(col("copies_before") != col("copies_after"))
    )
