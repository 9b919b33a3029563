"""A notification outbox that reports every alert, rate-limited per vendor."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    bit_or,
    col,
    collect_list,
    concat_ws,
    count,
    date_add,
    expr,
    getbit,
    greatest,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from billsentry.rules.alert import AlertType
from billsentry.schema import VENDOR
from billsentry.sources.versions import publish_table

_NOTICE_SCHEMA = (
    "struct<notice_date: date, alerts: bigint, first_alert_date: date, last_alert_date: date,"
    " types: int>"
)


def build_alert_notices(alerts: DataFrame, cooldown_days: int = 7) -> DataFrame:
    """Return one row per notice, with the count, date range and types of the alerts it reports.

    A vendor's first alert is reported on its alert date. Each later notice is sent as soon as
    ``cooldown_days`` have passed since the previous one and there is an alert to report. Alerts
    with a null vendor form a single group. Each notice depends on the previous one, so notices are
    computed by folding over the vendor's alert dates, whose number is bounded by the calendar.
    """
    alert_date = col("alert_date")
    type_bitmask = bit_or(expr("shiftleft(1, alert_type)"))
    # Start with one candidate notice per vendor and alert date.
    daily_notices = alerts.groupBy(VENDOR, alert_date).agg(
        struct(alert_date, count("*"), alert_date, alert_date, type_bitmask)
        .cast(_NOTICE_SCHEMA)
        .alias("own")
    )

    def merge_notice(state: Column, candidate: Column) -> Column:
        pending = state.pending
        merged = struct(
            pending.notice_date,
            pending.alerts + candidate.alerts,
            pending.first_alert_date,
            candidate.last_alert_date,
            pending.types.bitwiseOR(candidate.types),
        )
        next_notice_date = greatest(
            candidate.notice_date, date_add(pending.notice_date, cooldown_days)
        )
        return when(
            candidate.notice_date <= pending.notice_date,
            _make_state(state.sent, merged.cast(_NOTICE_SCHEMA)),
        ).otherwise(
            _make_state(
                _flush_notices(state),
                candidate.withField("notice_date", next_notice_date),
            )
        )

    initial_state = _make_state(
        array().cast(f"array<{_NOTICE_SCHEMA}>"), lit(None).cast(_NOTICE_SCHEMA)
    )
    notices = aggregate(
        sort_array(collect_list("own")), initial_state, merge_notice, _flush_notices
    )
    type_codes = (
        when(getbit("types", lit(code)) == 1, str(code)) for code in map(int, AlertType)
    )
    return (
        daily_notices.groupBy(VENDOR)
        .agg(array_compact(notices).alias("notices"))
        .select(VENDOR, inline("notices"))
        .withColumn("alert_types", concat_ws(",", *type_codes))
        .drop("types")
    )


def publish_notices(alerts: DataFrame, outbox_dir: str, cooldown_days: int = 7) -> str:
    """Write :func:`build_alert_notices` as a new Parquet table version and return its path."""
    return publish_table(
        build_alert_notices(alerts, cooldown_days), outbox_dir, "notices"
    )


def _make_state(sent: Column, pending: Column) -> Column:
    return struct(sent.alias("sent"), pending.alias("pending"))


def _flush_notices(state: Column) -> Column:
    return array_append(state.sent, state.pending)
