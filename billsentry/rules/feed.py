"""Combine the alerts of all five rules into one feed.

The four rules that evaluate vendor history share one aggregation of the headers and one shuffle.
"""

from collections.abc import Iterable
from datetime import timedelta
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    date_add,
    datediff,
    explode,
    least,
    lit,
    sequence,
)

from billsentry.functions.periods import MONTH, QUARTER, Grain
from billsentry.operators.activity import (
    merge_vendor_days,
    build_shared_timelines,
    aggregate_vendor_days,
)
from billsentry.operators.calendars import Calendar
from billsentry.operators.ordering import expand_and_number_runs
from billsentry.operators.service import get_prepaid_headers
from billsentry.operators.vendor_groups import (
    find_group_members,
    replace_with_group_ids,
)
from billsentry.rules.accrual import accrual_alerts, accrual_alert_columns
from billsentry.rules.alert import AlertType, alert_columns
from billsentry.rules.increase import increase_alerts
from billsentry.rules.overdue import (
    overdue_alerts,
    find_overdue_intervals,
    overdue_text,
)
from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.rules.silence import inactivity_alerts
from billsentry.schema import ALERT_COLUMNS, VENDOR
from billsentry.session import materialize

FEED_ORDER = ("rule", VENDOR, "alert_date", "invoice_id")
RUN_DAYS = 7


def alert_feed(
    headers: DataFrame, lines: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return all alerts for typed headers and lines, without deduplication."""
    history_alerts = vendor_history_alerts(
        aggregate_vendor_days(headers), Calendar.of(headers), settings
    )
    return history_alerts.unionByName(accrual_alerts(headers, lines, settings))


def vendor_group_feed(
    headers: DataFrame,
    lines: DataFrame,
    links: DataFrame,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return :func:`alert_feed` with each group of linked vendors merged under its smallest id.

    Ids are replaced in the vendor days and prepaid headers, which have fewer rows than ``headers``.
    """
    members = find_group_members(links)
    vendor_days = merge_vendor_days(
        replace_with_group_ids(aggregate_vendor_days(headers), members)
    )
    prepaid = replace_with_group_ids(
        get_prepaid_headers(headers, lines, settings.accrual_days), members
    )
    history_alerts = vendor_history_alerts(vendor_days, Calendar.of(headers), settings)
    return history_alerts.unionByName(prepaid.select(accrual_alert_columns()))


def vendor_history_alerts(
    vendor_days: DataFrame,
    calendar: Calendar,
    settings: RuleSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return the inactivity, increase and overdue alerts computed from ``vendor_days``."""
    vendor_days = build_shared_timelines(vendor_days)
    return _union_by_name(
        [
            inactivity_alerts(vendor_days, settings),
            increase_alerts(vendor_days, calendar, settings),
            overdue_alerts(vendor_days, calendar, MONTH, settings),
            overdue_alerts(vendor_days, calendar, QUARTER, settings),
        ]
    )


def numbered_feed(
    headers: DataFrame, lines: DataFrame, settings: RuleSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return :func:`alert_feed` with ``alert_id`` 0 to n-1, by rule, vendor, date and invoice id.

    Most alerts are daily rows of overdue intervals. These are sorted as runs of a few days, short
    enough to avoid task skew, and are only expanded to daily rows with alert text after the sort.
    """
    vendor_days = build_shared_timelines(aggregate_vendor_days(headers))
    calendar = Calendar.of(headers)

    def build_overdue_runs(grain: Grain) -> DataFrame:
        run_starts = sequence(
            "first_alert_date", "last_alert_date", lit(timedelta(RUN_DAYS))
        )
        run_length = least(datediff("last_alert_date", "day") + 1, lit(RUN_DAYS))
        first_alert_cols = alert_columns(
            AlertType.NO_INVOICE_RECEIVED, "day", text=lit(None)
        )
        return (
            find_overdue_intervals(vendor_days, calendar, grain, settings)
            .withColumn("day", explode(run_starts))
            .select(*first_alert_cols, run_length.alias("length"), "usual_day", "grain")
        )

    rule_dfs = [
        inactivity_alerts(vendor_days, settings),
        accrual_alerts(headers, lines, settings),
        increase_alerts(vendor_days, calendar, settings),
        build_overdue_runs(MONTH),
        build_overdue_runs(QUARTER),
    ]
    # Materialize first: the sort samples its input, which would otherwise run every rule twice.
    runs = materialize(
        _union_by_name(df.withColumn("rule", lit(i)) for i, df in enumerate(rule_dfs))
    )
    sort_cols = [asc_nulls_last(name) for name in FEED_ORDER]
    alert_date = date_add("alert_date", "step")
    return (
        expand_and_number_runs(runs, sort_cols, coalesce("length", lit(1)), "alert_id")
        .withColumns(
            {
                "alert_date": alert_date,
                "alert_text": coalesce("alert_text", overdue_text(alert_date)),
            }
        )
        .select(*ALERT_COLUMNS, "alert_id")
    )


def _union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
