"""Invariant and reconciliation tests across queries, run on the messy dataset."""

from collections import Counter, defaultdict
from collections.abc import Callable, Iterable
from datetime import date, timedelta
from functools import cache
from itertools import pairwise

import pytest
from pyspark.sql import Row

from billsentry.jobs.corrections import apply_corrections
from billsentry.operators.current import (
    get_billed_lines,
    get_current_headers,
    received_before,
)
from billsentry.plans.catalog import QUERIES
from billsentry.schema import VENDOR


@pytest.fixture(scope="module")
def rows(spark, messy_dir) -> Callable[[str], list[Row]]:
    return cache(lambda name: QUERIES[name](spark, messy_dir).collect())


def total(rows: Iterable[Row], column: str):
    return sum(row[column] or 0 for row in rows)


def group_rows_by(rows: Iterable[Row], *keys: str) -> dict[tuple, list[Row]]:
    groups = defaultdict(list)
    for row in rows:
        groups[tuple(row[key] for key in keys)].append(row)
    return groups


def filter_with_vendor_and_date(rows: Iterable[Row]) -> list[Row]:
    return [row for row in rows if row[VENDOR] is not None and row.invoice_date]


def test_invoice_gaps_sum_to_vendor_date_range(rows):
    for vendor_rows in group_rows_by(
        filter_with_vendor_and_date(rows("invoice_gaps")), VENDOR
    ).values():
        invoice_dates = [row.invoice_date for row in vendor_rows]
        assert (
            total(vendor_rows, "gap_days")
            == (max(invoice_dates) - min(invoice_dates)).days
        )


def test_latest_period_end_equals_max_of_line_detail(rows):
    detail_by_invoice = group_rows_by(rows("invoice_line_detail"), "invoice_id")
    for invoice_id, latest_end in rows("latest_period_end"):
        end_dates = [
            row.later_end_date
            for row in detail_by_invoice[invoice_id,]
            if row.later_end_date
        ]
        assert latest_end == max(end_dates, default=None)


@pytest.mark.parametrize("name", ["monthly_spend", "trailing_spend_average"])
def test_spend_series_sums_to_total_attributed_spend(rows, messy, name):
    assert total(rows(name), "spend") == total(
        filter_with_vendor_and_date(messy.headers.collect()), "total_amount"
    )


@pytest.mark.parametrize(("grain", "streak"), [("month", 3), ("quarter", 2)])
def test_billing_streaks_match_vendor_activity_on_shared_calendar(rows, grain, streak):
    calendar = rows(f"vendor_calendar_{grain}")
    streak_rows = sorted(rows(f"billing_streak_{grain}"))
    assert len(calendar) == len(group_rows_by(calendar, VENDOR)) * len(
        group_rows_by(calendar, "period_start")
    )
    assert [row[:2] for row in streak_rows] == sorted(calendar)
    assert [row[:4] for row in streak_rows] == sorted(rows(f"period_activity_{grain}"))
    for vendor_rows in group_rows_by(streak_rows, VENDOR).values():
        for i, row in enumerate(vendor_rows):
            assert row.expected == (
                total(vendor_rows[:i][-streak:], "invoiced") == streak
            )


def test_accrual_schedule_sums_to_eligible_line_total(rows, messy):
    eligible_df = get_billed_lines(messy.headers, messy.lines).filter(
        f"{VENDOR} IS NOT NULL AND period_start_date <= period_end_date"
        " AND period_end_date > invoice_date + 90"
    )
    assert (
        total(rows("accrual_schedule"), "expense")
        == total(eligible_df.collect(), "total_amount")
        != 0
    )


def test_item_rollup_totals_match_across_levels(rows):
    levels = group_rows_by(rows("item_spend_rollup"), "rollup_level").values()
    assert (
        len({(total(level, "spend"), total(level, "line_count")) for level in levels})
        == 1
    )


def test_alert_view_counts_reconcile_with_alert_feed(rows):
    type_counts = Counter(row.alert_type for row in rows("numbered_alerts"))
    sweep = group_rows_by(rows("day_threshold_sweep"), "rule_name", "threshold_days")
    assert (
        total(rows("vendor_lifecycle_by_month"), "returning_vendors")
        == type_counts[1]
        > 0
    )
    assert total(sweep["vendor_not_seen_in_a_while", 90], "alerts") == type_counts[1]
    assert total(sweep["accrual_alert", 90], "alerts") == type_counts[2] > 0
    assert (
        len(group_rows_by(rows("alerts_by_vendor_group"), "alert_type")[2,])
        == type_counts[2]
    )
    assert (
        total(rows("month_to_date_first_crossing"), "holds_at_month_end")
        == type_counts[3]
        > 0
    )
    assert total(rows("overdue_episodes"), "alert_days") == type_counts[4] > 0
    assert total(rows("alert_volume_rollup"), "alerts") == 4 * type_counts.total()


def test_notices_report_each_alert_once_within_a_week_and_are_throttled_weekly(rows):
    alerts_by_vendor = group_rows_by(rows("numbered_alerts"), VENDOR)
    notices_by_vendor = group_rows_by(rows("vendor_alert_notices"), VENDOR)
    assert notices_by_vendor.keys() == alerts_by_vendor.keys()
    for vendor, notices in notices_by_vendor.items():
        assert total(notices, "alerts") == len(alerts_by_vendor[vendor])
        assert all(
            0 <= (row.notice_date - row.first_alert_date).days <= 6 for row in notices
        )
        notice_dates = sorted(row.notice_date for row in notices)
        assert all(
            later - earlier >= timedelta(7) for earlier, later in pairwise(notice_dates)
        )


def test_credit_notes_reverse_each_invoice_at_most_once(rows, messy):
    invoices_by_id = {
        row.invoice_id: row for row in get_current_headers(messy.headers).collect()
    }
    matched = [row for row in rows("credit_note_matches") if row.reversed_invoice_id]
    assert len(group_rows_by(matched, "reversed_invoice_id")) == len(matched) > 0
    assert all(
        invoices_by_id[row.reversed_invoice_id].total_amount == -row.total_amount
        for row in matched
    )


def test_restatements_reconcile_initial_close_with_corrected_spend(rows, messy):
    month_start = date(2023, 3, 1)
    close_date = date(2023, 4, 1)
    received_df = messy.headers.filter(received_before(close_date))
    at_close_df = apply_corrections(
        received_df, messy.corrections.filter(f"corrected_at < '{close_date}'")
    )

    def sum_month_spend(invoices: Iterable[Row]):
        month_rows = (
            row
            for row in filter_with_vendor_and_date(invoices)
            if month_start <= row.invoice_date < close_date
        )
        return total(month_rows, "total_amount")

    adjustments = total(
        group_rows_by(rows("closed_month_restatements"), "period_start")[month_start,],
        "adjustment",
    )
    corrected_df = apply_corrections(messy.headers, messy.corrections)
    assert (
        sum_month_spend(corrected_df.collect()) - sum_month_spend(at_close_df.collect())
        == adjustments
        != 0
    )
