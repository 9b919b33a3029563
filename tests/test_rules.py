"""Hand-built test cases for each rule's thresholds, tie-breaking and alert messages."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from billsentry import RuleSettings, SpendTier, alert_feed, numbered_feed
from billsentry.functions.periods import MONTH, QUARTER
from billsentry.operators.activity import aggregate_vendor_days
from billsentry.operators.calendars import Calendar
from billsentry.rules.accrual import accrual_alerts
from billsentry.rules.increase import increase_alerts
from billsentry.rules.overdue import overdue_alerts
from billsentry.rules.silence import inactivity_alerts
from billsentry.schema import VENDOR
from tests.builders import row_multiset, bills, build_headers_df, build_lines_df


def collect_overdue_alerts(spark, grain, rows):
    headers = build_headers_df(spark, rows)
    return sorted(
        overdue_alerts(
            aggregate_vendor_days(headers), Calendar.of(headers), grain
        ).collect()
    )


def group_days_by_vendor(alerts):
    days_by_vendor = defaultdict(list)
    for alert in alerts:
        days_by_vendor[alert[VENDOR]].append(f"{alert.alert_date:%m-%d}")
    return {vendor: " ".join(days) for vendor, days in days_by_vendor.items()}


def test_inactivity_requires_gap_over_90_days_and_non_null_vendor(spark):
    headers = build_headers_df(
        spark,
        """
        invoice_id,canonical_vendor_id,invoice_date
        a1,A,2020-01-01
        a2,A,2020-03-31
        a3,A,2020-06-30
        a5,A,2020-10-28
        a4,A,2020-10-28
        ,A,2020-10-28
        a6,A,
        b1,B,2021-06-01
        n1,,2020-01-01
        n2,,2020-12-01
        """,
    )
    assert sorted(inactivity_alerts(aggregate_vendor_days(headers)).collect()) == [
        (
            date(2020, 6, 30),
            "First new bill in 3.03 months from vendor A",
            1,
            1,
            "a3",
            "A",
        ),
        (
            date(2020, 10, 28),
            "First new bill in 4.0 months from vendor A",
            1,
            1,
            "a4",
            "A",
        ),
    ]


def test_accrual_uses_latest_period_end_per_invoice_id(spark):
    headers = build_headers_df(
        spark,
        """
        invoice_id,canonical_vendor_id,invoice_date,period_end_date
        c1,A,2020-01-01,2020-03-31
        c2,A,2020-01-01,2020-04-01
        c3,A,2020-01-01,
        c4,A,2020-01-01,2020-09-30
        c5,A,2020-01-01,
        c6,A,,2021-01-01
        ,A,2020-01-01,2021-01-01
        c7,A,2020-01-01,
        c7,A,2020-02-01,2020-12-31
        c8,,2020-01-01,2020-12-31
        """,
    )
    lines = build_lines_df(
        spark,
        """
        invoice_id,period_end_date
        c3,2020-02-01
        c3,2020-12-31
        c4,2020-01-31
        c5,
        zz,2022-01-01
        ,2022-01-01
        """,
    )
    format_message = "Line items from vendor {} in this invoice cover future periods (through {})".format
    assert row_multiset(accrual_alerts(headers, lines)) == {
        (date(2020, 1, 1), format_message("A", "2020-04-01"), 2, 1, "c2", "A"): 1,
        (date(2020, 1, 1), format_message("A", "2020-12-31"), 2, 1, "c3", "A"): 1,
        (date(2020, 1, 1), format_message("A", "2020-09-30"), 2, 1, "c4", "A"): 1,
        (date(2020, 1, 1), format_message("A", "2020-12-31"), 2, 1, "c7", "A"): 1,
        (date(2020, 2, 1), format_message("A", "2020-12-31"), 2, 1, "c7", "A"): 1,
        (date(2020, 1, 1), format_message("nan", "2020-12-31"), 2, 1, "c8", None): 1,
    }


def test_increase_alert_thresholds_by_spend_tier(spark):
    # Per vendor: (monthly spend for January to November, December spend, expected percentage).
    # The percentage is None when no alert is expected.
    cases = {
        "flat": ("12000", "12000.0", "100.0"),
        "falling": ("20000", "11000.0", "57.14"),
        "under half": ("40000", "11000.0", None),
        "middle": ("1000", "5000.0", "375.0"),
        "exactly twice": ("1000", "2200.0", None),
        "low": ("50", "600.0", "626.09"),
        "exactly five times": ("70", "550.0", None),
        "at the floor": (None, "100.0", "1200.0"),
        "under the floor": (None, "99.99", None),
        "at 1,000": (None, "1000.0", None),
        "at 10,000": (None, "10000.0", None),
        "large": (None, "12345678.9", "1200.0"),
        "zero average": ("-100", "1100.0", "inf"),
        "negative average": ("-200", "1100.0", "-1200.0"),
    }
    rows = [
        {VENDOR: vendor, "invoice_date": f"2020-{month}-15", "total_amount": amount}
        for vendor, (baseline, december, _) in cases.items()
        for month, amount in enumerate([baseline] * 11 + [december], start=1)
        if amount
    ]
    headers = build_headers_df(spark, rows)
    format_message = "Monthly spend with {} is ${} ({}%) higher than average.".format
    assert row_multiset(
        increase_alerts(aggregate_vendor_days(headers), Calendar.of(headers))
    ) == {
        (
            date(2020, 12, 1),
            format_message(vendor, december, percent),
            3,
            2,
            None,
            vendor,
        ): 1
        for vendor, (_, december, percent) in cases.items()
        if percent
    }


def test_monthly_overdue_alert_dates(spark):
    rows = bills(
        never="2020-01-25 2020-02-25 2020-03-25",
        late="2020-01-10 2020-02-10 2020-03-10 2020-04-14",
        one_day_late="2020-01-10 2020-02-10 2020-03-10 2020-04-11",
        short_streak="2020-02-05 2020-03-05",
        month_end="2020-01-31 2020-02-29 2020-03-31",
        tied="2020-01-27 2020-02-28 2020-03-29",
        repeats="2020-01-05 2020-02-05 2020-03-28 2020-03-28 2020-03-28",
    )
    alerts = collect_overdue_alerts(spark, MONTH, rows)
    assert group_days_by_vendor(alerts) == {
        "never": "04-26 04-27 04-28 04-29 04-30",
        "late": "04-11 04-12 04-13",
        "tied": "04-28 04-29 04-30",
        "repeats": "04-29 04-30",
    }
    expected_message = (
        "late generally charges between on 10 day of each month invoices are sent. "
        "On 2020-04-11, an invoice from late has not been received"
    )
    assert alerts[0] == (date(2020, 4, 11), expected_message, 4, 2, None, "late")


def test_quarterly_overdue_stops_at_horizon_and_is_evaluated_per_vendor(spark):
    rows = bills(
        P="2020-01-15 2020-04-15 2020-07-20", Q="2020-06-27", R="2020-01-28 2020-04-28"
    )
    assert group_days_by_vendor(collect_overdue_alerts(spark, QUARTER, rows)) == {
        "P": "07-16 07-17 07-18 07-19",
        "R": "07-29 07-30 07-31 08-01",
    }


def test_streak_excludes_quarter_starting_before_calendar(spark):
    rows = bills(V="2020-02-10 2020-05-11 2020-08-15")
    assert collect_overdue_alerts(spark, QUARTER, rows) == []
    extended_alerts = collect_overdue_alerts(
        spark, QUARTER, [*rows, {"invoice_date": "2020-01-02"}]
    )
    assert group_days_by_vendor(extended_alerts) == {"V": "08-11 08-12 08-13 08-14"}


def test_no_alerts_when_all_dates_are_invalid(spark):
    headers = build_headers_df(spark, bills(A="TBD 2020-02-30"))
    assert alert_feed(headers, build_lines_df(spark)).isEmpty()


def test_feed_row_numbers_are_independent_of_partitioning(messy):
    expected = row_multiset(numbered_feed(messy.headers, messy.lines))
    repartitioned_df = numbered_feed(
        messy.headers.repartition(7), messy.lines.repartition(5)
    )
    assert row_multiset(repartitioned_df) == expected
    assert sorted(alert[-1] for alert in expected.elements()) == list(
        range(expected.total())
    )
    expected_overdue = {alert for alert in expected if alert[2] == 4}
    assert (
        set(row_multiset(repartitioned_df.filter("alert_type = 4").coalesce(1)))
        == expected_overdue
    )


def test_settings_from_toml():
    settings = RuleSettings.from_toml(
        "silence_days = 45\nspend_tiers = [{above = 0, multiple = 1.1}]"
    )
    tier = SpendTier(above=Decimal(0), multiple=Decimal("1.1"))
    assert settings == RuleSettings(silence_days=45, spend_tiers=(tier,))
    with pytest.raises(ValueError, match="monthly_streak"):
        RuleSettings.from_toml("monthly_streak = 0")
