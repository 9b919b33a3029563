"""Property-based tests of the vendor rules under arbitrary settings against a brute-force reference."""

from collections import Counter
from datetime import date, timedelta
from fractions import Fraction

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from billsentry import RuleSettings
from billsentry.operators.activity import aggregate_vendor_days
from billsentry.operators.calendars import Calendar
from billsentry.rules.feed import vendor_history_alerts
from billsentry.schema import VENDOR
from tests.builders import row_multiset, build_headers_df

BILLS_STRATEGY = st.lists(
    st.tuples(
        st.sampled_from(["A", "B", "C", None]),
        st.dates(date(2019, 11, 1), date(2021, 2, 28)),
        st.sampled_from([-500, 0, 99, 100, 600, 1000, 2500, 10_000, 30_000]),
    ),
    min_size=25,
    max_size=60,
)
RULES_STRATEGY = st.builds(
    RuleSettings,
    silence_days=st.integers(0, 120),
    average_months=st.integers(1, 12),
    monthly_streak=st.integers(1, 4),
    quarterly_streak=st.integers(1, 3),
)


def to_month_index(day: date) -> int:
    return day.year * 12 + day.month - 1


def first_day_of_month(month_index: int) -> date:
    return date(month_index // 12, month_index % 12 + 1, 1)


def reference_silence_days(invoice_dates, rules):
    sorted_dates = sorted(set(invoice_dates))
    return [
        curr
        for prev, curr in zip(sorted_dates, sorted_dates[1:])
        if (curr - prev).days > rules.silence_days
    ]


def reference_large_months(spend_by_month, months, rules):
    for month in months[rules.average_months - 1 :]:
        window = [spend_by_month[month - lag] for lag in range(rules.average_months)]
        average, spend = Fraction(sum(window), len(window)), spend_by_month[month]
        if spend >= rules.spend_floor and any(
            tier.above < spend < (tier.below or spend + 1)
            and spend > Fraction(tier.multiple) * average
            for tier in rules.spend_tiers
        ):
            yield first_day_of_month(month)


def reference_overdue_days(invoice_dates, months, period_months, streak):
    def to_period(day):
        return to_month_index(day) // period_months * period_months

    def day_of_period(day):
        return (day - first_day_of_month(to_period(day))).days + 1

    day_counts = Counter(map(day_of_period, invoice_dates))
    modal_day = min(
        day_counts, key=lambda candidate: (-day_counts[candidate], candidate)
    )
    billed_periods = {
        to_period(day) for day in invoice_dates if to_period(day) >= months[0]
    }
    day = first_day_of_month(months[0])
    while day <= first_day_of_month(months[-1]):
        is_expected = all(
            to_period(day) - lag * period_months in billed_periods
            for lag in range(1, streak + 1)
        )
        is_received = any(
            to_period(other) == to_period(day) and other <= day
            for other in invoice_dates
        )
        if is_expected and day_of_period(day) > modal_day and not is_received:
            yield day
        day += timedelta(1)


def reference_alerts(bills, rules) -> Counter:
    all_months = [to_month_index(day) for _, day, _ in bills]
    months = range(min(all_months), max(all_months) + 2)
    alerts = Counter()
    for vendor in {vendor for vendor, _, _ in bills} - {None}:
        invoice_dates, spend_by_month = [], Counter()
        for _, day, amount in (bill for bill in bills if bill[0] == vendor):
            invoice_dates.append(day)
            spend_by_month[to_month_index(day)] += amount
        for alert_type, alert_dates in [
            (1, reference_silence_days(invoice_dates, rules)),
            (3, reference_large_months(spend_by_month, months, rules)),
            (4, reference_overdue_days(invoice_dates, months, 1, rules.monthly_streak)),
            (
                4,
                reference_overdue_days(
                    invoice_dates, months, 3, rules.quarterly_streak
                ),
            ),
        ]:
            alerts.update((alert_type, vendor, day) for day in alert_dates)
    return alerts


@settings(
    max_examples=10,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(bills=BILLS_STRATEGY, rules=RULES_STRATEGY)
def test_vendor_rules_match_brute_force(spark, bills, rules):
    rows = [
        {VENDOR: vendor, "invoice_date": str(day), "total_amount": str(amount)}
        for vendor, day, amount in bills
    ]
    headers_df = build_headers_df(spark, rows)
    alerts_df = vendor_history_alerts(
        aggregate_vendor_days(headers_df), Calendar.of(headers_df), rules
    )
    assert row_multiset(
        alerts_df.select("alert_type", VENDOR, "alert_date")
    ) == reference_alerts(bills, rules)
