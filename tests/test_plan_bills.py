"""Tests for recurring series link scoring, high-volume vendors and missed plan bills."""

from collections import defaultdict
from datetime import date, timedelta
from decimal import Decimal
from itertools import pairwise, product
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql.functions import col

from billsentry import Ledger
from billsentry.models import beats
from billsentry.models.beats import CADENCES, score_links, with_band_density
from billsentry.models.chains import STEP_PROBABILITIES, expected_next_bills
from billsentry.models.recurring import RecurringCharges
from billsentry.operators.current import get_current_headers
from billsentry.plans import estimates
from billsentry.schema import ITEM, VENDOR
from tests.builders import bills, build_headers_df, write_tables

START_DATE = date(2021, 1, 4)


def reference_link_scores(dates, amounts, items, span_days: int) -> dict[tuple, float]:
    """Score all pairs of a vendor's bills per cadence and step count, keeping qualifying links."""
    price_cells = [
        np.floor(np.log(amounts) / width) for width in beats.PRICE_CELL_WIDTHS
    ]
    band_masks = [
        amounts[:, None] == amounts,
        *(abs(cell[:, None] - cell) <= 1 for cell in price_cells),
    ]
    band_masks.append(np.ones_like(band_masks[0]))
    odds = sum(
        mask * band_prob * span_days / np.maximum(mask.sum(axis=0) - 1, 1)
        for mask, band_prob in zip(band_masks, beats.BAND_PROBABILITIES)
    ) * np.where(items[:, None] == items, 1, beats.ITEM_CHANGE_PROBABILITY)

    links = {}
    for (cadence_index, cadence), (steps, step_prob) in product(
        enumerate(CADENCES), enumerate(STEP_PROBABILITIES, 1)
    ):
        interval = (
            {"months": cadence.months * steps}
            if cadence.months
            else {"days": cadence.days * steps}
        )
        expected_dates = (dates + pd.DateOffset(**interval)).to_numpy()
        jitter_scale = cadence.slack_days / 3
        error_days = abs(dates.to_numpy() - expected_dates[:, None]) / np.timedelta64(
            1, "D"
        )
        timing_prob = beats.PUNCTUAL * (error_days == 0) + beats.ERRATIC / cadence.days
        timing_prob += (
            (1 - beats.PUNCTUAL - beats.ERRATIC)
            * np.exp(-error_days / jitter_scale)
            * np.tanh(0.5 / jitter_scale)
        )
        score = np.log(step_prob * timing_prob * odds)
        for pair in np.argwhere(
            (error_days <= cadence.slack_days) & (score >= beats.MIN_LINK_SCORE)
        ):
            links[*pair, cadence_index, steps] = score[*pair]
    return links


def test_link_scores_match_brute_force_for_high_volume_vendor(spark):
    rng, span_days = Random(5), 45
    charges = {
        (rng.randrange(span_days), round(rng.lognormvariate(3, 0.3), 1))
        for _ in range(900)
    }
    rows = [
        (
            n,
            "A",
            START_DATE + timedelta(day),
            Decimal(f"{amount:.2f}"),
            "ab"[n % 2],
            0,
            span_days,
        )
        for n, (day, amount) in enumerate(sorted(charges))
    ]
    schema = f"bill long, {VENDOR} string, invoice_date date, amount decimal(18,2), {ITEM} string"
    bills_df = spark.createDataFrame(rows, f"{schema}, copy long, span int")
    links_pdf = score_links(
        bills_df, expected_next_bills(), with_band_density(bills_df)
    ).toPandas()

    _, _, dates, amounts, items, *_ = zip(*rows)
    expected = reference_link_scores(
        pd.to_datetime(dates), np.array(amounts, float), np.array(items), span_days
    )
    links = list(
        zip(links_pdf.earlier, links_pdf.later, links_pdf.beat, links_pdf.steps)
    )
    assert sorted(links) == sorted(expected)
    assert np.allclose(links_pdf.score, [expected[link] for link in links])


def test_detects_plans_for_vendor_with_fifty_thousand_bills(spark):
    rng = Random(1)
    charges = [(rng.randrange(1200), rng.lognormvariate(6, 1.5)) for _ in range(50_000)]
    plans = {(7, 250.25), (14, 403.5), (7, 1200.0)}
    charges += [
        (day, amount) for interval, amount in plans for day in range(0, 1200, interval)
    ]
    dates = " ".join(str(START_DATE + timedelta(day)) for day, _ in charges)
    rows = [
        bill | {"total_amount": f"{amount:.2f}"}
        for bill, (_, amount) in zip(bills(A=dates), charges)
    ]
    series = RecurringCharges.find(build_headers_df(spark, rows)).series().collect()
    assert sorted((row.cadence, row.typical_amount, row.bills) for row in series) == [
        ("fortnightly", 403.5, 86),
        ("weekly", 250.25, 172),
        ("weekly", 1200, 172),
    ]


def test_alerts_once_per_billing_gap_and_ignores_spikes_and_late_bills(spark, tmp_path):
    def build_monthly_bills(
        prefix: str, day: int, amount: str, months
    ) -> dict[str, dict]:
        dates = {f"{prefix}{n}": f"{2021 + n // 12}-{n % 12 + 1}-{day}" for n in months}
        fields = {VENDOR: "A", "total_amount": amount}
        return {
            key: fields | {"invoice_id": key, "invoice_date": invoice_date}
            for key, invoice_date in dates.items()
        }

    rows = build_monthly_bills(
        "rent", 1, "900", {*range(24)} - {5, 6}
    ) | build_monthly_bills("seats", 15, "40", range(18))
    rows["seats8"] |= {"total_amount": "4000"}
    rows["rent14"] |= {"invoice_date": "2022-3-12"}
    data_dir = write_tables(tmp_path, subscription_invoices=[*rows.values()] * 2)
    rent, seats = sorted(
        estimates.missed_plan_bills(spark, data_dir).drop("plan_id").collect()
    )
    assert rent == ("rent4", "A", "monthly", 900.0, date(2021, 6, 1), date(2021, 8, 1))
    assert seats == ("seats17", "A", "monthly", 40.0, date(2022, 7, 15), None)


def test_billing_gaps_agree_with_held_out_service_periods(spark, sample_data):
    headers_df = Ledger(spark, str(sample_data / "sf0.1")).subscriptions
    alerted_ids = {
        row.invoice_id for row in RecurringCharges.find(headers_df).silences().collect()
    }
    current_df = get_current_headers(headers_df).dropna(subset=[VENDOR, "invoice_date"])
    positive_bills = current_df.where(col("total_amount") > 0).collect()
    as_of_date = max(bill.invoice_date for bill in positive_bills)
    bills_by_vendor = defaultdict(list)
    for bill in positive_bills:
        bills_by_vendor[bill[VENDOR]].append(bill)

    def get_period_days(bill) -> int:
        return (bill.period_end_date - bill.period_start_date).days + 1

    def is_renewal(bill, previous) -> bool:
        is_contiguous = (bill.period_start_date - previous.period_end_date).days == 1
        return (
            is_contiguous
            and abs(get_period_days(bill) - get_period_days(previous)) <= 3
        )

    gap_detected, false_alerts = [], []
    for vendor_bills in bills_by_vendor.values():
        with_periods = [
            bill
            for bill in vendor_bills
            if bill.period_start_date and bill.period_end_date
        ]
        for bill in with_periods:
            is_renewed = any(is_renewal(other, bill) for other in with_periods)
            if bill.invoice_id in alerted_ids:
                false_alerts.append(is_renewed)
            if not is_renewed and any(
                is_renewal(bill, other) for other in with_periods
            ):
                day_offsets = [
                    (other.invoice_date - bill.invoice_date).days
                    for other in vendor_bills
                ]
                is_gap = not any(
                    0.75 * get_period_days(bill) <= n <= 1.25 * get_period_days(bill)
                    for n in day_offsets
                )
                if is_gap and (
                    as_of_date - bill.invoice_date
                ).days > 1.5 * get_period_days(bill):
                    gap_detected.append(bill.invoice_id in alerted_ids)
    assert len(gap_detected) > 200 and np.mean(gap_detected) > 0.85
    assert len(false_alerts) > 200 and np.mean(false_alerts) < 0.25


def test_series_are_disjoint_with_one_bill_per_cycle(messy):
    members_pdf = (
        RecurringCharges.find(messy.headers, messy.lines)
        .members.orderBy("bill")
        .toPandas()
    )
    assert members_pdf.invoice_id.is_unique and len(members_pdf)
    for _, series_pdf in members_pdf.groupby("series_id"):
        assert series_pdf[VENDOR].nunique() == series_pdf.beat.nunique() == 1
        assert len(series_pdf) >= CADENCES[series_pdf.beat.iloc[0]].min_bills
        assert all(
            earlier < later for earlier, later in pairwise(series_pdf.invoice_date)
        )
