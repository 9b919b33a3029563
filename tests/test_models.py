"""Model tests covering holdout accuracy, data leakage and detection of synthetic patterns."""

from collections import defaultdict
from datetime import date, datetime, timedelta
from decimal import Decimal
from random import Random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, median, pmod, when, xxhash64

from billsentry import Ledger
from billsentry.models.forecast import forecast_spend
from billsentry.models.item_mapping import map_line_items
from billsentry.models.missed_bills import missed_bill_risk
from billsentry.models.recurring import detect_recurring_series
from billsentry.models.segments import FEATURES, segment_vendors
from billsentry.models.unusual import rank_unusual_invoices
from billsentry.models.vendor_matches import (
    FEATURE_GROUP_WEIGHTS,
    with_linked_flag,
    suggest_links,
)
from billsentry.schema import ITEM, VENDOR
from tests.builders import row_multiset, bills, build_headers_df, build_lines_df

JANUARY, JUNE = date(2024, 1, 1), date(2024, 6, 1)


@pytest.fixture(scope="module")
def ledger(spark, sample_data):
    return Ledger(spark, str(sample_data / "sf0.1"))


@pytest.fixture(scope="module")
def messy_bills(messy) -> pd.DataFrame:
    headers_pdf = messy.headers.toPandas().dropna(subset=[VENDOR, "invoice_date"])
    return headers_pdf.assign(
        month=[day.year * 12 + day.month for day in headers_pdf.invoice_date]
    )


def get_holdout_months(bills_pdf):
    """Yield each (vendor, holdout month) with the vendor's monthly spend keyed by lag in months."""
    for vendor, vendor_pdf in bills_pdf.groupby(VENDOR):
        spend = vendor_pdf.groupby("month").total_amount.sum()
        for month in range(1, 7):
            spend_by_lag = {
                2024 * 12 + month - billed_month: amount
                for billed_month, amount in spend.items()
            }
            yield (vendor, date(2024, month, 1)), spend_by_lag


def test_forecast_outperforms_twelve_month_average(ledger):
    forecast_pdf = forecast_spend(ledger.headers, JANUARY, JUNE).toPandas()
    log_spend = np.log1p(forecast_pdf.filter(like="_spend").astype(float).clip(lower=0))
    rmsle = np.sqrt((log_spend.sub(log_spend.actual_spend, axis=0) ** 2).mean())
    assert rmsle.forecast_spend < 0.7 * rmsle.baseline_spend


def test_forecast_actuals_and_baselines_match_brute_force(messy, messy_bills):
    rows = forecast_spend(messy.headers, JANUARY, JUNE).collect()
    assert {row[:2]: row[2:4] for row in rows} == {
        key: (spend.get(0, 0), pytest.approx(float(sum(prior_spend)) / 12))
        for key, spend in get_holdout_months(messy_bills)
        if (prior_spend := [spend[lag] for lag in range(1, 13) if lag in spend])
    }
    assert all(0 <= row.forecast_spend < float("inf") for row in rows)


def test_missed_bill_risk_is_discriminative_and_calibrated(ledger):
    risk_pdf = missed_bill_risk(ledger.headers, JANUARY, JUNE).toPandas()
    missed = risk_pdf.risk[risk_pdf.missed].to_numpy()
    received = risk_pdf.risk[~risk_pdf.missed].to_numpy()
    assert (np.sign(missed[:, None] - received).mean() + 1) / 2 > 0.68
    assert abs(risk_pdf.risk.mean() - risk_pdf.missed.mean()) < 0.03


def test_missed_bill_labels_match_brute_force(messy, messy_bills):
    rows = missed_bill_risk(messy.headers, JANUARY, JUNE).collect()
    assert {row[:2]: row.missed for row in rows} == {
        key: 0 not in spend
        for key, spend in get_holdout_months(messy_bills)
        if {1, 2, 3} <= set(spend)
    }
    assert all(0 <= row.risk <= 1 for row in rows)


def test_risk_scoring_works_after_session_uses_observation(spark, messy):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    assert (
        len(
            {
                row.risk
                for row in missed_bill_risk(messy.headers, JANUARY, JUNE).collect()
            }
        )
        > 1
    )


@pytest.mark.parametrize("model", [forecast_spend, missed_bill_risk])
def test_predictions_do_not_leak_target_month(messy, model):
    def predict_march(headers_df):
        rows = (
            model(headers_df, JANUARY, JUNE)
            .where("period_start = '2024-03-01'")
            .collect()
        )
        return {row[VENDOR]: row[-1] for row in rows}

    from_history = predict_march(messy.headers.where("invoice_date < '2024-03-01'"))
    assert from_history and from_history == pytest.approx(predict_march(messy.headers))


@pytest.mark.parametrize("model", [forecast_spend, missed_bill_risk])
@pytest.mark.parametrize(
    "days", ["2024-1-5 2024-2-5 2024-3-5", "2023-9-5 2023-10-5 2023-11-5 2023-12-5"]
)
def test_models_handle_minimal_history(spark, model, days):
    rows = model(build_headers_df(spark, bills(A=days)), JANUARY, JUNE).collect()
    assert rows and all(0 <= row[-1] <= 1 for row in rows)


def test_item_mapping_is_accurate_on_holdout_lines(ledger):
    mapped_df = map_line_items(ledger.lines, JANUARY).where(col(ITEM).isNotNull())
    is_correct = col(ITEM) == col("predicted_item_id")
    assert mapped_df.agg(avg(is_correct.cast("int"))).first()[0] > 0.9


def test_item_mapping_tolerates_label_noise_and_ignores_holdout_labels(spark):
    training = (
        [("Seat licence", "seat")] * 3
        + [("Seat licence", "tax")]
        + [("Sales tax", "tax")] * 5
    )
    expected = {
        "SEAT LICENCE 03/2024": "seat",
        "licence, extra": "seat",
        "tax": "tax",
        "?": "tax",
    }
    rows = [
        {"line_item_id": str(i), "description": text, ITEM: item}
        for i, (text, item) in enumerate(training)
    ]
    holdout_fields = {ITEM: "own", "received_at": datetime(2024, 1, 1)}
    rows += [
        holdout_fields | {"line_item_id": text, "description": text}
        for text in expected
    ]
    rows += [
        {"line_item_id": "no description"},
        {"line_item_id": "old", "description": "seat"},
    ]
    mapped_df = map_line_items(build_lines_df(spark, rows), JANUARY)
    assert dict(mapped_df.drop(ITEM).collect()) == expected | {"old": "seat"}
    assert map_line_items(build_lines_df(spark, rows[-1:]), JANUARY).collect() == [
        ("old", None, None)
    ]


def test_segments_have_low_within_cluster_variance(ledger):
    segments_pdf = segment_vendors(ledger.headers).toPandas()
    scaled = (segments_pdf[FEATURES] - segments_pdf[FEATURES].mean()) / segments_pdf[
        FEATURES
    ].std()
    centroids = scaled.groupby(segments_pdf.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert list(centroids.index) == list(range(6))
    assert (
        distances[segments_pdf.index, segments_pdf.segment].sum()
        < 0.4 * (scaled.to_numpy() ** 2).sum()
    )
    assert (distances.argmin(axis=1) == segments_pdf.segment).mean() > 0.98


def test_segment_features_match_brute_force(messy, messy_bills):
    features = {
        row[VENDOR]: row[1:5] for row in segment_vendors(messy.headers).collect()
    }
    assert len(features) == messy_bills[VENDOR].nunique()
    for vendor, vendor_pdf in messy_bills.groupby(VENDOR):
        prepaid_period = pd.to_datetime(vendor_pdf.period_end_date) - pd.to_datetime(
            vendor_pdf.invoice_date
        )
        assert features[vendor] == pytest.approx(
            (
                np.log(vendor_pdf.invoice_date.nunique()),
                vendor_pdf.month.nunique()
                / (vendor_pdf.month.max() - vendor_pdf.month.min() + 1),
                np.log1p(
                    np.nan_to_num(vendor_pdf.total_amount.astype(float).abs().mean())
                ),
                (prepaid_period.dt.days > 90).mean(),
            )
        )


def test_segmentation_handles_fewer_vendors_than_segments(spark):
    assert segment_vendors(
        build_headers_df(spark, bills(A="2020-01-01"))
    ).collect() == [("A", 0.0, 1.0, 0.0, 0.0, 0)]
    headers_df = build_headers_df(
        spark, bills(A="2020-01-01", B="2020-01-02", C="2020-01-01 2020-03-01")
    )
    segments = dict(segment_vendors(headers_df).select(VENDOR, "segment").collect())
    assert segments == {"A": 0, "B": 0, "C": 1}


def generate_recurring_bills(vendor, item, start_date, interval_days, count, amount):
    """Yield recurring single-line bills with up to one day of date jitter and 3% price noise."""
    rng = Random(f"{vendor}{item}")
    for i in range(count):
        day = start_date + timedelta(round(i * interval_days) + rng.randint(0, 1))
        yield {
            "invoice_id": f"{vendor}-{item}-{i}",
            "line_item_id": f"{vendor}-{item}-{i}",
            VENDOR: vendor,
            ITEM: item,
            "invoice_date": str(day),
            "due_date": str(day + timedelta(30)),
            "period_start_date": str(day),
            "period_end_date": str(day + timedelta(30)),
            "total_amount": f"{amount * rng.uniform(0.97, 1.03):.2f}",
        }


def test_injected_anomalies_rank_first_with_correct_reason(spark):
    anomalies = {
        "amount": {"total_amount": "9000"},
        "terms": {"due_date": "2024-12-31"},
        "service": {"period_end_date": "2025-12-31"},
        "items": {ITEM: "yacht"},
        "timing": {"invoice_date": "2025-01-05", "due_date": "2025-02-04"},
    }
    rows = []
    for vendor in [*anomalies, "plain"]:
        *normal_bills, last_bill = generate_recurring_bills(
            vendor, "fee", date(2021, 1, 5), 30.4, 30, 100
        )
        rows += [*normal_bills, last_bill | anomalies.get(vendor, {})]
    rows += [
        *generate_recurring_bills("dear", "fee", date(2021, 1, 5), 30.4, 30, 9000),
        *bills(once="2022-01-01"),
    ]

    ranked = sorted(
        rank_unusual_invoices(
            build_headers_df(spark, rows), build_lines_df(spark, rows)
        ).collect()
    )
    assert [row.unusual_rank for row in ranked] == list(range(1, len(rows) + 1))
    assert {row.invoice_id: row.main_reason for row in ranked[:5]} == {
        f"{reason}-fee-29": reason for reason in anomalies
    }


@pytest.fixture(scope="module")
def inflated_place(spark, sample_data) -> float:
    """Return the median rank of sample invoices inflated 10x, as a fraction of all invoices."""
    sample_ledger = Ledger(spark, str(sample_data / "sf0.01"))
    # Inject a synthetic decimal point error into about 1% of the invoices.
    is_inflated = pmod(xxhash64("invoice_id"), 100) == 0
    amount = when(is_inflated, col("total_amount") * 10).otherwise(col("total_amount"))
    ranked_df = rank_unusual_invoices(
        sample_ledger.headers.withColumn("total_amount", amount), sample_ledger.lines
    )
    (median_rank,) = ranked_df.where(is_inflated).agg(median("unusual_rank")).first()
    return median_rank / ranked_df.count()


def test_inflated_invoices_rank_in_top_five_percent(inflated_place):
    assert inflated_place < 0.05


def test_series_predict_holdout_bills(ledger):
    train_df = ledger.headers.where(col("invoice_date") < JANUARY)
    series_df = detect_recurring_series(train_df, ledger.lines).where(
        "status = 'on_schedule'"
    )
    due_series = series_df.where(
        col("next_expected_date").between(JANUARY, JUNE)
    ).collect()
    billed_dates = set(row_multiset(ledger.headers.select(VENDOR, "invoice_date")))

    def compute_hit_rate(shift_days: int) -> float:
        offsets = [timedelta(shift_days + offset) for offset in range(-3, 4)]
        return np.mean(
            [
                any(
                    (s[VENDOR], s.next_expected_date + n) in billed_dates
                    for n in offsets
                )
                for s in due_series
            ]
        )

    assert len(due_series) > 500
    assert compute_hit_rate(0) > 0.6 > 0.3 > compute_hit_rate(14)


def test_detects_and_separates_synthetic_series(spark):
    start = date(2021, 1, 5)
    rows = [
        *generate_recurring_bills("by price", "fee", start, 30.4, 36, 100),
        *generate_recurring_bills(
            "by price", "licence", date(2021, 3, 20), 365, 3, 5000
        ),
        *generate_recurring_bills("by item", "rent", start, 30.4, 36, 800),
        *generate_recurring_bills(
            "by item", "parking", date(2021, 1, 20), 30.4, 34, 700
        ),
        *generate_recurring_bills("left", "milk", start, 7, 20, 15),
        *generate_recurring_bills("no lines", None, start, 91, 12, 300),
        *(
            bill | {"total_amount": "50"}
            for bill in bills(erratic="2021-1-1 2021-2-20 2021-7-4")
        ),
    ]
    mixed_item_bills = list(
        generate_recurring_bills("varying lines", "a", start, 30.4, 36, 60)
    )
    rows += [bill | {ITEM: "aab"[i % 3]} for i, bill in enumerate(mixed_item_bills)]

    series_df = detect_recurring_series(
        build_headers_df(spark, rows + rows[:5]), build_lines_df(spark, rows)
    )
    assert set(
        row_multiset(series_df.select(VENDOR, ITEM, "cadence", "bills", "status"))
    ) == {
        ("by price", "fee", "monthly", 36, "on_schedule"),
        ("by price", "licence", "yearly", 3, "on_schedule"),
        ("by item", "rent", "monthly", 36, "on_schedule"),
        ("by item", "parking", "monthly", 34, "overdue"),
        ("left", "milk", "weekly", 20, "ended"),
        ("no lines", None, "quarterly", 12, "on_schedule"),
        ("varying lines", "a", "monthly", 36, "on_schedule"),
    }
    licence = series_df.where(col(ITEM) == "licence").first()
    assert abs(licence.typical_amount - 5000) < Decimal(150)
    assert abs(licence.next_expected_date - date(2024, 3, 20)) <= timedelta(1)


def test_detects_series_with_many_missed_bills(spark):
    monthly_bills = generate_recurring_bills(
        "patchy", "fee", date(2021, 1, 5), 30.4, 24, 100
    )
    rows = [bill for i, bill in enumerate(monthly_bills) if i % 3 != 1]
    series_df = detect_recurring_series(
        build_headers_df(spark, rows), build_lines_df(spark, rows)
    )
    assert series_df.select(
        "cadence", "bills", "missed_bills", "regularity"
    ).collect() == [("monthly", 16, 8, 1.0)]


def generate_monthly_bills(vendor, day, amount, months=range(42)):
    """Yield a single-line "fee" bill on the given day for each month offset from January 2021."""
    for month in months:
        invoice_id = f"{vendor}-{day}-{amount}-{month}"
        date_field = {"invoice_date": f"{2021 + month // 12}-{month % 12 + 1}-{day}"}
        id_fields = {
            "invoice_id": invoice_id,
            "line_item_id": invoice_id,
            VENDOR: vendor,
            ITEM: "fee",
        }
        yield id_fields | date_field | {"total_amount": str(amount)}


@pytest.mark.parametrize("with_lines", [True, False])
def test_separates_series_with_same_item_and_similar_prices(spark, with_lines):
    second_series = {
        "eleventh": (11, 220),
        "sixteenth": (16, 220),
        "same price": (16, 100),
        "same day": (1, 120),
        "licence": (20, 250, range(2, 42, 12)),
    }
    rows = []
    for vendor, schedule in second_series.items():
        rows += [
            *generate_monthly_bills(vendor, 1, 100),
            *generate_monthly_bills(vendor, *schedule),
            *generate_monthly_bills(vendor, 7, 61, [9]),
        ]
    lines_df = build_lines_df(spark, rows) if with_lines else None
    series_df = detect_recurring_series(build_headers_df(spark, rows), lines_df)
    assert sorted(
        series_df.select(VENDOR, "cadence", "typical_amount", "bills").collect()
    ) == sorted(
        [(vendor, "monthly", 100, 42) for vendor in second_series]
        + [
            (vendor, "monthly", schedule[1], 42)
            for vendor, schedule in list(second_series.items())[:4]
        ]
        + [("licence", "yearly", 250, 4)]
    )


def test_similar_same_day_bills_stay_in_separate_series(spark):
    def generate_item_bills(item, *schedule):
        for bill in generate_monthly_bills(*schedule):
            invoice_id = f"{item}-{bill['invoice_id']}"
            yield bill | {
                "invoice_id": invoice_id,
                "line_item_id": invoice_id,
                ITEM: item,
            }

    rows = [
        bill
        for vendor in ("item", "equal", "near", "once")
        for bill in generate_monthly_bills(vendor, 1, 100)
    ]
    rows += [
        *generate_item_bills("rent", "item", 1, 100),
        *generate_item_bills("fee", "equal", 1, 100),
    ]
    rows += [
        *generate_item_bills("rent", "near", 1, 100.5),
        *generate_item_bills("repair", "once", 1, 100.5, [0]),
    ]
    series = detect_recurring_series(
        build_headers_df(spark, rows + rows), build_lines_df(spark, rows)
    ).collect()
    assert sorted(
        (s[VENDOR], s[ITEM], s.typical_amount, s.cadence, s.bills) for s in series
    ) == [
        ("equal", "fee", 100, "monthly", 42),
        ("equal", "fee", 100, "monthly", 42),
        ("item", "fee", 100, "monthly", 42),
        ("item", "rent", 100, "monthly", 42),
        ("near", "fee", 100, "monthly", 42),
        ("near", "rent", 100.5, "monthly", 42),
        ("once", "fee", 100, "monthly", 42),
    ]
    assert len({s.series_id for s in series}) == len(series)


def test_detects_two_weekly_plans_with_same_price(spark):
    monday = date(2022, 1, 3)
    thursday = date(2022, 1, 6)
    days = [
        start + timedelta(weeks=week)
        for start in (monday, thursday)
        for week in range(52)
    ]
    rows = [bill | {"total_amount": "50"} for bill in bills(A=" ".join(map(str, days)))]
    series_df = detect_recurring_series(build_headers_df(spark, rows))
    assert sorted(
        series_df.select("first_invoice_date", "cadence", "bills").collect()
    ) == [
        (monday, "weekly", 52),
        (thursday, "weekly", 52),
    ]


def test_random_bills_produce_few_false_positive_series(spark):
    rng = Random(0)
    rows = [
        {
            "invoice_id": f"{vendor}-{i}",
            VENDOR: str(vendor),
            "invoice_date": str(date(2021, 1, 1) + timedelta(rng.randrange(1280))),
            "total_amount": f"{rng.lognormvariate(5, vendor % 3 / 2):.2f}",
        }
        for vendor in range(200)
        for i in range(rng.randint(3, 80) if vendor else 3000)
    ]
    assert detect_recurring_series(build_headers_df(spark, rows)).count() <= 6


def test_subscription_plans_predict_holdout_bills(ledger):
    plans_df = detect_recurring_series(
        ledger.subscriptions.where(col("invoice_date") < JANUARY)
    )
    due_plans = plans_df.where(
        col("next_expected_date").between(JANUARY, JUNE)
    ).collect()
    billed_amounts = defaultdict(list)
    for bill in ledger.subscriptions.where("total_amount > 0").collect():
        billed_amounts[bill[VENDOR], bill.invoice_date].append(bill.total_amount)

    def has_matching_bill(plan) -> bool:
        days = (plan.next_expected_date + timedelta(offset) for offset in range(-3, 4))
        amounts = (
            amount for day in days for amount in billed_amounts[plan[VENDOR], day]
        )
        return any(0.5 < amount / plan.typical_amount < 2 for amount in amounts)

    assert len(due_plans) > 1.5 * len({plan[VENDOR] for plan in due_plans}) > 100
    assert np.mean(list(map(has_matching_bill, due_plans))) > 0.7


def test_top_suggestions_recover_known_vendor_links(ledger):
    suggestions = with_linked_flag(
        suggest_links(ledger.headers, ledger.lines), ledger.links
    ).collect()
    links = {frozenset(link[1:]) for link in ledger.links.collect()}
    assert all(
        (row.score is None) == (row.suggested_vendor_id is None) for row in suggestions
    )
    suggestions.sort(key=lambda row: (-(row.score or 0), row[VENDOR]))
    hits = sum(
        {r[VENDOR], r.suggested_vendor_id} in links
        for r in suggestions[: len(suggestions) // 3]
    )
    assert hits >= 0.7 * sum(row.linked for row in suggestions) >= 56


def test_suggests_vendor_with_new_id_and_ignores_duplicate_rows(spark):
    def build_bills(vendor, template, *schedule):
        return [
            b | {"description": template % b["invoice_date"]}
            for b in generate_monthly_bills(vendor, *schedule)
        ]

    rows = [
        *build_bills("old", "Desk rent %s", 5, 300, range(6)),
        *build_bills("new", "Desk rent %s", 5, 315, range(6, 9)),
        *build_bills("too new", "Desk rent %s", 5, 315, range(9, 11)),
        *build_bills("other", "Milk, %s", 5, 300, range(9)),
    ]
    suggestions_df = suggest_links(
        build_headers_df(spark, rows), build_lines_df(spark, rows)
    )
    assert sorted(suggestions_df.drop("score").collect()) == [
        ("new", 3, "old"),
        ("old", 6, "new"),
        ("other", 9, None),
    ]
    duplicated = rows + rows[::2]
    assert row_multiset(
        suggest_links(
            build_headers_df(spark, duplicated), build_lines_df(spark, duplicated)
        )
    ) == row_multiset(suggestions_df)


@pytest.mark.parametrize("options", [{}, {"block_vendors": 70}])
def test_suggestions_match_brute_force_when_many_vendors_share_a_description(
    spark, options
):
    rng, rows, features = Random(3), [], []
    for vendor in map("{:03}".format, range(300)):
        terms = rng.choice([0, 14, 30])
        amount = rng.randint(20, 5000)
        amount_bin = int(2 * np.log2(amount))
        for i in range(rng.choice([3, 5, 30])):
            day = date(2021 + i // 12, i % 12 + 1, rng.randint(1, 28))
            description = (
                "".join(rng.choices("abcdefgh", k=3)) if i > 1 else "Service fee"
            )
            invoice_id = f"{vendor}-{i}"
            rows.append(
                {
                    "invoice_id": invoice_id,
                    "line_item_id": invoice_id,
                    VENDOR: vendor,
                    "description": description,
                }
                | {"invoice_date": str(day), "due_date": str(day + timedelta(terms))}
                | {"total_amount": str(amount)}
            )
            bill_features = [
                ("wording", description),
                ("terms", terms),
                ("day", day.day),
            ]
            bill_features += [("amount", amount_bin), ("amount", amount_bin + 1)]
            features += [(vendor, group, str(value)) for group, value in bill_features]

    similarity_matrix = np.zeros((300, 300))
    for group, group_pdf in pd.DataFrame(
        features, columns=["vendor", "kind", "value"]
    ).groupby("kind"):
        counts = (
            group_pdf.groupby(["vendor", "value"])
            .size()
            .unstack(fill_value=0)
            .to_numpy()
        )
        weights = np.sqrt(counts) * np.log1p(300 / (counts > 0).sum(axis=0))
        weights /= np.linalg.norm(weights, axis=1, keepdims=True)
        similarity_matrix += (
            weights
            @ weights.T
            * FEATURE_GROUP_WEIGHTS[group]
            / sum(FEATURE_GROUP_WEIGHTS.values())
        )
    np.fill_diagonal(similarity_matrix, 0)

    headers_df = build_headers_df(spark, rows)
    threshold = 0.45
    suggestions = suggest_links(
        headers_df, build_lines_df(spark, rows), threshold, **options
    ).collect()
    assert 0 < sum(row.score is None for row in suggestions) < 200
    for row, similarities in zip(
        sorted(suggestions), similarity_matrix.round(9), strict=True
    ):
        runner_up, best = np.sort(similarities)[-2:]
        expected_match = (
            f"{similarities.argmax():03}",
            pytest.approx(2 * best - max(runner_up, threshold)),
        )
        assert row[2:] == (expected_match if best >= threshold else (None, None))


def test_unsupervised_models_handle_messy_data(messy):
    ranked_pdf = rank_unusual_invoices(messy.headers, messy.lines).toPandas()
    assert ranked_pdf.invoice_id.is_unique and np.isfinite(ranked_pdf.score).all()
    series_pdf = detect_recurring_series(messy.headers, messy.lines).toPandas()
    assert len(series_pdf) and series_pdf.series_id.is_unique
