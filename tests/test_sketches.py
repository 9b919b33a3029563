"""Check that sketches and samples match exact results within their error bounds."""

import math
from collections import Counter, defaultdict
from datetime import date

import pytest
from pyspark.sql.functions import col, when

from billsentry import alert_feed
from billsentry.reports import sketches
from billsentry.reports.alert_views import sample_alerts_for_audit
from billsentry.schema import ITEM, VENDOR
from billsentry.session import materialize
from tests.builders import row_multiset, bills, build_headers_df


@pytest.fixture(autouse=True)
def small_bundles(monkeypatch):
    """Force sketches to be merged in several groups, as they are on a large cluster."""
    monkeypatch.setattr(sketches, "TASKS_PER_BUNDLE", 3)


def test_active_vendors_in_sparse_months(spark):
    rows = bills(A="2020-01-05 2020-01-06 2021-01-01", B="2020-02-01 junk")
    headers = build_headers_df(spark, [*rows, rows[0], {"invoice_date": "2020-06-30"}])
    counts_by_month = {
        row[0]: row[1:] for row in sketches.active_vendors(headers).collect()
    }
    assert len(counts_by_month) == 13
    assert counts_by_month[date(2020, 1, 1)] == (3, 2, 1, 1, 1)
    assert counts_by_month[date(2020, 3, 1)] == (0, 0, 0, 2, 2)
    assert counts_by_month[date(2020, 6, 1)] == (1, 0, 0, 0, 2)
    assert counts_by_month[date(2021, 1, 1)] == (1, 1, 1, 1, 2)


def test_active_vendor_estimates_above_sketch_size_ignore_order_and_duplicates(spark):
    headers = spark.range(300_000).selectExpr(
        "string(id) AS invoice_id",
        f"string(id div 2) AS {VENDOR}",
        "add_months(date '2020-01-15', int(id % 3)) AS invoice_date",
    )
    estimates_df = sketches.active_vendors(headers).drop("invoice_rows")
    for estimate, exact in zip(
        max(estimates_df.collect())[1:], (100_000, 100_000, 150_000, 150_000)
    ):
        assert abs(estimate - exact) <= 0.05 * exact
    duplicated_df = headers.union(headers.sample(0.5, seed=1)).repartition(
        3, "invoice_id"
    )
    assert row_multiset(
        sketches.active_vendors(duplicated_df).drop("invoice_rows")
    ) == row_multiset(estimates_df)


def test_quantiles_are_observed_amounts_within_rank_error(spark, messy):
    bulk_df = spark.range(200_000).selectExpr(
        f"'bulk' AS {ITEM}",
        "CAST(9999999999999999.99 - id * 0.07 AS decimal(18,2)) total_amount",
    )
    lines = messy.lines.select(ITEM, "total_amount").union(bulk_df)
    amounts_by_item = defaultdict(list)
    for item, amount in sorted(lines.dropna().filter("total_amount > 0").collect()):
        amounts_by_item[item].append(amount)

    rows = sketches.line_amount_quantiles(lines).collect()
    assert len(rows) == len(amounts_by_item)
    for row in rows:
        amounts = amounts_by_item[row[ITEM]]
        assert (row.line_count, row.min_amount, row.max_amount) == (
            len(amounts),
            amounts[0],
            amounts[-1],
        )
        for percentile in sketches.PERCENTILES:
            min_rank = max(1, math.floor((percentile - 0.5) * len(amounts) / 100))
            max_rank = math.ceil((percentile + 0.5) * len(amounts) / 100)
            assert row[f"p{percentile}_amount"] in amounts[min_rank - 1 : max_rank]


def test_frequent_charges_finds_heavy_hitters_in_long_tailed_data(spark):
    row_id = col("id")
    description = (
        when(row_id >= 100_000, None)
        .when(row_id % 500 == 0, "evenly spread")
        .when(row_id < 400, "all at the start")
        .when(row_id > 99_900, "too rare")
        .otherwise(row_id.cast("string"))
    )
    lines = spark.range(110_000).select(description.alias("description"))
    assert sorted(sketches.frequent_charges(lines).collect()) == [
        ("all at the start", 399, 100_000),
        ("evenly spread", 200, 100_000),
    ]


def test_audit_sample_is_uniform_within_strata_and_deterministic(messy):
    alerts = materialize(alert_feed(messy.headers, messy.lines))
    strata = defaultdict(list)
    for alert in sorted(row_multiset(alerts), key=lambda alert: alert[:2]):
        strata[alert[2], alert[0].year].append(alert)

    sample = row_multiset(sample_alerts_for_audit(alerts))
    assert (
        row_multiset(sample_alerts_for_audit(alerts.union(alerts).repartition(3)))
        == sample
    )
    assert Counter((row[2], *row[6:]) for row in sample.elements()) == Counter(
        (*stratum, sample_index + 1, len(members))
        for stratum, members in strata.items()
        for sample_index in range(min(50, len(members)))
    )
    assert len({row[:6] for row in sample}) == sample.total()
    relative_ranks = [
        members.index(row[:6]) / len(members)
        for row in sample
        if len(members := strata[row[2], row[6]]) >= 100
    ]
    assert 0.4 < sum(rank < 0.5 for rank in relative_ranks) / len(relative_ranks) < 0.6
