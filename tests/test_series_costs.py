"""Check that recurring series detection avoids shuffling the many candidate edges it scores."""

from datetime import date, timedelta
from decimal import Decimal
from random import Random
from unittest import mock

from billsentry.models.beats import with_band_density
from billsentry.models.chains import find_series_members
from billsentry.operators.components import component_members
from billsentry.plans.estimates import subscription_plans
from billsentry.schema import ITEM, VENDOR
from tests.builders import row_multiset, bills, measure_shuffle, write_tables

START_DATE = date(2021, 1, 29)
SCHEMA = (
    f"bill long, {VENDOR} string, invoice_date date, amount decimal(18,2), {ITEM} string, "
    "copy long, span int"
)


def build_bills_df(spark, records: set[tuple[str, int, int]]):
    """Build a DataFrame of bills from (vendor, day offset, amount) tuples."""
    rows = [
        (bill_id, vendor, START_DATE + timedelta(day), Decimal(amount), None, 0, 700)
        for bill_id, (vendor, day, amount) in enumerate(sorted(records))
    ]
    return spark.createDataFrame(rows, SCHEMA)


def generate_one_off_bills(count: int) -> set[tuple[str, int, int]]:
    """Generate bills for one vendor with random days and a wide range of amounts."""
    rng = Random(3)
    return {
        ("A", rng.randrange(700), int(rng.lognormvariate(10, 1))) for _ in range(count)
    }


def test_single_task_and_tiled_search_find_same_series_with_tied_edges(spark):
    rng = Random(2)
    records = {("A", rng.randrange(700), rng.randrange(900, 990)) for _ in range(300)}
    records |= {
        (vendor, day, 50) for vendor in "AB" for day in range(700) if day % 7 in (0, 2)
    }
    bills_df = build_bills_df(spark, records)
    single_task_results = []
    shuffle_metrics = measure_shuffle(
        spark,
        lambda: single_task_results.append(
            row_multiset(find_series_members(bills_df, searches=1))
        ),
    )
    assert single_task_results[0].total() >= 400
    assert shuffle_metrics["rows"] < 40 * len(records)
    assert (
        row_multiset(find_series_members(bills_df, searches=1, task_bills=1))
        == single_task_results[0]
    )


def test_band_density_counts_similar_bills_without_shuffling_a_row_per_band(spark):
    bills_df = build_bills_df(spark, {("A", day, 50 + day % 2) for day in range(700)})
    results = []
    shuffle_metrics = measure_shuffle(
        spark, lambda: results.extend(with_band_density(bills_df).collect())
    )
    assert {tuple(bill.likes) for bill in results} == {(349, 699, 699, 699, 699)}
    assert shuffle_metrics["rows"] < 3 * 700


def test_subscription_plans_shuffles_fewer_rows_than_candidate_edges(spark, tmp_path):
    days = " ".join(
        str(START_DATE + timedelta(day)) for day in range(700) if day % 7 < 4
    )
    rows = [
        bill | {"total_amount": str(10 ** (1 + n % 4))}
        for n, bill in enumerate(bills(A=days))
    ]
    data_dir = write_tables(tmp_path, subscription_invoices=rows)
    plans = []
    shuffle_metrics = measure_shuffle(
        spark, lambda: plans.extend(subscription_plans(spark, data_dir).collect())
    )
    assert [(plan.cadence, plan.bills) for plan in plans] == [("weekly", 100)] * 4
    assert shuffle_metrics["rows"] < 50 * len(rows)


def test_distributed_connected_components_only_receives_cross_region_edges(spark):
    # 14,765 is the boundary between two price regions. One subscription crosses it on every
    # bill; the other crosses it once.
    alternating_bills = {
        ("A", 7 * week, 14_760 + 10 * (week % 2)) for week in range(100)
    }
    step_change_bills = {
        ("A", 7 * week + 3, 14_700 + 100 * (week // 50)) for week in range(100)
    }
    records = generate_one_off_bills(6000) | alternating_bills | step_change_bills
    bills_df = build_bills_df(spark, records)
    with mock.patch(
        "billsentry.models.chains.component_members", wraps=component_members
    ) as spy:
        tiled_df = find_series_members(bills_df, searches=1)
    cross_region_df = tiled_df.filter("amount < 14765").join(
        tiled_df.filter("amount > 14765"), "series", "semi"
    )
    assert cross_region_df.count() >= 50
    assert row_multiset(tiled_df) == row_multiset(
        find_series_members(bills_df, searches=1, task_bills=len(records))
    )
    assert 0 < spy.call_args.args[0].count() < len(records) / 2


def test_high_volume_vendor_without_series_is_searched_once_and_shuffles_few_edges(
    spark,
):
    records = generate_one_off_bills(6000)
    bills_df = build_bills_df(spark, records)
    members = []
    shuffle_metrics = measure_shuffle(
        spark, lambda: members.extend(find_series_members(bills_df).collect())
    )
    assert not members
    assert shuffle_metrics["rows"] < 70 * len(records)
