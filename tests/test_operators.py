"""Tests comparing the generic operators with plain Python reference results."""

from collections import Counter
from decimal import Decimal
from random import Random
from statistics import median

import pytest
from pyspark.sql.functions import col, desc, struct

from billsentry import typed
from billsentry.operators.joins import count_duplicates, expand_duplicates
from billsentry.operators.ordering import (
    exact_medians,
    with_row_number,
    expand_and_number_runs,
    with_adjacent_value,
)
from billsentry.operators.vendor_groups import find_group_members
from billsentry.schema import VENDOR
from tests.builders import row_multiset, configured, build_raw_df


def test_expanded_runs_are_numbered_consecutively(spark):
    runs_df = spark.range(50).selectExpr("id", "id % 4 + 1 AS length")
    numbered_df = expand_and_number_runs(runs_df, [desc("id")], col("length"), "number")
    expected = [
        (run, step) for run in reversed(range(50)) for step in range(run % 4 + 1)
    ]
    assert sorted(numbered_df.select("number", struct("id", "step")).collect()) == [
        *enumerate(expected)
    ]


@pytest.mark.parametrize("step", [-1, 1])
def test_adjacent_values_cross_chunk_but_not_group_boundaries(spark, step):
    numbered_df = with_row_number(
        spark.range(40).selectExpr("id", "id div 7 AS kind"), ["id"], "place"
    )
    result_df = with_adjacent_value(
        numbered_df, "place", ["kind"], col("id"), "other", step, chunk_rows=3
    )
    assert sorted(result_df.select("id", "other").collect()) == [
        (n, n + step if (n + step) // 7 == n // 7 and n + step < 40 else None)
        for n in range(40)
    ]


def test_duplicates_are_numbered_across_chunks(spark):
    df = spark.createDataFrame([("a",)] * 7 + [(None,)] * 3 + [("b",)], "value string")
    assert row_multiset(
        expand_duplicates(count_duplicates(df), chunk_rows=3)
    ) == Counter(
        (value, i)
        for value, count in (("a", 7), (None, 3), ("b", 1))
        for i in range(count)
    )


def test_medians_are_exact(spark):
    rng = Random(0)
    groups = {
        size: [Decimal(rng.choice([1, 2, 5, 10**18 - 1])) / 100 for _ in range(size)]
        for size in (1, 2, 3, 8, 9, 500)
    }
    rows = [(key, amount) for key, amounts in groups.items() for amount in amounts]
    df = spark.createDataFrame(rows, "key int, amount decimal(18,2)")
    assert sorted(exact_medians(df, "key", "amount", "median").collect()) == [
        (key, len(amounts), median(amounts)) for key, amounts in groups.items()
    ]


@pytest.mark.parametrize("edges_per_batch", [1, 20, 10_000])
def test_vendor_groups_match_connected_components(spark, edges_per_batch):
    rng = Random(0)
    ids = [f"{rng.choice('aZé😀￮')}{number}" for number in rng.sample(range(999), 400)]
    chain_ids = ids[:120]
    star_ids = ids[120:200]
    other_ids = ids[200:]
    edges = [
        *zip(chain_ids, chain_ids[1:]),
        *((max(star_ids), leaf) for leaf in star_ids),
    ]
    edges += [(rng.choice(other_ids), rng.choice(other_ids)) for _ in range(130)]
    rng.shuffle(edges)

    components = {vendor: {vendor} for vendor in ids}
    for src, dst in edges:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))

    edges += [
        (chain_ids[0], "NA"),
        ("NA", star_ids[0]),
        (None, other_ids[0]),
        *edges[:20],
    ]
    rows = [{VENDOR: src, "same_as_vendor_id": dst} for src, dst in edges]
    links_df = build_raw_df(spark, "vendor_links", rows)
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": str(edges_per_batch)}
    ):
        members_df = find_group_members(typed(links_df), edges_per_batch)
    assert row_multiset(members_df) == Counter(
        (vendor, min(component))
        for vendor, component in components.items()
        if vendor != min(component)
    )
    # A plan size estimate that grew with each iteration would stall query planning on long chains.
    assert (
        members_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        < 1_000_000
    )
