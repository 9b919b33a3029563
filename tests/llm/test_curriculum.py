from collections import Counter
from random import Random

import numpy as np
import pytest

from billsentry.llm.curriculum import apply_curriculum, plan_curriculum
from billsentry.llm.queries import build_source_schedule
from tests.builders import configured, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, words_of


def build_schedule_df(spark, **weights):
    return spark.createDataFrame(
        list(weights.items()), "source string, weights array<double>"
    )


def cap_and_redistribute(sizes: dict, weights: dict) -> dict:
    """Allocate words by weight, capping each source at 3x its size and redistributing the excess."""
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        scale = (sum(sizes.values()) - sum(capped.values())) / sum(uncapped.values())
        over_cap = {
            s: 3 * sizes[s]
            for s, weight in uncapped.items()
            if scale * weight > 3 * sizes[s]
        }
        if not over_cap:
            return capped | {
                source: scale * weight for source, weight in uncapped.items()
            }
        capped |= over_cap


@pytest.fixture(scope="module")
def rows():
    rng = Random(1)
    sources = (
        ["B"] * 5 + ["a"] * 150 + ["b"] * 300 + ["é"] * 70 + ["😀"] * 40 + [None] * 30
    )
    rows = [
        (n, generate_text(rng, rng.randint(1, 80)), None, s)
        for n, s in enumerate(sources)
    ]
    rows += [(1000 + n, text, None, "a") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        rows[9],
        rows[9],
        (None, "no id", None, "b"),
        (2000, "", None, "wordless"),
    ]


def test_sources_meet_capped_targets(spark, rows):
    docs_df = documents(spark, rows)
    plan_df = plan_curriculum(docs_df, build_source_schedule(docs_df))
    plan_rows = plan_df.collect()
    sizes, sampled_words = Counter(), Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    sources = ["B", "a", "b", "wordless", "é", "😀", None]
    targets = cap_and_redistribute(sizes, dict(zip(sources, [5, 2, 1] * 3)))

    assert sum(row.copies for row in plan_rows) == len(rows)
    for row in plan_rows:
        assert row.source_size == sizes[row.source]
        assert row.target == pytest.approx(targets[row.source])
        assert len(row.positions) <= (3 if row.size else 0)
        assert all(0 < position < 1 for position in row.positions)
        sampled_words[row.source] += row.size * row.copies * len(row.positions)
    assert sampled_words["B"] == 3 * sizes["B"]
    max_size = max(row.size * row.copies for row in plan_rows)
    assert all(
        abs(sampled_words[source] - targets[source]) <= max_size / 2
        for source in sources
    )
    assert "Arrow" not in get_physical_plan(
        plan_df
    ) and "Python" not in get_physical_plan(plan_df)

    with configured(spark, {"spark.sql.shuffle.partitions": "37"}):
        rerun_rows = plan_curriculum(
            documents(spark, rows[::-1]), build_source_schedule(docs_df)
        ).collect()
    assert sorted(map(repr, rerun_rows)) == sorted(map(repr, plan_rows))


def test_cumulative_word_count_follows_schedule_integral(spark):
    docs_df = documents(spark, [(n, "w " * 10, None, "abc"[n % 3]) for n in range(900)])
    weights = {"a": [4.0, 0.0], "b": [0.0, 0.0, 3.0, 0.0, 0.0], "c": [1.0]}
    plan_rows = plan_curriculum(docs_df, build_schedule_df(spark, **weights)).collect()
    progress = np.linspace(0, 1, 100_001)
    for source, rates in weights.items():
        source_rows = [row for row in plan_rows if row.source == source]
        positions = np.sort(
            [position for row in source_rows for position in row.positions]
        )
        integral = np.cumsum(np.interp(progress, np.linspace(0, 1, len(rates)), rates))
        words_read = 10 * np.searchsorted(positions, progress)
        assert (
            np.abs(words_read - source_rows[0].target * integral / integral[-1]).max()
            < 5.2
        )


def test_remaining_budget_goes_to_best_fitting_document(spark):
    sizes = [1000] * 9 + [100, 400, 500]
    docs_df = documents(
        spark, [(n, "w " * size, None, "a") for n, size in enumerate(sizes)]
    )
    plan_df = plan_curriculum(docs_df, build_schedule_df(spark, a=[1.0]), budget=1.011)
    assert sum(row.size * len(row.positions) for row in plan_df.collect()) == 10_100


def test_oversized_document_does_not_block_shorter_documents(spark):
    sizes = [5000] * 8 + [10] * 60
    docs_df = documents(
        spark, [(n, "w " * size, None, "a") for n, size in enumerate(sizes)]
    )
    plan_df = plan_curriculum(
        docs_df, build_schedule_df(spark, a=[1.0]), budget=500 / sum(sizes)
    )
    positions = sorted(
        position for row in plan_df.collect() for position in row.positions
    )
    assert positions == pytest.approx((np.arange(50) + 0.5) / 50)


def test_apply_curriculum_orders_documents_by_position(spark, rows):
    docs_df = documents(spark, rows)
    plan_df = plan_curriculum(docs_df, build_source_schedule(docs_df))
    expected = sorted(
        (pos, row.doc_id)
        for row in plan_df.collect()
        for pos in row.positions * row.copies
    )
    ordered_df = apply_curriculum(docs_df, plan_df)
    assert ordered_df.columns == docs_df.columns
    assert [row.doc_id for row in ordered_df.collect()] == [
        doc_id for _, doc_id in expected
    ]


def test_sources_without_positive_weight_are_not_sampled(spark):
    docs_df = documents(
        spark, [(n, "w " * 50_000, None, s) for n, s in enumerate("abcde")]
    )
    schedule_df = build_schedule_df(spark, a=[1.0], b=[None, -1.0], c=[], d=None)
    plan_rows = plan_curriculum(docs_df, schedule_df).orderBy("source").collect()
    assert [(row.target, len(row.positions)) for row in plan_rows] == [
        (150_000, 3),
        *[(0, 0)] * 4,
    ]
