from collections import Counter
from random import Random

import pytest

from billsentry.llm.prefix_sums import with_prefix_sums


@pytest.mark.parametrize("tiers", [[], ["hundreds"], ["hundreds", "tens"]])
def test_prefix_sums_match_sequential_scan(spark, tiers):
    rng = Random(0)
    rows = [
        (rng.choice(["a", "b", None]), n, rng.randrange(9)) for n in range(-150, 350)
    ]
    df = spark.createDataFrame(
        rows[::-1], "team string, n long, amount long"
    ).selectExpr("*", "floor(n / 100) AS hundreds", "floor(n / 10) AS tens")
    actual = (
        with_prefix_sums(df, ["amount"], ["team"], tiers, ["n"]).orderBy("n").collect()
    )
    totals = Counter()
    for row, (team, _, amount) in zip(actual, rows, strict=True):
        assert row.amount_before == totals[team]
        totals[team] += amount
