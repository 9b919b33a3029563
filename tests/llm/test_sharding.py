from collections import Counter, defaultdict
from random import Random
from zlib import crc32

import pyarrow.parquet as pq
import pytest

from billsentry.llm.sharding import (
    plan_shards,
    read_shard,
    summarize_shard_mixture,
    write_shards,
)
from tests.builders import row_multiset, configured, get_physical_plan
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_text, spark_xxhash64


@pytest.fixture(scope="module")
def rows():
    rng = Random(3)
    sources = (
        ["hot"] * 900
        + ["b"] * 400
        + ["é"] * 170
        + [None] * 60
        + [f"s{n}" for n in range(9)]
    )
    rows = [
        (n, generate_text(rng, rng.randint(1, 60)), None, s)
        for n, s in enumerate(sources)
    ]
    rows += [(-1 - n, text, None, "b") for n, text in enumerate(EDGE_CASE_TEXTS)]
    return [
        *rows,
        *[rows[0]] * 200,
        (None, "no id", None, None),
        (5, "same id", None, "hot"),
    ]


def reference_shards(rows, n_shards: int, balance: str, seed: int) -> Counter:
    queues, copy_counts = defaultdict(list), Counter()
    for doc_id, text, _, source in rows:
        data = (text or "").encode()
        digest = spark_xxhash64(text or "")
        size = len(data) + 16
        shuffle_key = spark_xxhash64(
            seed, doc_id, digest, copy_counts[doc_id, digest, source]
        )
        copy_counts[doc_id, digest, source] += 1
        row = (doc_id, digest, source, size, crc32(data))
        queues[source].append((shuffle_key, size if balance == "bytes" else 1, row))

    merged = []
    for source, queue in queues.items():
        phase = (spark_xxhash64(seed, source) % 2**64 >> 11) / 2**53
        prefix_sum = 0
        total = sum(weight for _, weight, _ in queue)
        for _, weight, row in sorted(queue):
            merged.append(((prefix_sum + phase * weight) / total, weight, row))
            prefix_sum += weight

    assignments, next_slot = Counter(), Counter()
    prefix_sum = 0
    total = sum(weight for _, weight, _ in merged)
    for _, weight, row in sorted(merged):
        shard = (2 * prefix_sum + weight) * n_shards // (2 * total)
        assignments[*row, shard, next_slot[shard]] += 1
        next_slot[shard] += 1
        prefix_sum += weight
    return assignments


@pytest.mark.parametrize(
    ("balance", "partitions"), [("rows", 8), ("rows", 37), ("bytes", 3)]
)
def test_shards_match_brute_force(spark, rows, balance, partitions):
    with configured(spark, {"spark.sql.shuffle.partitions": str(partitions)}):
        plan_df = plan_shards(documents(spark, rows), 7, balance, seed=11)
    assert row_multiset(plan_df) == reference_shards(rows, 7, balance, seed=11)
    assert "Arrow" not in get_physical_plan(
        plan_df
    ) and "Python" not in get_physical_plan(plan_df)


@pytest.mark.parametrize("balance", ["rows", "bytes"])
def test_shards_are_balanced_and_stratified_by_source(spark, rows, balance):
    plan_df = plan_shards(documents(spark, rows), 12, balance)
    max_weight = 1 if balance == "rows" else max(row.size for row in plan_df.collect())
    mixture = {
        (row.shard, row.source): row[balance]
        for row in summarize_shard_mixture(plan_df).collect()
    }
    shard_totals, source_totals = Counter(), Counter()
    for (shard, source), amount in mixture.items():
        shard_totals[shard] += amount
        source_totals[source] += amount
    assert all(
        abs(shard_totals[shard] - shard_totals.total() / 12) < max_weight
        for shard in range(12)
    )
    for source, total in source_totals.items():
        assert all(
            abs(mixture.get((n, source), 0) - total / 12) <= 3 * max_weight
            for n in range(12)
        )


def test_spreads_small_sources_and_duplicates_across_all_shards(spark):
    rows = [(n, "text", None, f"s{n}") for n in range(200)] + [
        (7, "copy", None, "a")
    ] * 100
    rows += [(n, "text", None, "a") for n in range(200, 500)]
    plan_rows = plan_shards(documents(spark, rows), 4).collect()
    assert (
        min(Counter(row.shard for row in plan_rows if row.source != "a").values()) > 35
    )
    assert {row.shard for row in plan_rows if (row.doc_id, row.source) == (7, "a")} == {
        0,
        1,
        2,
        3,
    }


def test_written_shards_contain_all_rows_in_slot_order(spark, rows, tmp_path):
    rows = [*rows, (9999, "long " * 400_000, None, "b")]
    docs_df = documents(spark, rows)
    output_dir = tmp_path / "shards"
    plan_df = plan_shards(docs_df, 3)
    write_shards(docs_df, plan_df, str(output_dir))
    checksums = {(row.shard, row.slot): row.text_crc32 for row in plan_df.collect()}
    actual = Counter()
    for shard in range(3):
        files = sorted((output_dir / f"shard={shard}").glob("*.parquet"))
        shard_rows = [
            row for file in files for row in pq.ParquetFile(file).read().to_pylist()
        ]
        assert len(files) > 1 and [row["slot"] for row in shard_rows] == list(
            range(len(shard_rows))
        )
        assert all(
            crc32(row["text"].encode()) == checksums[shard, row["slot"]]
            for row in shard_rows
        )
        actual.update((row["doc_id"], row["text"], row["source"]) for row in shard_rows)
    assert actual == Counter(
        (doc_id, text or "", source) for doc_id, text, _, source in rows
    )
    assert [
        row.asDict() for row in read_shard(spark, str(output_dir), 2, 570).collect()
    ] == shard_rows[570:]


def test_handles_empty_input_and_fewer_rows_than_shards(spark):
    assert plan_shards(documents(spark, []), 4).isEmpty()
    plan_rows = plan_shards(documents(spark, [(1, None), (2, "")]), 40).collect()
    assert sorted(row[3:] for row in plan_rows) == [(16, 0, 10, 0), (16, 0, 30, 0)]


@pytest.mark.parametrize(("n_shards", "balance"), [(0, "rows"), (2, "tokens")])
def test_rejects_invalid_shard_count_or_balance_mode(spark, n_shards, balance):
    with pytest.raises(ValueError, match="Cannot balance"):
        plan_shards(documents(spark, []), n_shards, balance)
