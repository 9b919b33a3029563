"""Tests that bucketed tables handle large batches without shuffling the stored rows."""

from collections import Counter
from collections.abc import Callable
from datetime import datetime
from os.path import relpath
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import collect_list, expr, lit

from billsentry import typed
from billsentry.jobs.corrections import InvoiceTable, apply_corrections
from billsentry.schema import VENDOR
from billsentry.sources.buckets import compute_bucket_count
from billsentry.sources.tables import KeyedTable, SummaryTable
from billsentry.streaming.alerts import AccrualAlerts
from billsentry.streaming.arrivals import read_file_stream
from tests.builders import row_multiset, build_headers_df, build_raw_df, build_raw_table

SCHEMA = "key string, value bigint"
BUCKET_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def configure(spark):
    """Yield a function that sets Spark session configs, and unset them on teardown."""
    changed_keys = set()

    def set_conf(key: str, value: int) -> None:
        changed_keys.add(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in changed_keys:
        spark.conf.unset(key)


def build_range_df(spark, *range_args: int):
    """Build one key/value row per number in the range, using a null key for 0."""
    return spark.range(*range_args).selectExpr(
        "nullif(string(id), '0') AS key", "id AS value"
    )


def count_shuffled_rows(spark, action: Callable[[], None]) -> int:
    context = spark.sparkContext._jsc.sc()
    first_stage_id = context.dagScheduler().nextStageId()
    action()
    context.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, context.dagScheduler().nextStageId())
    tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return sum(
        context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in tracked_ids
    )


def get_file_row_counts(directory, pattern: str) -> list[int]:
    return [
        pq.read_metadata(file).num_rows
        for file in directory.glob(f"{pattern}/*.parquet")
    ]


def test_bucket_counts_are_powers_of_two(spark, configure):
    configure(BUCKET_BYTES_KEY, 100)
    sizes = (0, 100, 101, 200, 201, 801, 10**15)
    assert [compute_bucket_count(spark, size) for size in sizes] == [
        1,
        1,
        2,
        2,
        4,
        16,
        65_536,
    ]


@pytest.mark.parametrize("broadcast_bytes", [-1, 10 << 20])
def test_large_lookup_does_not_shuffle_stored_rows(
    spark, tmp_path, configure, broadcast_bytes
):
    configure(BUCKET_BYTES_KEY, 1 << 20)
    configure(BROADCAST_THRESHOLD_KEY, broadcast_bytes)
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"]).upsert(
        build_range_df(spark, 300_000), "all"
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    lookup_df = build_range_df(spark, 0, 300_000, 30)
    actual = Counter()
    shuffled_count = count_shuffled_rows(
        spark, lambda: actual.update(row_multiset(table.read(only=lookup_df)))
    )
    assert actual == row_multiset(lookup_df)
    # The lookup keys are shuffled up to four times: to count them, to materialize them,
    # to join with the bucketed rows and to join with the unbucketed rows.
    assert shuffled_count < 4 * 10_000 + 100
    assert not [entry for entry in spark.catalog.listTables() if not entry.isTemporary]


def test_single_key_lookup_reads_only_one_bucket(spark, tmp_path, configure):
    configure(BUCKET_BYTES_KEY, 50_000)
    table = KeyedTable(spark, relpath(tmp_path / "it's 100% here"), SCHEMA, ["key"])
    table.upsert(build_range_df(spark, 20_000), "all")
    files = list(tmp_path.glob("*/*/buckets/*.parquet"))
    other_files = [
        file for file in files if 0 not in pq.read_table(file)["value"].to_pylist()
    ]
    assert len(other_files) == len(files) - 1 > 2
    for file in other_files:
        # Deliberately corrupt the file so that any attempt to read it fails.
        file.write_bytes(b"not Parquet")
    assert row_multiset(table.read(only=build_range_df(spark, 1))) == {(None, 0): 1}


@pytest.mark.parametrize("compact_after", [2, 32])
def test_lookups_match_reference_dict_across_layouts(
    spark, tmp_path, configure, compact_after
):
    configure(BUCKET_BYTES_KEY, 40_000)
    configure(BROADCAST_THRESHOLD_KEY, -1)
    table, expected = (
        KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], compact_after),
        {},
    )
    for batch_id, step in enumerate([1, 7, 1000, 3001]):
        batch_df = build_range_df(spark, 0, 30_000, step).withColumn(
            "value", lit(batch_id).cast("long")
        )
        table.upsert(
            batch_df,
            f"batch-{batch_id}",
            clear=build_range_df(spark, batch_id, 30_000, 997),
        )
        expected |= dict.fromkeys(range(batch_id, 30_000, 997))
        expected |= dict.fromkeys(range(0, 30_000, step), batch_id)

    def get_expected_rows(keys):
        live_keys = (n for n in keys if expected.get(n) is not None)
        return Counter((str(n) if n else None, expected[n]) for n in live_keys)

    assert row_multiset(table.read()) == get_expected_rows(expected)
    for step in (2, 20, 200):
        actual_df = table.read(only=build_range_df(spark, 0, 40_000, step))
        assert row_multiset(actual_df) == get_expected_rows(range(0, 40_000, step))


def test_lookup_handles_hash_collisions(spark, tmp_path, configure):
    configure(BUCKET_BYTES_KEY, 4 << 20)
    configure(BROADCAST_THRESHOLD_KEY, -1)
    df = spark.range(300_000).selectExpr("md5(string(id)) AS key", "id AS value")
    by_hash_df = df.groupBy(F.hash("key")).agg(collect_list("value").alias("values"))
    colliding_values = by_hash_df.filter(
        "size(values) = 2 AND array_min(values) >= 2000"
    ).first()["values"]
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(df, "all")
    lookup_df = df.filter(f"value < 2000 OR value = {colliding_values[0]}")
    assert row_multiset(table.read(only=lookup_df)) == row_multiset(lookup_df)


def test_hot_key_does_not_skew_buckets(spark, tmp_path, configure):
    configure(BUCKET_BYTES_KEY, 50_000)
    configure(BROADCAST_THRESHOLD_KEY, -1)
    skewed_df = build_range_df(spark, 30_000).withColumn(
        "key", expr("if(value % 3 = 0, '1', key)")
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(skewed_df, "all")
    bucket_sizes = get_file_row_counts(tmp_path, "*/buckets")
    assert (
        max(bucket_sizes) < 1.5 * min(bucket_sizes)
        and sum(get_file_row_counts(tmp_path, "*/crowded")) == 10_001
    )
    actual_df = table.read(only=build_range_df(spark, 1, 2000))
    assert row_multiset(actual_df) == row_multiset(
        skewed_df.filter("value < 2000 OR key = '1'")
    )


def test_next_batch_completes_interrupted_compaction(spark, tmp_path, configure):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("value").alias("value"))

    configure(BUCKET_BYTES_KEY, 50_000)
    configure(BROADCAST_THRESHOLD_KEY, -1)
    first_df = build_range_df(spark, 10_000)
    second_df = build_range_df(spark, 2000)
    failing_write = mock.patch(
        "billsentry.sources.tables.write_buckets", side_effect=OSError
    )
    with failing_write, pytest.raises(OSError):
        SummaryTable(spark, str(tmp_path), SCHEMA, sum_by_key).add(first_df, "first")
    table = SummaryTable(spark, str(tmp_path), SCHEMA, sum_by_key)
    table.add(first_df, "first")
    previous_df, added_df = table.add(second_df, "second")
    assert (previous_df.count(), added_df.count(), table.latest_label()) == (
        10_000,
        2000,
        "second",
    )
    assert sum(get_file_row_counts(tmp_path, "*/buckets")) == 10_000
    assert row_multiset(table.read(only=second_df)) == row_multiset(
        second_df.selectExpr("key", "2 * value")
    )


def generate_invoices(step: int = 1, **overrides) -> list[dict]:
    defaults = {VENDOR: "v", "invoice_date": "2020-1-1", "period_end_date": "2021-1-1"}
    return [
        defaults | overrides | {"invoice_id": str(number)}
        for number in range(0, 12_000, step)
    ]


def test_large_correction_batch_merges_into_bucketed_table(spark, tmp_path, configure):
    configure(BUCKET_BYTES_KEY, 50_000)
    configure(BROADCAST_THRESHOLD_KEY, -1)
    correction_rows = [
        row | {"correction_id": number, "voided": number % 2 == 0}
        for number, row in enumerate(
            generate_invoices(8, corrected_at=datetime(2021, 1, 1))
        )
    ]
    headers_df = build_headers_df(spark, generate_invoices(total_amount="5"))
    corrections_df = typed(build_raw_df(spark, "invoice_corrections", correction_rows))
    table = InvoiceTable(spark, str(tmp_path))
    table.load(headers_df)
    assert sum(get_file_row_counts(tmp_path, "*/buckets")) == 12_000
    table.merge(corrections_df, "many")
    assert row_multiset(table.read()) == row_multiset(
        apply_corrections(headers_df, corrections_df)
    )


def test_stream_resumes_from_bucketed_state(spark, tmp_path, configure):
    configure(BUCKET_BYTES_KEY, 100_000)
    configure(BROADCAST_THRESHOLD_KEY, -1)
    for name, rows in {
        "all": generate_invoices(),
        "late": generate_invoices(8, period_end_date="2022-1-1"),
    }.items():
        job = AccrualAlerts(spark, str(tmp_path / "job"))
        for table in job.inputs:
            (tmp_path / table).mkdir(exist_ok=True)
            pq.write_table(
                build_raw_table(table, rows), tmp_path / table / f"{name}.parquet"
            )
        job.run(
            *(
                read_file_stream(spark, str(tmp_path / table), table)
                for table in job.inputs
            )
        )
    assert get_file_row_counts(tmp_path, "job/service_ends/*/buckets")
    counts_by_extended = Counter(
        "2022-01-01" in str(row) for row in job.read().collect()
    )
    # A header redelivered in the late batch raises the alert twice, once per delivery.
    assert counts_by_extended == {True: 2 * 1500, False: 10_500}
