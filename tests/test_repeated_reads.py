"""Tests that jobs avoid redundant scans and shuffles of stored data."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from billsentry import RuleSettings
from billsentry.jobs.history import ServiceHistory, build_service_facts
from billsentry.jobs.refresh import AlertStore, _diff_alert_counts
from billsentry.rules.alert import AlertType, alert_columns
from billsentry.rules.feed import alert_feed
from billsentry.schema import ALERT_SCHEMA, VENDOR
from billsentry.sources.buckets import HASH_COLUMN, find_skewed_hashes
from billsentry.sources.csv_files import read_csv
from billsentry.sources.csv_records import read_records
from billsentry.sources.tables import KeyedTable
from billsentry.streaming.alerts import OverdueAlerts
from tests.builders import (
    row_multiset,
    bills,
    configured,
    build_headers_df,
    build_lines_df,
    count_rows_read,
    measure_shuffle,
    stop_before_publishing,
)

SCHEMA = "key string, value bigint"
SMALL_BUCKETS_CONF = {"spark.sql.files.maxPartitionBytes": "100000"}


def build_range_df(spark, num_rows: int):
    """Build a key/value DataFrame over a range of integers, where value 0 has a null key."""
    return spark.range(num_rows).selectExpr(
        "md5(nullif(string(id), '0')) AS key", "id AS value"
    )


@pytest.mark.parametrize("size, passes", [(0, 0), (500, 1), (10_000, 2)])
def test_upsert_sizes_batch_during_staging_and_buckets_it_once(
    spark, tmp_path, size, passes
):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    batch_df = build_range_df(spark, size)
    with configured(spark, SMALL_BUCKETS_CONF):
        rows_reread = (
            count_rows_read(spark, lambda: table.upsert(batch_df, "all")) - size
        )
    assert rows_reread <= passes * size
    assert row_multiset(table.read()) == row_multiset(batch_df)


def test_large_upsert_between_small_batches_is_idempotent_after_failure(
    spark, tmp_path
):
    def open_table():
        return KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])

    large_df = build_range_df(spark, 10_000).union(build_range_df(spark, 5))
    with configured(spark, SMALL_BUCKETS_CONF):
        open_table().upsert(
            build_range_df(spark, 9).withColumn("value", -col("value")), "small"
        )
        with stop_before_publishing():
            open_table().upsert(large_df, "large")
        assert not open_table().has("large") and open_table().latest_label() == "small"
        open_table().upsert(large_df, "large")
        assert open_table().has("large") and open_table().latest_label() == "large"
        open_table().upsert(
            build_range_df(spark, 0), "last", clear=build_range_df(spark, 2)
        )
        open_table().upsert(large_df, "large")
        assert row_multiset(open_table().read()) == row_multiset(
            large_df.filter("value >= 2")
        )
        assert row_multiset(
            open_table().read(only=build_range_df(spark, 3))
        ) == row_multiset(large_df.filter("value = 2"))


def test_skew_detection_avoids_full_shuffle_of_uniform_hashes(spark):
    hashes_df = build_range_df(spark, 10_000).select(F.hash("key").alias(HASH_COLUMN))
    skewed = []
    assert (
        measure_shuffle(spark, lambda: skewed.extend(find_skewed_hashes(hashes_df, 4)))[
            "rows"
        ]
        < 2000
    )
    assert skewed == find_skewed_hashes(hashes_df.limit(0), 4) == []


def test_service_fact_lookup_skips_current_batch(spark, tmp_path):
    lines_df = build_lines_df(
        spark, [{"invoice_id": "A7", "period_end_date": "2025-1-1"}]
    )
    facts_df = build_service_facts(
        build_headers_df(spark, bills(A="2024-1-1 " * 5000)), lines_df
    )
    history = ServiceHistory(spark, str(tmp_path), RuleSettings())
    alerts = []
    rows_read = count_rows_read(
        spark, lambda: alerts.extend(history.absorb(facts_df, "a").alerts.collect())
    )
    assert [(alert.invoice_id, alert.copies) for alert in alerts] == [("A7", 1)]
    assert rows_read < 4 * 5000


def test_alert_diff_shuffles_new_and_stored_alerts_once(spark):
    days_df = spark.range(1000).selectExpr(
        f"string(id) AS {VENDOR}", "date '2024-01-05' AS day"
    )
    alert_cols = alert_columns(AlertType.NO_INVOICE_RECEIVED, "day", lit("overdue"))
    new_df = days_df.select(*alert_cols, lit(1).alias("copies"))
    stored_df = spark.createDataFrame(
        new_df.take(1), f"{ALERT_SCHEMA}, copies_after bigint"
    )
    changes_df = _diff_alert_counts(stored_df, new_df, tasks=2)
    changes = []
    assert (
        measure_shuffle(spark, lambda: changes.extend(changes_df.collect()))["rows"]
        == 1001
    )
    assert len(changes) == 999


def test_incremental_refresh_matches_full_run_with_null_keys_and_duplicate_ids(
    spark, tmp_path
):
    prepaid = {"invoice_date": "2020-1-5", "period_end_date": "2020-12-31"}
    edge_cases = [
        prepaid | {"invoice_id": "twice"},
        prepaid | {"invoice_id": "twice"},
        prepaid | {VENDOR: "B"},
        {"invoice_id": "A0", VENDOR: "undated", "period_end_date": "2021-6-30"},
        {},
    ]
    first_batch = bills(A="2020-1-5 2020-2-5 2020-3-5") + edge_cases
    late_batch = bills(A="2020-8-5") + edge_cases
    lines = [
        {"invoice_id": key, "period_end_date": "2022-1-1"}
        for key in ("A1", "alone", None)
    ]
    store = AlertStore(spark, str(tmp_path))
    store.refresh(build_headers_df(spark, first_batch), build_lines_df(spark), "first")
    store.refresh(
        build_headers_df(spark, late_batch), build_lines_df(spark, lines), "late"
    )
    stored = store.read().collect()
    before = Counter({row[:6]: row.copies_before for row in stored})
    after = Counter({row[:6]: row.copies_after for row in stored})
    assert before == row_multiset(
        alert_feed(build_headers_df(spark, first_batch), build_lines_df(spark))
    )
    assert after == row_multiset(
        alert_feed(
            build_headers_df(spark, first_batch + late_batch),
            build_lines_df(spark, lines),
        )
    )


@pytest.mark.parametrize("broadcast_bytes", ["-1", "1000"])
def test_reading_active_overdue_alerts_adds_one_scan_of_later_batches(
    spark, tmp_path, broadcast_bytes
):
    def build_alerts_df(first_vendor: int, last_vendor: int, message: str):
        """Build 100 overdue alerts per vendor, using a null ID for vendor 1."""
        days_df = spark.range(100 * first_vendor, 100 * (last_vendor + 1)).selectExpr(
            f"nullif(string(id div 100), '1') AS {VENDOR}",
            "date_from_unix_date(id) AS day",
        )
        alert_cols = alert_columns(AlertType.NO_INVOICE_RECEIVED, "day", lit(message))
        return days_df.select(*alert_cols, lit("month").alias("grain"))

    job = OverdueAlerts(spark, str(tmp_path))
    actual = Counter()
    amended_df = build_alerts_df(1, 2, "amended")
    retracted_df = build_alerts_df(3, 3, "first").limit(1)
    job.table.upsert(build_alerts_df(0, 3, "first"), "first")
    job.table.upsert(amended_df.limit(0), "empty")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert row_multiset(job.read()) == row_multiset(build_alerts_df(0, 3, "first"))
        job.table.upsert(amended_df.union(amended_df), "late", clear=retracted_df)
        rows_read = count_rows_read(
            spark, lambda: actual.update(row_multiset(job.read()))
        )
    assert actual == row_multiset(
        build_alerts_df(0, 0, "first").union(amended_df).union(amended_df)
    )
    assert rows_read <= 400 + 2 * 401


def test_overwritten_keys_are_sized_in_one_pass(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    actual = Counter()
    table.upsert(build_range_df(spark, 1000), "first")
    table.upsert(build_range_df(spark, 500), "second")
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        rows_read = count_rows_read(
            spark, lambda: actual.update(row_multiset(table.read()))
        )
    assert actual == row_multiset(build_range_df(spark, 1000))
    assert rows_read <= 1000 + 3 * 500


@pytest.mark.parametrize("broadcast_bytes, passes", [("10m", 5), ("-1", 7)])
def test_multiline_records_are_read_in_bounded_passes(
    spark, tmp_path, broadcast_bytes, passes
):
    # Synthetic records: empty fields, a duplicate ID, and empty, plain and quoted continuation lines.
    edge_cases = [
        ",",
        '7,"a\n\nplain\n""b""\nc"',
        '7,"a\n\nplain\n""b""\nc"',
        '8,5" disk',
    ]
    plain_records = [f"{i},plain" for i in range(5000)]
    files = {
        "id,note": plain_records + edge_cases,
        '"id","note"': edge_cases,
        '"wrapped\nid",note': edge_cases,
        "alone": [],
    }
    for i, (header, rows) in enumerate(files.items()):
        (tmp_path / f"{i}.csv").write_text("\n".join(["", header, *rows]))
    (tmp_path / "blank.csv").write_text("\n\n")
    actual = []

    def collect_records():
        records_df, headers_df = read_records(spark, str(tmp_path))
        actual.extend(
            [
                row_multiset(records_df.select("record")),
                row_multiset(headers_df.select("header")),
            ]
        )

    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}):
        assert count_rows_read(spark, collect_records) < (passes + 0.5) * len(
            plain_records
        )
    assert actual == [Counter(zip(plain_records + 3 * edge_cases)), Counter(zip(files))]


def test_read_csv_with_explicit_schema_skips_header_scan(spark, tmp_path):
    (tmp_path / "part.csv").write_text("key,value\n" + ",1\n" * 1000)
    actual = Counter()
    rows_read = count_rows_read(
        spark,
        lambda: actual.update(row_multiset(read_csv(spark, str(tmp_path), SCHEMA))),
    )
    assert actual == {(None, 1): 1000}
    assert rows_read < 3.5 * 1000
