"""Check that per-task memory stays bounded for text that compresses well on disk."""

from datetime import date

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr, lit, repeat, spark_partition_id

from billsentry.jobs.backfill import MonthlyFeed
from billsentry.rules.alert import AlertType, alert_columns
from billsentry.schema import VENDOR
from billsentry.sources.tables import KeyedTable
from tests.builders import row_multiset, configured, get_physical_plan

SCHEMA = "key string, text string"
TASK_BYTES = 200_000
SMALL_TASKS_CONF = {"spark.sql.files.maxPartitionBytes": str(TASK_BYTES)}


def build_text_df(spark, num_rows: int, word: str = "overdue"):
    text = repeat(lit(word), 30)
    return spark.range(num_rows).select(
        expr("md5(string(id)) AS key"), text.alias("text")
    )


def max_file_memory_bytes(directory) -> int:
    return max(
        pq.ParquetFile(file).read().nbytes for file in directory.rglob("*.parquet")
    )


def test_sorted_files_and_buckets_are_bounded_by_in_memory_size(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    text_df = build_text_df(spark, 12_000)
    with configured(spark, SMALL_TASKS_CONF):
        table.upsert(text_df, "all")
    assert list(tmp_path.glob("*/buckets"))
    assert max_file_memory_bytes(tmp_path) < 1.5 * TASK_BYTES
    assert row_multiset(table.read()) == row_multiset(text_df)


def test_read_partitions_stay_bounded_with_many_updated_keys(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key", "text"])
    with configured(
        spark, SMALL_TASKS_CONF | {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        table.upsert(build_text_df(spark, 2000), "first")
        table.upsert(build_text_df(spark, 1500), "second")
        result_pdf = table.read().withColumn("task", spark_partition_id()).toPandas()
    assert result_pdf.key.is_unique and len(result_pdf) == 2000
    assert result_pdf.text.str.len().groupby(result_pdf.task).sum().max() < TASK_BYTES


def test_superseded_rows_are_dropped_without_sort_merge_join(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    table.upsert(build_text_df(spark, 2000), "first")
    table.upsert(build_text_df(spark, 2000, "amended"), "second")
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "0",
    }
    with configured(spark, settings):
        assert "SortMergeJoin" not in get_physical_plan(table.read())
        assert row_multiset(table.read()) == row_multiset(
            build_text_df(spark, 2000, "amended")
        )


def test_month_with_many_duplicate_alerts_is_written_by_multiple_tasks(spark, tmp_path):
    text_df = build_text_df(spark, 5000).withColumns(
        {"day": lit(date(2024, 1, 5)), VENDOR: lit("A")}
    )
    alerts = text_df.select(
        alert_columns(AlertType.NO_INVOICE_RECEIVED, "day", col("text"))
    )
    feed = MonthlyFeed(spark, str(tmp_path))
    with configured(spark, SMALL_TASKS_CONF):
        feed.store(alerts)
    assert max_file_memory_bytes(tmp_path) < 1.5 * TASK_BYTES
    assert row_multiset(feed.read().drop("backfilled")) == row_multiset(alerts)
