"""Check the physical plans and partition sizes that queries need to scale to a large cluster."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, md5, spark_partition_id, when

from billsentry import RuleSettings, alert_feed
from billsentry.jobs.history import ServiceHistory, build_service_facts
from billsentry.operators.activity import invoice_gaps
from billsentry.operators.current import get_billed_lines
from billsentry.operators.joins import (
    broadcast_if_small,
    count_duplicates,
    expand_duplicates,
    lookup_join,
)
from billsentry.operators.ordering import with_row_number
from billsentry.plans.catalog import QUERIES
from billsentry.reports.suspects import duplicate_suspects
from billsentry.rules.accrual import accrual_alerts
from billsentry.schema import ITEM, VENDOR
from tests.builders import configured, get_physical_plan

ROW_COUNT = 150_000
# Simulate a large cluster on small data: disable auto-broadcast and lower AQE size limits to 1 KB.
SMALL_SCALE_CONF = {
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def build_skewed_df(spark, *skewed_columns: str) -> DataFrame:
    """Build a typed DataFrame usable as either headers or lines.

    A third of the rows share a single hot key in each of `skewed_columns`.
    """

    def build_id_column(name: str):
        unique_id = md5(col("id").cast("string"))
        return (
            when(col("id") % 3 == 0, "hot").otherwise(unique_id)
            if name in skewed_columns
            else unique_id
        )

    base_date = lit("2023-01-01").cast("date")
    return spark.range(ROW_COUNT, numPartitions=16).withColumns(
        {
            name: build_id_column(name)
            for name in ("invoice_id", "line_item_id", VENDOR, ITEM)
        }
        | dict.fromkeys(
            ["invoice_date", "due_date", "period_start_date", "received_at"], base_date
        )
        | {
            "period_end_date": base_date + 365,
            "total_amount": lit(5).cast("decimal(18,2)"),
        }
    )


def joined_to_own_counts(rows: DataFrame) -> DataFrame:
    return lookup_join(rows, rows.groupBy(VENDOR).count(), [VENDOR], "left")


@pytest.mark.parametrize(
    ("hot", "operator"),
    [
        pytest.param(VENDOR, joined_to_own_counts, id="lookup"),
        pytest.param(VENDOR, invoice_gaps, id="gaps"),
        pytest.param(
            VENDOR,
            lambda rows: with_row_number(rows, [VENDOR], "place"),
            id="numbering",
        ),
        pytest.param(
            VENDOR,
            lambda rows: expand_duplicates(count_duplicates(rows[[VENDOR]])),
            id="copies",
        ),
        pytest.param(VENDOR, duplicate_suspects, id="duplicates"),
        pytest.param(
            "invoice_id", lambda rows: accrual_alerts(rows, rows), id="accrual"
        ),
        pytest.param(
            "invoice_id", lambda rows: get_billed_lines(rows, rows), id="billed lines"
        ),
    ],
)
def test_hot_key_is_split_across_partitions(spark, hot, operator):
    with configured(spark, SMALL_SCALE_CONF):
        result_df = operator(build_skewed_df(spark, hot)).withColumn(
            "task", spark_partition_id()
        )
        partition_sizes = (
            result_df.toArrow()["task"].value_counts().field("counts").to_pylist()
        )
    assert sum(partition_sizes) >= ROW_COUNT / 3 - 1
    assert max(partition_sizes) < ROW_COUNT / 5


def test_duplicate_headers_are_stored_as_a_count(spark, tmp_path):
    duplicates_df = build_skewed_df(spark, "invoice_id", VENDOR).filter(
        "invoice_id = 'hot'"
    )
    history = ServiceHistory(spark, str(tmp_path), RuleSettings())
    alerts = history.absorb(
        build_service_facts(duplicates_df, duplicates_df), "batch"
    ).alerts
    assert [alert.copies for alert in alerts.collect()] == [ROW_COUNT // 3]
    assert spark.read.parquet(f"{tmp_path}/*").count() == 2


def test_lookup_join_warns_when_skew_join_is_disabled(spark):
    with configured(spark, {"spark.sql.adaptive.skewJoin.enabled": "false"}):
        with pytest.warns(UserWarning, match="Hot join keys"):
            joined_to_own_counts(build_skewed_df(spark, VENDOR))


def test_invoice_gaps_shuffles_all_headers_only_once(messy):
    gaps_df = invoice_gaps(messy.headers)
    gaps_df.collect()
    plan = get_physical_plan(gaps_df).split("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 1)


@pytest.mark.parametrize(
    ("threshold", "expected"), [("-1", False), ("20k", False), ("1m", True)]
)
def test_aggregate_is_broadcast_only_below_session_threshold(
    spark, threshold, expected
):
    aggregated_df = (
        spark.range(10**4).groupBy(expr("id % 100 AS id")).agg(lit("x" * 500))
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        joined_df = lookup_join(
            spark.range(10**9), broadcast_if_small(aggregated_df), ["id"]
        )
        assert ("BroadcastHashJoin" in get_physical_plan(joined_df)) == expected


def test_vendor_rules_share_one_scan_and_shuffle(messy):
    feed = alert_feed(messy.headers, messy.lines).filter("alert_type != 2")
    feed.collect()
    plan = get_physical_plan(feed).split("== Initial Plan ==")[0]
    assert (plan.count("FileScan"), plan.count("ReusedExchange")) == (1, 3)
    assert "Python" not in plan and "Join" not in plan


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("vendor_not_seen_in_a_while", {VENDOR, "invoice_date", "invoice_id"}),
        ("large_month_increase_mtd", {VENDOR, "invoice_date", "total_amount"}),
        ("no_invoice_received_monthly", {VENDOR, "invoice_date"}),
        ("latest_period_end", {"invoice_id", "period_end_date"}),
        ("approx_line_amount_quantiles", {ITEM, "total_amount"}),
    ],
)
def test_query_prunes_unused_columns(spark, messy_dir, name, columns):
    with configured(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        read_schemas = re.findall(
            r"ReadSchema: struct<(.*)>",
            get_physical_plan(QUERIES[name](spark, messy_dir)),
        )
    assert {
        field.split(":")[0] for schema in read_schemas for field in schema.split(",")
    } == columns
