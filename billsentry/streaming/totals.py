"""Streaming jobs that maintain running aggregates and upsert the changed rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, datediff, lit, window
from pyspark.sql.streaming import StreamingQuery

from billsentry.functions.cells import typed, typed_column
from billsentry.operators.activity import filter_attributed, aggregate_vendor_periods
from billsentry.schema import (
    HEADER_COLUMNS,
    HEADER_SCHEMA,
    RAW_SCHEMAS,
    TOTAL_TYPE,
    VENDOR,
)
from billsentry.sources.tables import KeyedTable
from billsentry.streaming.job import StreamingJob, trigger


class InvoiceIngestion(StreamingJob):
    """Ingest typed invoices, deduplicating redeliveries and quarantining rows without an ID.

    The query is stateless. Each micro-batch is merged with the stored rows for its invoice IDs,
    so a redelivery is deduplicated no matter how late it arrives.
    """

    schema = (
        f"{HEADER_SCHEMA}, deliveries bigint, "
        "first_received_at timestamp_ntz, last_received_at timestamp_ntz"
    )
    keys = HEADER_COLUMNS

    def transform(self, invoices: DataFrame) -> DataFrame:
        return (
            typed(invoices)
            .filter(col("invoice_id").isNotNull())
            .select(
                *HEADER_COLUMNS,
                lit(1).alias("deliveries"),
                col("received_at").alias("first_received_at"),
                col("received_at").alias("last_received_at"),
            )
        )

    def store(self, table: KeyedTable, batch_df: DataFrame, label: str) -> None:
        merged_df = (
            batch_df.unionByName(table.read(only=batch_df))
            .groupBy(*HEADER_COLUMNS)
            .agg(
                F.sum("deliveries").alias("deliveries"),
                F.min("first_received_at").alias("first_received_at"),
                F.max("last_received_at").alias("last_received_at"),
            )
        )
        table.upsert(merged_df, label)

    def start(
        self, invoices: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        quarantine_query = (
            invoices.filter(typed_column("invoice_id").isNull())
            .writeStream.trigger(**trigger(every))
            .option("checkpointLocation", f"{self.folder}/quarantine_checkpoint")
            .start(f"{self.folder}/quarantine", format="parquet")
        )
        return [*super().start(invoices, every=every), quarantine_query]

    def quarantined(self) -> DataFrame:
        """Return the raw rows that were quarantined for a missing invoice ID."""
        return self.spark.read.schema(RAW_SCHEMAS["invoices"]).parquet(
            f"{self.folder}/quarantine"
        )


class MonthlySpend(StreamingJob):
    """Aggregate row count, spend and first invoice date per vendor and billed month."""

    schema = (
        f"{VENDOR} string, period_start date, invoice_rows bigint, spend {TOTAL_TYPE}, "
        "first_invoice_date date"
    )
    keys = (VENDOR, "period_start")

    def transform(self, invoices: DataFrame) -> DataFrame:
        return aggregate_vendor_periods(filter_attributed(typed(invoices))).drop(
            "last_invoice_date"
        )


class ArrivalLateness(StreamingJob):
    """Track invoice arrival delay over a 7-day sliding window with a 1-day slide.

    Late invoices cause false-positive overdue alerts, so rising delays make those less reliable.
    """

    schema = (
        "week_start date, arrivals bigint, undated bigint, late_rows bigint, "
        "mean_delay_days double, max_delay_days int"
    )
    keys = ("week_start",)
    late_after_days = 30

    def transform(self, invoices: DataFrame) -> DataFrame:
        delay = col("delay")
        return (
            typed(invoices)
            .select(
                "received_at", datediff("received_at", "invoice_date").alias("delay")
            )
            .groupBy(window("received_at", "7 days", "1 day"))
            .agg(
                count("*").alias("arrivals"),
                count_if(delay.isNull()).alias("undated"),
                count_if(delay > self.late_after_days).alias("late_rows"),
                avg(delay).alias("mean_delay_days"),
                F.max(delay).alias("max_delay_days"),
            )
            .withColumn("week_start", col("window.start").cast("date"))
            .drop("window")
        )
