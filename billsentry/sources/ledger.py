"""Readers for a directory of exported Parquet tables."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from billsentry.functions.cells import typed
from billsentry.schema import RAW_SCHEMAS
from billsentry.sources.csv_files import (
    INVOICE_CSV,
    LINE_ITEM_CSV,
    CsvLayout,
    write_csv,
)


@dataclass(frozen=True)
class Ledger:
    """The tables in ``folder``, each stored as a file or directory named ``<name>.parquet``."""

    spark: SparkSession
    folder: str

    def raw(self, table_name: str) -> DataFrame:
        """Read a table as exported, using its declared schema."""
        return self.spark.read.schema(RAW_SCHEMAS[table_name]).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def export_csv(self, output_dir: str, compression: str | None = None) -> None:
        """Export raw invoice headers and line items as CSV input for the alert job."""

        def export_table(table_name: str, layout: CsvLayout) -> None:
            df = self.raw(table_name).select(*layout.columns)
            write_csv(df, f"{output_dir}/{layout.file_name}", compression)

        with ThreadPoolExecutor(max_workers=2) as pool:
            list(
                pool.map(
                    export_table,
                    ("invoices", "invoice_lines"),
                    (INVOICE_CSV, LINE_ITEM_CSV),
                )
            )

    @cached_property
    def headers(self) -> DataFrame:
        """Typed invoice headers, one row per delivery."""
        return typed(self.raw("invoices"))

    @cached_property
    def lines(self) -> DataFrame:
        """Typed line items, one row per delivery."""
        return typed(self.raw("invoice_lines"))

    @cached_property
    def subscriptions(self) -> DataFrame:
        """Typed invoice headers from the separate subscription ledger, one row per delivery."""
        return typed(self.raw("subscription_invoices"))

    @cached_property
    def items(self) -> DataFrame:
        """The catalogue of canonical items."""
        return typed(self.raw("canonical_line_items")).dropna(
            subset="canonical_line_item_id"
        )

    @cached_property
    def corrections(self) -> DataFrame:
        """Typed corrections to invoice headers, one row per delivery."""
        return typed(self.raw("invoice_corrections"))

    @cached_property
    def links(self) -> DataFrame:
        """Pairs of vendor IDs identified as the same business."""
        return typed(self.raw("vendor_links"))

    @cached_property
    def uploads(self) -> DataFrame:
        """Uploaded CSV files, one row per file."""
        return self.raw("csv_uploads")
