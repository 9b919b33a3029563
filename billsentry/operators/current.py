"""Deduplicate headers and lines to the current version of each record.

The current row for an id has the latest ``received_at``, with nulls ordered first. Ties resolve
to the greatest values, compared column by column. Rows with a null id are dropped.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from billsentry.operators.joins import lookup_join
from billsentry.schema import HEADER_COLUMNS, LINE_COLUMNS


def get_current_headers(headers: DataFrame, through: str = "total_amount") -> DataFrame:
    """Return the latest header per ``invoice_id``, with columns up to and including ``through``."""
    return _get_latest_records(headers, "invoice_id", HEADER_COLUMNS, through)


def get_current_lines(lines: DataFrame, through: str = "total_amount") -> DataFrame:
    """Return the latest line per ``line_item_id``, with columns up to and including ``through``."""
    return _get_latest_records(lines, "line_item_id", LINE_COLUMNS, through)


def get_billed_lines(
    headers: DataFrame, lines: DataFrame, through: str = "total_amount"
) -> DataFrame:
    """Inner join current lines to current headers, adding the vendor and invoice date."""
    invoices = get_current_headers(headers, through="invoice_date")
    return lookup_join(get_current_lines(lines, through), invoices, ["invoice_id"])


def received_before(day: date) -> Column:
    """Match rows received before ``day``. Migrated rows have no timestamp and always match."""
    return col("received_at").isNull() | (
        col("received_at") < lit(day).cast("timestamp_ntz")
    )


def _get_latest_records(
    df: DataFrame, key: str, data_cols: Sequence[str], through: str
) -> DataFrame:
    # Later columns cannot affect the result for earlier ones, so they need not be read. Unlike a
    # window, an aggregate combines the versions of a hot key before the shuffle.
    columns = [*data_cols, "received_at"]
    selected_cols = columns[: columns.index(through) + 1]
    version = struct(
        "received_at",
        *(name for name in data_cols if name in selected_cols and name != key)
    )
    return (
        df.filter(col(key).isNotNull())
        .groupBy(key)
        .agg(F.max(version).alias("version"))
        .select(key, "version.*")
        .select(*selected_cols)
    )
