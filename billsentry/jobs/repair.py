"""Impute dates and amounts missing from an export, using the rest of the ledger.

A header without a date belongs to no period and triggers false overdue alerts. A header without an
amount understates spend.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    lit,
    min_by,
    struct,
    when,
)

from billsentry.functions.cells import typed_column
from billsentry.operators.current import get_current_headers, get_current_lines
from billsentry.operators.joins import lookup_join
from billsentry.schema import AMOUNT_TYPE, HEADER_COLUMNS, VENDOR
from billsentry.session import stage_table
from billsentry.sources.versions import publish_table


def publish_repaired_headers(
    headers: DataFrame, lines: DataFrame, table_dir: str
) -> str:
    """Publish :func:`repair_headers` output as a new version of ``table_dir``; return its path."""
    return publish_table(repair_headers(headers, lines), table_dir, "repaired")


def repair_headers(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return current headers with null ``invoice_date`` and ``total_amount`` imputed if possible.

    The date is the due date minus the vendor's payment terms (see :func:`infer_payment_terms`). The
    amount is the sum of the current lines, provided there is at least one and none has a null
    amount. A value out of range for its column stays null, and imputed values are never used to
    impute others. ``date_status`` and ``amount_status`` are ``given``, ``repaired`` or ``missing``.

    Only headers with a missing value are joined.
    """
    current_headers = stage_table(get_current_headers(headers), "current-headers")
    line_totals = (
        get_current_lines(lines)
        .groupBy("invoice_id")
        .agg(
            when(count("total_amount") == count("*"), F.sum("total_amount")).alias(
                "billed"
            )
        )
    )
    is_complete = col("invoice_date").isNotNull() & col("total_amount").isNotNull()
    imputed_headers = (
        lookup_join(
            current_headers.filter(~is_complete),
            infer_payment_terms(current_headers),
            [VENDOR],
            "left",
        )
        .join(line_totals, "invoice_id", "left")
        .withColumn("derived_date", date_sub("due_date", col("terms")))
        .withColumns(
            _impute_with_status(
                "invoice_date", typed_column("derived_date", "date"), "date_status"
            )
        )
        .withColumns(
            _impute_with_status(
                "total_amount", col("billed").try_cast(AMOUNT_TYPE), "amount_status"
            )
        )
    )
    status_columns = dict.fromkeys(("date_status", "amount_status"), lit("given"))
    complete_headers = current_headers.filter(is_complete).withColumns(status_columns)
    return complete_headers.unionByName(
        imputed_headers.select(*HEADER_COLUMNS, *status_columns)
    )


def infer_payment_terms(current_headers: DataFrame) -> DataFrame:
    """Return each vendor's most frequent days from invoice to due date; ties go to the shortest."""
    return (
        current_headers.select(
            VENDOR, datediff("due_date", "invoice_date").alias("terms")
        )
        .dropna()
        .groupBy(VENDOR, "terms")
        .count()
        .groupBy(VENDOR)
        .agg(min_by("terms", struct(-col("count"), "terms")).alias("terms"))
    )


def _impute_with_status(
    column_name: str, fallback: Column, status_column: str
) -> dict[str, Column]:
    status = when(col(column_name).isNotNull(), "given").when(
        fallback.isNotNull(), "repaired"
    )
    return {
        column_name: coalesce(column_name, fallback),
        status_column: status.otherwise("missing"),
    }
