"""Data quality checks for input problems that the alert rules silently ignore."""

from collections.abc import Mapping
from functools import reduce
from itertools import starmap
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    greatest,
    lit,
    min_by,
    posexplode,
    struct,
    translate,
    trim,
    unix_date,
    when,
)

from billsentry.functions.cells import (
    parse_amount_cell,
    parse_date_cell,
    is_date_column,
    parse_text_cell,
)
from billsentry.functions.money import coalesce_zero
from billsentry.functions.periods import MONTH, month_index
from billsentry.operators.current import get_current_headers, get_current_lines
from billsentry.operators.joins import lookup_join
from billsentry.schema import ITEM, TOTAL_TYPE, VENDOR


def profile_input_quality(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return missing, invalid and distinct counts and the date range of every string column."""
    return reduce(DataFrame.unionByName, starmap(_profile_columns, raw_tables.items()))


def reconcile_lines(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Check whether each invoice's current lines sum to its current header amount.

    The ``status`` is the first that applies of ``no_header``, ``no_lines``, ``unreadable`` (an
    amount is null), ``match`` and ``mismatch``.
    """
    header_amounts = get_current_headers(headers).select(
        "invoice_id",
        col("total_amount").alias("header_amount"),
        lit(True).alias("has_header"),
    )
    line_totals = (
        get_current_lines(lines)
        .filter(col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            count("*").alias("line_count"),
            count("total_amount").alias("readable"),
            F.sum("total_amount").alias("line_amount"),
        )
    )
    difference = (col("header_amount") - col("line_amount")).cast(TOTAL_TYPE)
    status = (
        when(col("has_header").isNull(), "no_header")
        .when(col("line_count").isNull(), "no_lines")
        .when(difference.isNull() | (col("readable") < col("line_count")), "unreadable")
        .when(difference == 0, "match")
        .otherwise("mismatch")
    )
    return header_amounts.join(line_totals, "invoice_id", "full").select(
        "invoice_id",
        "header_amount",
        coalesce("line_count", lit(0)).alias("line_count"),
        "line_amount",
        difference.alias("difference"),
        status.alias("status"),
    )


def find_mapping_conflicts(lines: DataFrame) -> DataFrame:
    """Find raw lines mapped to multiple canonical items, with the first and last item received."""
    sort_key = struct("received_at", ITEM)
    return (
        lines.dropna(subset=["line_item_id", ITEM])
        .groupBy("line_item_id")
        .agg(
            count("*").alias("mapped_rows"),
            count_distinct(ITEM).alias("canonical_count"),
            F.min(sort_key)[ITEM].alias("first_canonical_id"),
            F.max(sort_key)[ITEM].alias("last_canonical_id"),
        )
        .filter(col("canonical_count") > 1)
    )


def vendor_id_variants(headers: DataFrame) -> DataFrame:
    """Find vendor ids that differ from a more frequent id only in case or surrounding spaces.

    The rules treat each variant as a separate vendor, so the real vendor appears to miss an
    invoice. The most frequent spelling is canonical, with ties broken by the smallest id. The
    output can be used as vendor links.
    """
    id_counts = (
        headers.filter(col(VENDOR).isNotNull())
        .groupBy(VENDOR)
        .agg(count("*").alias("invoice_rows"))
        .withColumn("plain", translate(trim(VENDOR), ascii_uppercase, ascii_lowercase))
    )
    most_frequent_id = min_by(VENDOR, struct(-col("invoice_rows"), VENDOR))
    canonical_ids = id_counts.groupBy("plain").agg(
        most_frequent_id.alias("same_as_vendor_id")
    )
    return (
        lookup_join(id_counts, canonical_ids, ["plain"])
        .filter(col(VENDOR) != col("same_as_vendor_id"))
        .select(VENDOR, "same_as_vendor_id", "invoice_rows")
    )


def month_completeness(headers: DataFrame) -> DataFrame:
    """Return cumulative header counts and spend by invoice month and arrival delay in months.

    There is one row for each delay at which new data arrived; early and migrated rows have a delay
    of 0. This shows how far back late-arriving data changes alerts, and which months to backfill.
    """
    delay = greatest(month_index("received_at") - month_index("invoice_date"), lit(0))
    month_window = Window.partitionBy("period_start")
    cumulative_window = month_window.orderBy("months_later")
    arrived_rows = F.sum("rows").over(cumulative_window)
    return (
        headers.filter(col("invoice_date").isNotNull())
        .groupBy(
            MONTH.start("invoice_date").alias("period_start"),
            delay.alias("months_later"),
        )
        .agg(count("*").alias("rows"), F.sum("total_amount").alias("spend"))
        .select(
            "period_start",
            "months_later",
            arrived_rows.alias("arrived_rows"),
            (arrived_rows / F.sum("rows").over(month_window)).alias("arrived_share"),
            coalesce_zero(F.sum("spend").over(cumulative_window)).alias(
                "arrived_spend"
            ),
        )
    )


def _profile_columns(table: str, raw: DataFrame) -> DataFrame:
    """Profile all string columns in one scan, grouping equal values so each is parsed only once."""
    string_columns = [col_name for col_name, dtype in raw.dtypes if dtype == "string"]
    cell = col("cell")
    col_name = col("column_name")
    is_date = col_name.isin(*filter(is_date_column, string_columns))
    is_amount = col_name == "total_amount"
    is_text = ~is_date & ~is_amount
    is_missing = parse_text_cell(cell).isNull()
    # Different strings can parse to the same date or amount, whereas text values stay distinct.
    parsed = coalesce(unix_date("day"), "amount")

    def count_cells_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")))

    profile = (
        raw.select(posexplode(array(*string_columns)).alias("place", "cell"))
        .groupBy("place", "cell")
        .count()
        .withColumn("column_name", lit(string_columns)[col("place")])
        .withColumn("day", when(is_date, parse_date_cell(cell)))
        .withColumn("amount", when(is_amount, parse_amount_cell(cell)))
        .groupBy(col_name)
        .agg(
            F.sum("count").alias("row_count"),
            count_cells_where(is_missing).alias("missing"),
            count_cells_where(~is_text & ~is_missing & parsed.isNull()).alias(
                "invalid"
            ),
            (count_if(is_text & ~is_missing) + count_distinct(parsed)).alias(
                "distinct_values"
            ),
            F.min("day").alias("earliest"),
            F.max("day").alias("latest"),
        )
    )
    column_names_df = raw.sparkSession.tvf.explode(lit(string_columns)).toDF(
        "column_name"
    )
    return (
        column_names_df.join(profile, "column_name", "left")
        .select(lit(table).alias("table_name"), "*")
        .fillna(0)
    )
