"""CSV I/O for the alert job's two inputs and its output.

All files are parsed with the grammar in :mod:`billsentry.functions.csv_text`, regardless of their
size or line endings.
"""

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    get,
    lit,
    nullif,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import StructType

from billsentry.functions import csv_text
from billsentry.functions.cells import typed
from billsentry.operators.joins import lookup_join
from billsentry.schema import HEADER_COLUMNS, LINE_COLUMNS
from billsentry.session import materialize, stage_table
from billsentry.sources.csv_records import (
    MAX_RECORD_BYTES,
    CsvFormatError,
    read_records,
)

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


@dataclass(frozen=True)
class CsvLayout:
    """The file name and columns of a CSV export. Missing optional columns are read as null."""

    file_name: str
    columns: tuple[str, ...]
    required: tuple[str, ...]


INVOICE_CSV = CsvLayout("invoice.csv", HEADER_COLUMNS, HEADER_COLUMNS)
LINE_ITEM_CSV = CsvLayout(
    "line_item.csv",
    LINE_COLUMNS,
    ("invoice_id", "period_start_date", "period_end_date"),
)


class MissingColumnsError(ValueError):
    """Raised when a CSV file is missing required columns."""


def read_export(
    spark: SparkSession,
    folder: str,
    layout: CsvLayout,
    dates: bool = True,
    columns: Sequence[str] | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Strict variant of :func:`read_validated_export`, for jobs that need every record.

    Raises:
        CsvFormatError: Also raised if a record has more fields than its header.
    """
    df = read_validated_export(spark, folder, layout, dates, columns, max_record_bytes)
    if bad_row := df.select("overlong.record").dropna().orderBy("record").first():
        raise CsvFormatError(
            f"Too many fields in {folder}/{layout.file_name}: {bad_row.record:.200}"
        )
    return df.drop("overlong")


def read_validated_export(
    spark: SparkSession,
    folder: str,
    layout: CsvLayout,
    dates: bool = True,
    columns: Sequence[str] | None = None,
    max_record_bytes: int = MAX_RECORD_BYTES,
) -> DataFrame:
    """Read typed rows from ``<folder>/<file name>``, a single CSV file or a directory of them.

    Columns are resolved against each file's own header. Extra columns are ignored, a duplicate
    column name resolves to its first occurrence, and short records are padded with nulls. With
    ``dates=False``, dates remain strings. The files are read eagerly, and only ``columns``
    (by default, all columns of the layout) are selected.

    A record with more fields than its header, even empty ones, probably has misaligned values.
    The ``overlong`` column holds its ``file_path`` and ``record`` text, and is null otherwise.

    Raises:
        MissingColumnsError: If any file is missing a required column, or all files are empty.
        CsvFormatError: If a quote is unclosed, or a multiline record exceeds
            ``max_record_bytes``.
    """
    path, columns = f"{folder}/{layout.file_name}", columns or layout.columns
    records, headers = read_records(spark, path, max_record_bytes)
    headers = stage_table(headers, "csv-headers")
    header_names = transform(csv_text.split_fields(col("header")), csv_text.unquote)
    column_indices = [array_position("names", name).cast("int") - 1 for name in columns]
    column_mappings = headers.withColumn(
        "names", csv_text.evaluate_once(header_names)
    ).select(
        "file",
        "file_path",
        size("names").alias("width"),
        array(*column_indices).alias("places"),
        array_except(lit(sorted(layout.required)), "names").alias("absent"),
    )
    _require_columns(column_mappings, path, layout)

    field_cols = (
        get("fields", col("places")[i]).alias(name) for i, name in enumerate(columns)
    )
    overlong = when(size("fields") > col("width"), struct("file_path", "record"))
    parsed_df = (
        lookup_join(records, column_mappings, ["file"])
        .withColumn(
            "fields", csv_text.evaluate_once(csv_text.split_fields(col("record")))
        )
        .select(*field_cols, overlong.alias("overlong"))
        .withColumns({name: csv_text.unquote(col(name)) for name in columns})
    )
    return materialize(typed(parsed_df, dates))


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read files written by :func:`write_csv`, assuming their columns match ``schema``."""
    field_cols = (
        csv_text.unquote(nullif(get("fields", i), lit("")))
        .cast(f.dataType)
        .alias(f.name)
        for i, f in enumerate(StructType.fromDDL(schema))
    )
    fields = csv_text.evaluate_once(csv_text.split_fields(col("record")))
    records = read_records(spark, path, max_record_bytes=sys.maxsize).records
    return records.select(fields.alias("fields")).select(*field_cols)


def write_csv(df: DataFrame, path: str, compression: str | None = None) -> None:
    """Write CSV part files with headers to a new directory, preserving all text untrimmed."""
    df.write.options(**_CSV_OPTIONS).csv(path, compression=compression)


def _require_columns(column_mappings: DataFrame, path: str, layout: CsvLayout) -> None:
    mapping = column_mappings.orderBy(size("absent") == 0, "file_path").first()
    if mapping is None:
        raise MissingColumnsError(
            f"{path} has no header; it needs {', '.join(layout.required)}"
        )
    if mapping.absent:
        raise MissingColumnsError(
            f"{mapping.file_path} lacks the columns {', '.join(mapping.absent)}"
        )
