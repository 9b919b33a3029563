"""Parse and validate uploaded CSV files, which are stored as one table row per file.

Each file is split into records by the task that reads it. The records are then repartitioned
across all tasks, so parsing and casting a very large file is parallelized. An invalid file or
record is rejected without affecting the others.
"""

from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    coalesce,
    col,
    count,
    count_if,
    expr,
    get,
    lit,
    nullif,
    posexplode,
    sha2,
    size,
    transform,
    when,
)

from billsentry.functions import csv_text
from billsentry.functions.cells import typed
from billsentry.operators.joins import lookup_join, spread
from billsentry.session import materialize
from billsentry.sources.csv_files import INVOICE_CSV, LINE_ITEM_CSV, CsvLayout

RECORDS_PER_CHUNK = 500


def inspect_files(uploads: DataFrame) -> DataFrame:
    """Add ``header``, ``absent_columns`` and ``status`` columns for each file.

    The status is the first of ``unknown_name``, ``empty``, ``missing_columns`` and ``ok`` that
    applies.
    """
    required_columns = coalesce(
        *(
            when(col("file_name") == layout.file_name, lit(sorted(layout.required)))
            for layout in (INVOICE_CSV, LINE_ITEM_CSV)
        )
    )
    header_names = transform(csv_text.split_fields(col("header")), csv_text.unquote)
    missing_columns = nullif(
        array_join(array_except(required_columns, "header"), ","), lit("")
    )
    status = (
        when(required_columns.isNull(), "unknown_name")
        .when(col("header").isNull(), "empty")
        .when(col("absent_columns").isNotNull(), "missing_columns")
        .otherwise("ok")
    )
    return (
        uploads.withColumn(
            "header",
            csv_text.evaluate_once(csv_text.extract_header_record(col("file_text"))),
        )
        .withColumn("header", csv_text.evaluate_once(header_names))
        .withColumn("absent_columns", missing_columns)
        .withColumn("status", status)
    )


def rejected_files(uploads: DataFrame) -> DataFrame:
    """Return the files that fail validation, with a ``reason`` and missing columns as ``detail``."""
    return (
        inspect_files(uploads)
        .filter(col("status") != "ok")
        .select(
            "upload_id",
            "file_name",
            lit(None).cast("int").alias("record_number"),
            col("status").alias("reason"),
            col("absent_columns").alias("detail"),
        )
    )


@dataclass(frozen=True)
class UploadedRecords:
    """The data records of all accepted files for one layout, with columns resolved by name."""

    layout: CsvLayout
    records: DataFrame

    @classmethod
    def of(cls, uploads: DataFrame, layout: CsvLayout) -> "UploadedRecords":
        files = inspect_files(uploads.filter(col("file_name") == layout.file_name))
        column_indices = array(
            *(array_position("header", name) - 1 for name in layout.columns)
        )
        accepted_files = files.filter(col("status") == "ok").withColumn(
            "places", column_indices
        )
        field_cols = (
            get("fields", col("places")[i].cast("int")).alias(name)
            for i, name in enumerate(layout.columns)
        )
        overlong = when(col("surplus") > 0, col("record")).alias("overlong")
        records = (
            _parse_data_records(accepted_files)
            .select("upload_id", "record_number", overlong, *field_cols)
            .withColumns({name: csv_text.unquote(col(name)) for name in layout.columns})
        )
        return cls(layout, records)

    def materialized(self) -> "UploadedRecords":
        """Return a materialized copy, so that repeated reads parse the records only once."""
        return replace(self, records=materialize(self.records))

    def rows(self, dates: bool = True) -> DataFrame:
        """Return valid, typed rows with their ``upload_id``. Short records are padded with nulls."""
        valid_df = self.records.filter(col("overlong").isNull())
        return typed(valid_df.select("upload_id", *self.layout.columns), dates)

    def rejected(self) -> DataFrame:
        """Return records with more fields than their header, in the :func:`rejected_files` schema."""
        return self.records.filter(col("overlong").isNotNull()).select(
            "upload_id",
            lit(self.layout.file_name).alias("file_name"),
            "record_number",
            lit("too_many_fields").alias("reason"),
            col("overlong").alias("detail"),
        )


def audit_uploads(uploads: DataFrame) -> DataFrame:
    """Report each file's status, ragged record counts, and first upload with identical content.

    Duplicates are detected by SHA-256 digest, so the comparison does not shuffle file contents.
    """
    files = inspect_files(uploads)
    is_readable = col("status").isin("ok", "missing_columns")
    count_aggs = {
        "records": count("*"),
        "short_records": count_if(col("surplus") < 0),
        "long_records": count_if(col("surplus") > 0),
    }
    record_counts = (
        _parse_data_records(files.filter(is_readable))
        .groupBy("upload_id")
        .agg(*(agg.alias(name) for name, agg in count_aggs.items()))
    )
    digests = materialize(
        files.withColumn("digest", sha2("file_text", 256)).drop("file_text", "header")
    )
    first_uploads = (
        digests.filter(col("digest").isNotNull())
        .groupBy("file_name", "digest")
        .agg(F.min("upload_id").alias("first_upload_id"))
    )
    return (
        lookup_join(digests, first_uploads, ["file_name", "digest"], "left")
        .join(record_counts, "upload_id", "left")
        .select(
            "upload_id",
            "status",
            "absent_columns",
            *(
                when(is_readable, coalesce(name, lit(0))).alias(name)
                for name in count_aggs
            ),
            coalesce("first_upload_id", "upload_id").alias("first_upload_id"),
        )
    )


def _parse_data_records(files: DataFrame) -> DataFrame:
    """Explode files into one row per data record, with its parsed ``fields``.

    ``surplus`` is the record's field count minus the header's.
    """
    exploded = posexplode(csv_text.records(col("file_text"))).alias(
        "record_number", "record"
    )
    records = (
        files.withColumn("width", size("header"))
        .select("*", exploded)
        .filter(col("record_number") > 0)
        .drop("file_text", "header")
    )
    return (
        spread(records, "upload_id", expr(f"record_number div {RECORDS_PER_CHUNK}"))
        .withColumn(
            "fields", csv_text.evaluate_once(csv_text.split_fields(col("record")))
        )
        .withColumn("surplus", size("fields") - col("width"))
    )
