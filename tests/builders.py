"""Test data builders and helpers for comparing results."""

import csv
import textwrap
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from billsentry import typed
from billsentry.schema import RAW_SCHEMAS, VENDOR
from billsentry.sources.versions import VersionedFolder

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "timestamp_ntz": pa.timestamp("us"),
}


def build_raw_table(table_name: str, rows: list[dict] | str) -> pa.Table:
    """Build a raw Arrow table from dicts or CSV text. Omitted columns are null."""
    if isinstance(rows, str):
        rows = list(csv.DictReader(textwrap.dedent(rows).strip().splitlines()))
    fields = (field.split() for field in RAW_SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in fields])
    return pa.Table.from_pylist(rows, schema)


def write_tables(folder: Path, **tables: list[dict] | str) -> str:
    """Write all raw tables to ``folder`` and return its path. Omitted tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in RAW_SCHEMAS:
        pq.write_table(
            build_raw_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def build_raw_df(
    spark: SparkSession, table_name: str, rows: list[dict] | str
) -> DataFrame:
    return spark.createDataFrame(
        build_raw_table(table_name, rows), RAW_SCHEMAS[table_name]
    )


def build_headers_df(spark: SparkSession, rows: list[dict] | str) -> DataFrame:
    return typed(build_raw_df(spark, "invoices", rows))


def build_lines_df(spark: SparkSession, rows: list[dict] | str = ()) -> DataFrame:
    return typed(build_raw_df(spark, "invoice_lines", rows))


def bills(**dates_by_vendor: str) -> list[dict]:
    """Build one invoice header for each of a vendor's space-separated dates."""
    return [
        {"invoice_id": f"{vendor}{index}", VENDOR: vendor, "invoice_date": invoice_date}
        for vendor, dates in dates_by_vendor.items()
        for index, invoice_date in enumerate(dates.split())
    ]


def row_multiset(df: DataFrame) -> Counter:
    """Collect the rows as a multiset of tuples for order-independent comparison."""
    return Counter(map(tuple, df.collect()))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def measure_shuffle(spark: SparkSession, action: Callable[[], object]) -> Counter:
    """Run ``action`` and return its shuffle write metrics, keyed by ``rows`` and ``bytes``."""
    sc = spark.sparkContext._jsc.sc()
    metrics = Counter()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    for stage_id in filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids):
        stage = sc.statusStore().lastStageAttempt(stage_id)
        metrics.update(
            rows=stage.shuffleWriteRecords(), bytes=stage.shuffleWriteBytes()
        )
    return metrics


def count_rows_read(spark: SparkSession, action: Callable[[], object]) -> int:
    """Run ``action`` and return the number of rows it reads from files."""
    sc = spark.sparkContext._jsc.sc()
    first_stage_id = sc.dagScheduler().nextStageId()
    action()
    sc.listenerBus().waitUntilEmpty()
    stage_ids = range(first_stage_id, sc.dagScheduler().nextStageId())
    tracked_ids = filter(spark.sparkContext.statusTracker().getStageInfo, stage_ids)
    return sum(
        sc.statusStore().lastStageAttempt(stage_id).inputRecords()
        for stage_id in tracked_ids
    )


@contextmanager
def configured(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily override the session config, restoring it on exit."""
    original_settings = {key: spark.conf.get(key) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(folder_name: str = "") -> Iterator[None]:
    """Inject and expect a crash between writing a version of ``folder_name`` and publishing it."""
    original_publishing = VersionedFolder.publishing

    @contextmanager
    def fail_before_publish(folder, label):
        with original_publishing(folder, label) as version:
            yield version
            if folder.path.endswith(folder_name):
                raise RuntimeError("simulated stop")

    with mock.patch.object(VersionedFolder, "publishing", fail_before_publish):
        with pytest.raises(Exception, match="simulated stop"):
            yield
