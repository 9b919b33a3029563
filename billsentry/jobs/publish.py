"""Publish the alert table for downstream systems, with ids that are stable across runs."""

import uuid
from enum import IntEnum

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    create_map,
    lit,
    sha1,
    to_json,
    translate,
)

from billsentry.operators.joins import count_duplicates, expand_duplicates
from billsentry.rules.alert import AlertType, AlertLocation, has_type
from billsentry.schema import ALERT_COLUMNS, ALERT_SCHEMA
from billsentry.sources.versions import VersionedFolder

PUBLISHED_SCHEMA = (
    f"alert_id string, {ALERT_SCHEMA}, type_name string, location_name string"
)
ID_NAMESPACE = uuid.uuid5(uuid.NAMESPACE_URL, "urn:billsentry:alert")


class DuplicateAlertIdError(RuntimeError):
    """Multiple alerts have the same id, so the table was not published."""


def add_alert_ids(alerts: DataFrame) -> DataFrame:
    """Add a deterministic UUID, type name and location name to each alert.

    The id is a name-based UUID of the six alert columns plus a copy number that distinguishes
    duplicates, so it does not depend on any other alert. Only accrual alerts can have duplicates,
    so only they are shuffled for counting.
    """
    is_accrual = has_type(AlertType.ACCRUAL_ALERT)
    numbered_alerts = expand_duplicates(
        count_duplicates(alerts.filter(is_accrual))
    ).unionByName(alerts.filter(~is_accrual).withColumn("copy", lit(0)))
    key_cols = (col(name).cast("string") for name in (*ALERT_COLUMNS, "copy"))
    return numbered_alerts.select(
        uuid5_column(to_json(array(*key_cols))).alias("alert_id"),
        *ALERT_COLUMNS,
        _lookup_enum_name("alert_type", AlertType).alias("type_name"),
        _lookup_enum_name("alert_location", AlertLocation).alias("location_name"),
    )


def publish_alerts(alerts: DataFrame, table_dir: str) -> str:
    """Write the alerts with ids, validate the output, then commit it (write-audit-publish).

    Raises:
        DuplicateAlertIdError: If the ids are not unique. The previous version remains current.
    """
    spark = alerts.sparkSession
    with VersionedFolder(spark, table_dir).publishing("alerts") as version:
        add_alert_ids(alerts).write.parquet(version.path)
        written_df = spark.read.schema(PUBLISHED_SCHEMA).parquet(version.path)
        if (
            duplicate_count := written_df.groupBy("alert_id")
            .count()
            .filter(col("count") > 1)
            .count()
        ):
            raise DuplicateAlertIdError(
                f"{duplicate_count} ids occur more than once in {version.path}"
            )
    return version.path


def read_published_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Read the current version of the alert table."""
    version = VersionedFolder(spark, table_dir).current()
    return spark.read.schema(PUBLISHED_SCHEMA).parquet(version.path)


def uuid5_column(name: Column) -> Column:
    """Return the version 5 UUID (RFC 9562) of ``name`` in ``ID_NAMESPACE``."""
    digest = sha1(concat(lit(ID_NAMESPACE.bytes), name.cast("binary")))
    variant = translate(digest.substr(17, 1), "0123456789abcdef", "89ab" * 4)
    return concat_ws(
        "-",
        digest.substr(1, 8),
        digest.substr(9, 4),
        concat(lit("5"), digest.substr(14, 3)),
        concat(variant, digest.substr(18, 3)),
        digest.substr(21, 12),
    )


def _lookup_enum_name(code_col: str, enum_cls: type[IntEnum]) -> Column:
    map_args = (
        lit(item) for member in enum_cls for item in (member.value, member.name.lower())
    )
    return create_map(*map_args)[col(code_col)]
