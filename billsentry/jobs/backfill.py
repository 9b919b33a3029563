"""An alert feed partitioned by month, with support for backfilling a range of months."""

from dataclasses import dataclass
from datetime import date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from billsentry.functions.periods import MONTH
from billsentry.schema import ALERT_COLUMNS, ALERT_SCHEMA
from billsentry.sources.buckets import range_partition_by_size, stage_and_measure
from billsentry.sources.versions import VersionedFolder

FULL_FEED = "all"


@dataclass(frozen=True)
class MonthRange:
    """An inclusive range of months, from the month of ``first`` to the month of ``last``."""

    first: date
    last: date

    def __post_init__(self):
        if self.first.replace(day=1) > self.last:
            raise ValueError(f"The range {self} ends before it starts")

    def __str__(self) -> str:
        return f"{self.first:%Y-%m}..{self.last:%Y-%m}"

    @classmethod
    def parse(cls, text: str) -> "MonthRange":
        """Parse a range in ``yyyy-MM..yyyy-MM`` format."""
        first, last = (
            datetime.strptime(month, "%Y-%m").date() for month in text.split("..")
        )
        return cls(first, last)

    def holds(self, month: Column) -> Column:
        return month.between(MONTH.start(lit(self.first)), lit(self.last))


class MonthlyFeed:
    """A stored feed partitioned by month. A backfill writes only the partitions in its range.

    The range is recorded in the backfill's version label and masks those months in all earlier
    versions. The months are therefore replaced atomically, and a month with no alerts ends up
    empty.
    """

    def __init__(self, spark: SparkSession, table_dir: str):
        self._spark = spark
        self._folder = VersionedFolder(spark, table_dir)

    def store(self, alerts: DataFrame) -> None:
        """Overwrite the entire feed."""
        self._publish(alerts, FULL_FEED)

    def backfill(self, alerts: DataFrame, months: MonthRange) -> None:
        """Overwrite ``months`` with the matching rows of ``alerts``, a full-history feed."""
        self._publish(
            alerts.filter(months.holds(MONTH.start("alert_date"))), str(months)
        )

    def read(self) -> DataFrame:
        """Read the current alerts, with a ``backfilled`` flag on rows written by a backfill."""
        self._folder.current()
        reader = self._spark.read.schema(f"{ALERT_SCHEMA}, alert_month date")
        version_dfs, is_visible = [], lit(True)
        for version in self._folder.newest_first():
            is_backfill = version.label != FULL_FEED
            df = reader.parquet(version.path).filter(is_visible)
            version_dfs.append(
                df.select(*ALERT_COLUMNS, lit(is_backfill).alias("backfilled"))
            )
            if not is_backfill:
                break
            is_visible &= ~MonthRange.parse(version.label).holds(col("alert_month"))
        return reduce(DataFrame.unionByName, version_dfs)

    def _publish(self, alerts: DataFrame, label: str) -> None:
        with_month = alerts.withColumn("alert_month", MONTH.start("alert_date"))
        with self._folder.publishing(label) as version:
            # Range partitioning yields few files per month and splits months too big for one task.
            writer = range_partition_by_size(
                stage_and_measure(with_month), "alert_month"
            ).write
            writer.partitionBy("alert_month").parquet(version.path)
