"""Base class and shared configuration for streaming jobs."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from billsentry.rules.settings import DEFAULT_SETTINGS, RuleSettings
from billsentry.session import (
    SHUFFLE_PARTITIONS_KEY,
    lend_settings,
    get_shuffle_partitions,
)
from billsentry.sources.tables import KeyedTable

# Late rows are never dropped, so there is no watermark and state must be able to spill to disk.
STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob(ABC):
    """A streaming job that incrementally maintains one output table.

    The table, checkpoint and any additional state are stored under ``folder``; starting a job on
    the same folder resumes it. Spark replays an uncommitted micro-batch with the same batch ID,
    and table writes are idempotent per batch ID, so a restart never loses or duplicates rows.
    """

    inputs: tuple[str, ...] = ("invoices",)
    schema: str
    keys: tuple[str, ...]
    few_keys = False

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        settings: RuleSettings = DEFAULT_SETTINGS,
    ):
        self.spark = spark
        self.folder = folder
        self.settings = settings

    @property
    def table(self) -> KeyedTable:
        """The current version of the output table."""
        path = f"{self.folder}/table"
        return KeyedTable(
            self.spark, path, self.schema, self.keys, few_keys=self.few_keys
        )

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`store`."""

    def store(self, table: KeyedTable, batch_df: DataFrame, label: str) -> None:
        """Upsert one micro-batch into the table."""
        table.upsert(batch_df, label)

    def start(
        self, *streams: DataFrame, every: str | None = None
    ) -> list[StreamingQuery]:
        """Process raw streams at the trigger interval ``every``, or until caught up if unset."""
        writer = self.transform(*streams).writeStream.foreachBatch(self._take_batch)
        shuffle_conf = {SHUFFLE_PARTITIONS_KEY: str(get_shuffle_partitions(self.spark))}
        # A query copies the session config when it starts, so a temporary override is enough.
        with lend_settings(self.spark, STATE_STORE_DEFAULTS | shuffle_conf):
            query = writer.trigger(**trigger(every)).start(
                outputMode="update", checkpointLocation=f"{self.folder}/checkpoint"
            )
        return [query]

    def run(self, *streams: DataFrame, every: str | None = None) -> None:
        """Call :meth:`start` and block until all queries finish or any of them fails."""
        queries = self.start(*streams, every=every)
        try:
            while queries:
                queries = [
                    query for query in queries if not query.awaitTermination(timeout=1)
                ]
        finally:
            for query in queries:
                query.stop()

    def read(self) -> DataFrame:
        """Read the output table as of the last completed micro-batch."""
        return self.table.read()

    def _take_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        label, table = f"batch-{batch_id}", self.table
        if table.has(label):
            # Already written, but Spark only commits a batch's state once all rows are consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            self.store(table, batch_df, label)


def trigger(every: str | None) -> dict:
    """Return the keyword arguments for ``DataStreamWriter.trigger``."""
    return {"processingTime": every} if every else {"availableNow": True}
