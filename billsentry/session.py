"""Spark session defaults and the shared directory for checkpoints and intermediate results."""

import atexit
import shutil
import tempfile
import uuid
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Lock

from pyspark import SparkConf, SparkContext
from pyspark.sql import DataFrame, SparkSession

SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"
DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # AQE uses a shuffled hash join, avoiding a sort, when every partition of one side is this small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Above 2,000 shuffle partitions Spark averages block sizes, which would hide a hot key.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    # Longer IN lists are pushed down only as a min/max range, which limits Parquet page skipping.
    "spark.sql.parquet.pushdown.inFilterThreshold": "300",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # One feed has more generated classes than the default of 100, and streams rerun the same plans.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}
_CONF_OVERRIDE_COUNTS: Counter[tuple[SparkSession, str]] = Counter()
_SESSION_LOCK = Lock()


def build_session(
    master: str | None = None, config: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Precedence: ``config``, spark-submit, ``DEFAULT_SPARK_CONF``."""
    explicit_conf = (config or {}) | ({"spark.master": master} if master else {})
    # spark-submit settings are only available from the JVM, so start it before reading them.
    SparkContext._ensure_initialized(
        conf=SparkConf().setAll(list(explicit_conf.items()))
    )
    submit_conf = dict(SparkConf().getAll())
    return SparkSession.builder.config(
        map=DEFAULT_SPARK_CONF | submit_conf | explicit_conf
    ).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may fall back to a temporary folder: on a cluster its files would be
    lost together with the executor that wrote them.
    """
    sc = spark.sparkContext
    with _SESSION_LOCK:
        if sc.getCheckpointDir() is None:
            configured_dir = spark.conf.get("spark.checkpoint.dir", None)
            if not configured_dir and not _is_local(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(configured_dir or _create_temp_dir())
    return sc.getCheckpointDir()


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Return a new unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def qualify_path(spark: SparkSession, path: str) -> str:
    """Fully qualify ``path`` with the file system and working directory Spark's readers would use."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return fs.makeQualified(hadoop_path).toString()


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows`` to the shared directory, so the result survives executor loss."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def stage_table(rows: DataFrame, purpose: str) -> DataFrame:
    """Write ``rows`` to a Parquet staging table and read it back.

    Use this instead of :func:`materialize` for iterative jobs and large results. Spark knows the
    actual size of a table, whereas a checkpoint inherits its plan's size estimate, which every join
    multiplies. The upstream shuffle files are cleaned up immediately, so a multi-step job only
    needs disk space for one step at a time.
    """
    spark = rows.sparkSession
    path = new_work_dir(spark, purpose)
    # By default Parquet buffers 100 rows before checking the page size, and a row can be megabytes.
    writer = rows.write.option("parquet.page.size.row.check.min", 1)
    with lend_settings(spark, _SHUFFLE_CLEANUP_CONF):
        writer.parquet(path, compression="zstd")
    return spark.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions to use.

    A local session with no explicit setting gets one per core, as Spark's default only adds overhead.
    """
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    configured_partitions = initial_partitions or spark.conf.get(
        SHUFFLE_PARTITIONS_KEY, None
    )
    if not configured_partitions and _is_local(spark):
        return spark.sparkContext.defaultParallelism
    return int(configured_partitions or spark.conf.get(SHUFFLE_PARTITIONS_KEY))


def is_skew_join_enabled(spark: SparkSession) -> bool:
    """Check whether AQE skew join handling is enabled and can detect a skewed partition."""
    required_flags = (
        "spark.sql.adaptive.enabled",
        "spark.sql.adaptive.skewJoin.enabled",
    )
    compression_threshold = int(
        spark.conf.get("spark.shuffle.minNumPartitionsToHighlyCompress", "2000")
    )
    tracks_skewed_blocks = (
        float(spark.conf.get("spark.shuffle.accurateBlockSkewedFactor", "-1")) > 0
    )
    return all(spark.conf.get(flag).lower() == "true" for flag in required_flags) and (
        tracks_skewed_blocks or get_shuffle_partitions(spark) <= compression_threshold
    )


@contextmanager
def lend_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply the ``settings`` that the session has not already set.

    Each key is reference-counted and unset when the last thread using it exits the context.
    """
    with _SESSION_LOCK:
        acquired_keys = [
            key
            for key in settings
            if _CONF_OVERRIDE_COUNTS[spark, key] or spark.conf.get(key, None) is None
        ]
        for key in acquired_keys:
            _CONF_OVERRIDE_COUNTS[spark, key] += 1
            if _CONF_OVERRIDE_COUNTS[spark, key] == 1:
                spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        with _SESSION_LOCK:
            for key in acquired_keys:
                _CONF_OVERRIDE_COUNTS[spark, key] -= 1
                if not _CONF_OVERRIDE_COUNTS[spark, key]:
                    del _CONF_OVERRIDE_COUNTS[spark, key]
                    spark.conf.unset(key)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.split("[")[0] == "local"


def _create_temp_dir() -> str:
    """Create a local directory that is deleted at process exit, so no invoice data is left behind."""
    temp_dir = tempfile.mkdtemp(prefix="billsentry-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir
