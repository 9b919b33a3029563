"""Parquet tables that are updated incrementally in batches.

Each batch is published as one version of a :class:`VersionedFolder` and contains only its own
changes, so write cost is proportional to batch size. Each batch has a label, and labels that are
already published are skipped. This makes writes idempotent, so an interrupted job is safe to rerun.

Files are sorted by a hash of the lookup column and written with small Parquet pages. A lookup of a
few keys pushes their hashes down to the scan, which skips all other pages. Larger key sets are
broadcast if their measured size is small enough, and otherwise shuffled to the matching buckets.

Once enough batches accumulate, the recent ones are compacted into a version such as
``000040-_since.7``, which supersedes versions 7 to 39. They are also compacted as soon as they
exceed one bucket, into a version such as ``000040-_since.7-buckets.64``. Its ``buckets`` directory
holds most rows, while ``crowded`` holds the rows of skewed keys that would overflow a bucket and
can be read by any number of tasks. A batch that spans many buckets is written in this layout
directly, as ``000041-_buckets.64-<label>``.
"""

import logging
import re
from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from functools import reduce
from itertools import takewhile

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    broadcast,
    coalesce,
    col,
    count,
    expr,
    lit,
    try_divide,
    xxhash64,
)

from billsentry.operators.joins import (
    get_broadcast_threshold,
    size_bytes_agg,
    lookup_join,
    measure_size_bytes,
)
from billsentry.session import materialize
from billsentry.sources.buckets import (
    HASH_COLUMN,
    target_bucket_bytes,
    compute_bucket_count,
    find_skewed_hashes,
    read_buckets,
    lookup_bucketed_rows,
    stage_and_measure,
    write_buckets,
    write_sorted,
)
from billsentry.sources.versions import CachedVersionedFolder, Version

log = logging.getLogger(__name__)

COMPACTION_THRESHOLD = 32
_COMPACTED_PREFIX = "_since."
_BUCKETS_MARKER = "-buckets."
_BUCKETED_BATCH_PATTERN = re.compile(r"^_buckets\.(\d+)-")
# Lookups join each bucketed version separately, so batches up to this many buckets are left
# unbucketed until compaction.
_FEW_BUCKETS = 4
# A longer IN list would bloat the query plan, so above this limit only the join filters rows.
_MAX_PUSHED_HASHES = 1000


class BatchedTable(ABC):
    """Versioning, compaction and lookups shared by :class:`KeyedTable` and :class:`SummaryTable`.

    Each instance caches its directory listing. Create a new one to see later writes by others.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        lookup_column: str,
        compact_after: int,
    ):
        self.spark = spark
        self.folder = CachedVersionedFolder(spark, path)
        self._stored_schema = (
            f"{schema}, {HASH_COLUMN} int, _version bigint, _cleared boolean"
        )
        self._locator = lookup_column
        self._compact_after = compact_after

    @abstractmethod
    def _fold(self, versions: Sequence[Version]) -> DataFrame:
        """Merge consecutive versions into the rows of a single equivalent batch."""

    def has(self, label: str) -> bool:
        """Return whether the batch with this label is already published."""
        return self._find(label) is not None

    def latest_label(self) -> str | None:
        """Return the label of the latest batch, or None if there is none."""
        labels = map(_batch_label, self.folder.newest_first())
        return next(
            (label for label in labels if not label.startswith(_COMPACTED_PREFIX)), None
        )

    def sorting_tasks(self) -> int:
        """Estimate the number of tasks needed to sort all stored rows in memory: one per file."""
        return len(self._scan(self._live_versions()).inputFiles())

    def _find(self, label: str) -> Version | None:
        """Return the published version of a batch, whether bucketed or not."""
        attempts = (
            version
            for version in self.folder.attempts()
            if _batch_label(version) == label
        )
        return next(
            filter(None, (self.folder.find(version.label) for version in attempts)),
            None,
        )

    def _add(self, df: DataFrame, label: str) -> Version:
        if published := self._find(label):
            log.info("%s is already published", published.path)
            return published
        if len(live_versions := self._live_versions()) > self._compact_after:
            self._compact(live_versions)
        batch = stage_and_measure(self._stamped(df, self.folder.next_number()))
        if (
            num_buckets := compute_bucket_count(self.spark, batch.memory_bytes)
        ) > _FEW_BUCKETS:
            with self.folder.publishing(f"_buckets.{num_buckets}-{label}") as version:
                _write_bucketed_version(
                    batch.rows, version, find_skewed_hashes(batch.rows, num_buckets)
                )
            return version

        with self.folder.publishing(label) as version:
            write_sorted(batch, version.path)
        newest_first = reversed(self._live_versions())
        unbucketed = sorted(takewhile(lambda v: not _bucket_count(v), newest_first))
        if (
            compute_bucket_count(
                self.spark, size_bytes := sum(map(self.folder.size, unbucketed))
            )
            > 1
        ):
            self._replace(unbucketed, size_bytes)
        return version

    def _compact(self, live_versions: Sequence[Version]) -> None:
        """Compact recent versions.

        Leading versions larger than all later ones combined are skipped to keep rewrites rare.
        """
        sizes = [self.folder.size(version) for version in live_versions]
        start = 0
        while start < len(live_versions) - 2 and sizes[start] > sum(sizes[start + 1 :]):
            start += 1
        self._replace(live_versions[start:], sum(sizes[start:]))

    def _replace(self, versions: Sequence[Version], size_bytes: int) -> None:
        """Publish a compaction of the newest versions, which total ``size_bytes`` on disk."""
        num_buckets = compute_bucket_count(self.spark, size_bytes)
        if num_buckets > 1:
            # A single task sorts each bucket, and rows are many times larger in memory than on disk.
            num_buckets = compute_bucket_count(
                self.spark, max(size_bytes, measure_size_bytes(self._scan(versions)))
            )
        suffix = f"{_BUCKETS_MARKER}{num_buckets}" if num_buckets > 1 else ""
        with self.folder.publishing(
            f"{_COMPACTED_PREFIX}{_oldest_covered_version(versions[0])}{suffix}"
        ) as compacted:
            df = self._stamped(self._fold(versions), compacted.number)
            if num_buckets > 1:
                hashes = self._scan(versions).select(self._hash().alias(HASH_COLUMN))
                _write_bucketed_version(
                    df, compacted, find_skewed_hashes(hashes, num_buckets)
                )
            else:
                write_sorted(stage_and_measure(df), compacted.path)

    def _stamped(self, df: DataFrame, version_number: int) -> DataFrame:
        return df.withColumns(
            {HASH_COLUMN: self._hash(), "_version": lit(version_number).cast("bigint")}
        )

    def _live_versions(self, before: Version | None = None) -> list[Version]:
        """Return the published versions not superseded by a compaction, oldest first."""
        live_versions = []
        for version in self.folder.attempts():
            is_superseded = (
                before is not None and version.number >= _oldest_covered_version(before)
            )
            if not is_superseded and self.folder.is_published(version):
                live_versions.insert(0, version)
                before = version
        return live_versions

    def _hash(self) -> Column:
        return F.hash(self._locator)

    def _scan(
        self, versions: Sequence[Version], only: DataFrame | None = None
    ) -> DataFrame:
        """Read the stored rows, optionally filtered to the lookup keys in ``only``."""
        if not versions:
            return (
                self.spark.createDataFrame([], self._stored_schema)
                .limit(0)
                .drop(HASH_COLUMN)
            )
        if only is None:
            bucketed_dirs = map(_bucketed_dir, filter(_bucket_count, versions))
            return self._files(*map(_unbucketed_dir, versions), *bucketed_dirs).drop(
                HASH_COLUMN
            )
        return self._look_up(versions, only.select(self._locator).distinct()).drop(
            HASH_COLUMN
        )

    def _look_up(self, versions: Sequence[Version], keys_df: DataFrame) -> DataFrame:
        join_keys = [self._locator]
        unbucketed_df = self._files(*map(_unbucketed_dir, versions))
        bucketed = [
            (
                num_buckets,
                read_buckets(
                    self.spark, _bucketed_dir(version), self._stored_schema, num_buckets
                ),
            )
            for version in versions
            if (num_buckets := _bucket_count(version))
        ]

        observation = Observation()
        key_count = count("*").alias("keys")
        keys_df = materialize(
            keys_df.observe(observation, key_count, size_bytes_agg(keys_df))
        )
        if observation.get["keys"] <= _MAX_PUSHED_HASHES:
            hash_filter = _hash_in(
                [value for (value,) in keys_df.select(self._hash()).collect()]
            )
            # Legacy files written without the hash column cannot be skipped.
            unbucketed_df = unbucketed_df.filter(
                col(HASH_COLUMN).isNull() | hash_filter
            )
            candidates = _union_by_name(
                unbucketed_df, *(df.filter(hash_filter) for _, df in bucketed)
            )
            return lookup_join(candidates, keys_df, join_keys, "semi")

        if (size_bytes := observation.get["bytes"]) <= get_broadcast_threshold(
            self.spark
        ):
            stored_df = _union_by_name(unbucketed_df, *(df for _, df in bucketed))
            return lookup_join(stored_df, broadcast(keys_df), join_keys, "semi")

        # A version with fewer buckets than the keys would fill is the cheaper side to shuffle.
        min_buckets = compute_bucket_count(self.spark, size_bytes)
        to_shuffle = _union_by_name(
            unbucketed_df,
            *(df for num_buckets, df in bucketed if num_buckets < min_buckets),
        )
        bucketed_matches = (
            lookup_bucketed_rows(df, keys_df, self._locator, num_buckets)
            for num_buckets, df in bucketed
            if num_buckets >= min_buckets
        )
        return _union_by_name(
            lookup_join(to_shuffle, keys_df, join_keys, "semi"), *bucketed_matches
        )

    def _files(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self._stored_schema).parquet(*paths)


class KeyedTable(BatchedTable):
    """A table with upsert semantics: a batch replaces all rows for the keys it contains.

    The first of ``keys`` is the lookup column. Set ``few_keys`` if keys typically have many rows:
    reads then materialize the updated keys directly instead of first estimating their size.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        keys: Sequence[str],
        compact_after: int = COMPACTION_THRESHOLD,
        few_keys: bool = False,
    ):
        super().__init__(spark, path, schema, keys[0], compact_after)
        self.keys = list(keys)
        self._few_keys = few_keys

    def upsert(self, df: DataFrame, label: str, clear: DataFrame | None = None) -> None:
        """Replace the rows of every key in ``df`` or ``clear`` with the rows in ``df``."""
        if clear is not None:
            tombstones = clear.select(*self.keys, lit(True).alias("_cleared"))
            df = df.unionByName(tombstones, allowMissingColumns=True)
        self._add(df, label)

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Return a snapshot of the table, optionally filtered to the lookup keys in ``only``.

        Later batches do not affect the returned DataFrame.
        """
        df = self._fold(self._live_versions(), only)
        return df.filter(col("_cleared").isNull()).drop("_cleared")

    def _fold(
        self, versions: Sequence[Version], only: DataFrame | None = None
    ) -> DataFrame:
        df = self._scan(versions, only)
        if len(versions) > 1:
            updates_df = df.filter(col("_version") > versions[0].number)
            broadcast_threshold = get_broadcast_threshold(self.spark)
            is_large = (
                only is None
                and sum(map(self.folder.size, versions)) > broadcast_threshold
            )
            df = self._with_newest(df, updates_df, is_large).filter(
                col("_version") == coalesce("_newest", "_version")
            )
        return df.drop("_version", "_newest")

    def _with_newest(
        self, df: DataFrame, updates_df: DataFrame, is_large: bool
    ) -> DataFrame:
        """Add a ``_newest`` column with the latest version of each key in ``updates_df``.

        A sort-merge join would sort a large table in tasks sized by its compressed bytes.
        """
        latest_versions = updates_df.groupBy(self.keys).agg(
            F.max("_version").alias("_newest")
        )
        if is_large and self._few_keys:
            observation = Observation()
            latest_versions = materialize(
                latest_versions.observe(observation, size_bytes_agg(latest_versions))
            )
            size_bytes = observation.get["bytes"]
        else:
            size_bytes = (
                _estimate_distinct_bytes(updates_df.select(self.keys))
                if is_large
                else 0
            )
        if size_bytes > target_bucket_bytes(self.spark):
            num_partitions = len(df.inputFiles())
            if not find_skewed_hashes(
                df.select(F.hash(*self.keys).alias(HASH_COLUMN)), num_partitions
            ):
                max_version = F.max("_version").over(Window.partitionBy(self.keys))
                return df.repartition(num_partitions, *self.keys).withColumn(
                    "_newest", max_version
                )
        elif is_large:
            # The keys fit in one task's memory, so a hash join avoids sorting the stored rows.
            can_broadcast = size_bytes <= get_broadcast_threshold(self.spark)
            latest_versions = latest_versions.hint(
                "broadcast" if can_broadcast else "shuffle_hash"
            )
        return lookup_join(df, latest_versions, self.keys, "left")


class SummaryTable(BatchedTable):
    """A table of partial aggregates, appended to by each batch.

    ``merge_fn`` combines partial aggregates into final ones. Its result must not depend on how the
    rows were grouped into batches. The first column is the lookup column.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_after: int = COMPACTION_THRESHOLD,
    ):
        super().__init__(spark, path, schema, schema.split()[0], compact_after)
        self._merge = merge_fn

    def add(self, partials: DataFrame, label: str) -> tuple[DataFrame, DataFrame]:
        """Append a batch and return the partial aggregates of earlier batches and of this one."""
        version = self._add(partials, label)
        return self._partials(self._live_versions(before=version)), self._partials(
            [version]
        )

    def read(self, only: DataFrame) -> DataFrame:
        """Return the merged aggregates for the lookup keys in ``only``."""
        return self._merge(self.read_partials(only))

    def read_partials(self, only: DataFrame, before: str | None = None) -> DataFrame:
        """Like :meth:`read` but unmerged, which saves a shuffle if the caller aggregates anyway.

        If ``before`` is the label of a stored batch, only earlier batches are read.
        """
        return self._partials(
            self._live_versions(self._find(before) if before else None), only
        )

    def _partials(
        self, versions: Sequence[Version], only: DataFrame | None = None
    ) -> DataFrame:
        return self._scan(versions, only).drop("_version", "_cleared")

    def _fold(self, versions: Sequence[Version]) -> DataFrame:
        partials = self._partials(versions)
        return self._merge(partials) if len(versions) > 1 else partials


def _oldest_covered_version(version: Version) -> int:
    """Return the number of the oldest version that this version covers."""
    is_compacted = version.label.startswith(_COMPACTED_PREFIX)
    oldest_number = version.label.removeprefix(_COMPACTED_PREFIX).partition(
        _BUCKETS_MARKER
    )[0]
    return int(oldest_number) if is_compacted else version.number


def _batch_label(version: Version) -> str:
    return _BUCKETED_BATCH_PATTERN.sub("", version.label)


def _bucket_count(version: Version) -> int:
    """Return the number of buckets in a version, or 0 if it is unbucketed."""
    if match := _BUCKETED_BATCH_PATTERN.match(version.label):
        return int(match[1])
    is_compacted = version.label.startswith(_COMPACTED_PREFIX)
    return int(version.label.partition(_BUCKETS_MARKER)[2] or 0) if is_compacted else 0


def _bucketed_dir(version: Version) -> str:
    return f"{version.path}/buckets"


def _unbucketed_dir(version: Version) -> str:
    """Return the directory that holds a version's unbucketed rows."""
    return f"{version.path}/crowded" if _bucket_count(version) else version.path


def _write_bucketed_version(
    df: DataFrame, version: Version, skewed_hashes: Sequence[int]
) -> None:
    """Write a version's buckets, storing the rows with ``skewed_hashes`` separately."""
    is_skewed = _hash_in(skewed_hashes)
    write_buckets(df.filter(~is_skewed), _bucketed_dir(version), _bucket_count(version))
    write_sorted(stage_and_measure(df.filter(is_skewed)), _unbucketed_dir(version))


def _estimate_distinct_bytes(df: DataFrame) -> float:
    """Estimate the in-memory size of the distinct rows without shuffling them."""
    distinct_ratio = try_divide(
        approx_count_distinct(xxhash64(*df.columns)), count("*")
    )
    return df.agg(size_bytes_agg(df) * distinct_ratio).first()[0] or 0


def _hash_in(hashes: Sequence[int]) -> Column:
    # Passing one SQL string to the JVM is much faster than passing each literal separately.
    return (
        expr(f"{HASH_COLUMN} IN ({', '.join(map(str, hashes))})")
        if hashes
        else lit(False)
    )


def _union_by_name(*dfs: DataFrame) -> DataFrame:
    return reduce(lambda acc, df: acc.unionByName(df), dfs)
