"""Versioned output directories, in which each run publishes a new numbered version.

A version is a subdirectory such as ``000003-feed``. It becomes visible once it contains the
``_PUBLISHED`` marker file, which is written last. A run therefore replaces the previous output
atomically, an interrupted run leaves the previous output current, and nothing is ever overwritten
or deleted. Concurrent writers to the same directory are not supported.
"""

import logging
import re
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

log = logging.getLogger(__name__)

PUBLISHED_MARKER = "_PUBLISHED"

_LABEL_PATTERN = re.compile(r"[\w.-]+", re.ASCII)
_VERSION_PATTERN = re.compile(
    rf"/((\d{{6,}})-({_LABEL_PATTERN.pattern}))[,}}]", re.ASCII
)


@dataclass(frozen=True, order=True)
class Version:
    number: int
    label: str
    path: str


class VersionedFolder:
    """Manages the versions under ``path``, on any file system that Spark can write to."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._apache = spark._jvm.org.apache
        self._hadoop_path = self._apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def newest_first(self) -> Iterator[Version]:
        """Iterate over the published versions, newest first."""
        return filter(self.is_published, self.attempts())

    def current(self) -> Version:
        """Return the latest published version.

        Raises:
            FileNotFoundError: If nothing has been published.
        """
        for version in self.newest_first():
            return version
        raise FileNotFoundError(f"Nothing is published in {self.path}")

    def find(self, label: str) -> Version | None:
        """Return the published version with this label, if any, so reruns can skip finished work."""
        matches = (version for version in self.attempts() if version.label == label)
        return next(filter(self.is_published, matches), None)

    @contextmanager
    def publishing(self, label: str) -> Iterator[Version]:
        """Yield the next version to write to, and publish it unless the block raises."""
        version = self.next_version(label)
        yield version
        self.publish(version)

    def next_version(self, label: str) -> Version:
        """Return a new version that no run has written to yet."""
        if not _LABEL_PATTERN.fullmatch(label):
            raise ValueError(
                f"A label has only letters, digits, '.', '-' and '_': {label!r}"
            )
        number = self.next_number()
        return Version(number, label, f"{self.path}/{number:06d}-{label}")

    def next_number(self) -> int:
        """Return the next version number."""
        return max((version.number for version in self.attempts()), default=0) + 1

    def publish(self, version: Version) -> None:
        """Commit a version by writing its marker file."""
        self._files.create(
            self._hadoop_path(version.path, PUBLISHED_MARKER), False
        ).close()
        log.info("Published %s", version.path)

    def size(self, version: Version) -> int:
        """Return the size of a version on disk, in bytes."""
        return self._files.getContentSummary(
            self._hadoop_path(version.path)
        ).getLength()

    def attempts(self) -> list[Version]:
        """List all versions, published or not, newest first."""
        root = self._hadoop_path(self.path)
        if not self._files.exists(root):
            return []
        # Fetch one "{a,b}" string: streaming jobs create many versions, and each JVM call is slow.
        paths = self._apache.hadoop.fs.FileUtil.stat2Paths(self._files.listStatus(root))
        listing = self._apache.commons.lang3.ArrayUtils.toString(paths)
        versions = (
            Version(int(number), label, f"{self.path}/{dir_name}")
            for dir_name, number, label in _VERSION_PATTERN.findall(listing)
        )
        return sorted(versions, reverse=True)

    def is_published(self, version: Version) -> bool:
        return self._files.exists(self._hadoop_path(version.path, PUBLISHED_MARKER))


class CachedVersionedFolder(VersionedFolder):
    """Caches the directory listing on first use, then adds only the versions it creates itself."""

    def attempts(self) -> list[Version]:
        return list(self._attempts)

    def next_version(self, label: str) -> Version:
        version = super().next_version(label)
        self._attempts.insert(0, version)
        return version

    @cached_property
    def _attempts(self) -> list[Version]:
        return super().attempts()


def publish_table(df: DataFrame, table_dir: str, label: str) -> str:
    """Write ``df`` as Parquet to the next version of ``table_dir``, and return its path."""
    with VersionedFolder(df.sparkSession, table_dir).publishing(label) as version:
        df.write.parquet(version.path)
    return version.path
