"""Directory listing and versioning on any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from typing import NamedTuple

from pyspark.sql import SparkSession

_PUBLISHED_MARKER = "_PUBLISHED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d+)-(.+)-[0-9a-f]{8}")


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.exists(hadoop_path)


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including its scheme."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    return file_system.makeQualified(hadoop_path).toString()


def list_directory(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of the entries directly under ``path``, or an empty list if it does not exist."""
    file_system, hadoop_path = _get_filesystem_and_path(spark, path)
    if not file_system.exists(hadoop_path):
        return []
    return sorted(
        status.getPath().getName() for status in file_system.listStatus(hadoop_path)
    )


class Version(NamedTuple):
    """A numbered subdirectory of a :class:`VersionedFolder`."""

    number: int
    label: str
    path: str


class VersionedFolder:
    """An append-only directory of numbered versions. Supports one writer at a time.

    A version is published atomically by creating a marker file. Readers therefore never see a partial
    write, a failed attempt leaves the previous state intact, and nothing has to be deleted or overwritten.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._root = root

    def _attempts(self) -> list[Version]:
        matches = filter(
            None,
            map(
                _VERSION_NAME_PATTERN.fullmatch, list_directory(self._spark, self._root)
            ),
        )
        return sorted(
            Version(int(match[1]), match[2], f"{self._root}/{match[0]}")
            for match in matches
        )

    def _is_published(self, version: Version) -> bool:
        return exists(self._spark, f"{version.path}/{_PUBLISHED_MARKER}")

    def published(self) -> list[Version]:
        """Return the published versions, oldest first."""
        return list(filter(self._is_published, self._attempts()))

    def latest(self) -> Version | None:
        """Return the latest published version, or None if there is none."""
        return next(filter(self._is_published, reversed(self._attempts())), None)

    def begin(self, label: str) -> Version:
        """Allocate a number and a unique path for the next version."""
        number = 1 + max((version.number for version in self._attempts()), default=0)
        return Version(
            number, label, f"{self._root}/v{number:06d}-{label}-{uuid.uuid4().hex[:8]}"
        )

    def publish(self, version: Version) -> None:
        """Make a fully written version visible to readers."""
        file_system, marker_path = _get_filesystem_and_path(
            self._spark, f"{version.path}/{_PUBLISHED_MARKER}"
        )
        file_system.create(marker_path, False).close()
