"""File operations that Spark's readers and writers don't cover, for any Hadoop-compatible file system."""

from __future__ import annotations

import json
from bisect import bisect_left
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession

_FILE_UTIL = "org.apache.hadoop.fs.FileUtil"


def _to_scala_seq(spark: SparkSession, array: Sequence) -> Any:
    """Wrap a JVM array in a Scala sequence, so it can be passed or joined without a Py4J call per element."""
    return getattr(
        spark.sparkContext._jvm, "scala.collection.immutable.ArraySeq"
    ).unsafeWrapArray(array)


class Location:
    """A file or directory on any file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._spark = spark
        self._path_class = getattr(sc._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_class(path)
        self._storage = hadoop_path.getFileSystem(sc._jsc.hadoopConfiguration())
        self._path = self._storage.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return self._at(f"{self.uri.removesuffix('/')}/{name}")

    @property
    def escaped_uri(self) -> str:
        """The percent-encoded URI, as expected by non-Hadoop libraries."""
        return self._path.toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._storage.exists(self._path)

    def count(self, pattern: str) -> int:
        """Count the entries in this directory that match a glob pattern."""
        return len(self._matches(pattern))

    def holds(self, pattern: str) -> bool:
        """Return whether any entry in this directory matches a glob pattern."""
        return self.count(pattern) > 0

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted URIs of the entries in this directory that match a glob pattern."""
        statuses = self._matches(pattern)
        if not statuses:
            return []
        paths = getattr(self._spark.sparkContext._jvm, _FILE_UTIL).stat2Paths(statuses)
        return sorted(_to_scala_seq(self._spark, paths).mkString("\r\n").split("\r\n"))

    def find(self, pattern: str) -> list[Location]:
        """Return the locations in this directory that match a glob pattern, sorted by name."""
        return [self._at(uri) for uri in self.glob(pattern)]

    def last_number(self, name: str) -> int:
        """Return the highest sequence number for a name format such as '{:03}.json', or 0 if there is none.

        Assumes consecutive numbering from 1, and uses exponential search to avoid listing the directory.
        """

        def is_missing(number: int) -> bool:
            return not (self / name.format(number)).exists()

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def move_to(self, target: Location) -> None:
        """Rename this file or directory to ``target`` on the same file system."""
        if not self._storage.rename(self._path, target._path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def move_into(self, target_dir: Location) -> None:
        """Move this file or directory into an existing directory, keeping its name."""
        self.move_to(target_dir / self._path.getName())

    def copy_to(self, target: Location) -> None:
        """Copy this file to ``target``, creating parent directories as needed."""
        file_util = getattr(self._spark.sparkContext._jvm, _FILE_UTIL)
        hadoop_conf = self._storage.getConf()
        file_util.copy(
            self._storage, self._path, target._storage, target._path, False, hadoop_conf
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._storage.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write a small UTF-8 file, creating parent directories as needed."""
        stream = self._storage.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _at(self, uri: str) -> Location:
        """Return another location on the same file system, reusing the file system handle."""
        location = object.__new__(Location)
        vars(location).update(vars(self), uri=uri, _path=self._path_class(uri))
        return location

    def _matches(self, pattern: str) -> Sequence:
        return self._storage.globStatus((self / pattern)._path) or []


class TemporaryFolder(Location):
    """A directory that is created on construction and deleted on ``remove`` or when the application exits."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.uri)
        self._storage.mkdirs(self._path)
        self._storage.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the directory and its contents immediately."""
        self._storage.delete(self._path, True)
        self._storage.cancelDeleteOnExit(self._path)


class Note:
    """A small JSON value persisted between job runs.

    Each version is a new file, so an interrupted write can't corrupt the previous one.
    """

    _NAME = "{:010}.json"

    def __init__(self, folder: Location):
        self._folder = folder

    def read(self, default: Any = None) -> Any:
        """Return the latest value, or ``default`` if none has been written."""
        version = self._folder.last_number(self._NAME)
        return (
            json.loads((self._folder / self._NAME.format(version)).read_text())
            if version
            else default
        )

    def write(self, value: Any) -> None:
        """Write ``value`` as a new version if it differs from the current one."""
        if value != self.read():
            temp_file = self._folder / "draft"
            temp_file.write_text(json.dumps(value))
            temp_file.move_to(
                self._folder
                / self._NAME.format(self._folder.last_number(self._NAME) + 1)
            )


def build_glob_pattern(names: Iterable[object]) -> str:
    """Build a glob that matches any of the given names or patterns. With no names, it matches only a literal '{}'."""
    alternatives = ",".join(map(str, names))
    return f"{{{alternatives}}}" if alternatives else r"\{\}"


def indexed_files(scan: DataFrame) -> DataFrame:
    """Return the ``uri`` of every file in a scan's existing file index, without transferring the list to Python."""
    spark = scan.sparkSession
    string_encoder = getattr(
        spark.sparkContext._jvm, "org.apache.spark.sql.Encoders"
    ).STRING()
    dataset = spark._jsparkSession.createDataset(
        _to_scala_seq(spark, scan._jdf.inputFiles()), string_encoder
    )
    return DataFrame(dataset.toDF(), spark).toDF("uri")
