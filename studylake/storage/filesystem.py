"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, regexp_replace, replace, url_decode


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        """Return whether a file or folder exists."""
        return self._fs.exists(self._path(path))

    def matches_descending(self, pattern: str) -> Iterator[str]:
        """Yield the paths that match a glob pattern, in descending name order."""
        matches = self._fs.globStatus(self._path(pattern)) or []
        for index in reversed(range(len(matches))):
            yield matches[index].getPath().toString()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str) -> None:
        """Create a folder and its parents."""
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a folder. The target must not already exist."""
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise OSError(f"could not rename {source} to {target}")

    def remove(self, path: str) -> None:
        """Recursively delete a folder. Use only on folders that the caller created."""
        self._fs.delete(self._path(path), True)

    @contextmanager
    def temporary_folder(self) -> Iterator[str]:
        """Create a folder under the location and delete it when the ``with`` block exits."""
        folder = self._new_folder()
        try:
            yield folder.toString()
        finally:
            self._fs.delete(folder, True)

    def folder_until_exit(self) -> str:
        """Create a folder under the location that is deleted when the application exits."""
        folder = self._new_folder()
        self._fs.deleteOnExit(folder)
        return folder.toString()

    def _new_folder(self) -> JavaObject:
        folder = self._path(self._location, f"studylake-{uuid.uuid4().hex}")
        self._fs.mkdirs(folder)
        return folder


def list_input_files(scan_df: DataFrame) -> DataFrame:
    """Return the ``uri`` of each input file of a scan, including the empty files that Spark skips.

    Equivalent to ``inputFiles``, but returns a DataFrame so that the listing stays in the JVM.
    """
    spark = scan_df.sparkSession
    array_seq = getattr(spark._jvm, "scala.collection.immutable.ArraySeq")
    uris = array_seq.unsafeWrapArray(scan_df._jdf.inputFiles())
    string_encoder = getattr(spark._jvm, "org.apache.spark.sql.Encoders").STRING()
    return DataFrame(
        spark._jsparkSession.createDataset(uris, string_encoder).toDF(), spark
    ).toDF("uri")


def uri_to_path(uri: Column) -> Column:
    """Convert a file URI to Hadoop's path format: percent-decoded, with no empty authority."""
    decoded = url_decode(replace(uri, lit("+"), lit("%2B")))
    return regexp_replace(decoded, "^([^/]+):///", "$1:/")
