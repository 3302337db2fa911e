"""Utilities for small files on any file system that Spark can access."""

import re
import uuid
from urllib.parse import unquote, urlsplit

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob characters so that Spark readers treat ``path`` literally."""
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", path)


def path_of_uri(uri: str) -> str:
    """Decode a percent-encoded file URI, as reported by Spark, into a plain path."""
    scheme, authority, path, *_ = urlsplit(uri)
    return f"{scheme}:{authority and '//'}{authority}{unquote(path)}"


class Folder:
    """A folder on a Hadoop file system, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._to_path = self._jvm.org.apache.hadoop.fs.Path
        self._files, self._path = _resolve_hadoop_path(spark, path)
        self.uri: str = self._path.toString()

    def find(self, pattern: str) -> list[str]:
        """Return the sorted paths, relative to this folder, that match a glob pattern."""
        statuses = (
            self._files.globStatus(self._to_path(f"{escape_glob(self.uri)}/{pattern}"))
            or []
        )
        return sorted(
            status.getPath().toString().removeprefix(f"{self.uri}/")
            for status in statuses
        )

    def holds(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._to_path(self._path, name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._to_path(self._path, temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish_draft(temp_name, name)

    def publish_draft(self, temp_name: str, name: str) -> None:
        """Rename a temporary file or folder to its final name, which must not already exist."""
        source = self._to_path(self._path, temp_name)
        target = self._to_path(self._path, name)
        if self._files.exists(target) or not self._files.rename(source, target):
            raise FileExistsError(f"{self.uri}/{name}")


class TemporaryFolder:
    """A new, uniquely named folder that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self._files, self._path = _resolve_hadoop_path(
            spark, f"{parent}/{prefix}-{uuid.uuid4().hex}"
        )
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)
        self.uri: str = self._path.toString()

    def remove(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop file system and the fully qualified path for ``path``."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    filesystem = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
    return filesystem, filesystem.makeQualified(hadoop_path)
