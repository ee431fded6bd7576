"""Small-file I/O through the Hadoop FileSystem API, supporting any path Spark can write to."""

import re
import uuid
from collections.abc import Callable
from urllib.parse import unquote

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession


def resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
    return hadoop_path.getFileSystem(hadoop_conf), hadoop_path


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """List the data file URIs under a path in an ``address`` column, without opening the files."""
    return (
        spark.read.format("binaryFile")
        .load(path)
        .selectExpr("_metadata.file_path AS address")
    )


def exact_path(uri: str) -> str:
    """Decode a file URI from Spark and escape glob characters so it matches only that file."""
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", unquote(uri))


class Directory:
    """A directory on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self._files, self._path = resolve_hadoop_path(spark, path)

    def address(self) -> str:
        """Return the absolute path, percent-encoded to match the file URIs that Spark reports."""
        return self._files.makeQualified(self._path).toUri().getRawPath()

    def has(self, name: str) -> bool:
        """Return whether a file or subdirectory with this name exists."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str) -> list[str]:
        """Return the sorted names matching a glob, or an empty list if the directory is missing."""
        statuses = self._files.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, pattern: str) -> str | None:
        """Return the last name matching a glob, without fetching the others from the JVM."""
        statuses = self._files.globStatus(self._child(pattern))
        return statuses[-1].getPath().getName() if statuses else None

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Never overwrites an existing file."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._name_draft(temp_path, name)

    def create_folder(self, name: str, write: Callable[[str], None]) -> None:
        """Create a directory that is visible only after ``write`` completes. Never overwrites."""
        temp_path = self._child(f".draft-{uuid.uuid4().hex}")
        write(temp_path.toString())
        self._name_draft(temp_path, name)

    def _name_draft(self, temp_path: JavaObject, name: str) -> None:
        if self.has(name) or not self._files.rename(temp_path, self._child(name)):
            raise FileExistsError(self._child(name).toString())

    def _child(self, name: str) -> JavaObject:
        return self._path.suffix(f"/{name}")
