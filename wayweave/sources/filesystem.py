"""Lightweight metadata operations on any file system accessible to the Spark session."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A folder accessed through the Hadoop FileSystem API, using the session's configuration."""

    def __init__(self, spark: SparkSession, location: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(location)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves the same way on every machine."""
        return self._files.makeQualified(self._path).toString()

    def create(self) -> str:
        """Create the folder if it does not exist and return its :attr:`uri`."""
        self._files.mkdirs(self._path)
        return self.uri

    def create_for_this_run(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self._files.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._files.mkdirs(self._path)
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder recursively. Only use this on folders created by the current run."""
        self._files.delete(self._path, True)

    def holds(self, name: str) -> bool:
        return self._files.exists(self._new_path(self._path, name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._new_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a text file atomically. An existing file is never overwritten."""
        temp_path = self._new_path(self._path, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._new_path(self._path, name)
        ):
            raise FileExistsError(
                f"{self._path.toString()}/{name} was written by someone else"
            )
