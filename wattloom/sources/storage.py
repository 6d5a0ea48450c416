"""Small-file I/O on the file system that Spark is configured to use."""

import uuid

from pyspark.sql import SparkSession


class Storage:
    """A Hadoop FileSystem wrapper that resolves paths relative to a root folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self._jvm = spark.sparkContext._jvm
        self._make_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._folder = folder.rstrip("/")
        self._fs = self._path().getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, name: str = "") -> bool:
        return self._fs.exists(self._path(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(name))
        )

    def last_match(self, pattern: str) -> str | None:
        """Return the last file name in sort order that matches a glob pattern, or None if there is no match."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().getName() if matches else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._path(name))
        try:
            return getattr(self._jvm, "org.apache.commons.io.IOUtils").toString(
                stream, "UTF-8"
            )
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Write a file atomically by renaming a temporary file. Return False if the target already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self.exists(name) and self._fs.rename(temp_path, self._path(name))

    def rename(self, name: str, new_name: str) -> None:
        if not self._fs.rename(self._path(name), self._path(new_name)):
            raise OSError(f"Could not rename {name} to {new_name} in {self._folder}.")

    def discard(self, name: str = "") -> None:
        """Recursively delete a path that this run created."""
        self._fs.delete(self._path(name), True)

    def discard_on_exit(self) -> None:
        """Mark a folder that this run created for deletion when the application exits."""
        self._fs.deleteOnExit(self._path())

    def _path(self, name: str = ""):
        return self._make_path(f"{self._folder}/{name}")
