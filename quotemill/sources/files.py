"""Small-file I/O and directory listings through the Hadoop file system that Spark resolves for a path."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The folder's fully qualified URI, independent of how its path was specified."""
        return self._system.makeQualified(self._path).toString()

    def _child(self, name: str):
        return self._to_path(self._path, name)

    def names(self, subfolder: str) -> list[str]:
        """Return the sorted entry names directly under ``subfolder``, or an empty list if it does not exist."""
        path = self._child(subfolder)
        if not self._system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(path)
        )

    def exists(self, name: str) -> bool:
        """Return whether a file or subfolder with this name exists."""
        return self._system.exists(self._child(name))

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subfolder."""
        return self._system.getContentSummary(self._child(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a small text file atomically.

        Raises:
            FileExistsError: If the target already exists.
        """
        temp_name = f"{name}.draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.reveal(temp_name, name)

    def reveal(self, temp_name: str, name: str) -> None:
        """Rename a newly written file or subfolder from its temporary name to its final name.

        This is only safe across processes if renames are atomic and never overwrite, as on HDFS.

        Raises:
            FileExistsError: If the target already exists.
        """
        target = self._child(name)
        if self._system.exists(target) or not self._system.rename(
            self._child(temp_name), target
        ):
            raise FileExistsError(target.toString())
