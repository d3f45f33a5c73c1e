"""File utilities for any file system that Spark can read and write."""

import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark.sql import SparkSession


class Location:
    """A file or folder, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the scheme, for use on other nodes."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def matches_anything(self) -> bool:
        """Return whether the path, as a glob pattern, matches at least one file or folder."""
        return len(self._fs.globStatus(self._path) or ()) > 0

    def matches(self) -> list[str]:
        """Expand the path as a glob pattern and return the fully qualified matches."""
        return [
            entry.getPath().toString()
            for entry in self._fs.globStatus(self._path) or ()
        ]

    def is_unused(self) -> bool:
        """Return whether the path does not exist or is an empty folder."""
        return (
            not self.exists() or not self._fs.listStatusIterator(self._path).hasNext()
        )

    def children(self) -> list[str]:
        """Return the names of the folder's entries, or an empty list if it does not exist."""
        entries = self._fs.listStatus(self._path) if self.exists() else ()
        return [entry.getPath().getName() for entry in entries]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> bool:
        """Atomically create a file containing ``text``; return False if the path already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self.exists() and self._fs.rename(temp_path, self._path):
            return True
        self._fs.delete(temp_path, False)
        return False


class TemporaryFolder(Location):
    """A randomly named folder created under ``parent`` and deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent}/intermediate-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)


def require_empty_folder(spark: SparkSession, folder: str) -> None:
    """Raise if the output folder is not empty, so jobs never overwrite or add to earlier output."""
    if not Location(spark, folder).is_unused():
        raise FileExistsError(
            f"{folder} is not empty; give each run its own output folder"
        )


def resolve_arrow_path(qualified_path: str) -> tuple[FileSystem, str]:
    """Resolve a ``Location.qualified`` path to a PyArrow file system and path for Python workers."""
    scheme, _, path = qualified_path.partition(":")
    if scheme == "file":
        return LocalFileSystem(), path
    return FileSystem.from_uri(
        f"{'s3' if scheme == 's3a' else scheme}:{quote(path, safe='/:@')}"
    )
