"""Directory listing and small text file I/O on any filesystem available to the Spark session."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class StoragePath:
    """A path or URI, resolved with the Spark session's connectors and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self._spark, f"{self.location.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._files.getContentSummary(self._path).getLength()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted names of direct children, or an empty list if the path is missing."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    @contextmanager
    def new_folder(self, prefix: str) -> Iterator[StoragePath]:
        """Create and yield a uniquely named subdirectory, deleting it if the block raises."""
        folder = self / f"{prefix}-{uuid.uuid4().hex}"
        folder._files.mkdirs(folder._path)
        try:
            yield folder
        except Exception:
            folder._files.delete(folder._path, True)
            raise

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, text: str) -> None:
        """Create a text file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        with closing(self._files.create(temp_path, False)) as stream:
            stream.write(text.encode())
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(self.location)
