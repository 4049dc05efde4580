"""Lightweight file operations on any file system accessible to the Spark session."""

import threading
import uuid
from contextlib import AbstractContextManager

from pyspark.sql import SparkSession

_LOCKS = [threading.RLock() for _ in range(64)]


class Location:
    """A Hadoop file system path, used for directories and small metadata files."""

    def __init__(
        self, spark: SparkSession, path: str, parent: "Location | None" = None
    ):
        self.spark = spark
        if parent:
            self._to_path = parent._to_path
            self._fs = parent._fs
            self._path = self._to_path(path)
        else:
            self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
            hadoop_path = self._to_path(str(path))
            self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
            self._path = self._fs.makeQualified(hadoop_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, name: str) -> "Location":
        """Return the child path `name`, or the same path if `name` is empty."""
        return Location(self.spark, f"{self.uri}/{name}", self)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def children(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def move_to(self, target: "Location") -> None:
        """Rename this path. Raises FileExistsError rather than overwriting an existing target."""
        self._fs.mkdirs(target._path.getParent())
        if target.exists() or not self._fs.rename(self._path, target._path):
            raise FileExistsError(f"cannot move {self.uri} to {target.uri}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create this file atomically, so readers never see a partial write."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}.draft", self)
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)


class OwnFolder(Location):
    """A directory created by the current run. The library never deletes any other kind of path."""

    @classmethod
    def below(cls, parent: Location, prefix: str) -> "OwnFolder":
        """Return a unique directory path under `parent`."""
        return cls(parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}", parent)

    def remove(self) -> None:
        self._fs.delete(self._path, True)


def get_location_lock(location: Location) -> AbstractContextManager:
    """Return a path's process-local lock for synchronizing threads, e.g. a stream and a reader."""
    return _LOCKS[hash(location.uri) % len(_LOCKS)]
