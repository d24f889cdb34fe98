"""Path utilities for any file system accessible to the Spark session (HDFS, object stores, local disks)."""

import uuid
from pathlib import Path

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

_CLAIM = "claim"


class Location:
    """A file or directory on a Hadoop-compatible file system. `location / name` returns a child path."""

    def __init__(self, spark: SparkSession, path: str | Path):
        self._spark = spark
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._new_path(str(path))
        self._fs = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> "Location":
        return self._at(f"{self._text.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def children(self) -> list["Location"]:
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return [self._at(entry.getPath().toString()) for entry in entries]

    def modified_at(self) -> float:
        """Return the modification time in epoch seconds (file system clock), or 0 if the file does not exist."""
        try:
            return self._fs.getFileStatus(self._path).getModificationTime() / 1000
        except Py4JJavaError as error:
            if "FileNotFoundException" not in str(error):
                raise
            return 0.0

    def update_text(self, text: str) -> None:
        """Create or overwrite the file with `text`."""
        stream = self._fs.create(self._path, True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Write to a temporary file, then rename it into place. Raise OSError if the target already exists."""
        temp_file = self._draft()
        temp_file.update_text(text)
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            raise OSError(f"could not create {self}")

    def claim(self, text: str) -> str:
        """Try to claim this path with `text` and return the first writer's value, even under concurrent writes.

        The value is staged in a directory because a rename never replaces a non-empty directory.
        """
        temp_dir = self._draft()
        (temp_dir / _CLAIM).update_text(text)
        self._fs.rename(temp_dir._path, self._path)
        return (self / _CLAIM).read_text()

    def claimed(self) -> str | None:
        return (self / _CLAIM).read_text() if (self / _CLAIM).exists() else None

    def _draft(self) -> "Location":
        return self._at(f"{self}.{uuid.uuid4().hex}")

    def _at(self, path: str) -> "Location":
        """Return a Location for a fully qualified path on the same file system, avoiding another FileSystem lookup."""
        location = Location.__new__(Location)
        vars(location).update(vars(self), _path=self._new_path(path), _text=path)
        return location

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()


class OwnedFolder(Location):
    """A new, uniquely named directory. Only this class supports deletion, so callers delete only what they own."""

    def __init__(self, parent: Location, label: str):
        super().__init__(parent._spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self.make_folder()

    def remove_file(self, name: str) -> None:
        self._fs.delete((self / name)._path, False)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)

    def remove_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
