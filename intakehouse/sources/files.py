"""File operations missing from the DataFrame API, for any file system Spark supports."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder accessed through the session's Hadoop file systems and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._system.makeQualified(self._path).toString()

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri}/{name}")

    def names(self) -> list[str]:
        """Return the sorted non-hidden entry names, or an empty list if the folder is missing."""
        if not self._system.exists(self._path):
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry with this name."""
        return self._system.exists(self._entry(name))

    def create(self) -> None:
        """Create the folder and any missing parents."""
        self._system.mkdirs(self._path)

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        with closing(self._system.open(self._entry(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def add_text(self, name: str, text: str) -> None:
        """Write a small file atomically. An existing file is never overwritten."""
        temp_path = self._entry(f".{uuid4().hex}")
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        self._rename(temp_path, name)

    def move_in(self, source: "Folder", name: str) -> None:
        """Move another folder into this one. An existing entry is never overwritten."""
        self._rename(source._path, name)

    def _entry(self, name: str):
        return self._path.suffix(f"/{name}")

    def _rename(self, source, name: str) -> None:
        if self.holds(name):
            raise FileExistsError(f"{self.uri}/{name} already exists")
        if not self._system.rename(source, self._entry(name)):
            raise OSError(f"could not move {source.toString()} to {self.uri}/{name}")


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted by ``remove`` or when Spark exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.create()
        self._system.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder recursively."""
        self._system.delete(self._path, True)
        self._system.cancelDeleteOnExit(self._path)
