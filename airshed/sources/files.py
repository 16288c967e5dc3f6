"""Folder operations on any Hadoop-compatible file system, using Spark's Hadoop client."""

from dataclasses import dataclass
from typing import Any

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path accessible from every node. ``folder / "name"`` returns a child path."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder doesn't exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def create(self) -> "Folder":
        """Create the folder and its parents if they don't exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def mark(self, name: str) -> None:
        """Create a marker file in the folder. It is empty, so it can't be partially written."""
        fs, path = (self / name)._resolve()
        fs.createNewFile(path)

    def _resolve(self) -> tuple[Any, Any]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class WorkFolder(Folder):
    """A working folder created by this run. The library never deletes any other kind of folder."""

    def __init__(self, parent: Folder, name: str) -> None:
        super().__init__(parent.spark, (parent / name).path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def remove(self) -> None:
        """Recursively delete the folder and its contents."""
        fs, path = self._resolve()
        fs.delete(path, True)
