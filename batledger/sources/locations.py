"""Path utilities for any file system that Spark can access."""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Location:
    """A file or folder accessed through the session's Hadoop FileSystem."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> "Location":
        """Return this location as a fully qualified path, including its scheme."""
        fs, path = self._handles
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether the path exists."""
        fs, path = self._handles
        return fs.exists(path)

    def names(self) -> Iterator[str]:
        """Yield the names in this folder, excluding those that Spark treats as hidden."""
        fs, path = self._handles
        for status in fs.listStatus(path) if fs.exists(path) else ():
            name = status.getPath().getName()
            if not name.startswith(("_", ".")):
                yield name

    def last_number(self) -> int | None:
        """Return the highest number in a folder of numeric names, or None if it is empty."""
        return max(map(int, self.names()), default=None)

    def touch(self) -> None:
        """Create an empty marker file."""
        fs, path = self._handles
        fs.create(path, True).close()

    def make_folder(self) -> None:
        """Create this folder if it does not exist."""
        fs, path = self._handles
        fs.mkdirs(path)

    def new_subfolder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subfolder."""
        folder = OwnFolder(self.spark, (self / f"{prefix}-{uuid4().hex}").path)
        folder.make_folder()
        return folder

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to `target` without overwriting existing files.

        Folder renames are not atomic on object stores, so an interrupted move can leave files in
        both locations. Retrying moves the files that are still missing from the target.
        """
        fs, path = self._handles
        if not target.exists():
            if not fs.rename(path, target._handles[1]):
                raise OSError(f"Could not move {self.path} to {target.path}.")
        elif fs.getFileStatus(path).isDirectory():
            for name in list(self.names()):
                (self / name).move_to(target / name)

    def read_parquet(self, schema: StructType) -> DataFrame:
        """Read the Parquet files under this folder."""
        return self.spark.read.schema(schema).parquet(self.path)

    @cached_property
    def _handles(self) -> tuple[JavaObject, JavaObject]:
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Location):
    """A folder created by this process. This is the only kind of location that can be deleted."""

    def remove(self, first: str | None = None) -> None:
        """Delete the folder recursively, starting with the file named `first` if given."""
        for target in (self / first, self) if first else (self,):
            fs, path = target._handles
            fs.delete(path, True)
            fs.cancelDeleteOnExit(path)

    def remove_on_exit(self) -> None:
        """Mark the folder for deletion when the application exits."""
        fs, path = self._handles
        fs.deleteOnExit(path)
