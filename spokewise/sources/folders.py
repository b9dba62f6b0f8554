"""A minimal wrapper around the Hadoop FileSystem API, accessed through Spark."""

from dataclasses import dataclass
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory on HDFS, an object store or the local disk."""

    spark: SparkSession
    path: str

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def uri(self) -> str:
        """Return the normalized, fully qualified URI of the path."""
        return self._file_system.makeQualified(self._hadoop_path).toString()

    def exists(self) -> bool:
        return self._file_system.exists(self._hadoop_path)

    def is_folder(self) -> bool:
        return (
            self.exists()
            and self._file_system.getFileStatus(self._hadoop_path).isDirectory()
        )

    def file_size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or [] if not a directory."""
        if not self.is_folder():
            return []
        glob_filter = getattr(self.spark._jvm, "org.apache.hadoop.fs.GlobFilter")(
            pattern
        )
        statuses = self._file_system.listStatus(self._hadoop_path, glob_filter)
        return sorted(status.getPath().getName() for status in statuses)

    def make_folder(self) -> None:
        if not self._file_system.mkdirs(self._hadoop_path):
            raise OSError(f"cannot create {self.path}")

    def make_temporary_folder(self, prefix: str) -> "Location":
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid4().hex}"
        temp_dir.make_folder()
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def write_text(self, text: str = "", overwrite: bool = False) -> None:
        """Write text to this file. Fail if it already exists, unless `overwrite` is set."""
        stream = self._file_system.create(self._hadoop_path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def read_text(self) -> str:
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        if not self._file_system.rename(self._hadoop_path, target._hadoop_path):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def remove(self) -> None:
        """Recursively delete this directory. Use only on directories created by the running job."""
        self._file_system.delete(self._hadoop_path, True)
