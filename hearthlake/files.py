"""Helpers for listings, marker files and small metadata files on any file system (HDFS, object store, mount)."""

from __future__ import annotations

import itertools
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import SparkSession

# Directory name that Spark uses for a null partition value.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Included in the name of every managed directory that this process creates.
_RUN_ID = uuid.uuid4().hex
_folder_counter = itertools.count()


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        return self.path.rstrip("/").rpartition("/")[2]

    def qualified(self) -> str:
        """Return the absolute path with its scheme."""
        fs, path = self._open()
        return fs.makeQualified(path).toString()

    def mounted_path(self) -> str | None:
        """Return the local file system path, or ``None`` if the location is not on a local or mounted disk."""
        scheme, _, path = self.qualified().partition(":")
        return path if scheme == "file" else None

    def takes_any_name(self) -> bool:
        """Return whether non-ASCII names are supported. For local paths this depends on the JVM's startup locale."""
        encoding = self.spark.sparkContext._jvm.System.getProperty("sun.jnu.encoding")
        return encoding == "UTF-8" or not self.mounted_path()

    def exists(self) -> bool:
        fs, path = self._open()
        return fs.exists(path)

    def is_file(self) -> bool:
        fs, path = self._open()
        return fs.getFileStatus(path).isFile()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        fs, path = self._open()
        return fs.getContentSummary(path).getLength()

    def children(self) -> list[Location]:
        """List the directory sorted by name, excluding the hidden entries that Spark's readers skip."""
        return [self / name for name in sorted(self._listing())]

    def file_sizes(self) -> list[int]:
        """Return the size in bytes of each data file in the directory."""
        return [status.getLen() for status in self._listing().values()]

    def is_partitioned_by(self, column: str) -> bool:
        """Return whether the directory holds ``column`` partitions and nothing else. Fast even with many entries."""
        return 0 < self._n_matches(f"{column}=*") == self._n_matches("[^_.]*")

    def partitions(self, column: str) -> dict[str | None, Location]:
        """Map each value of a partition column to its directory."""
        prefix = f"{column}="
        folders = {
            child.name.removeprefix(prefix): child
            for child in self.children()
            if child.name.startswith(prefix)
        }
        return {
            None if value == NULL_PARTITION else unquote(value): folder
            for value, folder in folders.items()
        }

    def make_folder(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)

    def move_to(self, target: Location) -> None:
        fs, path = self._open()
        if not fs.rename(path, target._open()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def copy_to(self, target: Location) -> None:
        sc = self.spark.sparkContext
        file_util = getattr(sc._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            *self._open(), *target._open(), False, sc._jsc.hadoopConfiguration()
        )

    def read_text(self) -> str:
        return self.read_bytes().decode()

    def read_bytes(self, max_bytes: int = 2**31 - 1) -> bytes:
        fs, path = self._open()
        stream = fs.open(path)
        try:
            return bytes(stream.readNBytes(max_bytes))
        finally:
            stream.close()

    def add_file(self, name: str, content: str | bytes = "") -> None:
        """Atomically write a small file to this directory."""
        temp_file = self / f".{name}.{uuid.uuid4().hex}"
        fs, path = temp_file._open()
        stream = fs.create(path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_file.move_to(self / name)

    def new_folder(self, prefix: str) -> ManagedFolder:
        """Return a subdirectory path that is unique across runs, without creating it."""
        return ManagedFolder(
            self.spark, (self / f"{prefix}-{_RUN_ID}-{next(_folder_counter)}").path
        )

    def remove_own(self, relative_path: str) -> None:
        """Delete a path under this directory only if its first component came from ``new_folder`` in this run."""
        if (
            f"-{_RUN_ID}-" in relative_path.partition("/")[0]
            and ".." not in relative_path
        ):
            ManagedFolder(self.spark, (self / relative_path).path).remove()

    def _n_matches(self, pattern: str) -> int:
        fs, path = (self / pattern)._open()
        return len(fs.globStatus(path))

    def _listing(self) -> dict:
        fs, path = self._open()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        entries = ((status.getPath().getName(), status) for status in statuses)
        return {
            name: status for name, status in entries if not name.startswith(("_", "."))
        }

    def _open(self):
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path


class ManagedFolder(Location):
    """A directory owned by this run, from ``Location.new_folder``. Only these directories may be deleted."""

    def remove(self) -> None:
        fs, path = self._open()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._open()
        fs.mkdirs(path)
        fs.deleteOnExit(path)
