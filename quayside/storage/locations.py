"""File and directory operations on any Hadoop file system configured for the Spark session."""

import time
import uuid
from functools import cached_property

from pyspark.sql import SparkSession

# Maximum file name length on common file systems.
MAX_NAME_BYTES = 255


class Location:
    """A file or directory path. Deletion is only available through ``OwnLocation``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rpartition("/")[2]

    @property
    def parent(self) -> "Location":
        """The parent directory."""
        return Location(self.spark, self.path.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves identically on every cluster node."""
        return (
            self._file_system.makeQualified(self._hadoop_path).toUri().toASCIIString()
        )

    @cached_property
    def ascii_names_only(self) -> bool:
        """Whether Spark skips non-ASCII file names here, as on a local disk under the C locale."""
        encoding = self.spark._jvm.System.getProperty("sun.jnu.encoding")
        return self.uri.startswith("file:") and encoding != "UTF-8"

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def new_child(self, prefix: str = "") -> "OwnLocation":
        """Return a uniquely named child location."""
        return OwnLocation(self, prefix)

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def is_file(self) -> bool:
        """Return whether the path is a file."""
        return self._file_system.isFile(self._hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._file_system.getContentSummary(self._hadoop_path).getLength()

    def names(self) -> list[str]:
        """List sorted entry names, excluding dotfiles. Empty if the directory does not exist."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        # Fetch all paths from the JVM as one string to avoid a Py4J round trip per path.
        paths = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined = (
            getattr(self.spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        names = (path.rpartition("/")[2] for path in joined.split("\0") if path)
        return sorted(name for name in names if not name.startswith("."))

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._file_system.mkdirs(self._hadoop_path)

    def make_marker(self) -> None:
        """Create an empty marker file, which is an atomic operation on every file system."""
        self._file_system.create(self._hadoop_path, False).close()

    def move_to(self, target: "Location") -> None:
        """Rename this path to ``target``, which must not already exist."""
        target.parent.make_folder()
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def date_files_by_name(self) -> None:
        """Set increasing modification times on this directory's files, in file name order."""
        names = self.names()
        start_time = int(time.time()) - len(names)
        for mtime, name in enumerate(names, start_time):
            self._file_system.setTimes((self / name)._hadoop_path, mtime * 1000, -1)


class OwnLocation(Location):
    """A randomly named location owned by this run, and therefore the only kind it may delete."""

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent.path}/{prefix}{uuid.uuid4().hex}")

    def remove(self) -> None:
        """Recursively delete this location."""
        self._file_system.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Mark this location for deletion when the Spark application exits."""
        self._file_system.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> "OwnLocation":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        """Clean up partial output if the block raised an exception."""
        if exc_value is not None:
            self.remove()
