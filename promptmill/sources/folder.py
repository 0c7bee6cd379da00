"""Directory listings and small marker files on any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# By default, a file stream ignores files modified over a week before the newest file it has seen.
UNLIMITED_FILE_AGE_OPTIONS = {"maxFileAge": "365000d"}

LISTING_TASKS_SETTING = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
LISTING_TASKS = "32"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit file listing parallelism, unless the session already configures it.

    By default Spark launches one task per subdirectory. Each task costs far more than the listing
    itself and sends a result of several kilobytes to the driver.
    """
    if spark.conf.get(LISTING_TASKS_SETTING, None) is not None:
        yield
        return
    spark.conf.set(LISTING_TASKS_SETTING, LISTING_TASKS)
    try:
        yield
    finally:
        spark.conf.unset(LISTING_TASKS_SETTING)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path`` so that Spark's readers treat it literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._java = spark._jvm
        self._root = self._hadoop_path(str(path))
        self.path = self._root.toString()
        self._file_system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._file_system.exists(self._root)

    def qualified_path(self) -> str:
        """Return the absolute path, including the file system scheme and authority."""
        return self._absolute().toString()

    def contains(self, other: "Folder") -> bool:
        """Return whether ``other`` is this directory or one of its descendants."""
        return f"{other._absolute()}/".startswith(f"{self._absolute()}/")

    def create(self) -> None:
        self._file_system.mkdirs(self._root)

    def create_temporary(self) -> None:
        """Create the directory, which must not exist, and delete it when the application exits."""
        if self.exists():
            raise FileExistsError(self.path)
        self.create()
        self._file_system.deleteOnExit(self._root)

    def size(self) -> int:
        """Return the total size in bytes of all files under the directory."""
        return self._file_system.getContentSummary(self._root).getLength()

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the directory doesn't exist."""
        if not self.exists():
            return []
        # Concatenate in the JVM, since one Py4J call per entry takes a second per few thousand.
        statuses = self._file_system.listStatus(self._root)
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        array_seq = getattr(self._java, "scala.collection.immutable.ArraySeq")
        joined_paths = array_seq.unsafeWrapArray(paths).mkString("\0")
        return sorted(
            path.rpartition("/")[2] for path in joined_paths.split("\0") if path
        )

    def depth(self) -> int:
        """Return the number of directories in the absolute path, excluding a trailing file name."""
        num_components = self._absolute().depth()
        return (
            num_components - 1
            if self._file_system.isFile(self._root)
            else num_components
        )

    def read_text(self, name: str) -> str | None:
        """Read a small file under this directory, returning None if it doesn't exist."""
        file_path = self._hadoop_path(self._root, name)
        if not self._file_system.exists(file_path):
            return None
        stream = self._file_system.open(file_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Atomically write a small new file under this directory."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(
            self._hadoop_path(self._root, temp_name), False
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry under this directory, failing if ``new_name`` already exists."""
        src, dst = (self._hadoop_path(self._root, path) for path in (name, new_name))
        if self._file_system.exists(dst) or not self._file_system.rename(src, dst):
            raise OSError(f"Could not write {self.path}/{new_name}")

    def _absolute(self) -> JavaObject:
        return self._file_system.makeQualified(self._root)
