"""Hadoop file system operations that DataFrame readers and writers do not provide."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Files:
    """Client for the file system containing `root`, using the Spark session's credentials."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at the path."""
        return self._system.exists(self._path(path))

    def size(self, directory: str) -> int:
        """Return the total size of all files in a directory, in bytes."""
        return self._system.getContentSummary(self._path(directory)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's files and subdirectories."""
        statuses = self._system.listStatus(self._path(directory))
        return sorted(status.getPath().getName() for status in statuses)

    def partitions(self, directory: str, column: str) -> dict[str, str]:
        """Map each partition value to the subdirectory written by `partitionBy(column)`."""
        names = self.names(directory)
        prefix = f"{column}="
        return {
            n.removeprefix(prefix): f"{directory}/{n}"
            for n in names
            if n.startswith(prefix)
        }

    def read_text(self, path: str) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> None:
        """Create a text file atomically. The path must not already exist."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def create_until_exit(self, directory: str) -> None:
        """Create a new directory that is deleted recursively when the JVM exits."""
        if self.exists(directory):
            raise FileExistsError(directory)
        self._system.mkdirs(self._path(directory))
        self._system.deleteOnExit(self._path(directory))

    def remove(self, directory: str) -> None:
        """Delete a directory recursively."""
        self._system.delete(self._path(directory), True)
