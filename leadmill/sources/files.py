"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def absolute(self, path: str) -> str:
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``. Raise ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Cannot move {source} to {target}")

    def publish(self, path: str, content: bytes) -> None:
        """Create ``path`` atomically. Raise ``FileExistsError`` if it already exists.

        If two writers race, one is guaranteed to fail only on file systems where rename rejects an
        existing target, such as HDFS.
        """
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            self._system.delete(temp_path, False)
            raise FileExistsError(path)


class ManagedDirectory(HadoopFileSystem):
    """A uniquely named directory under ``parent``.

    These are the only directories that the library ever deletes, so it cannot remove anything
    that it did not write itself.
    """

    def __init__(self, spark: SparkSession, parent: str, label: str) -> None:
        super().__init__(spark, parent)
        self.path = self.absolute(f"{parent}/{label}-{uuid4().hex}")

    def discard(self) -> None:
        self._system.delete(self._path(self.path), True)

    def discard_at_exit(self) -> None:
        self._system.mkdirs(self._path(self.path))
        self._system.deleteOnExit(self._path(self.path))
