"""Folder operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._to_path = spark._jvm.org.apache.hadoop.fs.Path
        self._root = self._to_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on any machine."""
        return self._files.makeQualified(self._root).toString()

    def create(self) -> None:
        self._files.mkdirs(self._root)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._files.exists(self._root):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )

    def parts(self) -> list[str]:
        """Return the names of the Spark part files, in partition order."""
        part_files = (name for name in self.names() if name.startswith("part-"))
        return sorted(part_files, key=lambda name: int(name.split("-")[1]))

    def holds(self, name: str) -> bool:
        return self._files.exists(self._to_path(self._root, name))

    def take_in(self, source: str, name: str, modified_ms: int) -> int:
        """Move a completed file into this folder and return its modification time.

        The time is ``modified_ms`` if the file system supports setting it.
        """
        source_path = self._to_path(source)
        target_path = self._to_path(self._root, name)
        self._files.setTimes(source_path, modified_ms, -1)
        if not self._files.rename(source_path, target_path):
            raise OSError(f"cannot move {source} into {self.path}")
        return self._files.getFileStatus(target_path).getModificationTime()


class TemporaryFolder(Folder):
    """A new, uniquely named folder that is deleted on application exit or by ``remove``."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/gapwise-{uuid.uuid4().hex}")
        self.create()
        self._files.deleteOnExit(self._root)

    def remove(self) -> None:
        self._files.delete(self._root, True)
        self._files.cancelDeleteOnExit(self._root)
