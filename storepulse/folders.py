"""Directory operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import SparkSession


class StorageFolder:
    """A path on a file system accessed through Spark's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._given = str(path)

    @cached_property
    def path(self) -> str:
        """The fully qualified path, including its scheme, such as `file:/lake`."""
        return self._location.toString()

    def __truediv__(self, name: str) -> StorageFolder:
        return StorageFolder(self.spark, f"{self._given.rstrip('/')}/{name}")

    def exists(self) -> bool:
        return self._storage.exists(self._location)

    def is_folder(self) -> bool:
        return self._storage.getFileStatus(self._location).isDirectory()

    def create(self) -> None:
        self._storage.mkdirs(self._location)

    def add_file(self, name: str, content: bytes) -> str:
        """Write a small new file in this folder, and return its path."""
        file = self / name
        stream = self._storage.create(file._location, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        return file.path

    def subfolders(self) -> list[str]:
        """Return the sorted names of the immediate subfolders."""
        statuses = self._storage.listStatus(self._location)
        return sorted(
            status.getPath().getName() for status in statuses if status.isDirectory()
        )

    def child_holding(self, path: str) -> str | None:
        """Return the name of the immediate subfolder that equals or contains `path`, if any."""
        prefix, matched, relative_path = StorageFolder(self.spark, path).path.partition(
            f"{self.path}/"
        )
        return relative_path.split("/")[0] if matched and not prefix else None

    def remove(self) -> None:
        self._storage.cancelDeleteOnExit(self._location)
        self._storage.delete(self._location, True)

    def remove_on_exit(self) -> None:
        self._storage.deleteOnExit(self._location)

    @cached_property
    def _unqualified(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self._given)

    @cached_property
    def _storage(self):
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return self._unqualified.getFileSystem(hadoop_conf)

    @cached_property
    def _location(self):
        return self._storage.makeQualified(self._unqualified)
