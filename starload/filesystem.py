"""Small-file and folder operations on any file system Spark is configured for."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on local disk, HDFS or an object store, accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self.path: str = self._fs.makeQualified(root).toString()

    def child(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str) -> bool:
        return self._fs.exists(self._locate(name))

    def names(self, name: str) -> list[str]:
        """Return the sorted entry names of a subfolder, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._locate(name))
        )

    def make_folder(self, name: str) -> None:
        self._fs.mkdirs(self._locate(name))

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._locate(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Create a file atomically, so readers never see a partial write."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        stream = self._fs.create(self._locate(temp_name), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.exists(new_name) or not self._fs.rename(
            self._locate(name), self._locate(new_name)
        ):
            raise FileExistsError(f"cannot create {self.child(new_name)}")

    @contextmanager
    def temporary_child(self) -> Iterator[str]:
        """Create a uniquely named temporary subfolder and delete it on exit."""
        name = f"temporary-{uuid4().hex}"
        self.make_folder(name)
        try:
            yield self.child(name)
        finally:
            self._fs.delete(self._locate(name), True)

    def _locate(self, name: str):
        return self._hadoop_path(self.child(name))
