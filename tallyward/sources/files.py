"""Helpers for file sizes and small marker files on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


def file_size(spark: SparkSession, uri: str) -> int:
    """Return a file's size in bytes, given a URI from ``DataFrame.inputFiles``."""
    file_system, path = _get_fs_and_path(
        spark, spark.sparkContext._jvm.java.net.URI(uri)
    )
    return file_system.getFileStatus(path).getLen()


def folder_size(spark: SparkSession, folder: str) -> int:
    """Return the total size in bytes of all files under a folder."""
    file_system, path = _get_fs_and_path(spark, folder)
    return file_system.getContentSummary(path).getLength()


class MarkerFolder:
    """A folder of small text marker files, each written atomically."""

    def __init__(self, spark: SparkSession, path: str):
        self._fs, self._path = _get_fs_and_path(spark, path)

    def names(self) -> list[str]:
        """List the names of the committed marker files."""
        if not self._fs.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._fs.listStatus(self._path)
        )
        return [name for name in names if not name.startswith(".")]

    def has(self, name: str) -> bool:
        return self._fs.exists(self._path.suffix(f"/{name}"))

    def read(self, name: str) -> str:
        stream = self._fs.open(self._path.suffix(f"/{name}"))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add(self, name: str, text: str) -> None:
        """Write a hidden temporary file, then rename it to ``name``. Existing files are never overwritten."""
        temp_path = self._path.suffix(f"/.{uuid.uuid4().hex}")
        target_path = self._path.suffix(f"/{name}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(
                f"{target_path.toString()} was written by another run"
            )


def _get_fs_and_path(spark: SparkSession, location) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for a location."""
    sc = spark.sparkContext
    path = sc._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
