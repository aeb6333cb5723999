"""File utilities for any Hadoop-compatible file system."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from fnmatch import fnmatchcase
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession


def write_parquet(
    df: DataFrame,
    path: str,
    partition_by: str | list[str] | None = None,
    mode: str = "error",
) -> None:
    """Write Parquet without a ``_SUCCESS`` marker, failing by default if the path exists.

    Zstandard halves the size of the hexadecimal keys, which Snappy cannot compress.
    """
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", False)
    writer.parquet(path, mode, partitionBy=partition_by, compression="zstd")


def total_bytes(spark: SparkSession, file_uris: Iterable[str]) -> int:
    """Return the total size in bytes of the files at the given URIs."""
    hadoop_path, java_uri = (
        getattr(spark._jvm, n) for n in ("org.apache.hadoop.fs.Path", "java.net.URI")
    )
    hadoop_conf = spark._jsc.hadoopConfiguration()
    paths = (hadoop_path(java_uri(uri)) for uri in file_uris)
    return sum(
        path.getFileSystem(hadoop_conf).getFileStatus(path).getLen() for path in paths
    )


class Folder:
    """A directory accessed through the Hadoop FileSystem API with the session's credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._root)

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry with the given name."""
        return self._files.exists(self._child(name))

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob (empty if the directory does not exist)."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._files.listStatus(self._root)
        )
        return sorted(name for name in names if fnmatchcase(name, pattern))

    def entries(self) -> dict[str, bool]:
        """Map each entry's name to whether it is a file."""
        statuses = self._files.listStatus(self._root)
        return {entry.getPath().getName(): entry.isFile() for entry in statuses}

    def read_text(self, name: str) -> str:
        """Read a small text file into memory."""
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_name = f"_pending-{uuid4().hex}"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry, failing if the destination already exists."""
        if self.has(new_name) or not self._files.rename(
            self._child(name), self._child(new_name)
        ):
            raise FileExistsError(
                f"cannot create {self.path}/{new_name}: another writer has it"
            )

    def create(self) -> None:
        """Create the directory and any missing parents."""
        self._files.mkdirs(self._root)

    def temporary_child(self, prefix: str) -> str:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        name = f"{prefix}-{uuid4().hex}"
        self._files.mkdirs(self._child(name))
        self._files.deleteOnExit(self._child(name))
        return f"{self.path}/{name}"

    @contextmanager
    def passing_child(self, prefix: str) -> Iterator[str]:
        """Yield a ``temporary_child`` directory that is deleted when the context exits."""
        path = self.temporary_child(prefix)
        try:
            yield path
        finally:
            self._files.delete(self._new_path(path), True)
            self._files.cancelDeleteOnExit(self._new_path(path))

    def _child(self, name: str):
        return self._new_path(self._root, name)
