"""File operations that Spark's readers and writers lack, for any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

# Matches Spark writer output: marker files, checksums, part files and partition directories.
SPARK_OUTPUT_GLOB = "{_*,.*.crc,part-*,*=*}"


class SharedPath:
    """A file or directory accessible from every node in the cluster."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._spark = spark
        self._hadoop = spark._jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> SharedPath:
        return SharedPath(self._spark, f"{self.location}/{name}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def size(self) -> int:
        """Return the total size of this file or directory in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, pattern: str = "*") -> list[str]:
        """List the entry names in this directory that match a glob pattern, in ascending order."""
        return [entry.getPath().getName() for entry in self._matches(pattern)]

    def last_name(self, pattern: str) -> str | None:
        """Return the last entry of `names(pattern)`, or None if nothing matches."""
        entries = self._matches(pattern)
        return entries[len(entries) - 1].getPath().getName() if entries else None

    def check_replaceable(self) -> None:
        """Raise `FileExistsError` if overwriting would delete anything but previous Spark output."""
        if self._system.isFile(self._path) or self._count("*") > self._count(
            SPARK_OUTPUT_GLOB
        ):
            raise FileExistsError(
                f"{self.location} holds files that are not earlier output"
            )

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Atomically create this file with the given text. The file must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(f"{self.location} was written by another run")

    def copy_to(self, target: SharedPath) -> None:
        """Copy this file to `target`, overwriting its contents."""
        self._hadoop.FileUtil.copy(
            self._system,
            self._path,
            target._system,
            target._path,
            False,
            self._system.getConf(),
        )

    def new_temporary_folder(self, prefix: str) -> SharedPath:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        temp_dir = self / f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(temp_dir._path)
        self._system.deleteOnExit(temp_dir._path)
        return temp_dir

    def _count(self, pattern: str) -> int:
        return len(self._matches(pattern))

    def _matches(self, pattern: str):
        return self._system.globStatus(self._hadoop.Path(self._path, pattern)) or []
