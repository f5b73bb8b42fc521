"""Folder operations on any Hadoop-compatible file system: HDFS, an object store or a shared disk."""

import re
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A Hadoop path wrapper for file system operations that DataFrame readers and writers do not expose."""

    spark: SparkSession
    uri: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.uri.rstrip('/')}/{name}")

    @cached_property
    def path(self):
        return self._java("org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def file_system(self):
        return self.path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self.file_system.exists(self.path)

    def names(self, pattern: str = "*") -> list[str]:
        """List the sorted relative paths matching a glob in a single call. Empty if the folder does not exist."""
        escaped_folder = Folder(
            self.spark, re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.uri)
        )
        statuses = self.file_system.globStatus((escaped_folder / pattern).path)
        if statuses is None:
            return []
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        joined_paths = self._java("scala.Predef").genericWrapArray(paths).mkString("\n")
        return sorted(
            "/".join(path.split("/")[-1 - pattern.count("/") :])
            for path in joined_paths.split("\n")
            if path
        )

    def size_in_bytes(self) -> int:
        return self.file_system.getContentSummary(self.path).getLength()

    def create(self) -> None:
        if not self.file_system.mkdirs(self.path):
            raise OSError(f"could not create {self.uri}")

    def move_to(self, target: "Folder") -> None:
        if not self.file_system.rename(self.path, target.path):
            raise OSError(f"could not move {self.uri} to {target.uri}")

    def read_text(self, name: str) -> str | None:
        """Read a small text file from this folder, or return None if it does not exist."""
        if not (self / name).exists():
            return None
        stream = self.file_system.open((self / name).path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small text file to this folder. The file must not already exist."""
        stream = self.file_system.create((self / name).path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _java(self, class_name: str):
        return getattr(self.spark._jvm, class_name)
